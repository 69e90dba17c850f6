"""Test skew handling: joins and rank selection must not concentrate a hot key in one task."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from paceline.operators.joins import salted_semi_join, lookup, prefilter, sparse_lookup
from paceline.operators.ranks import kth_smallest
from paceline.plans.inputs import Inputs
from paceline.runtime.sizing import BROADCAST_KEYS_SETTING
from tests.builders import make_upload
from tests.comparing import assert_same_rows
from tests.test_query_plans import shuffle_row_counts


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("join", [lookup, sparse_lookup])
def test_lookup_matches_left_join_and_distributes_hot_key(spark, plain_shuffles, join):
    df = spark.range(9000).selectExpr(
        "nullif(if(id % 2 = 0, 0, id % 500), 7) AS key", "id"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = join(df, lookup_df, ["key"], salt_by="id")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert max_partition_size(joined_df.where(~col("value").eqNullSafe(1))) < 3000


def test_identical_or_null_start_times_do_not_skew_partitions(
    spark, data_folder, plain_shuffles
):
    uploads = [make_upload(0, day=-1, threshold_power=300)]
    uploads += [make_upload(n, day=0 if n % 4 else None) for n in range(1, 4001)]
    routed = Inputs(spark, data_folder(activities_raw=uploads)).routed
    assert dict(routed.groupBy("ftp").count().collect()) == {300: 3001, 250: 1000}
    assert max_partition_size(routed.where("ftp > 0")) < 1600


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id AS key", "string(id % 7) AS name")
    keys_df = df.where("key % 100 = 0").withColumn("key", col("key").cast("int"))
    retained_keys = {
        row.key for row in prefilter(df, keys_df, ["key", "name"]).collect()
    }
    assert retained_keys >= set(range(0, 50_000, 100)) and len(retained_keys) < 505


def test_kth_smallest_is_exact_with_ties_and_extreme_outliers(spark):
    df = spark.range(1000).selectExpr("if(id = 0, -1e200, id div 2 * 1e-9) AS value")
    sorted_values = sorted(row.value for row in df.collect())
    ranks = (1, 2, 3, 4, 1000)
    assert [kth_smallest(df, "value", k) for k in ranks] == [
        sorted_values[k - 1] for k in ranks
    ]


def test_salted_semi_join_does_not_replicate_keys_per_task(spark, plain_shuffles):
    df = spark.range(9000).selectExpr("nullif(if(id % 2 = 0, 0, id), 7) AS key", "id")
    keys_df = spark.range(8000).selectExpr("id AS key")
    broadcast_df = salted_semi_join(df, keys_df, ["key"], salt_by="id")
    spark.conf.set(BROADCAST_KEYS_SETTING, "0")
    try:
        salted_df = salted_semi_join(df, keys_df, ["key"], salt_by="id")
    finally:
        spark.conf.unset(BROADCAST_KEYS_SETTING)

    for joined_df, max_shuffle_rows in ((broadcast_df, 0), (salted_df, 9000)):
        assert sorted(joined_df.collect()) == sorted(df.where("key < 8000").collect())
        assert (
            max(
                shuffle_row_counts(joined_df._jdf.queryExecution().executedPlan()),
                default=0,
            )
            <= max_shuffle_rows
        )
    assert max_partition_size(salted_df) < 4000
