"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from paceline.cli import jobs
from paceline.models.design import RACE_EFFICIENCY, DesignMatrix
from paceline.plans.inputs import Inputs
from paceline.plans.intervals import build_labelled_intervals
from paceline.sources.store import StoredTable
from paceline.transforms.samples import distinct_samples
from tests.builders import block, write_arrival_files, make_recording, make_upload


@pytest.fixture
def plan_of(plain_shuffles):
    """Return a function that gets a DataFrame's physical plan with auto-broadcast disabled."""
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of_job(spark, small_dir, plan_of, monkeypatch):
    """Return a job runner that captures the plans of all writes, isEmpty calls and the result."""
    plans, dataframe_cls = [], type(spark.range(0))
    write_parquet = DataFrameWriter.parquet
    is_empty = dataframe_cls.isEmpty

    def spy_write_parquet(writer, path):
        plans.append(plan_of(writer._df))
        write_parquet(writer, path)

    def spy_is_empty(df):
        plans.append(plan_of(df))
        return is_empty(df)

    def run_job(name: str) -> str:
        result_df = jobs()[name](spark, small_dir)
        return "\n".join([*plans, plan_of(result_df)])

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    monkeypatch.setattr(dataframe_cls, "isEmpty", spy_is_empty)
    return run_job


def find_table_scans(plans: str, table: str) -> list[str]:
    return [line for line in plans.splitlines() if f"/{table}.parquet" in line]


def shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return shuffle_row_counts(node.plan())
    children = (node.children().apply(i) for i in range(node.children().size()))
    child_counts = [count for child in children for count in shuffle_row_counts(child)]
    if node.nodeName() != "Exchange":
        return child_counts
    return [node.metrics().apply("shuffleRecordsWritten").value(), *child_counts]


def count_shuffles_after_scan(plan: str, table: str) -> int:
    """Count the shuffles between a table's only scan and the root of the plan."""
    nodes = [
        (len(re.match(r"[ :+-]*", line).group()), line) for line in plan.splitlines()
    ]
    (scan_index,) = (
        i for i, (_, line) in enumerate(nodes) if f"{table}.parquet" in line
    )
    depth, shuffle_count = nodes[scan_index][0], 0
    for indent, line in reversed(nodes[:scan_index]):
        if indent < depth:
            depth = indent
            shuffle_count = shuffle_count + ("Exchange" in line)
    return shuffle_count


def test_interval_detection_shuffles_samples_once_without_python_udfs(
    spark, small_dir, plan_of
):
    inputs = Inputs(spark, small_dir)
    plan = plan_of(
        build_labelled_intervals(inputs.samples, inputs.routed, inputs.rules)
    )
    assert count_shuffles_after_scan(plan, "samples") == 1
    assert not re.search("Python|Arrow|Pandas|extras", plan)


def test_normalized_power_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(jobs()["normalized_power"](spark, small_dir))
    assert (
        "struct<athlete_id:bigint,activity_id:string,seq:bigint,power:double>" in plan
    )
    assert count_shuffles_after_scan(plan, "samples") == 1


def test_feature_table_avoids_single_partition_cross_joins_and_udfs(
    spark, small_dir, plan_of
):
    plan = plan_of(Inputs(spark, small_dir).features)
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow|Pandas", plan
    )


def test_late_sample_shuffles_only_affected_ride(
    spark, data_folder, warehouse, plain_shuffles, monkeypatch
):
    rides = [make_recording(f"ride_{n:02d}", [200] * 50) for n in range(20)]
    data_dir = data_folder(activities_raw=[make_upload(n) for n in range(20)])
    late_sample = rides[7].pop()
    write_arrival_files(
        data_dir, "samples", [sample for ride in rides for sample in ride]
    )
    jobs()["stream_intervals"](spark, data_dir, warehouse.root)
    row_counts = []

    def fake_merge(table, blocks_df, batch_id):
        assert [row.duration for row in blocks_df.collect()] == [50]
        row_counts.extend(
            shuffle_row_counts(blocks_df._jdf.queryExecution().executedPlan())
        )

    monkeypatch.setattr(StoredTable, "merge", fake_merge)
    write_arrival_files(data_dir, "samples", [late_sample])
    jobs()["stream_intervals"](spark, data_dir, warehouse.root)
    assert max(row_counts) == 50


@pytest.mark.parametrize("name", ["score_activities", "detect_intervals"])
def test_samples_are_scanned_twice_and_uploads_once(plans_of_job, name):
    plans = plans_of_job(name)
    assert (
        len(find_table_scans(plans, "samples")),
        len(find_table_scans(plans, "activities_raw")),
    ) == (2, 1)


@pytest.mark.parametrize("name", ["best_intervals", "approx_effort_percentiles"])
def test_work_block_filter_is_pushed_down_to_single_scan(plans_of_job, name):
    (scan,) = find_table_scans(plans_of_job(name), "ride_blocks")
    assert "EqualTo(status,1)" in scan


def test_deduplication_shuffles_only_samples_near_duplicates(
    spark, data_folder, plain_shuffles
):
    ride = make_recording("ride_01", [200] * 1000)
    samples_df = Inputs(
        spark, data_folder(samples=[*ride, ride[70], ride[70], ride[99]])
    ).samples
    deduped_df = distinct_samples(samples_df)
    assert sorted(deduped_df.collect()) == sorted(samples_df.distinct().collect())
    assert (
        max(shuffle_row_counts(deduped_df._jdf.queryExecution().executedPlan())) == 64
    )


def test_unlabelled_days_are_filtered_before_feature_shuffle(
    spark, data_folder, plain_shuffles
):
    data_dir = data_folder(
        activities_raw=[
            make_upload(n, day=day, stored_load=50) for n, day in enumerate((0, 9))
        ],
        ride_blocks=[block(1, 100, 600, day=day) for day in (0, 9, 299)],
    )
    features_df = Inputs(spark, data_dir).features
    labelled_df = DesignMatrix.of(features_df, RACE_EFFICIENCY).labelled().rows
    all_days = DesignMatrix.of(features_df, RACE_EFFICIENCY).rows.collect()
    expected = sorted(day for day in all_days if day.label is not None)
    assert sorted(labelled_df.collect()) == expected and (
        len(expected),
        len(all_days),
    ) == (2, 10)
    assert (
        max(shuffle_row_counts(labelled_df._jdf.queryExecution().executedPlan())) == 10
    )
