"""Spearman's rank correlation of every feature with the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    get,
    isnull,
    lit,
    rank,
    sqrt,
    try_divide,
    when,
)

from paceline.functions.statistics import correlation_p_value, significance_stars
from paceline.models.design import DesignMatrix, row_hash
from paceline.operators.joins import lookup
from paceline.operators.ranks import value_bucket, with_cumulative_weight
from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import repartition_across_cores
from paceline.schemas import ATHLETE_KEY


def pooled_spearman(design: DesignMatrix) -> DataFrame:
    """Compute each feature's Spearman correlation with the label over all labelled rows."""
    labelled_df = design.labelled().rows
    label_counts = materialize(
        labelled_df.groupBy("label").agg(count("*").alias("ties"))
    )
    row_count = label_counts.agg(F.sum("ties")).first()[0] or 0
    bucket = value_bucket(col("label"), row_count)
    label_ranks = with_cumulative_weight(label_counts, [], "label", bucket, col("ties"))
    centred_rank = col("weight_before") + (col("ties") - col("total_weight")) / 2
    label_ranks = materialize(
        label_ranks.select("label", centred_rank.alias("label_rank"))
    )
    ranked_df = lookup(labelled_df, label_ranks, ["label"], salt_by=row_hash())
    return _correlate_ranks(design.with_rows(ranked_df), [], row_count)


def athlete_spearman(design: DesignMatrix) -> DataFrame:
    """Compute the Spearman correlation with the label for each athlete and feature.

    A single shuffle by athlete is enough because each athlete has only one row per day.
    """
    label_window = Window.partitionBy(*ATHLETE_KEY).orderBy("label")
    unbounded_window = label_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_below = rank().over(label_window) - 1
    rows_above = count("*").over(unbounded_window) - count("*").over(label_window)
    ranked_df = repartition_across_cores(
        design.labelled().rows, *ATHLETE_KEY
    ).withColumn("label_rank", (rows_below - rows_above) / 2)
    return _correlate_ranks(design.with_rows(ranked_df), ATHLETE_KEY)


def _cumulative_row_count(window: WindowSpec) -> Column:
    return F.sum("rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _correlate_ranks(
    ranked_design: DesignMatrix, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Correlate feature ranks with `label_rank`, the label's average rank centred on zero.

    To avoid a global sort per feature, tied values are aggregated into one row and ranked within
    narrow buckets. Each bucket's sums are then offset by the row count of the preceding buckets.
    """
    group_keys = [*keys, "index"]
    count_col = col("rows")
    value_stats = (
        ranked_design.by_value(*keys, "label_rank")
        .groupBy(*group_keys, "value")
        .agg(
            count("*").alias("rows"),
            F.sum("label_rank").alias("ranks"),
            F.sum(col("label_rank") * col("label_rank")).alias("squares"),
        )
        .withColumn("bucket", value_bucket(col("value"), row_count))
    )
    bucket_window = Window.partitionBy(*group_keys, "bucket").orderBy("value")
    bucket_stats = (
        value_stats.withColumn(
            "rank", _cumulative_row_count(bucket_window) - count_col / 2
        )
        .groupBy(*group_keys, "bucket")
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", "ranks", "squares")),
            F.sum(col("rank") * col("ranks")).alias("products"),
            F.sum(count_col.cast("double") * count_col * count_col).alias("cubed_ties"),
            bool_or(isnull("value")).alias("has_gaps"),
        )
        .withColumn(
            "below",
            _cumulative_row_count(Window.partitionBy(*group_keys).orderBy("bucket"))
            - count_col,
        )
    )

    n = F.sum("rows")
    sum_of_products = F.sum(col("products") + col("below") * col("ranks"))
    feature_sum_of_squares = (n.cast("double") * n * n - F.sum("cubed_ties")) / 12
    r = try_divide(sum_of_products, sqrt(feature_sum_of_squares * F.sum("squares")))
    feature = get(lit(list(ranked_design.features)), "index").alias("feature")
    return (
        bucket_stats.groupBy(*group_keys)
        .agg(n.alias("n"), when((n >= 3) & ~bool_or("has_gaps"), r).alias("spearman_r"))
        .select(*keys, feature, "n", "spearman_r")
        .withColumn("p_value", correlation_p_value(col("spearman_r"), col("n")))
        .withColumn("significance", significance_stars(col("p_value")))
    )
