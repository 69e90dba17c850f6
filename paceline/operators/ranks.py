"""Ranks and running totals over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    expr,
    floor,
    get,
    lit,
    log2,
    when,
)

NUM_QUANTILE_BINS = 256

_BUCKETS_PER_DOUBLING = 256
_ROWS_PER_BUCKET = 10_000
_SMALLEST_EXPONENT = -1075
_SELECTION_BINS = 4096


def value_bucket(value: Column, row_count: int = 0) -> Column:
    """Return an order-preserving, log-scale bucket for a finite double of any magnitude.

    Buckets are at most 0.3% wide, and narrow as `row_count` grows to limit the rows per bucket.
    """
    buckets_per_doubling = max(_BUCKETS_PER_DOUBLING, row_count // _ROWS_PER_BUCKET)
    magnitude = ceil((log2(F.abs(value)) - _SMALLEST_EXPONENT) * buckets_per_doubling)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], order: str, bucket: Column, weight: Column
) -> DataFrame:
    """Add `weight_before`, the summed weight of a key's preceding rows, and its `total_weight`.

    `order` must be unique within a key, and `bucket` must be non-decreasing in `order`. Rows are
    only sorted within their bucket; the per-key window processes just one total per bucket.
    """
    bucket_keys = [*keys, "_bucket"]
    df = df.withColumns({"_bucket": bucket, "_weight": weight})

    def sum_preceding_weight(window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_weight").over(frame) - col("_weight")

    key_window = Window.partitionBy(*keys).orderBy("_bucket")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        df.groupBy(*bucket_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *bucket_keys,
            sum_preceding_weight(key_window).alias("_offset"),
            F.sum("_weight").over(unbounded_window).alias("total_weight"),
        )
    )
    offset_in_bucket = sum_preceding_weight(
        Window.partitionBy(*bucket_keys).orderBy(order)
    )
    return (
        df.join(offsets_df, bucket_keys, "left")
        .withColumn("weight_before", col("_offset") + offset_in_bucket)
        .drop("_bucket", "_weight", "_offset")
    )


def quantile_bin_edges(column: str) -> Column:
    """Aggregate a column into the approximate edges of `NUM_QUANTILE_BINS` equal-frequency bins."""
    probabilities = ", ".join(
        f"{edge}D / {NUM_QUANTILE_BINS}" for edge in range(1, NUM_QUANTILE_BINS)
    )
    return expr(f"percentile_approx(`{column}`, array({probabilities}))")


def quantile_bin_index(value: Column, edges: Column) -> Column:
    """Return the number of `quantile_bin_edges` at or below the value, using binary search."""
    strides = [
        NUM_QUANTILE_BINS >> step for step in range(1, NUM_QUANTILE_BINS.bit_length())
    ]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(edges, index + stride - 1) <= value
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


def kth_smallest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th smallest finite value. `k` is 1-based and duplicates count separately.

    Each pass builds a histogram of the remaining candidates and narrows the search to one bin, so
    no input rows are shuffled.
    """
    value = col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        bin_index = floor((value - low) / (high - low) * _SELECTION_BINS)
        candidates_df = df.where(value.between(low, high))
        histogram_df = candidates_df.groupBy(bin_index).agg(
            F.count("*"), F.min(value), F.max(value)
        )
        for _, count, low, high in sorted(histogram_df.collect()):
            if k <= count:
                break
            k -= count
    return low


def with_ordinal(df: DataFrame, order: str) -> DataFrame:
    """Add a 0-based `ordinal` ordered by a unique numeric column, sorting within quantile bins."""
    (edges,) = df.agg(quantile_bin_edges(order)).first()
    bucket = quantile_bin_index(col(order), lit(edges or [0]))
    numbered_df = with_cumulative_weight(df, [], order, bucket, lit(1))
    return numbered_df.select(*df.columns, col("weight_before").alias("ordinal"))
