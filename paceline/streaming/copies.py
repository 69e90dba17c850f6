"""Streaming deduplication using one bit of non-expiring state per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    first,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

from paceline.operators.joins import prefilter, split_by_prefilter
from paceline.runtime.scratch import materialize
from paceline.sources.store import Warehouse

# A page covers 64 consecutive sequence numbers, so its bitmap fits in one bigint.
_PAGE_BITS = 6
_PAGE_ROWS = 1 << _PAGE_BITS


def _find_pages_with_duplicates(
    incoming_df: DataFrame, previous_df: DataFrame, page_keys: Sequence[str]
) -> DataFrame:
    """Return pages with duplicates within or across batches. `_resent` marks rows already seen."""
    known_df = previous_df.select(*page_keys, col("_bitmap").alias("_known"))
    grouped_pages = incoming_df.unionByName(known_df, allowMissingColumns=True).groupBy(
        *page_keys
    )
    return grouped_pages.agg(
        bit_or("_bitmap").bitwiseAND(bit_or("_known")).alias("_resent"),
        bool_or(col("_rows") > bit_count("_bitmap")).alias("_repeats"),
    ).where((col("_resent") != 0) | col("_repeats"))


def _expand_resent_rows(
    pages_df: DataFrame, keys: Sequence[str], seq_col: str
) -> DataFrame:
    """Expand each `_resent` bitmap into one row of keys and sequence number per set bit."""
    bit_offsets = explode(sequence(lit(0), lit(_PAGE_ROWS - 1)))
    return (
        pages_df.where(col("_resent") != 0)
        .withColumn("_place", bit_offsets)
        .where(getbit("_resent", "_place") == 1)
        .select(*keys, (shiftleft("_page", _PAGE_BITS) + col("_place")).alias(seq_col))
    )


def deduplicate_across_batches(
    batch_df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    warehouse: Warehouse,
    batch_id: int,
) -> DataFrame:
    """Deduplicate on `keys` and the integer column `seq_col`, however late duplicates arrive.

    Without a watermark, `dropDuplicates` would keep a state row for every sample ever seen. This
    instead appends one bitmap per page of consecutive sequence numbers to `seen_pages`, which also
    distributes a long recording across tasks. Most pages without duplicates skip the shuffle.
    Retrying a batch returns the same rows. The batch is scanned three times, so apply expensive
    transformations afterwards.
    """
    page_keys = [*keys, "_page"]
    paged_df = batch_df.withColumn("_page", shiftright(seq_col, _PAGE_BITS))
    bit_offset = coalesce(col(seq_col).bitwiseAND(_PAGE_ROWS - 1).cast("int"), lit(0))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    bitmaps_df = paged_df.groupBy(*page_keys).agg(
        bit_or(bit_mask).alias("_bitmap"), count("*").alias("_rows")
    )

    state_table = warehouse.table("seen_pages")
    incoming_df = state_table.append(bitmaps_df, batch_id)
    previous_df = prefilter(state_table.read(before_batch=batch_id), incoming_df, keys)
    duplicate_pages_df = materialize(
        _find_pages_with_duplicates(incoming_df, previous_df, page_keys)
    )

    candidates_df, unique_df = split_by_prefilter(
        paged_df, duplicate_pages_df, page_keys
    )
    resent_df = _expand_resent_rows(duplicate_pages_df, keys, seq_col).withColumn(
        "_is_resent", lit(True)
    )
    value_aggs = [
        first(name).alias(name) for name in batch_df.drop(*keys, seq_col).columns
    ]
    deduplicated_df = (
        candidates_df.unionByName(resent_df, allowMissingColumns=True)
        .groupBy(*keys, seq_col)
        .agg(bool_or("_is_resent").alias("_is_resent"), *value_aggs)
        .where(col("_is_resent").isNull())
    )
    return unique_df.select(*batch_df.columns).union(
        deduplicated_df.select(*batch_df.columns)
    )
