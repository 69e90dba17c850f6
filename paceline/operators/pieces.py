"""Split oversized sequences into chunks of bounded size, without shuffling their rows.

A sequence is the rows of one key, ordered by an integer column; it may have gaps and exact
duplicates. Oversized sequences are planned in pages of consecutive order values. Distinct row
counts give each page's offset in its sequence, which determines the chunk that owns it and the
chunks that need it as overlap. The `_piece` column holds the chunk ID.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    sequence,
    shiftright,
)

from paceline.operators.joins import prefilter
from paceline.operators.ranks import with_cumulative_weight
from paceline.runtime.scratch import materialize

CHUNK_ROWS_SETTING = "spark.paceline.pieceRows"
UNCHUNKED = -1
WORD_BITS = 6

# A little over a whole day at one sample per second.
_DEFAULT_CHUNK_ROWS = 100_000
_MAX_PAGE_BITS = 12


def get_chunk_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows of one sequence per task."""
    return max(
        int(spark.conf.get(CHUNK_ROWS_SETTING, str(_DEFAULT_CHUNK_ROWS))),
        1 << WORD_BITS,
    )


def count_distinct_in_word(order: str) -> Column:
    """Count the distinct `order` values in a group of rows that share `order >> WORD_BITS`.

    Each value sets one bit of a 64-bit word. Duplicates set the same bit, and only the words are
    shuffled.
    """
    return expr(f"bit_count(bit_or(shiftleft(1L, int(`{order}` & 63))))")


@dataclass(frozen=True)
class ChunkPlan:
    """Chunk assignments for a table's oversized sequences, with one row per (page, chunk) pair."""

    pages: DataFrame
    keys: list[str]
    page: Column

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        reach_back: int = 0,
        reach_ahead: int = 0,
        flag_conditions: Mapping[str, Column] | None = None,
        key_stats_df: DataFrame | None = None,
    ) -> Self | None:
        """Plan chunks with the given overlap, or return None if every sequence fits in one task.

        Each page gets one flag per entry in `flag_conditions`, true if any row of its sequence
        matches. Pass `key_stats_df` with those flags and each key's `row_count` to skip the scan
        that computes them.
        """
        keys = list(keys)
        chunk_rows = get_chunk_rows(df.sparkSession)
        if key_stats_df is None:
            flag_aggs = [
                bool_or(condition).alias(name)
                for name, condition in (flag_conditions or {}).items()
            ]
            key_stats_df = df.groupBy(*keys).agg(
                count("*").alias("row_count"), *flag_aggs
            )
        oversized_keys_df = key_stats_df.where(col("row_count") > chunk_rows).drop(
            "row_count"
        )
        if oversized_keys_df.isEmpty():
            return None

        page_bits = min(chunk_rows.bit_length() - 1, _MAX_PAGE_BITS)
        page = shiftright(order, page_bits).alias("_page")
        oversized_keys_df = materialize(oversized_keys_df)
        candidates_df = prefilter(df, oversized_keys_df, keys)
        page_counts_df = _count_rows_per_page(candidates_df, keys, order, page).join(
            oversized_keys_df, keys
        )
        # A chunk owns the pages that start in it, so it may overrun its boundary by up to a page.
        reach_ahead += 1 << page_bits
        pages_df = _assign_chunks(
            materialize(page_counts_df), keys, chunk_rows, reach_back, reach_ahead
        )
        return cls(materialize(pages_df), keys, page)

    def place(self, df: DataFrame) -> DataFrame:
        """Replicate rows into their chunks, adding `_piece` and `_is_overlap`.

        Rows of other sequences are marked `UNCHUNKED`. Pages that are mostly duplicates are
        deduplicated here, where that can be done before a shuffle.
        """
        assigned_df = df.select("*", self.page).join(
            self.pages, [*self.keys, "_page"], "left"
        )
        deduplicated_df = assigned_df.where("_is_crowded").distinct()
        return (
            assigned_df.where(~col("_is_crowded").eqNullSafe(True))
            .unionByName(deduplicated_df)
            .fillna({"_piece": UNCHUNKED, "_is_overlap": False, "_offset": 0})
            .drop("_page", "_is_crowded")
        )

    def repeat_per_piece(self, attributes_df: DataFrame) -> DataFrame:
        """Replicate a one-row-per-key table per chunk, so joining it preserves the partitioning."""
        chunks_df = self.pages.select(*self.keys, "_piece").distinct()
        return materialize(
            attributes_df.join(chunks_df, self.keys, "left").fillna(
                {"_piece": UNCHUNKED}
            )
        )


def _count_rows_per_page(
    df: DataFrame, keys: list[str], order: str, page: Column
) -> DataFrame:
    """Return each page's total (`_rows`) and distinct (`_distinct`) row counts."""
    word_counts_df = df.groupBy(*keys, page, shiftright(order, WORD_BITS)).agg(
        count("*").alias("_rows"), count_distinct_in_word(order).alias("_distinct")
    )
    return word_counts_df.groupBy(*keys, "_page").agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct")
    )


def _assign_chunks(
    page_counts_df: DataFrame,
    keys: list[str],
    chunk_rows: int,
    reach_back: int,
    reach_ahead: int,
) -> DataFrame:
    """Return one row per (page, chunk) pair, with the chunk's starting `_offset`."""
    bucket = expr(f"_page div {chunk_rows}")
    page_offsets_df = with_cumulative_weight(
        page_counts_df, keys, "_page", bucket, col("_distinct")
    )
    page_offsets_df = page_offsets_df.withColumnsRenamed(
        {"weight_before": "_start", "total_weight": "length"}
    )
    first_chunk = expr(f"greatest(_start - {reach_ahead}, 0) div {chunk_rows}")
    last_chunk = expr(
        f"(least(_start + _distinct + {reach_back}, length) - 1) div {chunk_rows}"
    )
    return (
        page_offsets_df.withColumn("_piece", explode(sequence(first_chunk, last_chunk)))
        .withColumns(
            {
                "_is_overlap": col("_piece") != expr(f"_start div {chunk_rows}"),
                "_is_crowded": col("_rows") > 2 * col("_distinct"),
                "_offset": F.min("_start").over(Window.partitionBy(*keys, "_piece")),
            }
        )
        .drop("_start", "_rows", "_distinct")
    )
