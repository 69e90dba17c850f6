"""Window functions over ordered sequences of any length.

A window partitioned by recording sends a whole recording to one task. That suits typical
recordings but causes severe skew when one holds a third of the table. `Sequences` keeps typical
sequences intact and splits oversized ones into chunks that overlap enough to cover the caller's
window frames. Both share one shuffle and one sort, and results do not depend on chunk boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from paceline.operators.joins import prefilter
from paceline.operators.pieces import UNCHUNKED, ChunkPlan
from paceline.runtime.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def deduplicate_in_window(
    rows: DataFrame,
    window: WindowSpec,
    order: str,
    columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep one row per `order` value in each window partition, adding `columns` in the same pass."""
    is_duplicate = lag(order).over(window).eqNullSafe(col(order))
    flagged_df = rows.withColumns({"_is_copy": is_duplicate, **(columns or {})})
    return flagged_df.where(~col("_is_copy")).drop("_is_copy")


class Scan(NamedTuple):
    """An unbounded window computation over `value` that works across chunks.

    `look` evaluates it over a window, `summarize` aggregates a chunk to the one value that other
    chunks need, and `combine` merges the within-chunk and cross-chunk results.
    """

    value: Column
    look: Callable[[str, WindowSpec], Column]
    summarize: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def _position_if_not_null(name: str) -> Column:
    return when(isnotnull(name), col("position"))


def previous_non_null(value: Column) -> Scan:
    """Build a scan that finds the nearest preceding non-null value."""
    return Scan(
        value,
        look=lambda name, window: last(name, True).over(window.rowsBetween(_START, -1)),
        summarize=lambda name: max_by(name, _position_if_not_null(name)),
        combine=coalesce,
    )


def next_non_null(value: Column) -> Scan:
    """Build a scan that finds the nearest following non-null value."""
    return Scan(
        value,
        look=lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        summarize=lambda name: min_by(name, _position_if_not_null(name)),
        combine=coalesce,
    )


def count_before(condition: Column) -> Scan:
    """Build a scan that counts the preceding rows that match the condition."""
    return Scan(
        condition.cast("int"),
        look=lambda name, window: F.sum(name).over(window.rowsBetween(_START, -1)),
        summarize=F.sum,
        combine=lambda within_chunk, cross_chunk: zeroifnull(within_chunk)
        + zeroifnull(cross_chunk),
    )


@dataclass(frozen=True)
class Sequences:
    """Deduplicated, ordered rows, each with a 0-based `position` in its sequence.

    Use `window` for frames within the `reach_back` and `reach_ahead` passed to `of`, `scan` for
    unbounded frames, and `result` to get a DataFrame without the overlap rows.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    is_cut: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        *,
        reach_back: int = 0,
        reach_ahead: int = 0,
        anywhere: Mapping[str, Column] | None = None,
        attributes: DataFrame | None = None,
        census: DataFrame | None = None,
    ) -> Self:
        """Build sequences ordered by the integer column `order`.

        Each condition in `anywhere` becomes a flag column, true if any row of the sequence
        matches. `attributes` has one row per key and is inner-joined in the same shuffle; nearly
        all unmatched sequences are dropped before that shuffle. `census` holds precomputed per-key
        statistics (see `key_stats_df` in `ChunkPlan.plan`).
        """
        if attributes is not None:
            attributes = materialize(attributes)
            rows = prefilter(rows, attributes, keys)
        chunk_plan = ChunkPlan.plan(
            rows, keys, order, reach_back, reach_ahead, anywhere, census
        )
        sequences = cls(
            chunk_plan.place(rows) if chunk_plan else rows,
            tuple(keys),
            order,
            chunk_plan is not None,
        )
        rows, window = sequences.rows, sequences.window
        if attributes is not None:
            salted_df = (
                chunk_plan.repeat_per_piece(attributes) if chunk_plan else attributes
            )
            # Sensor rows compress so well that Spark might broadcast them without this hint.
            rows = rows.join(salted_df.hint("shuffle_hash"), sequences.partition)

        position = dense_rank().over(window).cast("bigint") - 1
        columns = {"position": position + col("_offset") if chunk_plan else position}
        for name, condition in (anywhere or {}).items():
            columns[name] = sequences._overall(name, bool_or(condition))
        return replace(
            sequences, rows=deduplicate_in_window(rows, window, order, columns)
        )

    def _overall(self, name: str, aggregate: Column) -> Column:
        """Return a sequence-level aggregate, taken from the chunk plan for chunked sequences."""
        within_chunk = aggregate.over(self.window.rowsBetween(_START, _END))
        return coalesce(name, within_chunk) if self.is_cut else within_chunk

    @property
    def partition(self) -> list[str]:
        """The partition columns. Grouping by them needs no shuffle."""
        return [*self.keys, "_piece"] if self.is_cut else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over each sequence or chunk."""
        return Window.partitionBy(*self.partition).orderBy(self.order)

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add or replace columns."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def with_length(self) -> Self:
        """Add `length`, the number of rows in the sequence."""
        return self.with_columns({"length": self._overall("length", count("*"))})

    def where(self, condition: Column) -> Self:
        """Filter rows without recomputing `position`."""
        return replace(self, rows=self.rows.where(condition))

    def scan(self, scans: Mapping[str, Scan]) -> Self:
        """Add columns computed over unbounded window frames.

        Values propagate across chunks through one summary row per chunk.
        """
        is_non_overlap = ~col("_is_overlap") if self.is_cut else lit(True)
        input_df = self.rows.withColumns(
            {n: when(is_non_overlap, s.value) for n, s in scans.items()}
        )
        rows = input_df.withColumns(
            {n: s.look(n, self.window) for n, s in scans.items()}
        )
        cross_chunk = dict.fromkeys(scans, lit(None))
        if self.is_cut:
            summary_window = Window.partitionBy(*self.keys).orderBy("_piece")
            lookups = struct(
                *(s.look(n, summary_window).alias(n) for n, s in scans.items())
            )
            summaries_df = (
                input_df.where(col("_piece") != UNCHUNKED)
                .groupBy(*self.partition)
                .agg(*(s.summarize(n).alias(n) for n, s in scans.items()))
                .select(*self.partition, lookups.alias("_across"))
            )
            rows = rows.join(materialize(summaries_df), self.partition, "left")
            cross_chunk = col("_across")
        result_columns = {
            n: s.combine(col(n), cross_chunk[n]) for n, s in scans.items()
        }
        return replace(self, rows=rows.withColumns(result_columns).drop("_across"))

    def result(self) -> DataFrame:
        """Return the rows without the overlap between chunks."""
        return self.rows.where(~col("_is_overlap")) if self.is_cut else self.rows
