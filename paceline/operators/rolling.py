"""Row-based rolling sums and means whose cost per row is independent of the window size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from paceline.operators.pieces import get_chunk_rows
from paceline.operators.sequences import Sequences


def _running_total(aggregate: Column, window: WindowSpec, offset: int) -> Column:
    return zeroifnull(
        aggregate.over(window.rowsBetween(Window.unboundedPreceding, offset))
    )


def trailing_total(aggregate: Column, window: WindowSpec, window_size: int) -> Column:
    """Return a sum or count over this row and the preceding `window_size - 1`, or 0 if all null.

    Spark recomputes a sliding frame for each row, so this subtracts two running totals instead.
    The result is exact for integer values such as sensor readings.
    """
    return _running_total(aggregate, window, 0) - _running_total(
        aggregate, window, -window_size
    )


class TrailingMean:
    """The mean of a column's non-null values over the last `window_size` rows (fewer at the start).

    `prepare` adds the running totals once. The mean can then be read directly, or reset at
    segment boundaries that are found later, without sorting the rows by segment.
    """

    def __init__(self, column: str, window_size: int):
        self._column = column
        self._width = window_size
        self._mean, self._sum, self._count = (
            f"_{column}_{suffix}" for suffix in ("mean", "sum", "count")
        )

    def prepare(self, sequences: Sequences) -> Sequences:
        """Add the intermediate columns. Requires a `reach_back` of at least `window_size - 1`."""
        window = sequences.window
        total = F.sum(self._column)
        count = F.count(self._column)
        mean = try_divide(
            *(trailing_total(agg, window, self._width) for agg in (total, count))
        )
        running_totals = {
            self._sum: _running_total(total, window, 0),
            self._count: _running_total(count, window, 0),
        }
        return sequences.with_columns({self._mean: mean, **running_totals})

    def unbroken(self) -> Column:
        """Return the rolling mean without resets at segment boundaries."""
        return col(self._mean)

    def restarted(
        self, window: WindowSpec, is_segment_start: Column, start_position: Column
    ) -> Column:
        """Return the rolling mean, reset at each segment boundary.

        `start_position` is the position of the latest row where `is_segment_start` was true.
        """

        def get_segment_total(running_column: str, row_value: Column) -> Column:
            baseline = when(is_segment_start, col(running_column) - row_value)
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return col(running_column) - last(baseline, ignorenulls=True).over(frame)

        expanding_mean = try_divide(
            get_segment_total(self._sum, zeroifnull(self._column)),
            get_segment_total(self._count, isnotnull(self._column).cast("int")),
        )
        is_warmup = col("position") - start_position < self._width
        return when(is_warmup, expanding_mean).otherwise(self.unbroken())


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    seq_column: str,
    column: str,
    output_column: str,
    default: object,
) -> DataFrame:
    """Add `output_column` with the value of `column` from the key's next row.

    `seq_column` must number the rows from 1 without gaps. Each window partition holds a bounded
    chunk plus a copy of the next chunk's first row.
    """
    chunk_rows = get_chunk_rows(df.sparkSession)
    row_chunk = expr(f"`{seq_column}` div {chunk_rows}")
    previous_row_chunk = expr(f"(`{seq_column}` - 1) div {chunk_rows}")
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(seq_column)
    return (
        df.withColumn("_stretch", explode(sequence(previous_row_chunk, row_chunk)))
        .withColumn(output_column, lead(column, 1, default).over(chunk_window))
        .where(col("_stretch") == row_chunk)
        .drop("_stretch")
    )
