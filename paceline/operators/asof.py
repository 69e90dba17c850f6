"""As-of forward fill and backfill of missing values within each key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    struct,
    unix_micros,
    when,
)

from paceline.functions.dates import utc_epoch_day
from paceline.operators.joins import lookup
from paceline.runtime.scratch import materialize

FillStrategy = Literal["latest", "next"]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def asof_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    *,
    among: Column,
    salt_by: str,
    backfill: Sequence[str] = (),
    pick: FillStrategy = "latest",
) -> DataFrame:
    """Forward-fill nulls in `columns` with the latest strictly earlier value for the same key.

    Remaining nulls in `backfill` columns are filled with a strictly later value: the `latest`
    overall or the `next` one, according to `pick`. Timestamp ties resolve to the greatest value.
    Only rows that match `among` and have a timestamp are filled or used as a source.
    `<column>_recorded_at` holds the timestamp at which each value was recorded.

    No task sorts all rows of a key. Rows are aggregated to distinct timestamps, which are filled
    from the same day and from daily summaries, so a window holds at most one day's timestamps or
    one row per day. `salt_by` salts rows that share a timestamp. Ineligible rows are not shuffled.
    """
    df = materialize(df)
    is_eligible = (among & isnotnull(time_col)).eqNullSafe(True)
    eligible_df = df.where(is_eligible)
    deduped_df = eligible_df.groupBy(*keys, time_col).agg(
        *(F.max(column).alias(column) for column in columns)
    )
    fill_values_df = _compute_fill_values(
        deduped_df, keys, time_col, columns, backfill, pick
    )

    fill_exprs, recorded_at_exprs = {}, {}
    for column in columns:
        fill_value = col(f"_for_{column}")
        recorded_at = f"{column}_recorded_at"
        recorded_at_exprs[recorded_at] = when(isnotnull(column), col(time_col))
        fill_exprs[column] = coalesce(column, fill_value["value"])
        fill_exprs[recorded_at] = coalesce(
            recorded_at_exprs[recorded_at], fill_value["time"]
        )
    filled_df = lookup(
        eligible_df, fill_values_df, [*keys, time_col], salt_by
    ).withColumns(fill_exprs)
    ineligible_df = df.where(~is_eligible).withColumns(recorded_at_exprs)
    return filled_df.select(*ineligible_df.columns).unionByName(ineligible_df)


def _compute_fill_values(
    deduped_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    backfill: Sequence[str],
    pick: FillStrategy,
) -> DataFrame:
    """Return a `_for_<column>` struct per key and timestamp, with the fill `value` and its `time`."""

    def build_reading(column: str, strategy: FillStrategy) -> Column:
        """Build a struct that sorts highest for the reading preferred by `strategy`."""
        sort_key = unix_micros(time_col) * (1 if strategy == "latest" else -1)
        fields = struct(
            sort_key, col(column).alias("value"), col(time_col).alias("time")
        )
        return when(isnotnull(column), fields)

    ffill_exprs = {
        f"earlier_{column}": build_reading(column, "latest") for column in columns
    }
    bfill_exprs = {
        f"later_{column}": build_reading(column, pick) for column in backfill
    }

    def build_candidates(
        scope: str, partition_cols: Sequence[str], order_col: str
    ) -> list[Column]:
        window = Window.partitionBy(*partition_cols)
        ffill_window = window.orderBy(order_col).rowsBetween(_START, -1)
        if pick == "next":
            bfill_window = window.orderBy(desc(order_col)).rowsBetween(_START, -1)
        else:
            bfill_window = window.orderBy(order_col).rowsBetween(_START, _END)
        frames = dict.fromkeys(ffill_exprs, ffill_window) | dict.fromkeys(
            bfill_exprs, bfill_window
        )
        return [
            F.max(name).over(frame).alias(f"{scope}_{name}")
            for name, frame in frames.items()
        ]

    day_keys = [*keys, "_day"]
    readings_df = deduped_df.withColumn("_day", utc_epoch_day(time_col)).repartition(
        *day_keys
    )
    readings_df = readings_df.withColumns(ffill_exprs | bfill_exprs)
    other_days_df = (
        readings_df.groupBy(*day_keys)
        .agg(*(F.max(name).alias(name) for name in ffill_exprs | bfill_exprs))
        .select(*day_keys, *build_candidates("other_days", keys, "_day"))
    )
    same_day_df = readings_df.select(
        *day_keys, time_col, *build_candidates("own_day", day_keys, time_col)
    )

    def get_best_candidate(name: str) -> Column:
        return greatest(f"own_day_{name}", f"other_days_{name}")

    def get_fill_value(column: str) -> Column:
        candidates = [get_best_candidate(f"earlier_{column}")]
        if column in backfill:
            later_reading = get_best_candidate(f"later_{column}")
            candidates.append(
                when(later_reading["time"] > col(time_col), later_reading)
            )
        return coalesce(*candidates).alias(f"_for_{column}")

    return same_day_df.join(other_days_df, day_keys, "left").select(
        *keys, time_col, *map(get_fill_value, columns)
    )
