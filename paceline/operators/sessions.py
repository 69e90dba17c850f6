"""Sessionize timestamped rows in stages, so that no single task processes all rows of a key.

Sessions are built from fragments: rows with `first_ts`, `last_ts` and additive totals. Fragments
may overlap and may come from any number of batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    make_dt_interval,
    unix_micros,
    unix_seconds,
    when,
)

from paceline.functions.dates import utc_epoch_day

_MICROS_PER_SECOND = 1_000_000


def _aggregate_fragments(
    fragments_df: DataFrame, keys: Sequence[str], *group_columns: Column | str
) -> DataFrame:
    sum_columns = fragments_df.drop(
        *keys, "first_ts", "last_ts", "_scope", "_opens", "_session"
    ).columns
    aggregated_df = fragments_df.groupBy(*keys, *group_columns).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return aggregated_df.select(*keys, "first_ts", "last_ts", *sum_columns)


def _merge_fragments_within(
    fragments_df: DataFrame, keys: Sequence[str], scope: Column, gap_seconds: int
) -> DataFrame:
    window = Window.partitionBy(*keys, "_scope").orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_micros("first_ts") - unix_micros(max_previous_end)
        > gap_seconds * _MICROS_PER_SECOND
    )
    sessionized_df = (
        fragments_df.withColumn("_scope", scope)
        .withColumn("_opens", is_new_session)
        .withColumn("_session", count_if("_opens").over(window))
    )
    return _aggregate_fragments(sessionized_df, keys, "_scope", "_session")


def preaggregate_fragments(
    events_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Aggregate single-timestamp fragments into sessions split at UTC midnight.

    Events in the same `gap_seconds` time bucket always belong to the same session, so they are
    summed before the shuffle.
    """
    day = utc_epoch_day("first_ts")
    bucketed_df = _aggregate_fragments(
        events_df, keys, day, floor(unix_seconds("first_ts") / gap_seconds)
    )
    return _merge_fragments_within(bucketed_df, keys, day, gap_seconds)


def merge_session_fragments(
    fragments_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge pre-aggregated fragments into sessions separated by more than `gap_seconds`.

    Each day is merged independently; only sessions near midnight are then merged across days.
    """
    day = utc_epoch_day("first_ts")
    gap_interval = make_dt_interval(secs=lit(gap_seconds))
    padded_start = col("first_ts") - gap_interval
    padded_end = col("last_ts") + gap_interval
    is_within_day = utc_epoch_day(padded_start) == utc_epoch_day(padded_end)
    daily_sessions_df = _merge_fragments_within(fragments_df, keys, day, gap_seconds)
    return _merge_fragments_within(
        daily_sessions_df, keys, when(is_within_day, day), gap_seconds
    )
