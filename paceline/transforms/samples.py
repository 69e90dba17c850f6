"""Compute per-recording metrics and prepare samples for compact storage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from paceline.functions import physiology
from paceline.operators.joins import deduplicate_for_keys
from paceline.operators.pieces import WORD_BITS, ChunkPlan, count_distinct_in_word
from paceline.operators.rolling import TrailingMean
from paceline.operators.sequences import (
    Sequences,
    deduplicate_in_window,
    previous_non_null,
)
from paceline.runtime.scratch import materialize
from paceline.schemas import ACTIVITY_KEY
from paceline.settings import POWER_WINDOW

ROLLING_POWER = TrailingMean("power", POWER_WINDOW)

_CHANNELS = ("power", "heart_rate", "cadence")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1_000


def count_samples(samples: DataFrame, *group_by: str) -> DataFrame:
    """Compute `row_count`, distinct `sample_count` and `has_power` per recording and `group_by`."""
    buckets = samples.groupBy(
        *ACTIVITY_KEY, *group_by, shiftright("seq", WORD_BITS)
    ).agg(
        count("*").alias("rows"),
        count_distinct_in_word("seq").alias("distinct"),
        bool_or(isnotnull("power")).alias("powered"),
    )
    return buckets.groupBy(*ACTIVITY_KEY, *group_by).agg(
        F.sum("rows").alias("row_count"),
        F.sum("distinct").alias("sample_count"),
        bool_or("powered").alias("has_power"),
    )


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples, shuffling only the buckets of 64 `seq` values that have duplicates."""
    keys = [*ACTIVITY_KEY, "_seq_word"]
    df = samples.withColumn("_seq_word", shiftright("seq", WORD_BITS))
    has_duplicates = ~count("*").eqNullSafe(count_distinct_in_word("seq"))
    buckets = df.groupBy(*keys).agg(has_duplicates.alias("has_copy"))
    return deduplicate_for_keys(df, materialize(buckets.where("has_copy")), keys).drop(
        "_seq_word"
    )


def cluster_for_storage(samples: DataFrame) -> DataFrame:
    """Deduplicate and range-partition samples so single-athlete reads scan few row groups.

    Each activity stays in one partition, except oversized ones, which span consecutive partitions.
    """
    df, partition_keys = samples, ACTIVITY_KEY
    if chunk_plan := ChunkPlan.plan(samples, ACTIVITY_KEY, "seq"):
        partition_keys = [*ACTIVITY_KEY, "_piece"]
        df = (
            chunk_plan.place(samples)
            .where(~col("_is_overlap"))
            .select(*samples.columns, "_piece")
        )
    window = Window.partitionBy(*partition_keys).orderBy("seq")
    deduplicated = deduplicate_in_window(
        df.repartitionByRange(*partition_keys), window, "seq"
    )
    return deduplicated.sortWithinPartitions(*partition_keys, "seq").select(
        *samples.columns
    )


def sample_manifest(samples: DataFrame) -> DataFrame:
    """Summarize each activity's stored samples with counts, ranges and control totals."""
    return samples.groupBy(*ACTIVITY_KEY).agg(
        count("*").alias("sample_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("power").alias("power_sum"),
        F.sum(coalesce(array_size("extras"), lit(0))).alias("extras_count"),
    )


def channel_means(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count and the mean of each sensor channel per key."""
    return samples.groupBy(*keys).agg(
        count("*").alias("sample_count"),
        avg("power").alias("avg_power"),
        avg("heart_rate").alias("avg_hr"),
        avg("cadence").alias("avg_cadence"),
    )


def _with_rolling_power(samples: DataFrame, *columns: str) -> Sequences:
    projected = samples.select(*ACTIVITY_KEY, "seq", "power", *columns)
    return ROLLING_POWER.prepare(
        Sequences.of(projected, ACTIVITY_KEY, "seq", reach_back=POWER_WINDOW - 1)
    )


def recording_power(samples: DataFrame) -> DataFrame:
    """Compute the mean and normalized power of each recording."""
    df = _with_rolling_power(samples).result()
    return df.groupBy(*ACTIVITY_KEY).agg(
        count("*").alias("sample_count"),
        avg("power").alias("avg_power"),
        physiology.normalized_power(col("power"), ROLLING_POWER.unbroken()).alias(
            "np_power"
        ),
    )


def split_halves(
    sequences: Sequences, start: Column, end: Column, rolling: Column
) -> Sequences:
    """Split the segment at positions [`start`, `end`) in half for `decoupling_aggregates`.

    `rolling` is the rolling power over the whole segment. The second half restarts its rolling
    window and gets the extra sample if the length is odd.
    """
    position = col("position")
    midpoint = shiftright(start + end, 1)
    return sequences.with_columns(
        {
            "is_second_half": position >= midpoint,
            "rolling_power": rolling,
            "second_rolling_power": ROLLING_POWER.restarted(
                sequences.window, position == midpoint, midpoint
            ),
        }
    )


def decoupling_aggregates() -> dict[str, Column]:
    """Return aggregates for the efficiency of each segment half and the percentage drop.

    Decoupling is 0 when it cannot be measured: a half is shorter than the rolling window, heart
    rate is missing or zero, or the first half has zero power.
    """
    is_second_half = col("is_second_half")
    is_long_enough = count("*") >= 2 * POWER_WINDOW

    def aggregate_half(in_half: Column, rolling_column: str) -> tuple[Column, Column]:
        power = physiology.normalized_power(col("power"), col(rolling_column), in_half)
        heart_rate = avg(when(in_half, col("heart_rate")))
        efficiency = when(
            is_long_enough, physiology.efficiency_factor(power, heart_rate)
        )
        return efficiency, heart_rate != 0

    first_ef, first_has_hr = aggregate_half(~is_second_half, "rolling_power")
    second_ef, second_has_hr = aggregate_half(is_second_half, "second_rolling_power")
    is_measurable = (
        is_long_enough & first_has_hr & second_has_hr & ~first_ef.eqNullSafe(0.0)
    )
    decoupling = when(
        is_measurable, physiology.percent_drop(first_ef, second_ef)
    ).otherwise(0.0)
    return {"ef_first": first_ef, "ef_second": second_ef, "decoupling": decoupling}


def recording_decoupling(samples: DataFrame) -> DataFrame:
    """Compute the drop in power-to-heart-rate ratio between the halves of each recording."""
    recordings = _with_rolling_power(samples, "heart_rate").with_length()
    halves = split_halves(recordings, lit(0), col("length"), ROLLING_POWER.unbroken())
    measures = [value.alias(name) for name, value in decoupling_aggregates().items()]
    return (
        halves.result()
        .groupBy(*ACTIVITY_KEY)
        .agg(count("*").alias("sample_count"), *measures)
    )


def audit_recordings(samples: DataFrame) -> DataFrame:
    """Report duplicates, nulls, pauses, clock errors and the longest HR dropout per recording."""
    position = col("position")
    epoch_seconds = unix_seconds("ts")
    has_valid_hr = col("heart_rate") != 0
    no_power = isnull("power").alias("no_power")
    projected = samples.select(*ACTIVITY_KEY, "seq", "ts", "heart_rate", no_power)
    lookups = {
        "last_seconds": previous_non_null(epoch_seconds),
        "last_pulse": previous_non_null(when(has_valid_hr, position)),
    }
    df = Sequences.of(projected, ACTIVITY_KEY, "seq").scan(lookups).result()

    ts_delta = epoch_seconds - col("last_seconds")
    dropout = when(has_valid_hr, 0).otherwise(
        position - coalesce("last_pulse", lit(-1))
    )
    metrics = {
        "null_ts": count_if(isnull("ts")),
        "null_power": count_if("no_power"),
        "null_hr": count_if(isnull("heart_rate")),
        "pauses": count_if(ts_delta > 1),
        "paused_seconds": F.sum(greatest(ts_delta - 1, lit(0))),
        "stalled_steps": count_if(ts_delta == 0),
        "backward_steps": count_if(ts_delta < 0),
        "longest_hr_dropout": F.max(dropout),
    }
    audit = df.groupBy(*ACTIVITY_KEY).agg(
        count("*").alias("sample_count"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    duplicate_count = (col("count") - col("sample_count")).alias("repeated_rows")
    return audit.join(samples.groupBy(*ACTIVITY_KEY).count(), ACTIVITY_KEY).select(
        *ACTIVITY_KEY, "sample_count", duplicate_count, *metrics
    )


def sensor_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 per athlete and channel, with at most 0.1% rank error.

    The sketches merge across tasks and stay bounded in size regardless of an athlete's data volume.
    """

    def summarize_channel(channel: str) -> Column:
        quantiles = percentile_approx(
            channel, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return struct(
            lit(channel).alias("channel"),
            count(channel).alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )

    by_athlete = (
        samples.select(*ACTIVITY_KEY, "seq", *_CHANNELS)
        .distinct()
        .groupBy("athlete_id")
    )
    channel_stats = by_athlete.agg(
        array(*map(summarize_channel, _CHANNELS)).alias("channels")
    )
    return channel_stats.select("athlete_id", inline("channels")).where(
        col("value_count") > 0
    )
