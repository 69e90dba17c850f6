"""Streaming jobs over samples from live recordings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    nanvl,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from paceline.functions import physiology
from paceline.operators.sessions import preaggregate_fragments, merge_session_fragments
from paceline.plans.inputs import Inputs
from paceline.plans.intervals import build_labelled_intervals
from paceline.runtime.scratch import cached, materialize
from paceline.schemas import ACTIVITY_KEY, BLOCK_KEY
from paceline.settings import IntervalRule
from paceline.sources.store import Warehouse
from paceline.streaming.copies import deduplicate_across_batches
from paceline.streaming.runner import as_stream, run_available_now, foreach_batch_writer
from paceline.transforms.scoring import filled_heart_rate

_SESSION_GAP_SECONDS = 15
_WINDOW_SECONDS = 30
_SLIDE_SECONDS = 10

_SCORES_SCHEMA = "athlete_id bigint, activity_id string, sample_count bigint, points bigint, etrimp double"


def _sample_stream(inputs: Inputs, warehouse: Warehouse, *columns: str) -> DataFrame:
    samples = inputs.samples.select(*ACTIVITY_KEY, "seq", *columns)
    return as_stream(samples, inputs.path("samples"), warehouse)


def _sensor_reading(channel: str) -> Column:
    """Return the sensor column with NaN replaced by null."""
    return nanvl(channel, lit(None)).alias(channel)


def _timed_samples(samples: DataFrame, *channels: str) -> DataFrame:
    timestamped = samples.where(col("ts").isNotNull())
    return timestamped.select(
        *ACTIVITY_KEY, "seq", "ts", *map(_sensor_reading, channels)
    )


def _compute_updated_scores(
    hr_counts: DataFrame, thresholds: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return updated scores for the activities in `hr_counts` (new samples per heart rate)."""
    points = physiology.zone_points(filled_heart_rate(), col("thhr")) * col("count")
    increments = hr_counts.join(thresholds, ACTIVITY_KEY).select(
        *ACTIVITY_KEY, col("count").alias("sample_count"), points.alias("points")
    )
    previous_totals = stored.join(hr_counts, ACTIVITY_KEY, "left_semi").select(
        *increments.columns
    )
    return (
        increments.unionByName(previous_totals)
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.sum("sample_count").alias("sample_count"), F.sum("points").alias("points")
        )
        .withColumn("etrimp", physiology.etrimp(col("points")))
    )


def maintain_scores(
    samples: DataFrame, routed: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that upserts only each batch's changed scores into `activity_scores`.

    New samples are pre-aggregated by heart rate before the join with thresholds, which limits the
    join to a few hundred rows per activity regardless of its sample count.
    """
    thresholds = materialize(routed.select(*ACTIVITY_KEY, "thhr"))
    scores = warehouse.table("activity_scores", ACTIVITY_KEY, _SCORES_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduped = deduplicate_across_batches(
            batch, ACTIVITY_KEY, "seq", warehouse, batch_id
        )
        # Caching gives Spark size statistics, so it can broadcast small batches to avoid a shuffle.
        with cached(
            deduped.groupBy(*ACTIVITY_KEY, "has_hr", "heart_rate").count()
        ) as hr_counts:
            stored = scores.read(before_batch=batch_id)
            scores.merge(
                _compute_updated_scores(hr_counts, thresholds, stored), batch_id
            )

    hr_samples = samples.select(
        *ACTIVITY_KEY, "seq", _sensor_reading("heart_rate"), "has_hr"
    )
    return foreach_batch_writer(hr_samples, warehouse, process_batch)


def stream_activity_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each activity's heart-rate load as samples arrive.

    Returns one row per activity with at least one sample. Duplicate samples are counted once.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir).within("live_scores")
    samples = _sample_stream(inputs, warehouse, "heart_rate", "has_hr")
    run_available_now(maintain_scores(samples, inputs.routed, warehouse))
    return warehouse.table("activity_scores", ACTIVITY_KEY).read()


def maintain_intervals(
    samples: DataFrame,
    routed: DataFrame,
    rules: Sequence[IntervalRule],
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Return a writer that recomputes `intervals` for each ride with new samples.

    A late sample can split, merge or relabel any block of its ride, so all samples are retained.
    They are stored by batch and athlete, and a small index table maps rides to batches. The scan
    skips unrelated batches and athletes, and unaffected rides are filtered out before any shuffle.
    """
    rides = routed.where(col("route") == "power")
    rides = materialize(rides.select(*ACTIVITY_KEY, "route", "ftp", "thhr", "date"))
    history = warehouse.table("samples")
    ride_index = warehouse.table("ride_batches")
    intervals = warehouse.table("intervals", ACTIVITY_KEY, numbered_by="interval_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
        appended = history.append(
            tagged.sortWithinPartitions(*ACTIVITY_KEY, "seq"), batch_id
        )
        affected = ride_index.append(
            appended.select(*ACTIVITY_KEY, "batch_id").distinct(), batch_id
        )
        index_entries = ride_index.read().join(affected, ACTIVITY_KEY, "left_semi")
        scan_bounds = collect_set("batch_id"), F.min("athlete_id"), F.max("athlete_id")
        batch_ids, *athlete_range = index_entries.agg(*scan_bounds).first()
        scan_filter = col("batch_id").isin(batch_ids) & col("athlete_id").between(
            *athlete_range
        )
        candidates = history.read().where(scan_filter)
        blocks = build_labelled_intervals(
            candidates, rides.join(affected, ACTIVITY_KEY, "left_semi"), rules
        )
        intervals.merge(blocks, batch_id)

    return foreach_batch_writer(samples, warehouse, process_batch)


def stream_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally detect and label intervals, recomputing them when late samples arrive.

    Returns one row per block. Once all samples have arrived, the blocks match `detect_intervals`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir).within("live_intervals")
    samples = _sample_stream(
        inputs, warehouse, "ts", "power", "heart_rate", "cadence", "has_hr"
    )
    run_available_now(
        maintain_intervals(samples, inputs.routed, inputs.rules, warehouse)
    )
    intervals = warehouse.table(
        "intervals", ACTIVITY_KEY, numbered_by="interval_id"
    ).read()
    return intervals.select(
        *BLOCK_KEY, "status", "duration", "rest", "avg_power", "interval_label"
    )


def maintain_sessions(samples: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that appends each batch's session fragments for `read_sessions` to merge."""
    fragments = warehouse.table("session_fragments")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events = deduplicate_across_batches(
            batch, ACTIVITY_KEY, "seq", warehouse, batch_id
        ).select(
            *ACTIVITY_KEY,
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            lit(1).alias("sample_count"),
            col("power").alias("power_sum"),
            isnotnull("power").cast("int").alias("power_count"),
        )
        fragments.append(
            preaggregate_fragments(events, ACTIVITY_KEY, _SESSION_GAP_SECONDS), batch_id
        )

    return foreach_batch_writer(
        _timed_samples(samples, "power"), warehouse, process_batch
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Merge all stored fragments into sessions."""
    fragments = warehouse.table("session_fragments").read()
    return merge_session_fragments(
        fragments, ACTIVITY_KEY, _SESSION_GAP_SECONDS
    ).select(
        *ACTIVITY_KEY,
        "first_ts",
        "last_ts",
        "sample_count",
        try_divide("power_sum", "power_count").alias("avg_power"),
    )


def stream_recording_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize live recordings by event time, splitting on gaps longer than 15 seconds.

    Returns one row per session. A late sample may merge two sessions.
    """
    warehouse = Warehouse(spark, out_dir).within("live_sessions")
    samples = _sample_stream(Inputs(spark, data_dir), warehouse, "ts", "power")
    run_available_now(maintain_sessions(samples, warehouse))
    return read_sessions(warehouse)


def maintain_rolling_power(
    samples: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that appends each batch's partial aggregates per 10-second slot.

    `read_rolling_power` combines the slots into sliding windows. Windows never close, so keeping
    the aggregates in Spark's state store would make it grow as large as the full result.
    """
    slots = warehouse.table("power_slots")
    slot_start = F.window("ts", f"{_SLIDE_SECONDS} seconds")["start"].alias(
        "slot_start"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduped = deduplicate_across_batches(
            batch, ACTIVITY_KEY, "seq", warehouse, batch_id
        )
        totals = deduped.groupBy(*ACTIVITY_KEY, slot_start).agg(
            count("*").alias("sample_count"),
            F.sum("power").alias("power_sum"),
            count("power").alias("power_count"),
            F.sum("heart_rate").alias("hr_sum"),
            count("heart_rate").alias("hr_count"),
            F.max("power").alias("max_power"),
        )
        slots.append(totals, batch_id)

    return foreach_batch_writer(
        _timed_samples(samples, "power", "heart_rate"), warehouse, process_batch
    )


def read_rolling_power(warehouse: Warehouse) -> DataFrame:
    """Aggregate all stored slots into 30-second sliding windows."""
    window = F.window(
        "slot_start", f"{_WINDOW_SECONDS} seconds", f"{_SLIDE_SECONDS} seconds"
    )
    slots = warehouse.table("power_slots").read()
    return slots.groupBy(*ACTIVITY_KEY, window["start"].alias("span_start")).agg(
        F.sum("sample_count").alias("sample_count"),
        try_divide(F.sum("power_sum"), F.sum("power_count")).alias("avg_power"),
        try_divide(F.sum("hr_sum"), F.sum("hr_count")).alias("avg_hr"),
        F.max("max_power").alias("max_power"),
    )


def stream_rolling_power(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute live power and heart rate over 30-second windows that slide every 10 seconds.

    Returns one row per recording and non-empty window. Each sample falls in three windows.
    """
    warehouse = Warehouse(spark, out_dir).within("live_power")
    samples = _sample_stream(
        Inputs(spark, data_dir), warehouse, "ts", "power", "heart_rate"
    )
    run_available_now(maintain_rolling_power(samples, warehouse))
    return read_rolling_power(warehouse)
