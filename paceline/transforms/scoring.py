"""Compute per-second heart-rate zones and work flags, and per-activity training load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from paceline.functions import physiology
from paceline.operators.sequences import Sequences
from paceline.schemas import ACTIVITY_KEY
from paceline.settings import DEFAULT_LOAD, SMOOTHING_RADIUS, WORK_FTP_FRACTION


def usable_recordings(
    samples: DataFrame,
    routed: DataFrame,
    columns: Sequence[str] = (),
    reach_back: int = 0,
    reach_ahead: int = 0,
) -> Sequences:
    """Return the ordered samples of routed activities, joined with their route and thresholds.

    `columns` lists the sample columns to select besides `power`. Samples without a summary and
    power rides without power readings are excluded. If `routed` comes from `with_outcomes`, its
    row counts are reused to avoid recounting the samples.
    """
    has_counts = "row_count" in routed.columns
    is_power_ride = (col("route") == "power").alias("is_power_ride")
    recordings = Sequences.of(
        samples.select(*ACTIVITY_KEY, "seq", "power", *columns),
        ACTIVITY_KEY,
        "seq",
        reach_back=reach_back,
        reach_ahead=reach_ahead,
        anywhere={"has_power": isnotnull("power")},
        attributes=routed.select(*ACTIVITY_KEY, is_power_ride, "ftp", "thhr", "date"),
        census=(
            routed.select(*ACTIVITY_KEY, "row_count", "has_power")
            if has_counts
            else None
        ),
    )
    return recordings.where(~col("is_power_ride") | col("has_power"))


def power_rides(
    samples: DataFrame,
    routed: DataFrame,
    columns: Sequence[str] = (),
    reach_back: int = 0,
    reach_ahead: int = 0,
) -> Sequences:
    """Return the usable recordings whose route is `power`."""
    power_activities = routed.where(col("route") == "power")
    return usable_recordings(
        samples, power_activities, columns, reach_back, reach_ahead
    )


def smoothing_frame(recordings: Sequences) -> WindowSpec:
    """Return the centred window frame used to smooth out individual pedal strokes."""
    return recordings.window.rowsBetween(-SMOOTHING_RADIUS, SMOOTHING_RADIUS)


def with_work_flags(
    recordings: Sequences, work_share: float = WORK_FTP_FRACTION
) -> Sequences:
    """Add `smooth_power` and `is_work`, which is 1 or 0 on power rides and null elsewhere."""
    meets_threshold = col("smooth_power") >= work_share * col("ftp")
    is_work = when(col("is_power_ride"), when(meets_threshold, 1).otherwise(0))
    smoothed = avg("power").over(smoothing_frame(recordings))
    return recordings.with_columns({"smooth_power": smoothed}).with_columns(
        {"is_work": is_work}
    )


def filled_heart_rate() -> Column:
    """Return the sample's heart rate, imputed if missing."""
    return physiology.impute_heart_rate(col("heart_rate"), col("has_hr"), col("thhr"))


def work_flags(
    samples: DataFrame, routed: DataFrame, work_share: float = WORK_FTP_FRACTION
) -> DataFrame:
    """Return the smoothed power and work flag for each distinct sample of a power ride."""
    rides = power_rides(samples, routed, (), SMOOTHING_RADIUS, SMOOTHING_RADIUS)
    flagged = with_work_flags(rides, work_share).result()
    return flagged.select(*ACTIVITY_KEY, "seq", "smooth_power", "is_work")


def enrich_samples(samples: DataFrame, routed: DataFrame) -> DataFrame:
    """Return distinct, usable samples with imputed heart rate, zone, points and work flag."""
    input_columns = ("ts", "heart_rate", "cadence", "has_hr")
    derived_columns = ("filled_hr", "hr_zone", "points", "is_work")
    recordings = usable_recordings(
        samples, routed, input_columns, SMOOTHING_RADIUS, SMOOTHING_RADIUS
    )
    return (
        with_work_flags(recordings)
        .result()
        .withColumn("filled_hr", filled_heart_rate())
        .withColumn("points", physiology.zone_points(col("filled_hr"), col("thhr")))
        .withColumn("hr_zone", physiology.zone_name(col("points")))
        .select(*ACTIVITY_KEY, "seq", "power", *input_columns, *derived_columns)
    )


def with_outcomes(
    routed: DataFrame, sample_counts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each activity's sample counts and `outcome`: `scored`, `no_samples` or `no_power`.

    A full join also includes recordings without an uploaded summary, marked `no_summary`.
    """
    outcome = (
        when(col("route").isNull(), "no_summary")
        .when(col("sample_count").isNull(), "no_samples")
        .when((col("route") == "power") & ~col("has_power"), "no_power")
        .otherwise("scored")
    )
    joined = routed.join(sample_counts, ACTIVITY_KEY, how)
    return joined.withColumn("outcome", outcome).fillna(
        {"row_count": 0, "sample_count": 0}
    )


def filter_failed_activities(outcomes: DataFrame) -> DataFrame:
    """Return activities that could not be scored from their samples, with the reason."""
    failed = outcomes.where(col("outcome") != "scored")
    return failed.select(*ACTIVITY_KEY, "route", col("outcome").alias("reason"))


def find_inconsistent_activities(
    routed: DataFrame, sample_counts: DataFrame
) -> DataFrame:
    """Return activities whose summary and samples are inconsistent, with the reason.

    Missing samples are allowed if the activity has a stored load to fall back on.
    """
    outcome = col("outcome")
    uses_stored_load = (outcome == "no_samples") & col("stored_load").isNotNull()
    return (
        with_outcomes(routed, sample_counts, "full")
        .where((outcome != "scored") & ~uses_stored_load)
        .select(*ACTIVITY_KEY, outcome.alias("reason"), "sample_count", "upload_id")
    )


def count_outcomes(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count activities, samples and uses of default thresholds per key, route and outcome."""
    return outcomes.groupBy(*keys, "route", "outcome").agg(
        count("*").alias("activity_count"),
        F.sum("sample_count").alias("sample_count"),
        count_if("default_ftp").alias("default_ftp_count"),
        count_if("default_thhr").alias("default_thhr_count"),
    )


def merge_scores(activities: DataFrame, enriched: DataFrame) -> DataFrame:
    """Add `etrimp` and its `origin`, preferring samples, then the stored load, then a default."""
    scores = enriched.groupBy(*ACTIVITY_KEY).agg(
        physiology.etrimp(F.sum("points")).alias("score")
    )
    origin = (
        when(col("score").isNotNull(), "samples")
        .when(col("stored_load").isNotNull(), "stored")
        .otherwise("default")
    )
    etrimp = coalesce("score", "stored_load", lit(DEFAULT_LOAD))
    scored = activities.join(scores, ACTIVITY_KEY, "left")
    return scored.withColumns({"etrimp": etrimp, "origin": origin}).drop("score")
