"""Transforms that clean activity summaries, fill missing thresholds and assign routes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    month,
    struct,
    when,
    zeroifnull,
)

from paceline import settings
from paceline.functions.dates import format_utc_time, utc_date
from paceline.functions.numbers import coalesce_nonzero
from paceline.operators.asof import FillStrategy, asof_fill
from paceline.operators.versions import get_latest_versions, filter_newer_versions
from paceline.schemas import ACTIVITY_KEY, ATHLETE_KEY
from paceline.settings import DEFAULT_MONTH_TEMPERATURES, DEFAULT_SPORTS, Sports
from paceline.sources.store import StoredTable

# Descriptive names for the undocumented device summary fields.
_FIELD_RENAMES = {
    "unknown_110": "activity_type",
    "unknown_0": "vo2max",
    "unknown_1": "age",
    "unknown_11": "thhr",
}

_THRESHOLDS = ("threshold_power", "thhr", "vo2max")
_BACKFILLED_THRESHOLDS = ("thhr", "vo2max")

CLEAN_COLUMNS = (
    "athlete_id",
    "activity_id",
    "upload_id",
    "source_file",
    "start_time",
    "date",
    "start_clock",
    "activity_type",
    "activity_cat",
    "avg_temperature",
    "distance_km",
    "total_ascent",
    "avg_speed",
    "avg_power",
    "normalized_power",
    "max_power",
    "threshold_power",
    "avg_cadence",
    "avg_heart_rate",
    "max_heart_rate",
    "manufacturer",
    "vo2max",
    "age",
    "thhr",
)
ROUTING_INPUTS = (
    *ACTIVITY_KEY,
    "start_time",
    "date",
    "activity_cat",
    "avg_power",
    *_THRESHOLDS,
)
ROUTE_COLUMNS = (*ACTIVITY_KEY, "route", "ftp", "thhr", "default_ftp", "default_thhr")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the upload with the highest `upload_id` for each activity."""
    return get_latest_versions(uploads, ACTIVITY_KEY, "upload_id")


def superseded_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads superseded by a later upload of the same activity."""
    latest = uploads.groupBy(*ACTIVITY_KEY).agg(F.max("upload_id").alias("upload_id"))
    return uploads.join(latest.select("upload_id"), "upload_id", "left_anti")


def upsert_uploads(
    table: StoredTable, uploads: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert new and edited uploads into a table keyed by activity, ignoring stale versions."""
    table.merge(
        filter_newer_versions(uploads, table.read(), ACTIVITY_KEY, "upload_id"),
        batch_id,
    )


def distance_to_km(distance: Column) -> Column:
    """Convert metres to km, rounded half up to two decimals. Values up to 100 are treated as km."""
    return when(distance > 100, F.round(distance / 10) / 100).otherwise(distance)


def resolve_activity_type(activity_type: Column, manufacturer: Column) -> Column:
    """Override the type with `Bike Indoor` for trainer software; default nulls to `unknown`."""
    reported = coalesce(activity_type, lit("unknown"))
    return when(
        manufacturer.isin(*settings.INDOOR_MANUFACTURERS), "Bike Indoor"
    ).otherwise(reported)


def normalize_activities(
    uploads: DataFrame, sports: Sports = DEFAULT_SPORTS
) -> DataFrame:
    """Rename raw columns and derive the category, date, time of day and distance in kilometres.

    `distance_km` is separate from the raw distance column, so a rerun cannot convert it twice.
    """
    activity_type = col("activity_type")
    category = when(activity_type.isin(*sports.cycling), "cycling").otherwise("other")
    return (
        uploads.withColumnsRenamed(_FIELD_RENAMES)
        .withColumn(
            "activity_type", resolve_activity_type(activity_type, col("manufacturer"))
        )
        .withColumns(
            {
                "activity_cat": category,
                "date": utc_date("start_time"),
                "start_clock": when(
                    col("start_time").isNotNull(), format_utc_time("start_time")
                ),
                "distance_km": distance_to_km(col("total_distance")),
            }
        )
    )


def get_current_activities(
    uploads: DataFrame, sports: Sports = DEFAULT_SPORTS
) -> DataFrame:
    """Return one normalized row per activity, from its latest upload."""
    return normalize_activities(get_latest_uploads(uploads), sports)


def impute_temperatures(
    activities: DataFrame,
    sports: Sports = DEFAULT_SPORTS,
    month_temperatures: Sequence[int | None] = DEFAULT_MONTH_TEMPERATURES,
) -> DataFrame:
    """Set constant temperatures for indoor and unknown sports, and impute outdoor nulls by month.

    Indoor readings are overwritten because they reflect body or equipment heat.
    """
    activity_type = col("activity_type")
    measured = col("avg_temperature")
    seasonal = get(lit(list(month_temperatures)).cast("array<int>"), month("date") - 1)
    return activities.withColumn(
        "avg_temperature",
        when(activity_type.isin(*sports.indoor), settings.INDOOR_TEMPERATURE)
        .when(activity_type == "unknown", settings.UNKNOWN_SPORT_TEMPERATURE)
        .when(activity_type.isin(*sports.outdoor) & measured.isNull(), seasonal)
        .otherwise(measured),
    )


def fill_thresholds(activities: DataFrame, pick: FillStrategy = "latest") -> DataFrame:
    """Fill missing ride thresholds from the athlete's earlier rides, falling back to later ones.

    Threshold power is not backfilled because it changes too quickly with training.
    """
    return asof_fill(
        activities,
        ATHLETE_KEY,
        "start_time",
        _THRESHOLDS,
        among=col("activity_cat") == "cycling",
        salt_by="activity_id",
        backfill=_BACKFILLED_THRESHOLDS,
        pick=pick,
    )


def find_nearest_thresholds(activities: DataFrame) -> DataFrame:
    """Fill thresholds from the nearest ride and report each value's origin.

    Returns one row per ride and threshold, excluding rides without a start time.
    """
    start_time = col("start_time")
    rides = activities.where(
        (col("activity_cat") == "cycling") & start_time.isNotNull()
    )

    def build_provenance(measure: str) -> Column:
        recorded_at = col(f"{measure}_recorded_at")
        origin = (
            when(recorded_at == start_time, "own")
            .when(recorded_at < start_time, "earlier")
            .when(recorded_at > start_time, "later")
            .otherwise("none")
        )
        return struct(
            lit(measure).alias("measure"),
            col(measure).cast("double").alias("filled_value"),
            origin.alias("origin"),
            recorded_at.alias("recorded_at"),
        )

    measures = inline(array(*map(build_provenance, _THRESHOLDS)))
    return fill_thresholds(rides, pick="next").select(*ACTIVITY_KEY, measures)


def assign_routes(activities: DataFrame) -> DataFrame:
    """Add `route`: `power` for rides with a power meter, `heart_rate` for everything else."""
    is_power_ride = (col("activity_cat") == "cycling") & (col("avg_power") > 0)
    return activities.withColumn(
        "route", when(is_power_ride, "power").otherwise("heart_rate")
    )


def with_default_thresholds(
    activities: DataFrame,
    ftp: int = settings.DEFAULT_FTP,
    thhr: int = settings.DEFAULT_THHR,
) -> DataFrame:
    """Set `ftp` and `thhr`, replacing null or zero with the defaults, and flag defaulted values."""
    activity_ftp = col("threshold_power")
    activity_thhr = col("thhr")
    return activities.withColumns(
        {
            "ftp": coalesce_nonzero(activity_ftp, ftp),
            "thhr": coalesce_nonzero(activity_thhr, thhr),
            "default_ftp": zeroifnull(activity_ftp) == 0,
            "default_thhr": zeroifnull(activity_thhr) == 0,
        }
    )


def route(activities: DataFrame) -> DataFrame:
    """Add the route and effective thresholds to normalized activities."""
    return with_default_thresholds(fill_thresholds(assign_routes(activities)))
