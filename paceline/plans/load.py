"""Jobs that aggregate training load by day, week and month."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from paceline.operators.joins import salted_semi_join
from paceline.plans.inputs import Inputs
from paceline.schemas import ATHLETE_KEY
from paceline.sources.store import Warehouse
from paceline.transforms import calendar, features, periods

_LATE_MICROS = timedelta(days=30) // timedelta(microseconds=1)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each athlete's load and cross-training load per active day.

    Activities are grouped by UTC start date and use the load stored with the upload.
    """
    inputs = Inputs(spark, data_dir)
    return calendar.loaded_days(inputs.with_temperatures(inputs.activities))


def training_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each athlete's gap-filled `calendar` of load, fitness, fatigue and form.

    Fitness and fatigue are the daily load smoothed with half-lives of 42 and 7 days, and form is
    their difference. Rest days are included because fitness and fatigue continue to decay.
    """
    days = calendar.sort_by_athlete_and_date(Inputs(spark, data_dir).calendar)
    return Warehouse(spark, out_dir).replace("calendar", days)


def recompute_late_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill a `calendar` built without the last 30 days of uploads and report the changes.

    A late-arriving or edited activity only affects that athlete's calendar from its date onward, so
    only athletes with such an upload are recomputed and rewritten.
    """
    inputs = Inputs(spark, data_dir)
    uploads = inputs.uploads
    upload_micros = unix_micros("uploaded_at")
    (max_upload_micros,) = uploads.agg(F.max(upload_micros)).first()
    is_late = upload_micros > (max_upload_micros or 0) - _LATE_MICROS
    affected_keys = uploads.where(is_late).select(*ATHLETE_KEY).distinct()

    table = Warehouse(spark, out_dir).table("calendar", ATHLETE_KEY)
    before = table.replace(inputs.calendar_of(uploads.where(~is_late)))
    affected_uploads = salted_semi_join(
        uploads, affected_keys, ATHLETE_KEY, salt_by="upload_id"
    )
    after = table.merge(inputs.calendar_of(affected_uploads), touched=affected_keys)
    return calendar.compare_calendars(
        before.join(affected_keys, ATHLETE_KEY, "left_semi"), after
    )


def athlete_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's current fitness, fatigue, form, peak fitness and latest efficiency.

    Returns one row per athlete, as of the latest activity date across all athletes. Days since an
    athlete's own last activity count as rest.
    """
    inputs = Inputs(spark, data_dir)
    targets = features.targets_by_day(inputs.labelled_blocks)
    return calendar.current_status(inputs.activities, targets)


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weekly distance, climbing and load per sport category, with week-over-week load change.

    Returns one row per athlete, category and week (starting Monday). A week without activities
    counts as zero load, so that a spike after a break stands out.
    """
    return periods.volume_by_week(Inputs(spark, data_dir).activities)


def weekly_zone_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly time in each heart-rate zone and how much of it is imputed.

    Returns one row per athlete and week (starting Monday). Each activity is attributed entirely to
    the week in which it started.
    """
    inputs = Inputs(spark, data_dir)
    return periods.zone_minutes_by_week(inputs.samples, inputs.routed)


def training_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly mix of structured work, surges and endurance with subsequent efficiency.

    Returns one row per athlete and month, to show whether the same training time is more effective
    as intervals than as surges.
    """
    return periods.structure_by_month(Inputs(spark, data_dir).labelled_blocks)


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling counts of active athletes per day and sport category.

    Returns one row per category and day with an activity, counting distinct athletes over 7-, 28-
    and 42-day windows.
    """
    return periods.active_athletes(Inputs(spark, data_dir).activities)
