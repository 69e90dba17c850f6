"""Daily training load and the fitness, fatigue and form metrics derived from it.

These functions expect normalized activities with training load in the `etrimp` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, datediff, lit, max_by, when

from paceline.functions.dates import utc_hour
from paceline.operators.daily import (
    Ewma,
    densify_days,
    forward_fill,
    previous_day,
    with_ewmas,
    trim_to_active_span,
)
from paceline.runtime.sizing import repartition_across_cores
from paceline.schemas import ATHLETE_KEY, DAY_KEY
from paceline.settings import FATIGUE_HALFLIFE, FITNESS_HALFLIFE

FITNESS = Ewma("ctl", "etrimp", FITNESS_HALFLIFE)
FATIGUE = Ewma("atl", "etrimp", FATIGUE_HALFLIFE)


def with_stored_load(activities: DataFrame) -> DataFrame:
    """Use each upload's `stored_load` as `etrimp`, for seasons whose samples are unavailable."""
    return activities.withColumn("etrimp", col("stored_load"))


def _daily_totals(activities: DataFrame) -> DataFrame:
    """Aggregate nonzero loads by athlete and day. Only `cross_load` includes negative loads."""
    has_load = col("etrimp") > 0

    def sum_load_if(condition: Column) -> Column:
        return F.sum(when(condition, col("etrimp")).otherwise(0.0))

    return (
        activities.where(col("date").isNotNull() & (col("etrimp") != 0))
        .groupBy(*DAY_KEY)
        .agg(
            count_if(has_load).alias("activity_count"),
            sum_load_if(has_load).alias("etrimp"),
            sum_load_if(col("activity_cat") == "other").alias("cross_load"),
            avg(when(has_load, col("avg_temperature"))).alias("avg_temperature"),
            F.min(when(has_load, utc_hour("start_time"))).alias("start_hour"),
        )
    )


def loaded_days(activities: DataFrame) -> DataFrame:
    """Return totals, mean temperature and earliest start hour per athlete and day with load."""
    return _daily_totals(activities.where(col("etrimp") > 0))


def build_calendar(activities: DataFrame) -> DataFrame:
    """Build a dense daily calendar from each athlete's first to last day with positive load.

    `ctl`, `atl` and `form` are start-of-day values; the `_today` columns include that day's load.
    Temperature and start hour are forward-filled over rest days.
    """
    days = trim_to_active_span(
        repartition_across_cores(_daily_totals(activities), *ATHLETE_KEY),
        ATHLETE_KEY,
        col("etrimp") > 0,
    )
    days = forward_fill(days, ATHLETE_KEY, ["avg_temperature", "start_hour"])
    days = with_ewmas(days, ATHLETE_KEY, [FITNESS, FATIGUE])
    return densify_days(
        days, ATHLETE_KEY, ["etrimp", "cross_load"], [FITNESS, FATIGUE]
    ).select(
        *DAY_KEY,
        "etrimp",
        "avg_temperature",
        "start_hour",
        previous_day("cross_load", ATHLETE_KEY).alias("cross_load_yesterday"),
        "ctl_today",
        "atl_today",
        (col("ctl_today") - col("atl_today")).alias("form_today"),
        "ctl",
        "atl",
        (col("ctl") - col("atl")).alias("form"),
    )


def sort_by_athlete_and_date(days: DataFrame) -> DataFrame:
    """Repartition by athlete and sort each partition by athlete and date, ready for writing."""
    return days.repartition(*ATHLETE_KEY).sortWithinPartitions(*DAY_KEY)


def fitness_state(activities: DataFrame) -> DataFrame:
    """Return fitness, fatigue and form on each athlete's last day with load, plus peak fitness.

    Fitness can only decay on rest days, so the series does not need to be densified.
    """
    days = with_ewmas(
        trim_to_active_span(loaded_days(activities), ATHLETE_KEY),
        ATHLETE_KEY,
        [FITNESS, FATIGUE],
    )
    fitness = max_by("ctl_today", "date")
    fatigue = max_by("atl_today", "date")
    return days.groupBy(*ATHLETE_KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("activity_count").alias("activity_count"),
        fitness.alias("ctl_today"),
        fatigue.alias("atl_today"),
        (fitness - fatigue).alias("form_today"),
        F.max("ctl_today").alias("peak_fitness"),
    )


def current_status(activities: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each athlete's status and latest targets as of the dataset's last training date."""
    (latest_date,) = activities.where(col("etrimp") > 0).agg(F.max("date")).first()
    as_of = lit(latest_date).cast("date")

    def latest_non_null(target: str) -> Column:
        return max_by(target, when(col(target).isNotNull(), col("date")))

    def apply_decay(ewma: Ewma) -> Column:
        return col(ewma.today) * F.pow(2, datediff("last_date", as_of) / ewma.halflife)

    latest_targets = (
        targets.where(col("date") <= as_of)
        .groupBy(*ATHLETE_KEY)
        .agg(
            latest_non_null("target_race_ef").alias("latest_race_ef"),
            latest_non_null("target_decoupling").alias("latest_decoupling"),
        )
    )
    return (
        fitness_state(activities)
        .join(latest_targets, ATHLETE_KEY, "left")
        .select(
            *ATHLETE_KEY,
            as_of.alias("as_of"),
            col("last_date").alias("last_loaded"),
            apply_decay(FITNESS).alias("fitness"),
            apply_decay(FATIGUE).alias("fatigue"),
            (apply_decay(FITNESS) - apply_decay(FATIGUE)).alias("form"),
            "peak_fitness",
            "latest_race_ef",
            "latest_decoupling",
        )
    )


def compare_calendars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two calendars to compare daily load, fitness and fatigue."""
    metrics = ("etrimp", "ctl_today", "atl_today")
    old_values = old.select(
        *DAY_KEY, *(col(name).alias(f"old_{name}") for name in metrics)
    )
    return new.select(*DAY_KEY, *metrics).join(old_values, DAY_KEY, "full")
