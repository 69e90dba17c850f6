"""Jobs that clean, route and score activities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from paceline.operators.joins import sparse_lookup, range_salt
from paceline.plans.inputs import Inputs
from paceline.runtime.scratch import materialize
from paceline.schemas import ACTIVITY_KEY, ATHLETE_KEY
from paceline.sources.store import Warehouse
from paceline.transforms import activities, samples, scoring


def clean_activities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean each activity's latest upload: names, units, sport, temperature and thresholds.

    Devices report thresholds only intermittently, so missing values are filled from the athlete's
    other rides. Writes the result to `clean_activities` and older uploads to
    `superseded_uploads`.
    """
    inputs = Inputs(spark, data_dir)
    clean_df = activities.fill_thresholds(inputs.with_temperatures(inputs.activities))
    tables = Warehouse(spark, out_dir).replace_all(
        clean_activities=clean_df.select(*activities.CLEAN_COLUMNS),
        superseded_uploads=activities.superseded_uploads(inputs.uploads),
    )
    return tables["clean_activities"]


def fill_thresholds_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each ride's missing thresholds from the nearest ride, and record their source.

    Returns one row per timestamped ride and threshold. Unlike cleaning, which falls back to the
    athlete's latest value, this uses the next one, which suits an athlete's early seasons better.
    """
    return activities.find_nearest_thresholds(Inputs(spark, data_dir).activities)


def route_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each activity to the power or heart-rate route, with the applicable thresholds.

    Returns one row per activity. Only rides with a power meter can be segmented into intervals;
    all activities are scored by heart rate. Flags mark where a default replaces a missing or zero
    threshold.
    """
    return Inputs(spark, data_dir).routed.select(*activities.ROUTE_COLUMNS)


def heart_rate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing heart rates, and assign a zone and load points to every usable sample.

    Returns one row per distinct sample. Zones are fractions of the activity's threshold heart
    rate, and each second scores points equal to its zone number.
    """
    inputs = Inputs(spark, data_dir)
    enriched_df = scoring.enrich_samples(inputs.samples, inputs.routed)
    return enriched_df.select(*ACTIVITY_KEY, "seq", "filled_hr", "hr_zone", "points")


def store_scores(
    warehouse: Warehouse, raw_samples_df: DataFrame, routed_df: DataFrame
) -> DataFrame:
    """Score routed activities from their samples, write the results and return `activities`."""
    outcomes_df = materialize(
        scoring.with_outcomes(routed_df, samples.count_samples(raw_samples_df))
    )
    scorable_df = outcomes_df.where(col("outcome") == "scored")
    tables = warehouse.replace_all(
        enriched_samples=scoring.enrich_samples(raw_samples_df, scorable_df),
        unscored_activities=scoring.filter_failed_activities(outcomes_df),
        scoring_report=scoring.count_outcomes(outcomes_df),
    )
    scored_df = scoring.merge_scores(outcomes_df, tables["enriched_samples"])
    return warehouse.replace("activities", scored_df)


def score_activities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each activity's training load from its samples, falling back to its stored load.

    Returns one row per activity. Load is minutes weighted by heart-rate zone, which is comparable
    across sports; `origin` records the source of the value. Writes `enriched_samples`, the scored
    `activities`, the `unscored_activities` with their reasons, and a `scoring_report` per route.
    """
    inputs = Inputs(spark, data_dir)
    routed_df = activities.route(inputs.with_temperatures(inputs.activities))
    scored_df = store_scores(Warehouse(spark, out_dir), inputs.samples, routed_df)
    return scored_df.select(*ACTIVITY_KEY, "route", "etrimp", "origin")


def quarantine_activities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the activities whose summary and samples are inconsistent, with the reason.

    The reasons are `no_summary`, `no_samples` (and no stored load either) and `no_power`. Writes
    these activities to `quarantined_activities`, and the samples of all others to
    `accepted_samples`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    routed_df = activities.assign_routes(inputs.activities)
    inconsistent_df = scoring.find_inconsistent_activities(
        routed_df, samples.count_samples(inputs.samples)
    )
    quarantined_df = warehouse.replace("quarantined_activities", inconsistent_df)
    reasons_df = quarantined_df.where(col("sample_count") > 0).select(
        *ACTIVITY_KEY, "reason"
    )
    flagged_df = sparse_lookup(
        inputs.samples, reasons_df, ACTIVITY_KEY, salt_by=range_salt("seq")
    )
    warehouse.replace(
        "accepted_samples", flagged_df.where(isnull("reason")).drop("reason")
    )
    return quarantined_df


def processing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activities that were scored, failed or used defaults, per athlete and route.

    Shows which athletes' metrics rely on defaults rather than on their own data.
    """
    inputs = Inputs(spark, data_dir)
    outcomes_df = scoring.with_outcomes(
        inputs.routed, samples.count_samples(inputs.samples)
    )
    return scoring.count_outcomes(outcomes_df, ATHLETE_KEY)
