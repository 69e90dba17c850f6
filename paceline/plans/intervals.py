"""Jobs that detect, label and report on the work and rest blocks of rides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paceline.plans.inputs import Inputs
from paceline.runtime.scratch import materialize
from paceline.schemas import ACTIVITY_KEY, BLOCK_KEY
from paceline.settings import IntervalRule
from paceline.sources.store import Warehouse
from paceline.transforms import efforts, labels, samples, scoring, segmentation


def flag_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each power ride and flag the samples at or above 80% of threshold power.

    Returns one row per distinct sample. Five-second smoothing suppresses noise from individual
    pedal strokes.
    """
    inputs = Inputs(spark, data_dir)
    return scoring.work_flags(inputs.samples, inputs.routed)


def segment_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the boundaries of work and rest blocks in each ride, bridging short coasting gaps.

    Returns one row per block. Coasting for up to 15 seconds, such as through a corner, counts as
    part of the effort.
    """
    inputs = Inputs(spark, data_dir)
    return segmentation.find_blocks(inputs.samples, inputs.routed)


def build_labelled_intervals(
    raw_samples: DataFrame, routed_activities: DataFrame, rules: Sequence[IntervalRule]
) -> DataFrame:
    """Return labelled blocks with their metrics for all power rides in the samples."""
    blocks = segmentation.measure_blocks(raw_samples, routed_activities)
    return labels.label_blocks(blocks, rules).select(*labels.INTERVAL_COLUMNS)


def detect_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cut power rides into work and rest blocks, then measure and label each block.

    One row per block, work or rest, since steady endurance riding lies below the work threshold.
    Stores `intervals`, and the power rides without samples or power as `unsegmented_rides`.
    """
    inputs = Inputs(spark, data_dir)
    rides = inputs.routed.where(col("route") == "power")
    outcomes = materialize(
        scoring.with_outcomes(rides, samples.count_samples(inputs.samples))
    )
    outputs = Warehouse(spark, out_dir).replace_all(
        intervals=build_labelled_intervals(inputs.samples, outcomes, inputs.rules),
        unsegmented_rides=scoring.filter_failed_activities(outcomes),
    )
    return outputs["intervals"]


def detection_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the work threshold and maximum coasting gap affect each athlete's blocks.

    Returns one row per athlete for each of nine parameter combinations, to show how sensitive the
    results are to the defaults.
    """
    inputs = Inputs(spark, data_dir)
    return segmentation.sweep_settings(inputs.samples, inputs.routed)


def classify_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label stored blocks by the first matching rule and add their efficiency factor.

    Returns one row per distinct block. Blocks that match no rule get an `(Unclassified)` label
    based on intensity.
    """
    labelled = Inputs(spark, data_dir).labelled_blocks
    return labelled.select(*BLOCK_KEY, "intensity", "ef", "interval_label", "priority")


def replace_ride_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write labelled blocks to `interval_history`, then upsert new ones for rides with samples.

    A ride's blocks are replaced in a single commit, so readers never see both old and new blocks.
    """
    inputs = Inputs(spark, data_dir)
    stored = inputs.labelled_blocks.select(*labels.INTERVAL_COLUMNS)
    detected = build_labelled_intervals(inputs.samples, inputs.routed, inputs.rules)

    warehouse = Warehouse(spark, out_dir)
    history = warehouse.table(
        "interval_history", ACTIVITY_KEY, numbered_by="interval_id"
    )
    history.replace(stored.withColumn("origin", lit("stored")))
    history.merge(detected.withColumn("origin", lit("detected")))
    return history.read().drop("cadence", "avg_hr")


def relabel_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Relabel stored blocks using current thresholds and report the time reassigned between labels.

    Returns one row per pair of old and new labels. An incorrect threshold power biases every
    intensity in a ride. Writes `relabelled_intervals`.
    """
    inputs = Inputs(spark, data_dir)
    relabelled = labels.relabel_blocks(
        inputs.labelled_blocks, inputs.routed, inputs.rules
    )
    return labels.count_label_transitions(
        Warehouse(spark, out_dir).replace("relabelled_intervals", relabelled)
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks that each interval rule matches, labels, or loses to an earlier rule.

    Returns one row per rule. Rules overlap, so earlier rules can silently shadow later ones.
    """
    inputs = Inputs(spark, data_dir)
    return labels.audit_rules(
        labels.deduplicate_blocks(inputs.ride_blocks), inputs.rules
    )


def interval_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct completed workouts as sets of repeated efforts.

    Returns one row per run of two or more work blocks with the same label, including the rest
    between them and the power drop from first to last.
    """
    inputs = Inputs(spark, data_dir)
    return efforts.find_repeated_efforts(
        labels.label_blocks(inputs.ride_blocks, inputs.rules)
    )


def best_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's top three efforts per label.

    Efforts are work blocks, ranked within their label by mean power and then by duration.
    """
    return efforts.top_efforts_by_power(Inputs(spark, data_dir).labelled_efforts)


def approx_effort_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each effort's efficiency within its label.

    Returns one row per work block. `standing` ranges from 0 to 1 across all athletes' blocks with
    that label.
    """
    return efforts.compute_effort_percentiles(Inputs(spark, data_dir).labelled_efforts)
