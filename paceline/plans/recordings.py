"""Jobs that process the per-second samples of whole recordings."""

from pyspark.sql import DataFrame, SparkSession

from paceline.plans.inputs import Inputs
from paceline.schemas import SAMPLES
from paceline.sources.store import Warehouse
from paceline.transforms import power, samples


def compact_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated samples clustered by athlete and activity, and return a manifest.

    Late and duplicate deliveries fragment a recording across many files. The manifest summarizes
    each activity as read back from the table, so it can be reconciled with the source.
    """
    table = Warehouse(spark, out_dir).table("compact_samples", schema=SAMPLES)
    clustered = samples.cluster_for_storage(Inputs(spark, data_dir).samples)
    return samples.sample_manifest(table.replace(clustered))


def recording_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit recordings for pauses, timestamp errors and dropouts that bias per-second metrics.

    Returns one row per recording. All other jobs treat each sample as one second; this checks that
    assumption.
    """
    return samples.audit_recordings(Inputs(spark, data_dir).samples)


def normalized_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and normalized power of every recording.

    Returns one row per recording, for any sport. The difference between the two values shows how
    variable the effort was.
    """
    return samples.recording_power(Inputs(spark, data_dir).samples)


def aerobic_decoupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in power-to-heart-rate ratio between the two halves of each recording.

    Returns one row per recording. A well-trained aerobic base keeps the percentage low.
    """
    return samples.recording_decoupling(Inputs(spark, data_dir).samples)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each athlete's power, heart rate and cadence.

    Returns one row per athlete and channel with at least one reading. Zeros are included and
    missing values are not imputed.
    """
    return samples.sensor_quantiles(Inputs(spark, data_dir).samples)


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each athlete's best sustained power for durations from five seconds to an hour.

    Returns one row per athlete and duration, with the ride and sample at which the effort starts.
    Missing power is treated as 0, so a dropout cannot inflate the result.
    """
    inputs = Inputs(spark, data_dir)
    return power.best_efforts(inputs.samples, inputs.routed)


def estimate_ftp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate threshold power from recent rides and compare it with the device-reported value.

    Returns one row per dated power ride of at least 20 minutes. The estimate is 95% of the best
    20-minute power in the six weeks up to that date. A large gap suggests a stale device setting.
    """
    inputs = Inputs(spark, data_dir)
    return power.threshold_estimates(inputs.samples, inputs.routed)
