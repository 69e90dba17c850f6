"""Jobs that analyze the training data using correlation, linear regression and clustering."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, size, transform

from paceline.functions.numbers import finite
from paceline.models import clustering, correlation, linear, load_response
from paceline.models.design import DECOUPLING, RACE_EFFICIENCY, TARGETS, DesignMatrix
from paceline.plans.inputs import Inputs
from paceline.sources.store import Warehouse
from paceline.transforms import calendar, features

_BASELINE_FEATURES = ("ctl", "atl", "avg_temperature")


def _union_targets(dfs_by_target: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("target"), "*") for name, df in dfs_by_target.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training rows for both models and count each row's missing features.

    Returns one row per target and day with a finite target value. Features are sorted by name, and
    rows with missing features are retained.
    """
    days = Inputs(spark, data_dir).training_days
    df = _union_targets(
        {target: DesignMatrix.of(days, target).labelled().rows for target in TARGETS}
    )
    cleaned = df.withColumn("features", transform("features", finite))
    return cleaned.withColumn("missing_count", size(F.filter("features", isnull)))


def spearman_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Spearman correlation with both targets, pooled across athletes.

    Returns one row per target and feature, with a p-value and significance marker. No correlation
    is reported for features that are constant or have any missing values.
    """
    days = Inputs(spark, data_dir).training_days
    return _union_targets(
        {
            name: correlation.pooled_spearman(DesignMatrix.of(days, name))
            for name in TARGETS
        }
    )


def athlete_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Spearman correlation with race efficiency per athlete.

    Returns one row per athlete and feature, so differences between athletes do not confound
    training effects.
    """
    days = Inputs(spark, data_dir).training_days
    return correlation.athlete_spearman(DesignMatrix.of(days, RACE_EFFICIENCY))


def linear_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear baseline for the decoupling forest using fitness, fatigue and temperature.

    Returns one leave-one-out prediction per day with complete data. The forest must beat this
    baseline to justify being less interpretable.
    """
    days = Inputs(spark, data_dir).training_days
    return linear.predict_leave_one_out_linear(days, _BASELINE_FEATURES, DECOUPLING)


def fit_load_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each athlete's fitness and fatigue half-lives to their race efficiency.

    Returns one row per athlete with at least ten target days. For comparison, `default_rmse` is the
    error with the default half-lives of 42 and 7 days.
    """
    inputs = Inputs(spark, data_dir)
    targets = features.targets_by_day(inputs.labelled_blocks)
    return load_response.fit_halflives(calendar.loaded_days(inputs.activities), targets)


def cluster_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster work blocks independently of the interval rules and write `effort_centres`.

    Returns one row per work block with metrics, assigned to the nearest of up to 18 centroids by
    standardized intensity, log duration and cadence.
    """
    points = clustering.build_effort_points(Inputs(spark, data_dir).efforts)
    centroids = clustering.fit_centroids(points)
    centroid_summary = clustering.describe_centroids(points, centroids)
    Warehouse(spark, out_dir).replace("effort_centres", centroid_summary)
    return clustering.with_nearest_centroid(points.rows, centroids)


def refine_interval_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each rule's centroid with k-means to show where rules and observed efforts disagree.

    Returns one row per rule in use, with its centroid after ten iterations and the label
    composition of the resulting cluster.
    """
    return clustering.refine_rule_centroids(Inputs(spark, data_dir).labelled_efforts)
