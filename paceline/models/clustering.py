"""K-means clustering of work blocks into effort types learned from data rather than rules."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    get,
    lit,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from paceline.functions.numbers import to_sql_double_literal
from paceline.functions.statistics import varies
from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import create_small_df
from paceline.schemas import BLOCK_KEY
from paceline.transforms.efforts import work_blocks
from paceline.transforms.labels import with_intensity

AXES = ("z_intensity", "z_duration", "z_cadence")

_REFINED_CENTROIDS_SCHEMA = """
    interval_label string, z_intensity double, z_duration double, z_cadence double,
    block_count bigint, kept_count bigint, adopted_count bigint
"""


class EffortPoints(NamedTuple):
    """Standardized work block features, with the means and standard deviations to unscale them."""

    rows: DataFrame
    size: int
    means: Sequence[float]
    deviations: Sequence[float]


def build_effort_points(
    blocks: DataFrame, passthrough_cols: Sequence[str] = BLOCK_KEY
) -> EffortPoints:
    """Standardize intensity, log duration and cadence for work blocks with power and cadence."""
    features = ("intensity", log("duration"), "cadence")
    nonempty_blocks = work_blocks(blocks).where(col("duration") > 0)
    valid_blocks = nonempty_blocks.dropna(subset=["avg_power", "cadence"])
    raw_df = materialize(
        with_intensity(valid_blocks)
        .select(*passthrough_cols, *features)
        .toDF(*passthrough_cols, *AXES)
    )

    stddev_exprs = (
        when(varies(col(axis)), stddev_pop(axis)).otherwise(0.0) for axis in AXES
    )
    mean_exprs = (coalesce(avg(axis), lit(0.0)) for axis in AXES)
    count, means, stddevs = raw_df.agg(
        F.count("*"), array(*mean_exprs), array(*stddev_exprs)
    ).first()
    z_scores = {
        axis: zeroifnull(try_divide(col(axis) - mean, lit(stddev)))
        for axis, mean, stddev in zip(AXES, means, stddevs, strict=True)
    }
    return EffortPoints(raw_df.withColumns(z_scores), count, means, stddevs)


def with_nearest_centroid(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the nearest centroid's `cluster_no` and `distance`, breaking ties by lowest index."""

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        diffs = (
            f"({axis} - {to_sql_double_literal(coord)})"
            for axis, coord in zip(AXES, centroid, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    squared_distances = expr(
        f"array({', '.join(map(squared_distance_sql, centroids))})"
    ).cast("array<double>")
    min_squared_distance = array_min("squares")
    return points.withColumn("squares", squared_distances).select(
        *points.columns,
        zeroifnull(array_position("squares", min_squared_distance) - 1)
        .cast("int")
        .alias("cluster_no"),
        sqrt(min_squared_distance).alias("distance"),
    )


def fit_centroids(
    points: EffortPoints, num_clusters: int = 18, seed: int = 42
) -> list[list[float]]:
    """Fit k-means and return up to `num_clusters` centroids, sorted by ascending intensity."""
    if points.size == 0:
        return []
    vectors = points.rows.select(array_to_vector(array(*AXES)).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, solver="row").fit(vectors)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def describe_centroids(
    points: EffortPoints, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Return each centroid's unscaled intensity, duration (seconds), cadence and cluster size."""
    unscaled = np.reshape(centroids, (-1, len(AXES))) * points.deviations + points.means
    centroid_rows = [
        (cluster_no, *centroid) for cluster_no, centroid in enumerate(unscaled)
    ]
    schema = "cluster_no int, intensity double, duration double, cadence double"
    assignments = with_nearest_centroid(points.rows, centroids)
    cluster_sizes = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("block_count")
    )
    return (
        create_small_df(points.rows.sparkSession, centroid_rows, schema)
        .withColumn("duration", exp("duration"))
        .join(cluster_sizes, "cluster_no", "left")
        .fillna({"block_count": 0})
    )


def refine_rule_centroids(
    labelled_blocks: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run k-means with one centroid per rule, initialized to the mean of that rule's blocks.

    Each iteration is one aggregation that returns a row per centroid. `kept_count` counts the
    cluster's blocks labelled by its own rule, and `adopted_count` counts those no rule matched.
    """
    points = build_effort_points(labelled_blocks, ("priority", "interval_label")).rows
    priority = col("priority")
    mean_position = array(*map(avg, AXES)).alias("position")
    by_rule = points.where(priority.isNotNull()).groupBy(priority, "interval_label")
    rules = sorted(by_rule.agg(mean_position).collect())

    priorities = lit([rule.priority for rule in rules]).cast("array<bigint>")
    matches_cluster_rule = priority == get(priorities, "cluster_no")
    counts_expr = array(
        F.count("*"), count_if(matches_cluster_rule), count_if(priority.isNull())
    )
    centroids = [rule.position for rule in rules]
    cluster_counts = []
    for _ in range(iterations if rules else 0):
        cluster_counts = [(0, 0, 0)] * len(rules)
        updates = (
            with_nearest_centroid(points, centroids)
            .groupBy("cluster_no")
            .agg(mean_position, counts_expr)
        )
        for cluster_no, centroid, counts in updates.collect():
            centroids[cluster_no], cluster_counts[cluster_no] = centroid, counts

    refined = zip(rules, centroids, cluster_counts, strict=True)
    rows = [
        (rule.interval_label, *centroid, *counts) for rule, centroid, counts in refined
    ]
    return create_small_df(
        labelled_blocks.sparkSession, rows, _REFINED_CENTROIDS_SCHEMA
    )
