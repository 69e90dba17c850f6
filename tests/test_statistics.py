"""Tests for linear models, clustering and approximate aggregates against NumPy references."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from paceline.functions.statistics import correlation_p_value
from paceline.models.linear import predict_leave_one_out_linear, fit_linear_coefficients
from paceline.operators.ranks import with_ordinal
from paceline.plans import intervals, load, recordings, statistics, stored_forest
from paceline.runtime.sizing import create_small_df
from paceline.schemas import BLOCK_KEY
from paceline.statements import build_statement
from tests.builders import block, collect_values, make_training_days
from tests.comparing import run_sql


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(build_statement(name), data_dir).to_pandas()


def least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(np.column_stack([np.ones(len(target)), features]), target)[0]


def test_rank_correlation_with_ties_signs_and_extreme_magnitudes(spark, data_folder):
    values = [-1e300, -2.0, -1e-300, -0.0, 0.0, 5e-324, 1.0, 1.0, 1.0000001, 1e300]
    days = make_training_days(
        10, atl=values, target_race_ef=[3.0, 1, 2, 2, 5, 4, 7, 9, 8, np.inf]
    )
    result_df = statistics.spearman_correlations(spark, data_folder(training_days=days))
    actual = dict(
        collect_values(
            result_df.where("target = 'target_race_ef'"),
            "feature",
            "spearman_r",
            by="n",
        )
    )
    ranks = days.to_pandas()[["atl", "target_race_ef"]][:9].rank()
    assert actual["atl"] == pytest.approx(ranks.atl.corr(ranks.target_race_ef))
    assert actual["sprint_7d_ewma"] is None and actual["avg_temperature"] is None


def test_p_values_at_known_points(spark):
    cases = [(0.8, 5), (-1.0, 6), (None, 7), (1e-9, 1_000_002)]
    df = create_small_df(spark, cases, "r double, n bigint")
    df = df.withColumn("p", correlation_p_value(col("r"), col("n")))
    near_one = 1 - 1e-6 * np.sqrt(2 / np.pi)
    assert collect_values(df, "p", by="n") == pytest.approx(
        [0.1040880387, 0, None, near_one], abs=1e-10
    )


def test_linear_surrogate_matches_least_squares_on_top_five_features(spark, medium_dir):
    importances = run_reference_sql("feature_importances", medium_dir)
    top_features = list(importances.nsmallest(5, "importance_rank").feature)
    days = pd.read_parquet(f"{medium_dir}/training_days.parquet")[
        [*top_features, "target_race_ef"]
    ]
    days = days[np.isfinite(days).all(axis=1)]
    terms = (
        stored_forest.linear_surrogate(spark, medium_dir).toPandas().set_index("term")
    )
    expected = least_squares(days[top_features], days.target_race_ef)
    np.testing.assert_allclose(
        terms.coefficient[["intercept", *top_features]], expected, rtol=1e-9
    )
    assert set(terms.n_rows) == {len(days)}


@pytest.mark.parametrize("second", ["sprint_7d_ewma", "atl"])
def test_constant_or_collinear_features_yield_null_coefficients(spark, second):
    days_df = spark.createDataFrame(make_training_days(30)).withColumn(
        "atl", col("ctl") * 0.3 + 1
    )
    terms_df = fit_linear_coefficients(days_df, ["ctl", second], "target_race_ef")
    assert (
        collect_values(terms_df, "coefficient", "n_rows", by="term") == [(None, 30)] * 3
    )


def test_linear_leave_one_out_equals_refitting_without_each_row(spark, data_folder):
    days = make_training_days(40).to_pandas()
    days = days[np.isfinite(days.avg_temperature)]
    x = days[["ctl", "atl", "avg_temperature"]].to_numpy()
    y = days.target_decoupling.to_numpy()
    fits = [least_squares(np.delete(x, i, 0), np.delete(y, i)) for i in range(len(y))]
    result_df = statistics.linear_leave_one_out(
        spark, data_folder(training_days=make_training_days(40))
    )
    expected = [fit[0] + fit[1:] @ row for fit, row in zip(fits, x, strict=True)]
    assert collect_values(result_df, "predicted", by="date") == pytest.approx(
        expected, abs=1e-9
    )


def test_leave_one_out_prediction_is_null_when_refit_is_rank_deficient(spark):
    days_df = spark.createDataFrame(make_training_days(8, atl=[5.0] + [1.0] * 7))
    result_df = predict_leave_one_out_linear(
        days_df, ["ctl", "atl"], "target_decoupling"
    )
    assert [p is None for p in collect_values(result_df, "predicted", by="date")] == [
        True
    ] + [False] * 7


@pytest.fixture(scope="module")
def efforts(medium_dir) -> tuple[pd.DataFrame, np.ndarray]:
    """Return work blocks with power and cadence data, and their standardized feature vectors."""
    blocks = run_reference_sql("labelled_blocks", medium_dir).query(
        "status == 1 and duration > 0"
    )
    blocks = blocks.dropna(subset=["avg_power", "cadence"]).sort_values(BLOCK_KEY)
    points = np.column_stack(
        [blocks.intensity, np.log(blocks.duration), blocks.cadence]
    )
    return blocks, (points - points.mean(axis=0)) / points.std(axis=0)


def test_clusters_are_compact_and_blocks_map_to_nearest_centroid(
    spark, medium_dir, warehouse, efforts
):
    blocks, points = efforts
    clustered_df = statistics.cluster_intervals(spark, medium_dir, warehouse.root)
    assignments = clustered_df.toPandas().sort_values(BLOCK_KEY)
    np.testing.assert_allclose(
        assignments[["z_intensity", "z_duration", "z_cadence"]], points, atol=1e-9
    )
    assert (assignments.distance**2).mean() < 0.75

    centroids = (
        warehouse.table("effort_centres").read().toPandas().sort_values("cluster_no")
    )
    assert list(centroids.block_count) == list(
        np.bincount(assignments.cluster_no, minlength=18)
    )
    raw_points, raw_centroids = (
        np.c_[t.intensity, np.log(t.duration), t.cadence] for t in (blocks, centroids)
    )
    distances = np.linalg.norm(
        (raw_points[:, None] - raw_centroids) / raw_points.std(axis=0), axis=2
    )
    np.testing.assert_allclose(assignments.distance, distances.min(axis=1), atol=1e-9)


@pytest.mark.parametrize("kinds", [1, 3])
def test_fewer_than_k_distinct_efforts_get_one_cluster_each(spark, data_folder, kinds):
    blocks = [block(i, 100 + i % kinds, 60) for i in range(6)]
    clustered_df = statistics.cluster_intervals(spark, data_folder(ride_blocks=blocks))
    expected = [(i % kinds, 0, 0) for i in range(6)]
    assert (
        collect_values(
            clustered_df, "cluster_no", "distance", "z_cadence", by="interval_id"
        )
        == expected
    )


def test_refined_centroids_match_ten_kmeans_iterations(spark, medium_dir, efforts):
    blocks, points = efforts
    labels = (
        blocks.dropna(subset="priority").sort_values("priority").interval_label.unique()
    )
    centroids = np.array(
        [points[blocks.interval_label == label].mean(axis=0) for label in labels]
    )
    for _ in range(10):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster_no in np.unique(assignments):
            centroids[cluster_no] = points[assignments == cluster_no].mean(axis=0)

    actual = statistics.refine_interval_labels(spark, medium_dir).toPandas()
    actual = actual.set_index("interval_label").loc[labels]
    np.testing.assert_allclose(
        actual[["z_intensity", "z_duration", "z_cadence"]], centroids, atol=1e-9
    )
    is_unchanged = labels[assignments] == blocks.interval_label
    was_unlabelled = blocks.priority.isna()
    for column, mask in (
        ("block_count", None),
        ("kept_count", is_unchanged),
        ("adopted_count", was_unlabelled),
    ):
        assert list(actual[column]) == list(np.bincount(assignments, mask, len(labels)))


def test_sensor_quantiles_are_within_rank_error_bound(spark, medium_dir):
    channels = ["power", "heart_rate", "cadence"]
    values = (
        run_reference_sql("distinct_samples", medium_dir)
        .melt("athlete_id", channels)
        .dropna()
    )
    values = values.groupby(["athlete_id", "variable"]).value
    rows = recordings.approx_sensor_quantiles(spark, medium_dir).collect()
    assert len(rows) == values.ngroups
    for row in rows:
        group = values.get_group((row.athlete_id, row.channel))
        assert row.value_count == len(group)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (group == estimate).any()
            assert (
                (group < estimate).mean() - 0.005
                <= quantile
                <= (group <= estimate).mean() + 0.005
            )


def test_effort_percentiles_are_within_tolerance_and_monotonic(spark, medium_dir):
    actual = (
        intervals.approx_effort_percentiles(spark, medium_dir)
        .toPandas()
        .sort_values("ef")
    )
    assert (
        len(actual)
        == run_reference_sql("labelled_blocks", medium_dir)
        .query("status == 1")
        .ef.count()
    )
    for _, group in actual.groupby("interval_label"):
        lower_bound = (group.ef.rank(method="min") - 1) / len(group)
        upper_bound = group.ef.rank(method="max") / len(group)
        assert group.standing.between(lower_bound - 0.01, upper_bound + 0.01).all()
        assert group.standing.is_monotonic_increasing


def test_active_athlete_counts_are_within_five_percent(spark, medium_dir):
    activities = run_reference_sql("clean_activities", medium_dir).dropna(subset="date")
    activities["day"] = activities.date.map(lambda date: date.toordinal())
    rows = load.approx_active_athletes(spark, medium_dir).collect()
    assert sum(row.activity_count for row in rows) == len(activities)
    by_category = dict(list(activities.groupby("activity_cat")))
    for row, window_days in product(rows, (7, 28, 42)):
        group = by_category[row.activity_cat]
        age_days = row.date.toordinal() - group.day.to_numpy()
        exact_count = len(
            set(group.athlete_id.to_numpy()[(age_days >= 0) & (age_days < window_days)])
        )
        assert row[f"athletes_{window_days}d"] == pytest.approx(exact_count, rel=0.05)


def test_ordinals_are_consecutive_across_partitions(spark):
    ids_df = spark.range(3_000).select(
        (col("id") * col("id") * col("id") - 10**9).alias("id")
    )
    assert collect_values(with_ordinal(ids_df, "id"), "ordinal", by="id") == list(
        range(3_000)
    )
