"""Test histogram-based forest training and batched explanations on large datasets."""

import cProfile
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark import SparkContext

from paceline.models import bagging, explain, splits, training, validation
from paceline.models.binning import sampled_edges, to_bins
from paceline.models.design import RACE_EFFICIENCY, to_feature_matrix
from paceline.models.forest import Forest
from paceline.models.prediction import predict, predict_out_of_bag
from paceline.models.spec import ForestSpec
from paceline.models.splits import Shard
from paceline.plans import forests
from tests.builders import collect_values, make_training_days
from tests.test_forest_training import assert_same_forest, make_design, r_squared

TINY_FOREST_SPEC = ForestSpec(trees=8, depth=3)


@pytest.fixture
def without_mllib(monkeypatch):
    monkeypatch.delattr(training, "RandomForestRegressor")


@pytest.fixture
def as_if_large(without_mllib, monkeypatch):
    monkeypatch.setattr(training, "MAX_MLLIB_ROWS", 0)


def test_distributed_training_matches_single_shard_training(
    spark, without_mllib, monkeypatch
):
    monkeypatch.setattr(bagging, "HISTOGRAMS_PER_SUM", 3)
    design = make_design(spark, make_training_days(25_000))
    spec = replace(TINY_FOREST_SPEC, depth=5, shard_rows=6_000)
    edges = sampled_edges(design, spec)
    rows = design.rows.select("*", spec.bootstrap_hash())
    rows = rows.toArrow()
    bins = to_bins(to_feature_matrix(rows, len(design.features)), edges)
    single_shard = Shard(
        bins, spec.bins, rows["label"].to_numpy(), rows["row_hash"].to_numpy()
    )
    expected = Forest.from_splits(
        design.features, single_shard.grow(np.arange(8), 5), edges
    )

    shuffled = design.with_rows(design.rows.repartition(3, "label"))
    assert_same_forest(training.fit_forest(shuffled, spec), expected)
    assert_same_forest(
        bagging.fit_bagged_forest(design, spec, edges, side_by_side=5), expected
    )


def test_large_forest_cross_validation_does_not_leak_held_out_data(spark, as_if_large):
    def get_predictions(**overrides: np.ndarray) -> list[float]:
        days_with_folds = make_training_days(90, fold=np.arange(90) % 2, **overrides)
        design = make_design(spark, days_with_folds, carried=["fold"])
        return collect_values(
            validation.cross_validate(design, TINY_FOREST_SPEC), "predicted", by="date"
        )

    days = make_training_days(90)
    others_in_fold = (np.arange(90) % 2 == 0) & (np.arange(90) > 0)
    perturbed = {
        n: days[n].to_numpy() + 30 * others_in_fold for n in ("ctl", RACE_EFFICIENCY)
    }
    before = get_predictions()
    after = get_predictions(**perturbed)
    assert after[0] == before[0] and after[1] != pytest.approx(before[1])


def test_large_forest_distinguishes_missing_from_high_values(spark, as_if_large):
    is_missing = np.arange(200) % 3 == 0
    fatigue = np.where(is_missing, np.nan, np.arange(200.0))
    design = make_design(
        spark, make_training_days(200, atl=fatigue, target_race_ef=1.1 + is_missing)
    )
    pdf = predict(design, training.fit_forest(design, TINY_FOREST_SPEC)).toPandas()
    assert list(pdf.predicted) == pytest.approx(list(pdf.actual))
    assert pdf.predicted.between(pdf.actual.min(), pdf.actual.max()).all()


def test_trees_can_stop_at_different_depths(spark):
    design = make_design(
        spark, make_training_days(4, target_race_ef=[1.0, 1.0, 1.0, 2.0])
    )
    forest = bagging.fit_bagged_forest(design, replace(TINY_FOREST_SPEC, trees=40))
    assert len(forest.roots) == 40 and 0 < (forest.feature[forest.roots] < 0).sum() < 40
    assert set(forest.prediction[forest.feature < 0]) == {1, 2}


def test_efficiency_report_on_large_table(spark, warehouse, as_if_large):
    days = spark.createDataFrame(make_training_days(300))
    pdf = forests.report_efficiency(days, warehouse, TINY_FOREST_SPEC).toPandas()
    assert list(pdf.sort_values("importance_rank").feature[:2]) == [
        "ctl",
        "tempo_7d_ewma",
    ]
    assert pdf.importance.sum() == pytest.approx(1)
    assert (pdf.n_rows == 300).all() and (pdf.r2 > 0.8).all()


def test_compares_feature_sets_on_large_table(spark, as_if_large):
    design = make_design(spark, make_training_days(300))
    feature_sets = {"load": ("ctl",), "full": design.features}
    pdf = validation.compare_feature_sets(
        design, feature_sets, TINY_FOREST_SPEC
    ).toPandas()
    assert pdf.n_rows.sum() == 300
    assert (pdf.load_r2 > 0.3).all() and (pdf.full_r2 > pdf.load_r2 + 0.05).all()


def test_shuffled_kfold_predicts_every_row_of_large_table(spark, as_if_large):
    design = validation.with_shuffled_folds(
        make_design(spark, make_training_days(300)), TINY_FOREST_SPEC.seed
    )
    pdf = validation.cross_validate(design, TINY_FOREST_SPEC).toPandas()
    assert len(pdf) == 300 and set(pdf.fold) == set(range(5))
    assert r_squared(pdf) > 0.8


def test_fits_efficiency_model_on_long_history(spark, small_dir, as_if_large):
    pdf = forests.efficiency_from_history(spark, small_dir).toPandas()
    assert pdf.predicted.between(pdf.actual.min(), pdf.actual.max()).all()
    assert r_squared(pdf) > 0


def test_long_history_shuffles_fewer_histograms_than_shards(
    spark, small_dir, shuffled_per_tree, monkeypatch
):
    spec = replace(TINY_FOREST_SPEC, depth=1, shard_rows=1)
    monkeypatch.setattr(training, "fit_forest", partial(training.fit_forest, spec=spec))
    num_shards = forests.efficiency_from_history(spark, small_dir).count()
    assert max(shuffled_per_tree) <= num_shards / 8 + 2 < num_shards / 2


def test_fits_every_tree_on_full_size_bootstrap_of_large_table(
    spark, data_folder, warehouse, without_mllib
):
    folder = data_folder(training_days=make_training_days(12_000))
    pdf = forests.fit_forest(spark, folder, warehouse.root).toPandas()
    forest = Forest.load(warehouse.table("efficiency_forest"))
    assert (len(forest.roots), forest.depth, len(pdf)) == (500, 6, 12_000)
    assert forest.cover[forest.roots].mean() == pytest.approx(12_000, rel=0.005)
    assert r_squared(pdf) > 0.9


@pytest.mark.parametrize(("shards", "parts"), [(1, 1), (3, 2), (16, 2), (17, 4)])
def test_training_partition_count_aligns_with_core_count(
    spark, shuffled_per_tree, shards, parts
):
    design = make_design(spark, make_training_days(10 * shards))
    spec = replace(TINY_FOREST_SPEC, depth=1)
    sharded = training.fit_forest(design, replace(spec, shard_rows=10))
    assert shuffled_per_tree == [parts]
    assert_same_forest(sharded, training.fit_forest(design, spec))


def test_explain_rows_limits_batch_size(spark, monkeypatch):
    class BatchSizeCheckingExplainer(explain.Explainer):
        def shapley_values(self, values: np.ndarray) -> np.ndarray:
            if len(values) > 2_500:
                raise ValueError("A batch is too long")
            return super().shapley_values(values)

    monkeypatch.setattr(explain, "Explainer", BatchSizeCheckingExplainer)
    monkeypatch.setattr(explain, "in_tasks_of", lambda df, *_: df.coalesce(1))
    design = make_design(spark, make_training_days(6_000), carried=["ctl"])
    pdf = explain.explain_rows(
        design, bagging.fit_bagged_forest(design, TINY_FOREST_SPEC)
    ).toPandas()
    assert len(pdf) == 6_000
    assert list(pdf.impacts.map(sum) + pdf.base_value) == pytest.approx(
        list(pdf.predicted)
    )
    assert list(pdf.feature_values.str[design.features.index("ctl")]) == list(pdf.ctl)


@pytest.mark.parametrize("bin_count", [4, 16, 256])
def test_small_sample_builds_all_feature_histograms_in_one_pass(bin_count):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, bin_count, (79, 500), np.uint8)
    labels = rng.random(500)
    shard = Shard(bins, bin_count, labels, np.arange(500))
    draws = shard.draw(np.arange(1))
    with cProfile.Profile() as profile:
        (sums,) = shard.histograms(draws, draws.node[:1])

    cumulative_mask = bins[:, None, draws.row] <= np.arange(bin_count)[:, None]
    np.testing.assert_array_equal(sums.real, cumulative_mask @ draws.weight)
    np.testing.assert_allclose(
        sums.imag, cumulative_mask @ (draws.weight * labels[draws.row]), 1e-12
    )
    assert (
        sum(call.callcount for call in profile.getstats() if "'at'" in str(call.code))
        == 1
    )


@pytest.fixture
def shuffled_per_tree(as_if_large, monkeypatch) -> list[int]:
    """Record the maximum histograms shuffled per tree at each level, simulating two cores."""
    counts, choose_splits = [], bagging._choose_splits

    def spy_choose_splits(histograms_df, *args):
        counts.append(
            max(
                collect_values(
                    histograms_df.groupBy("tree").count(), "count", by="tree"
                )
            )
        )
        return choose_splits(histograms_df, *args)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(bagging, "_choose_splits", spy_choose_splits)
    return counts


def test_each_fold_aggregates_shard_histograms_before_shuffle(spark, shuffled_per_tree):
    design = make_design(
        spark, make_training_days(200, fold=np.arange(200) % 5), carried=["fold"]
    )
    assert (
        validation.cross_validate(
            design, replace(TINY_FOREST_SPEC, depth=1, shard_rows=20)
        ).count()
        == 200
    )
    assert shuffled_per_tree == [1] * 5


def test_bootstrap_counts_match_reference_with_few_binary_searches(monkeypatch):
    def compute_reference_count(row_hash: int, tree: int) -> int:
        mixed = (row_hash + tree * 0x9E3779B97F4A7C15) % 2**64
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
        return sum(
            threshold < mixed for threshold in splits._POISSON_THRESHOLDS.tolist()
        )

    def spy_searchsorted(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
        search_sizes.append(values.size)
        return thresholds.searchsorted(values)

    search_sizes = []
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    monkeypatch.setattr(np, "searchsorted", spy_searchsorted)
    counts = splits.compute_bootstrap_counts(hashes, np.array([0, 499]))
    assert counts.tolist() == [
        [compute_reference_count(h, tree) for h in hashes.tolist()] for tree in (0, 499)
    ]
    assert sum(search_sizes) < counts.size / 100


def test_prediction_limits_batch_size(spark):
    class BatchSizeCheckingForest(Forest):
        def tree_predictions(self, values: np.ndarray) -> np.ndarray:
            if len(values) > 2_500:
                raise ValueError("A batch is too long")
            return super().tree_predictions(values)

    design = make_design(spark, make_training_days(6_000))
    design = design.with_rows(design.rows.coalesce(1))
    forest = BatchSizeCheckingForest(
        **vars(bagging.fit_bagged_forest(design, TINY_FOREST_SPEC))
    )
    for predictions in (
        predict(design, forest),
        predict_out_of_bag(design, forest, TINY_FOREST_SPEC),
    ):
        pdf = predictions.toPandas()
        assert len(pdf) == 6_000 and r_squared(pdf) > 0.8
