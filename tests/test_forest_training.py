"""Test forest training against a brute-force learner, for consistency and on held-out rows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paceline.models import bagging, training, validation
from paceline.models.design import RACE_EFFICIENCY, DesignMatrix
from paceline.models.explain import compute_feature_importances
from paceline.models.forest import Forest
from paceline.models.prediction import predict
from paceline.models.spec import ForestSpec
from paceline.models.splits import Shard, compute_bootstrap_counts
from paceline.plans import forests
from paceline.schemas import FOREST_NODES
from paceline.sources.tables import InputTables
from tests.builders import collect_values, make_training_days

SMALL_FOREST_SPEC = ForestSpec(trees=40, depth=4)


def make_design(spark, days: pa.Table, **options) -> DesignMatrix:
    return DesignMatrix.of(spark.createDataFrame(days), RACE_EFFICIENCY, **options)


def r_squared(pdf) -> float:
    return 1 - ((pdf.actual - pdf.predicted) ** 2).mean() / pdf.actual.var(ddof=0)


def assert_same_forest(actual: Forest, expected: Forest) -> None:
    assert actual.features == expected.features
    for name in ("node", "feature", "split_at", "cover"):
        np.testing.assert_array_equal(getattr(actual, name), getattr(expected, name))
    np.testing.assert_allclose(actual.prediction, expected.prediction, rtol=1e-10)


@given(seed=st.integers(0, 10**6), num_rows=st.integers(1, 300))
@settings(max_examples=40, deadline=None, derandomize=True)
def test_splits_match_exhaustive_search(seed, num_rows):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 4, (3, num_rows), np.uint8)
    labels = rng.integers(1, 5, num_rows) / 3
    shard = Shard(bins, 4, labels, rng.integers(-(2**63), 2**63, num_rows))
    edges = np.tile(np.arange(3.0), (3, 1))
    forest = Forest.from_splits("abc", shard.grow(np.arange(3), depth=3), edges)

    def sse(weights: np.ndarray) -> float:
        return weights @ (labels - weights @ labels / max(weights.sum(), 1)) ** 2

    def split_sse(weights: np.ndarray, feature: int, edge: float) -> float:
        return sse(weights * (bins[feature] <= edge)) + sse(
            weights * (bins[feature] > edge)
        )

    def check_subtree(idx: int, weights: np.ndarray, remaining_depth: int) -> None:
        assert forest.cover[idx] == weights.sum()
        assert forest.prediction[idx] == pytest.approx(
            np.average(labels, weights=weights)
        )
        min_sse = min(
            split_sse(weights, feature, edge) for feature, edge in np.ndindex(3, 3)
        )
        if forest.feature[idx] < 0:
            assert remaining_depth == 0 or min_sse == pytest.approx(sse(weights))
            return
        assert split_sse(
            weights, forest.feature[idx], forest.split_at[idx]
        ) == pytest.approx(min_sse)
        left_mask = bins[forest.feature[idx]] <= forest.split_at[idx]
        check_subtree(forest.left[idx], weights * left_mask, remaining_depth - 1)
        check_subtree(forest.left[idx] + 1, weights * ~left_mask, remaining_depth - 1)

    bootstrap_counts = compute_bootstrap_counts(shard.row_hashes, forest.trees)
    for root, weights in zip(forest.roots, bootstrap_counts, strict=True):
        check_subtree(root, weights, 3)


def test_bootstrap_samples_are_independent_and_match_dataset_size():
    counts = compute_bootstrap_counts(np.arange(20_000), np.arange(20))
    assert counts.mean() == pytest.approx(1, abs=0.01)
    assert (counts == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert np.abs(np.corrcoef(counts) - np.eye(20)).max() < 0.04


def test_multi_shard_forest_matches_single_shard(spark, monkeypatch):
    monkeypatch.setattr(bagging, "HISTOGRAMS_PER_SUM", 3)
    design = make_design(spark, make_training_days(300))
    spec = ForestSpec(trees=16, depth=4)
    shuffled = design.with_rows(design.rows.repartition(3, "label"))
    sharded = bagging.fit_bagged_forest(shuffled, replace(spec, shard_rows=70))
    assert_same_forest(sharded, bagging.fit_bagged_forest(design, spec))
    assert len(sharded.roots) == 16


def test_pooled_forest_is_independent_of_row_order(spark):
    design = make_design(spark, make_training_days(300))
    spec = replace(SMALL_FOREST_SPEC, shard_rows=120)
    shuffled = design.with_rows(design.rows.repartition(3, "label"))
    assert_same_forest(
        training.fit_forest(shuffled, spec), training.fit_forest(design, spec)
    )


@pytest.mark.parametrize("fit", [training.fit_forest, bagging.fit_bagged_forest])
def test_fits_all_trees_with_only_two_rows(spark, fit):
    days = make_training_days(2, target_race_ef=[1.0, 2.0])
    forest = fit(make_design(spark, days), ForestSpec(depth=1))
    assert len(forest.roots) == 500 and forest.cover.min() >= 1
    assert (forest.prediction.min(), forest.prediction.max()) == (1, 2)


def test_missingness_can_predict_target(spark):
    is_missing = np.arange(60) % 2 == 0
    days = make_training_days(
        60, atl=np.where(is_missing, np.nan, 50.0), target_race_ef=1.0 + is_missing
    )
    design = make_design(spark, days)
    pdf = predict(design, training.fit_forest(design, SMALL_FOREST_SPEC)).toPandas()
    assert list(pdf.predicted) == pytest.approx(list(pdf.actual))


def test_save_load_round_trip_preserves_forest_and_importances(spark, warehouse):
    forest = training.fit_forest(
        make_design(spark, make_training_days(200)), SMALL_FOREST_SPEC
    )
    table = warehouse.table("forest")
    forest.save(table)
    assert_same_forest(Forest.load(table), forest)

    nodes = spark.read.schema(FOREST_NODES).parquet(f"{table.folders()[0]}/nodes")
    importances = compute_feature_importances(nodes)
    ranked = dict(
        collect_values(importances, "feature", "importance", by="importance_rank")
    )
    assert list(ranked)[:2] == ["ctl", "tempo_7d_ewma"]
    assert [ranked.get(name, 0) for name in forest.features] == pytest.approx(
        forest.importances()
    )


def test_leave_one_out_does_not_leak_held_out_target(spark):
    def get_predictions(targets: np.ndarray) -> list[float]:
        design = make_design(spark, make_training_days(80, target_race_ef=targets))
        return collect_values(
            validation.leave_one_out(design, SMALL_FOREST_SPEC), "predicted", by="date"
        )

    targets = make_training_days(80)[RACE_EFFICIENCY].to_numpy()
    before = get_predictions(targets)
    after = get_predictions(targets + 50 * (np.arange(80) == 0))
    assert after[0] == pytest.approx(before[0], abs=1e-12)
    assert all(a != b for a, b in zip(after[1:], before[1:], strict=True))


def test_cross_validation_with_custom_folds_does_not_leak_held_out_data(spark):
    def get_predictions(**overrides: np.ndarray) -> list[tuple]:
        days_with_folds = make_training_days(
            90, fold=np.arange(90) % 3 * 4, **overrides
        )
        design = make_design(spark, days_with_folds, carried=["fold"])
        return collect_values(
            validation.cross_validate(design, SMALL_FOREST_SPEC),
            "predicted",
            "baseline",
            by="date",
        )

    days = make_training_days(90)
    others_in_fold = (np.arange(90) % 3 == 0) & (np.arange(90) > 0)
    perturbed = {
        n: days[n].to_numpy() + 30 * others_in_fold for n in ("ctl", RACE_EFFICIENCY)
    }
    before = get_predictions()
    after = get_predictions(**perturbed)
    assert after[0] == pytest.approx(before[0], abs=1e-12)
    assert after[1] != pytest.approx(before[1])


@pytest.mark.parametrize(
    ("job", "least_r2"),
    [
        (forests.fit_forest, 0.8),
        (forests.kfold_predictions, 0.6),
        (forests.leave_one_out_predictions, 0.5),
    ],
)
def test_accuracy_on_medium_dataset(spark, medium_dir, job, least_r2):
    pdf = job(spark, medium_dir).toPandas()
    assert not pdf.duplicated(["athlete_id", "date"]).any()
    assert pdf.predicted.between(pdf.actual.min(), pdf.actual.max()).all()
    assert r_squared(pdf.dropna()) > least_r2
    if "fold" in pdf:
        assert pdf.fold.value_counts(normalize=True).between(0.15, 0.25).all()


def test_forward_validation_holds_out_latest_20_percent_per_athlete(spark, data_folder):
    days = make_training_days(198)
    pdf = forests.forward_validation(spark, data_folder(training_days=days)).toPandas()
    for athlete_id, group in days.to_pandas().groupby("athlete_id"):
        held_out = pdf[pdf.athlete_id == athlete_id]
        train_size = len(group) - len(group) // 5
        assert sorted(held_out.date) == list(group.date[train_size:])
        assert held_out.baseline.to_numpy() == pytest.approx(
            group[RACE_EFFICIENCY][:train_size].mean()
        )
    assert r_squared(pdf) > 0.8


def test_unseen_athlete_validation_assigns_folds_by_athlete_id(spark, data_folder):
    folder = data_folder(training_days=make_training_days(140, athletes=7))
    pdf = forests.unseen_athlete_validation(spark, folder).toPandas()
    assert len(pdf) == 140 and (pdf.fold == pdf.athlete_id // 10 % 5).all()
    for fold, group in pdf.groupby("fold"):
        assert group.baseline.to_numpy() == pytest.approx(
            pdf.actual[pdf.fold != fold].mean()
        )
    assert r_squared(pdf) > 0.8


def test_unseen_athlete_validation_accepts_custom_fold_column(spark, data_folder):
    folder = data_folder(training_days=make_training_days(30, club=np.arange(30) // 15))
    df = forests.unseen_athlete_validation(spark, folder, fold_column="club")
    assert collect_values(df, "fold", by="date") == [0] * 15 + [1] * 15


def test_per_athlete_forest_is_independent_of_other_athletes(spark, data_folder):
    athlete_days = make_training_days(120, athletes=1)
    constant_target_days = make_training_days(
        10, athlete_id=[1] * 10, target_race_ef=[1.3] * 10
    )
    short_history = make_training_days(9, athlete_id=[2] * 9)
    combined, isolated = (
        sorted(
            forests.athlete_forests(spark, data_folder(training_days=days)).collect()
        )
        for days in (
            pa.concat_tables([constant_target_days, athlete_days, short_history]),
            athlete_days,
        )
    )
    assert [row.top_feature for row in combined] == ["ctl", None]
    assert combined[:1] == isolated and isolated[0].mae < isolated[0].baseline_mae / 2
    assert combined[1].r2 is None


def test_rejects_forest_too_large_to_send_to_executors():
    with pytest.raises(ValueError, match="nodes"):
        ForestSpec(depth=20)


def test_rejects_too_many_folds(spark):
    design = make_design(
        spark, make_training_days(40, fold=np.arange(40)), carried=["fold"]
    )
    with pytest.raises(ValueError, match="folds"):
        validation.cross_validate(design)


def test_pooled_and_bagged_forests_have_similar_holdout_accuracy(spark, medium_dir):
    design = DesignMatrix.of(
        InputTables(spark, medium_dir).training_days, RACE_EFFICIENCY
    ).labelled()
    train, holdout = (
        design.with_rows(design.rows.where(f"day(date) % 2 = {n}")) for n in (0, 1)
    )
    pooled_r2, bagged_r2 = (
        r_squared(predict(holdout, fit(train, SMALL_FOREST_SPEC)).toPandas())
        for fit in (training.fit_forest, bagging.fit_bagged_forest)
    )
    assert bagged_r2 == pytest.approx(pooled_r2, abs=0.04)
