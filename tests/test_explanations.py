"""Tests for SHAP attributions against brute-force Shapley values over all feature subsets."""

from itertools import combinations
from math import comb
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paceline.models import explain
from paceline.models.forest import Forest
from paceline.models.shapley import Explainer, base_value
from paceline.plans import forests, stored_forest
from paceline.schemas import DAY_KEY
from tests.builders import collect_values, make_training_days


def random_forest(rng, n_features: int, max_depth: int) -> Forest:
    """Build a forest of unbalanced trees that repeatedly split on the same few features."""
    nodes = []

    def build_subtree(tree_id: int, slot: int) -> int:
        feature, cover = -1, rng.integers(1, 50)
        if slot < 2 ** max_depth and rng.random() < 0.8:
            feature = rng.integers(n_features)
            cover = build_subtree(tree_id, 2 * slot) + build_subtree(
                tree_id, 2 * slot + 1
            )
        nodes.append(
            (tree_id << 32 | slot, feature, rng.integers(4) / 1, cover, rng.normal())
        )
        return cover

    for tree_id in range(3):
        build_subtree(tree_id, 1)
    return Forest(tuple("abcde"[:n_features]), *map(np.array, zip(*sorted(nodes))))


def worth(forest: Forest, row: np.ndarray, coalition: set[int]) -> float:
    left_children = forest.left

    def expected_value(node: int) -> float:
        feature = forest.feature[node]
        children = [left_children[node], left_children[node] + 1]
        if feature < 0:
            return forest.prediction[node]
        if feature in coalition:
            return expected_value(
                children[0] if row[feature] <= forest.split_at[node] else children[1]
            )
        return (
            sum(expected_value(child) * forest.cover[child] for child in children)
            / forest.cover[node]
        )

    return np.mean([expected_value(root) for root in forest.roots])


@given(seed=st.integers(0, 10**6), features=st.integers(1, 5), depth=st.integers(0, 7))
@settings(max_examples=40, deadline=None, derandomize=True)
def test_shap_values_match_brute_force(seed, features, depth):
    rng = np.random.default_rng(seed)
    forest = random_forest(rng, features, depth)
    rows = rng.choice([0, 1, 1.5, 3, 9, np.nan], (2, features))
    explainer = Explainer(forest)
    shap_values = explainer.shapley_values(rows)

    lookup_shap_values = explainer.shapley_values(np.tile(rows, (70, 1)))
    np.testing.assert_allclose(
        lookup_shap_values, np.tile(shap_values, (70, 1)), rtol=0, atol=1e-12
    )
    assert base_value(forest) == pytest.approx(worth(forest, rows[0], set()))
    predictions = forest.tree_predictions(rows).mean(axis=0)
    assert base_value(forest) + shap_values.sum(axis=1) == pytest.approx(predictions)
    for (row_index, feature), shap_value in np.ndenumerate(shap_values):
        other_features, row = set(range(features)) - {feature}, rows[row_index]
        expected = sum(
            (
                worth(forest, row, {*coalition, feature})
                - worth(forest, row, set(coalition))
            )
            / (features * comb(features - 1, size))
            for size in range(features)
            for coalition in combinations(other_features, size)
        )
        assert shap_value == pytest.approx(expected, abs=1e-11)


@pytest.fixture(scope="module")
def attributions(spark, medium_dir) -> pd.DataFrame:
    return stored_forest.shap_values(spark, medium_dir).toPandas()


def test_shap_values_and_base_value_sum_to_stored_forest_predictions(
    spark, medium_dir, attributions
):
    predictions_pdf = (
        stored_forest.forest_predictions(spark, medium_dir).dropna().toPandas()
    )
    by_day = attributions.groupby(DAY_KEY)
    assert (by_day.size() == 79).all()
    totals = by_day.impact.sum() + by_day.base_value.first()
    np.testing.assert_allclose(
        totals, predictions_pdf.sort_values(DAY_KEY).predicted, rtol=0, atol=1e-12
    )


def test_summary_lists_top_15_features_by_mean_abs_shap(
    spark, medium_dir, attributions
):
    summary_pdf = (
        stored_forest.shap_summary(spark, medium_dir).toPandas().sort_values("place")
    )
    mean_abs_shap = (
        attributions.impact.abs().groupby(attributions.feature).mean().nlargest(15)
    )
    assert list(summary_pdf.feature) == list(mean_abs_shap.index)
    for row in summary_pdf.itertuples():
        feature_pdf = attributions[attributions.feature == row.feature]
        expected = (
            mean_abs_shap[row.feature],
            feature_pdf.impact.min(),
            feature_pdf.impact.corr(feature_pdf.feature_value),
        )
        assert (row.mean_abs_impact, row.min_impact, row.direction) == pytest.approx(
            expected
        )


def test_adaptive_sampling_converges_within_tolerance(
    spark, medium_dir, attributions, monkeypatch
):
    monkeypatch.setattr(explain, "FIRST_SAMPLE_ROWS", 28)
    estimates_pdf = (
        stored_forest.approx_shap_summary(spark, medium_dir)
        .toPandas()
        .set_index("feature")
    )
    expected = attributions.impact.abs().groupby(attributions.feature).mean()
    assert (estimates_pdf.n_rows == len(attributions) / 79).all()
    assert (
        (estimates_pdf.mean_abs_impact - expected).abs() <= 0.05 * expected.max()
    ).all()
    assert (estimates_pdf.mean_abs_impact[expected == 0] == 0).all()


def test_handles_pruned_nodes_and_null_split_thresholds(spark, data_folder):
    nodes = [
        (1, "form", None, 4, 9.0),
        (2, None, 50.0, 3, 1.0),
        (3, None, None, 1, 5.0),
        (4, None, None, 2, 70.0),
        (5, None, None, 1, 80.0),
    ]
    columns = ("slot", "feature", "split_at", "cover", "prediction")
    nodes = [
        dict(zip(columns, node, strict=True), tree_no=3, impurity=0.0) for node in nodes
    ]
    data_dir = data_folder(forest_nodes=nodes, training_days=make_training_days(3))
    assert set(
        stored_forest.forest_predictions(spark, data_dir).toPandas().predicted
    ) == {5}
    shap_pdf = stored_forest.shap_values(spark, data_dir).toPandas()
    assert set(shap_pdf.base_value) == {2} and set(shap_pdf.impact) == {0}


def test_fitted_forest_assigns_zero_shap_to_constant_features(spark, data_folder):
    data_dir = data_folder(training_days=make_training_days(60))
    shap_pdf = forests.explain_fitted_forest(spark, data_dir).toPandas()
    assert shap_pdf.base_value.nunique() == 1 and "start_hour" not in set(
        shap_pdf.feature
    )
    mean_abs_shap = shap_pdf.impact.abs().groupby(shap_pdf.feature).mean()
    assert mean_abs_shap.idxmax() == "ctl" and mean_abs_shap["sprint_7d_ewma"] == 0
    predicted = shap_pdf.groupby("date").predicted.first()
    assert (
        np.corrcoef(predicted, make_training_days(60)["target_decoupling"])[0, 1] > 0.95
    )


@pytest.mark.parametrize(
    ("job", "model", "validation"),
    [
        (forests.decoupling_report, "decoupling", forests.leave_one_out_predictions),
        (forests.efficiency_report, "efficiency", forests.kfold_predictions),
    ],
)
def test_report_matches_cross_validation_and_exports(
    spark, data_folder, warehouse, job, model, validation
):
    data_dir = data_folder(training_days=make_training_days(70))
    report_pdf = (
        job(spark, data_dir, warehouse.root).toPandas().sort_values("importance_rank")
    )
    assert (
        report_pdf.importance.sum() == pytest.approx(1)
        and report_pdf.importance.is_monotonic_decreasing
    )
    assert (report_pdf.feature.iloc[0], report_pdf.significance.iloc[0]) == (
        "ctl",
        "***",
    )

    cv_pdf = validation(spark, data_dir).toPandas()
    assert report_pdf.mae.to_numpy() == pytest.approx(
        (cv_pdf.actual - cv_pdf.predicted).abs().mean()
    )
    model_warehouse = warehouse.within(model)
    assert (
        model_warehouse.table("predictions").read().first().lowest
        == cv_pdf.actual.min()
    )
    assert model_warehouse.table("prediction_preview").read().count() == 20

    part_files = Path(model_warehouse.table("attributions").folders()[0]).glob("*.csv")
    exported_pdf = pd.concat(
        pd.read_csv(part_file, sep=";") for part_file in part_files
    )
    assert list(exported_pdf) == ["Feature", "Impact", "Feature_Value"]
    mean_abs_shap = exported_pdf.Impact.abs().groupby(exported_pdf.Feature).mean()
    assert list(report_pdf.mean_abs_shap) == pytest.approx(
        list(mean_abs_shap[report_pdf.feature])
    )
    if model == "efficiency":
        assert list(report_pdf.coefficient.notna()) == [True] * 5 + [False]
        assert report_pdf.coefficient.iloc[0] == pytest.approx(0.01, abs=0.002)


@pytest.mark.parametrize("job", [forests.decoupling_report, forests.efficiency_report])
def test_report_is_empty_with_too_few_rows(spark, data_folder, job):
    assert job(spark, data_folder(training_days=make_training_days(4))).isEmpty()


def test_decoupling_importances_are_zero_when_forest_has_no_splits(spark, data_folder):
    data_dir = data_folder(
        training_days=make_training_days(8, target_decoupling=[2.0] * 8)
    )
    assert (
        collect_values(
            forests.decoupling_report(spark, data_dir), "importance", by="feature"
        )
        == [0] * 5
    )
