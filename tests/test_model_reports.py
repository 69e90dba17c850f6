"""Tests for design matrices, error metrics and what-if curves against hand-computed values."""

import math

import numpy as np
import pandas as pd
import pytest

from paceline.plans import forests, statistics, stored_forest
from paceline.streaming.errors import stream_model_errors
from tests.builders import collect_values, make_training_days


def make_node_rows(*nodes: tuple) -> list[dict]:
    columns = ("slot", "feature", "split_at", "cover", "prediction")
    return [dict(zip(columns, node, strict=True), tree_no=0) for node in nodes]


# Predicts 1 for ctl <= 10, 2 for 10 < ctl <= 20, and 5 for larger or missing values.
STEP_TREE_NODES = make_node_rows(
    (1, "ctl", 10.0, 3, 8 / 3),
    (2, None, None, 1, 1.0),
    (3, "ctl", 20.0, 2, 3.5),
    (6, None, None, 1, 2.0),
    (7, None, None, 1, 5.0),
)


def test_design_matrix_sorts_features_by_name_and_nulls_non_finite_values(
    spark, data_folder
):
    days = make_training_days(
        2,
        atl=[1.0, math.inf],
        avg_temperature=[math.nan, 2.0],
        ctl=[3.0, None],
        start_hour=[7, 8],
        tempo_7d_ewma=[4.0, 5.0],
        target_decoupling=[-math.inf, 0.0],
        target_race_ef=[1.5, None],
    )
    matrix_df = statistics.design_matrix(spark, data_folder(training_days=days))
    assert collect_values(
        matrix_df, "target", "label", "features", "missing_count", by="date"
    ) == [
        ("target_race_ef", 1.5, [1, None, 3, 0, 7, 4], 1),
        ("target_decoupling", 0, [None, 2, None, 0, 5], 2),
    ]


def test_correlations_are_per_athlete_and_average_tied_ranks(spark, data_folder):
    days = make_training_days(
        6,
        athlete_id=[1, 1, 1, 1, 2, 2],
        ctl=[1.0, 2.0, 2.0, 3.0, 9.0, 0.0],
        atl=[4.0, 3.0, 2.0, 1.0, 0.0, 9.0],
        target_race_ef=[1.0, 2.0, 3.0, 4.0, 0.0, 9.0],
    )
    rows = statistics.athlete_correlations(
        spark, data_folder(training_days=days)
    ).collect()
    actual = {row[:2]: row[2:] for row in rows}
    # With two degrees of freedom, the p-value is 1 - |r|.
    assert actual[1, "ctl"] == (
        4,
        pytest.approx(0.9**0.5),
        pytest.approx(1 - 0.9**0.5),
        "n.s.",
    )
    assert actual[1, "atl"] == (4, -1, 0, "***")
    assert (
        actual[1, "sprint_7d_ewma"]
        == actual[1, "avg_temperature"]
        == (4, None, None, "n.s.")
    )
    assert actual[2, "ctl"] == (2, None, None, "n.s.")


def test_error_metrics_are_pooled_over_rows_and_tracked_by_month(
    spark, data_folder, warehouse
):
    days = make_training_days(
        5,
        athlete_id=[1, 1, 1, 2, 2],
        date=pd.to_datetime(
            ["2024-01-29", "2024-01-30", *["2024-01-31"] * 2, "2024-02-01"]
        ).date,
        ctl=[10.0, 20.0, math.nan, 5.0, 15.0],
        target_race_ef=[1.0, 2.0, 3.0, 2.0, math.nan],
    )
    data_dir = data_folder(training_days=days, forest_nodes=STEP_TREE_NODES)
    multi_day, single_day = sorted(
        stored_forest.regression_metrics(spark, data_dir).collect()
    )
    assert multi_day[1:] == pytest.approx((3, 2 / 3, -1, 1, 5, 3 / 4, -1.5))
    assert single_day[1:6] == (1, 1, None, 1, 2)

    months = sorted(stream_model_errors(spark, data_dir, warehouse.root).collect())
    assert [month[1:] for month in months] == [
        (4, 9 / 4, 4, 3 / 4, 1 / 4),
        (1, 2, 0, None, None),
    ]
    predictions_table = warehouse.within("live_errors").table("predictions")
    assert all("-append-" in folder for folder in predictions_table.folders())


def test_shap_direction_is_null_when_impact_varies_only_by_rounding_error(
    spark, data_folder
):
    # High atl adds 0.7 in both subtrees of the root, and every day is below the atl threshold.
    nodes = make_node_rows(
        (1, "ctl", 55.0, 21, 0.0),
        (2, "atl", 500.0, 7, 0.0),
        (3, "atl", 500.0, 14, 0.0),
        (4, None, None, 3, 0.1),
        (5, None, None, 4, 0.8),
        (6, None, None, 6, 1.3),
        (7, None, None, 8, 2.0),
    )
    data_dir = data_folder(training_days=make_training_days(40), forest_nodes=nodes)
    summary = {
        row.feature: row
        for row in stored_forest.shap_summary(spark, data_dir).collect()
    }
    assert (
        summary["atl"].mean_abs_impact == pytest.approx(0.4)
        and summary["atl"].direction is None
    )
    assert summary["ctl"].direction > 0.8


def test_what_if_curves_set_one_feature_to_each_decile(spark, data_folder):
    fitness = np.array([4.0, 8.0, 8.0, 12.0, 16.0, 30.0, math.nan])
    days = make_training_days(
        7, athletes=2, ctl=fitness, target_race_ef=np.nan_to_num(1 + fitness / 2)
    )
    data_dir = data_folder(training_days=days, forest_nodes=STEP_TREE_NODES)
    rows = sorted(stored_forest.what_if_curves(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (a, "ctl", p) for a in (0, 10) for p in range(11)
    ]
    assert [row.slider_value for row in rows] == [
        4,
        4,
        8,
        8,
        8,
        8,
        12,
        12,
        16,
        16,
        30,
    ] * 2
    assert [row.forest_ef for row in rows] == [1, 1, 1, 1, 1, 1, 2, 2, 2, 2, 5] * 2
    assert [row.linear_ef for row in rows] == pytest.approx(
        [1 + r.slider_value / 2 for r in rows]
    )
    assert {row.n_days for row in rows} == {3}

    constant_dir = data_folder(
        training_days=make_training_days(3, ctl=[15.0] * 3),
        forest_nodes=STEP_TREE_NODES,
    )
    curves_df = stored_forest.what_if_curves(spark, constant_dir)
    assert set(collect_values(curves_df, "forest_ef", "linear_ef", by="position")) == {
        (2, None)
    }


def test_what_if_curves_hold_other_features_fixed(spark, small_dir):
    days = pd.read_parquet(f"{small_dir}/training_days.parquet")
    nodes = pd.read_parquet(f"{small_dir}/forest_nodes.parquet").set_index(
        ["tree_no", "slot"]
    )
    nodes = nodes.to_dict("index")
    slopes = dict(
        stored_forest.linear_surrogate(spark, small_dir).drop("n_rows").collect()
    )
    intercept = slopes.pop("intercept")
    valid_days = days[np.isfinite(days[[*slopes, "target_race_ef"]]).all(axis=1)]

    def predict_tree(tree_no: int, day: dict, slot: int = 1) -> float:
        while feature := (node := nodes[tree_no, slot])["feature"]:
            slot = 2 * slot + (not -math.inf < day[feature] <= node["split_at"])
        return node["prediction"]

    rows = stored_forest.what_if_curves(spark, small_dir).collect()
    assert len(rows) == valid_days.athlete_id.nunique() * 5 * 11
    for row in sorted(rows)[::7]:
        sorted_values = sorted(valid_days[row.feature])
        assert (
            row.slider_value
            == sorted_values[(len(sorted_values) - 1) * row.position // 10]
        )
        scenario = valid_days[valid_days.athlete_id == row.athlete_id].assign(
            **{row.feature: row.slider_value}
        )
        predictions = [
            predict_tree(t, day)
            for day in scenario.to_dict("records")
            for t, slot in nodes
            if slot == 1
        ]
        assert row.forest_ef == pytest.approx(np.mean(predictions), abs=1e-9)
        linear_prediction = intercept + sum(
            slope * scenario[name].mean() for name, slope in slopes.items()
        )
        assert row.linear_ef == pytest.approx(linear_prediction, abs=1e-9)


def test_structure_gain_measures_improvement_over_load_only_model(spark, data_folder):
    data_dir = data_folder(training_days=make_training_days(120))
    metrics = (
        forests.structure_vs_load(spark, data_dir)
        .toPandas()
        .set_index("athlete_id")
        .sort_index()
    )
    assert (metrics.structure_gain > 0.005).all()
    assert list(metrics.structure_gain) == list(metrics.load_mse - metrics.full_mse)
    assert 0.5 < metrics.load_r2.iloc[0] < metrics.full_r2.iloc[0] - 0.1

    cv_results = forests.kfold_predictions(spark, data_dir).toPandas()
    for metric, predicted in (
        ("full_mse", cv_results.predicted),
        ("baseline_mse", cv_results.actual.mean()),
    ):
        expected_mse = (
            ((cv_results.actual - predicted) ** 2).groupby(cv_results.athlete_id).mean()
        )
        assert list(metrics[metric]) == pytest.approx(list(expected_mse), abs=1e-12)
