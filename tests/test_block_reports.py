"""Tests for reports on stored ride blocks and training load against hand-computed values."""

from datetime import date

import numpy as np
import pytest

from paceline.models.forest import Forest
from paceline.plans import forests, intervals, load
from tests.builders import block, collect_values, make_upload


def ewma(values: list[float], halflife: int) -> list[float]:
    """Compute a reference daily EWMA from its recurrence, including the current day."""
    decay, averages = 2 ** (-1 / halflife), values[:1]
    for value in values[1:]:
        averages.append(decay * averages[-1] + (1 - decay) * value)
    return averages


def lagged_ewma(values: list[float], halflife: int) -> list[float]:
    return [0, *ewma(values, halflife)[:-1]]


def test_relabels_only_blocks_with_ride_summary(spark, data_folder):
    blocks = [block(1, 100, 300), block(2, 100, 200), block(1, 100, 400, day=1)]
    uploads = [
        make_upload(1, "ride_0", threshold_power=100),
        make_upload(2, "ride_0", threshold_power=125),
    ]
    data_dir = data_folder(ride_blocks=blocks + blocks[:1], activities_raw=uploads)
    assert sorted(
        map(tuple, intervals.relabel_intervals(spark, data_dir).collect())
    ) == [
        ("Threshold", "Tempo", 2, 500, 1, 1),
        ("Threshold", "Threshold", 1, 400, 1, 1),
    ]


def test_rule_coverage_breaks_ties_by_rule_order(spark, data_folder):
    climbs = [
        block(1, 90, 900, rest=60, cadence=60),
        block(2, 90, 2000, rest=60, cadence=80),
    ]
    coverage_df = intervals.rule_coverage(
        spark, data_folder(ride_blocks=[*climbs, block(3, 90, 300)])
    )
    coverage_by_label = {row.interval_label: row[2:] for row in coverage_df.collect()}
    assert len(coverage_by_label) == 18 and coverage_by_label["Tempo"] == (
        0,
        0,
        0,
        None,
    )
    assert coverage_by_label["Sweet_Spot"] == (3, 1, 300, "Strength_Low_Cadence")
    assert coverage_by_label["Long_climbs"] == (1, 1, 2000, None)


def test_monthly_structure_looks_ahead_exactly_one_calendar_month(spark, data_folder):
    july_blocks = [
        block(1, 80, 300),
        block(2, 100, 100),
        block(3, 60, 500),
        block(4, 60, 7, cadence=None),
    ]
    blocks = [*july_blocks, block(1, 100, 600, day=31), block(1, 60, 50, day=100)]
    monthly_df = load.training_structure(spark, data_folder(ride_blocks=blocks))
    assert [row[1:] for row in sorted(monthly_df.collect())] == [
        (date(2024, 7, 1), 300, 100, 500, 7, 0.25, 0.8, 1.0),
        (date(2024, 8, 1), 600, 0, 0, 0, 0.0, 1.0, None),
        (date(2024, 10, 1), 0, 0, 50, 0, None, None, None),
    ]


def test_interval_set_skips_rests_and_ends_on_label_change(spark, data_folder):
    blocks = [
        block(1, 100, 300, rest=60),
        block(2, 30, 60, status=0),
        block(3, 102, 200, rest=120),
        block(5, 95, 400, rest=999),
        block(7, 80, 300),
        block(9, 100, 300),
    ]
    (interval_set,) = intervals.interval_sets(
        spark, data_folder(ride_blocks=blocks * 2)
    ).collect()
    assert interval_set[2:] == (1, "Threshold", 3, 900, 90, 99, 5)


def test_best_intervals_breaks_ties_by_duration_then_ride_then_interval(
    spark, data_folder
):
    blocks = [
        *[block(1, 104, 150, day=2)] * 2,
        block(1, 100, 200, day=1),
        block(5, 100, 200),
        block(3, 100, 200),
        block(7, 100, 300, day=1),
        block(9, 105, 300, status=0),
        block(11, None, 300),
    ]
    best_df = intervals.best_intervals(spark, data_folder(ride_blocks=blocks))
    assert collect_values(
        best_df, "place", "activity_id", "interval_id", by="place"
    ) == [
        (1, "ride_2", 1),
        (2, "ride_1", 7),
        (3, "ride_0", 3),
    ]


def test_weekly_load_change_uses_zero_baseline_after_inactive_week(spark, data_folder):
    uploads = [
        make_upload(1, stored_load=50, total_distance=20_000, total_ascent=100),
        make_upload(2, day=0.5, total_distance=30),
        make_upload(3, day=7, stored_load=20),
        make_upload(4, day=21, stored_load=35),
        make_upload(5, day=None, stored_load=999),
    ]
    weekly_df = load.weekly_volume(spark, data_folder(activities_raw=uploads))
    assert [row[3:] for row in sorted(weekly_df.collect())] == [
        (2, 1, 50, 100, 50, 50),
        (1, 1, 0, 0, 20, -30),
        (1, 1, 0, 0, 35, 35),
    ]


def test_athlete_status_fills_rest_days_through_latest_date(spark, data_folder):
    uploads = [
        make_upload(1, stored_load=80),
        make_upload(2, day=42, athlete_id=2, stored_load=5),
    ]
    blocks = [block(1, 60, 2400, decoupling=4), block(1, 80, 300, day=3)]
    data_dir = data_folder(
        activities_raw=uploads, ride_blocks=[*blocks, block(1, 100, 300, day=43)]
    )
    inactive_row, active_row = sorted(load.athlete_status(spark, data_dir).collect())
    assert inactive_row[1:3] == (date(2024, 8, 12), date(2024, 7, 1))
    assert inactive_row[3:] == pytest.approx((40, 1.25, 38.75, 80, 0.8, 4))
    assert active_row[3:] == (5, 5, 0, 5, None, None)


def test_fits_efficiency_model_from_uploads_and_blocks(spark, data_folder, warehouse):
    loads = [10.0 * (day + 1) for day in range(30)]
    race_days = range(0, 30, 2)
    data_dir = data_folder(
        activities_raw=[
            make_upload(day, day=day, stored_load=loads[day]) for day in range(30)
        ],
        ride_blocks=[
            block(1, 80, 300, day=day, np_power=100 + day) for day in (*race_days, 50)
        ],
    )
    result_pdf = forests.efficiency_from_history(
        spark, data_dir, warehouse.root
    ).toPandas()
    result_pdf = result_pdf.sort_values("date")
    assert list(result_pdf.actual) == pytest.approx(
        [1 + day / 100 for day in race_days]
    )
    assert list(result_pdf.ctl) == pytest.approx(lagged_ewma(loads, 42)[::2])
    assert list(result_pdf.atl) == pytest.approx(lagged_ewma(loads, 7)[::2])
    assert result_pdf.predicted.between(1, 1.28).all()
    assert (
        (result_pdf.predicted - result_pdf.actual) ** 2
    ).mean() < result_pdf.actual.var() / 10
    forest = Forest.load(warehouse.table("efficiency_forest"))
    assert (len(forest.features), len(forest.roots)) == (79, 500)
