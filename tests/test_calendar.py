"""Tests for daily training load, EWMA smoothing and the feature table."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pytest import approx

from paceline.operators.daily import Ewma, densify_days, with_ewmas, trim_to_active_span
from paceline.plans import load
from paceline.runtime.sizing import create_small_df
from paceline.schemas import ATHLETE_KEY, DAY_KEY
from tests.builders import START, block, collect_values, make_upload
from tests.comparing import assert_same_rows


def test_ewma_matches_pandas_over_100_years(spark):
    rng = np.random.default_rng(1)
    loads = np.where(rng.random(36_500) < 0.2, rng.uniform(1, 9_000, 36_500), 0)
    loads[[0, -1]], loads[9_000:20_000] = 100, 0
    rows = [
        (1, date(1950, 1, 1) + timedelta(day), x) for day, x in enumerate(loads) if x
    ]
    ewmas = [Ewma(f"h{halflife}", "load", halflife) for halflife in (1, 7, 42, 365)]

    daily_df = trim_to_active_span(
        create_small_df(spark, rows, "athlete_id int, date date, load double"),
        ATHLETE_KEY,
    )
    dense = densify_days(
        with_ewmas(daily_df, ATHLETE_KEY, ewmas), ATHLETE_KEY, ["load"], ewmas
    )
    dense = dense.toArrow().sort_by("date")
    assert dense["load"].to_pylist() == loads.tolist()
    for ewma in ewmas:
        expected = pd.Series(loads).ewm(halflife=ewma.halflife, adjust=False).mean()
        np.testing.assert_allclose(dense[ewma.today], expected, rtol=0, atol=1e-9)
        expected_lagged = expected.shift(fill_value=0)
        np.testing.assert_allclose(dense[ewma.name], expected_lagged, rtol=0, atol=1e-9)


def test_calendar_fills_rest_days_and_lags_by_one_day(spark, data_folder):
    uploads = [
        make_upload(1, day=-5, stored_load=0),
        make_upload(2, day=0, stored_load=100, unknown_110="Run", avg_temperature=12),
        make_upload(3, day=2.25, stored_load=50, unknown_110="GRAVEL"),
        make_upload(4, day=None, stored_load=70),
    ]
    calendar_df = load.training_calendar(spark, data_folder(activities_raw=uploads))
    assert collect_values(calendar_df, "ctl_today", by="date") == approx(
        [100, 98.363193, 97.571581]
    )
    assert collect_values(calendar_df, "atl_today", by="date") == approx(
        [100, 90.572366, 86.747352]
    )
    assert collect_values(calendar_df, "form", by="date") == approx([0, 0, 7.790827])
    assert collect_values(
        calendar_df, "cross_load_yesterday", "avg_temperature", "start_hour", by="date"
    ) == [
        (0, 12, 8),
        (100, 12, 8),
        (0, 12, 14),
    ]


def test_late_upload_recompute_matches_full_rebuild(spark, data_folder, warehouse):
    late_ts = START + timedelta(days=31)
    data_dir = data_folder(
        activities_raw=[
            make_upload(1, "kept", day=0, stored_load=50),
            make_upload(2, "moved", day=3, stored_load=80),
            make_upload(3, "only", athlete_id=2, stored_load=60),
            make_upload(
                4,
                "untouched",
                athlete_id=3,
                stored_load=70,
                uploaded_at=late_ts - timedelta(30),
            ),
            make_upload(5, "moved", day=1, stored_load=80, uploaded_at=late_ts),
            make_upload(6, "only", athlete_id=2, stored_load=0, uploaded_at=late_ts),
        ]
    )
    changes_df = load.recompute_late_calendar(spark, data_dir, warehouse.root)
    expected = [(50, 50), (80, 0), (None, 0), (None, 80), (None, 60)]
    assert collect_values(changes_df, "etrimp", "old_etrimp", by=DAY_KEY) == expected
    recomputed_df = warehouse.table("calendar", ATHLETE_KEY).read()
    assert_same_rows(recomputed_df, load.training_calendar(spark, data_dir))
