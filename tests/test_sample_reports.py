"""Tests for sample and message reports against hand-computed values."""

from datetime import date, timedelta

import numpy as np
import pytest

from paceline.plans import activities, ingest, intervals, load, recordings
from tests.builders import START, collect_values, make_recording, make_upload


def test_field_census_counts_entries_files_athletes_and_numeric_values(
    spark, data_folder
):
    def make_message(
        athlete_id: int, source_file: str, seq: int, *entries: tuple
    ) -> dict:
        key = {"athlete_id": athlete_id, "source_file": source_file, "message_seq": seq}
        return key | {"message_name": "record", "entries": list(entries)}

    duplicate = make_message(
        1, "a", 0, ("power", "250"), ("power", "-1.5"), (None, "9")
    )
    messages = [
        duplicate,
        duplicate,
        make_message(1, "b", 0, ("power", None), ("Power", None)),
        make_message(2, "a", 0, ("power", "nan"), ("power", "größer")),
    ]
    census_df = ingest.field_census(spark, data_folder(file_messages=messages))
    assert sorted(map(tuple, census_df.collect())) == [
        ("record", "Power", 1, 1, 1, 1, 0, None, None, None),
        ("record", "power", 5, 3, 2, 1, 2, -1.5, 250, 6),
    ]


def test_processing_report_groups_by_outcome_and_counts_defaults(spark, data_folder):
    uploads = [
        make_upload(1, "early"),
        make_upload(2, "scored", day=1, threshold_power=300),
        make_upload(3, "flat_battery", day=2),
        make_upload(4, "run", unknown_110="Run", unknown_11=160),
    ]
    samples = [
        *make_recording("scored", [100, None, 100]) * 2,
        *make_recording("flat_battery", [None] * 2),
        *make_recording("run", [None] * 4),
        *make_recording("no_summary", [1]),
    ]
    data_dir = data_folder(activities_raw=uploads, samples=samples)
    assert sorted(
        map(tuple, activities.processing_report(spark, data_dir).collect())
    ) == [
        (1, "heart_rate", "scored", 1, 4, 1, 0),
        (1, "power", "no_power", 1, 2, 0, 1),
        (1, "power", "no_samples", 1, 0, 1, 1),
        (1, "power", "scored", 1, 3, 0, 1),
    ]


def test_recording_quality_detects_pauses_timestamp_errors_and_dropouts(
    spark, data_folder
):
    timestamps = [
        None if s is None else START + timedelta(seconds=s)
        for s in (0, 1, 1, None, 6, 4, 14)
    ]
    heart_rate = [0, 130, None, 0, None, 130, None]
    ride = make_recording(
        "faulty", [1, None, 1, 1, 1, 1, 1], ts=timestamps, heart_rate=heart_rate
    )
    data_dir = data_folder(samples=[*ride, *ride[2:4], *make_recording("single", [5])])
    assert sorted(
        map(tuple, recordings.recording_quality(spark, data_dir).collect())
    ) == [
        (1, "faulty", 7, 2, 1, 1, 3, 2, 4 + 9, 1, 1, 3),
        (1, "single", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_detection_sweep_reports_which_settings_bridge_power_dip(spark, data_folder):
    # After smoothing, the dip is below 80 W for 12 seconds and below 90 W for 4 more.
    ride = make_recording("ride_01", [90] * 40 + [70] * 12 + [90] * 20)
    data_dir = data_folder(
        activities_raw=[make_upload(1, threshold_power=100)], samples=ride
    )
    actual = {
        row[1:3]: row[3:]
        for row in intervals.detection_sweep(spark, data_dir).collect()
    }
    expected_split = {
        (80, 5): (2, 1, 60, 40),
        (90, 5): (2, 1, 56, 38),
        (90, 15): (2, 1, 56, 38),
    }
    expected_merged = {
        (percent, gap): (1, 0, 72, 72)
        for percent in (70, 80, 90)
        for gap in (5, 15, 30)
    }
    assert actual == expected_merged | expected_split


def test_power_curve_treats_nulls_as_zero_and_breaks_ties_by_earliest(
    spark, data_folder
):
    samples = [
        *make_recording("b", [300] * 5 + [100] * 25),
        *make_recording(
            "a", [None, 600, None, 600, 300, None, 600], seq=list(range(10, 80, 10))
        ),
    ]
    data_dir = data_folder(
        activities_raw=[make_upload(1, "a"), make_upload(2, "b")], samples=samples
    )
    curve_df = recordings.power_curve(spark, data_dir)
    assert collect_values(
        curve_df, "seconds", "best_power", "activity_id", "first_seq", by="seconds"
    ) == [
        (5, 300, "a", 10),
        (30, pytest.approx(4000 / 30), "b", 0),
    ]


def test_ftp_estimate_uses_best_effort_in_42_day_window(spark, data_folder):
    rides = {
        "a": (0, [300] * 1200),
        "b": (41, [100] + [200] * 1200),
        "c": (42, [160] * 1200),
    }
    rides |= {"short": (42, [900] * 1199), "undated": (None, [900] * 1200)}
    data_dir = data_folder(
        activities_raw=[
            make_upload(n, name, rides[name][0]) for n, name in enumerate(rides)
        ],
        samples=[
            row
            for name, (_, power) in rides.items()
            for row in make_recording(name, power)
        ],
    )
    estimates_df = recordings.estimate_ftp(spark, data_dir)
    assert collect_values(
        estimates_df, "best_20min", "estimated_ftp", "recorded_ftp"
    ) == [
        (300, 285, 250),
        (200, 285, 250),
        (160, 190, 250),
    ]


def test_zone_minutes_respect_zone_boundaries_and_group_by_start_week(
    spark, data_folder
):
    uploads = [
        make_upload(1, "sunday", day=6.6, unknown_110="Run", unknown_11=200),
        make_upload(2, "monday", day=6.7, unknown_110="Run"),
        make_upload(3, "undated", day=None),
    ]
    samples = [
        *make_recording(
            "sunday", [0] * 9, heart_rate=[0, 136, None, 137, 166, 167, 210, 211, 251]
        ),
        *make_recording("monday", [0] * 6, heart_rate=None, has_hr=False),
        *make_recording("undated", [100]),
    ]
    weekly_df = load.weekly_zone_minutes(
        spark, data_folder(activities_raw=uploads, samples=samples)
    )
    first_week, second_week = sorted(weekly_df.collect())
    assert (first_week.week_start, second_week.week_start) == (
        date(2024, 7, 1),
        date(2024, 7, 8),
    )
    assert first_week[2:] == pytest.approx(
        (1, *np.array([2, 2, 1, 1, 1, 2]) / 60, 1 / 9)
    )
    assert second_week[2:] == pytest.approx((1, 0.1, 0, 0, 0, 0, 0, 1))


def test_metrics_are_computed_per_block_and_rounded(spark, data_folder):
    def compute_normalized_power(power: list[int]) -> float:
        rolling_avg = np.array(
            [np.mean(power[max(i - 29, 0) : i + 1]) for i in range(len(power))]
        )
        return np.mean(rolling_avg**4) ** 0.25 if len(power) >= 30 else np.mean(power)

    rest_power = [100] * 20
    work_power = [300] * 10 + [400] * 40 + [250] * 41
    heart_rate = [100] * 20 + [150] * 45 + [160] * 45 + [None]
    cadence = [None] * 20 + [90] * 89 + [100, None]
    ride = make_recording(
        "ride_01", rest_power + work_power, heart_rate=heart_rate, cadence=cadence
    )
    data_dir = data_folder(activities_raw=[make_upload(1)], samples=ride + ride[30:40])
    rest, work = sorted(intervals.detect_intervals(spark, data_dir).collect())

    assert (rest.status, rest.duration, rest.rest, rest.cadence) == (0, 20, 91, None)
    assert (rest.avg_hr, rest.np_power, rest.decoupling, rest.ef) == (100, 100, 0, 1)
    assert (work.cadence, work.avg_hr, work.avg_power) == (90.111, 154.78, 321.429)
    first_ef = compute_normalized_power(work_power[:45]) / 150
    second_ef = compute_normalized_power(work_power[45:]) / ((160 * 45 + 135) / 46)
    assert work.np_power == round(compute_normalized_power(work_power), 3)
    assert work.decoupling == round(100 * (first_ef - second_ef) / first_ef, 3)
    assert work.ef == work.np_power / 154.78
