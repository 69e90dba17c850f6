"""Tests for activity cleaning, routing and scoring against hand-computed values."""

from datetime import timedelta

from paceline import settings
from paceline.plans import activities
from paceline.schemas import ACTIVITY_KEY, UPLOADS
from paceline.sources.tables import InputTables
from paceline.transforms.activities import upsert_uploads
from tests.builders import (
    START,
    build_arrow_table,
    collect_values,
    make_recording,
    make_upload,
)


def test_default_settings_match_input_tables(spark, small_dir, tmp_path):
    inputs = InputTables(spark, small_dir)
    defaults = InputTables(spark, str(tmp_path))
    assert inputs.rules == defaults.rules == settings.DEFAULT_RULES
    assert list(map(set, inputs.sports)) == list(map(set, defaults.sports))
    assert inputs.month_temperatures == defaults.month_temperatures


def test_cleaning_normalizes_types_temperatures_and_distances(
    spark, data_folder, warehouse
):
    uploads = [
        make_upload(0, "ride_01", unknown_110="Hike", avg_temperature=3),
        make_upload(1, unknown_110="Run", total_distance=42194),
        make_upload(2, unknown_110="GRAVEL", total_distance=101),
        make_upload(3, unknown_110="Yoga", avg_temperature=25, total_distance=100),
        make_upload(4, unknown_110=None, avg_temperature=30, total_distance=1005),
        make_upload(5, unknown_110="Run", manufacturer="zwift"),
        make_upload(6, unknown_110="road bike", manufacturer="Zwift"),
        make_upload(7, day=None, unknown_110="Run"),
    ]
    clean_df = activities.clean_activities(
        spark, data_folder(activities_raw=uploads), warehouse.root
    )
    assert collect_values(
        clean_df, "activity_type", "activity_cat", "avg_temperature", "distance_km"
    ) == [
        ("Run", "other", 18, 42.19),
        ("GRAVEL", "cycling", None, 0.1),
        ("Yoga", "other", 20, 100),
        ("unknown", "other", 10, 1.01),
        ("Bike Indoor", "cycling", 20, None),
        ("road bike", "other", None, None),
        ("Run", "other", None, None),
    ]
    assert collect_values(clean_df, "start_clock") == ["08:00:00"] * 6 + [None]
    assert collect_values(
        warehouse.table("superseded_uploads").read(), "upload_id"
    ) == [0]


def test_thresholds_forward_fill_then_fall_back_to_latest_or_next_value(
    spark, data_folder
):
    uploads = [
        make_upload(1, day=0),
        make_upload(2, day=1, unknown_11=160, threshold_power=240),
        make_upload(3, day=1, unknown_11=162),
        make_upload(4, day=1),
        make_upload(5, day=1.25),
        make_upload(6, day=2, unknown_110="Run", threshold_power=999),
        make_upload(7, day=3, unknown_11=175, threshold_power=0),
        make_upload(8, day=900),
        make_upload(9, day=None),
    ]
    data_dir = data_folder(activities_raw=uploads)
    clean_df = activities.clean_activities(spark, data_dir)
    assert collect_values(clean_df, "thhr") == [
        175,
        160,
        162,
        175,
        162,
        None,
        175,
        175,
        None,
    ]
    assert collect_values(clean_df, "threshold_power") == [
        None,
        240,
        None,
        None,
        240,
        999,
        0,
        0,
        None,
    ]

    routes_df = activities.route_activities(spark, data_dir)
    assert collect_values(routes_df, "route", "ftp", "default_ftp")[4:8] == [
        ("power", 240, False),
        ("heart_rate", 999, False),
        ("power", 250, True),
        ("power", 250, True),
    ]

    filled_df = activities.fill_thresholds_nearest(spark, data_dir).where(
        "measure = 'thhr'"
    )
    second_day = START + timedelta(1)
    fourth_day = START + timedelta(3)
    assert collect_values(filled_df, "filled_value", "origin", "recorded_at")[:5] == [
        (162, "later", second_day),
        (160, "own", second_day),
        (162, "own", second_day),
        (175, "later", fourth_day),
        (162, "earlier", second_day),
    ]


def test_heart_rate_zone_upper_bounds_are_inclusive(spark, data_folder):
    heart_rates = [0, 115, 116, 141, 142, 159, 160, 178, 179, 250, 251, None]
    samples = make_recording(
        "ride_01", [100] * len(heart_rates), heart_rate=heart_rates
    )
    data_dir = data_folder(activities_raw=[make_upload(1)], samples=samples)
    zones = collect_values(
        activities.heart_rate_zones(spark, data_dir), "points", "hr_zone", by="seq"
    )
    assert zones == [
        (n, f"z{n}" if n else None) for n in (0, 1, 2, 2, 3, 3, 4, 4, 5, 5, 0, 2)
    ]


def test_scoring_falls_back_from_samples_to_stored_load_to_default(
    spark, data_folder, warehouse
):
    uploads = [
        make_upload(1, "a_no_monitor", stored_load=99),
        make_upload(2, "b_silent_monitor", unknown_110="Run"),
        make_upload(3, "c_dead_meter", stored_load=55),
        make_upload(4, "d_no_samples"),
    ]
    samples = [
        *make_recording("a_no_monitor", [250] * 1200, heart_rate=None, has_hr=False)
        * 2,
        *make_recording("b_silent_monitor", [None] * 1200, heart_rate=None),
        *make_recording("c_dead_meter", [None] * 60),
        *make_recording("e_no_summary", [100] * 60),
    ]
    data_dir = data_folder(activities_raw=uploads, samples=samples)
    scores_df = activities.score_activities(spark, data_dir, warehouse.root)
    expected = [(20, "samples"), (40, "samples"), (55, "stored"), (10, "default")]
    assert collect_values(scores_df, "etrimp", "origin") == expected

    unscored_df = warehouse.table("unscored_activities").read()
    enriched_df = warehouse.table("enriched_samples").read()
    assert collect_values(unscored_df, "reason") == ["no_power", "no_samples"]
    assert (
        collect_values(enriched_df, "hr_zone", "is_work")
        == [("z1", 1)] * 1200 + [("z2", None)] * 1200
    )
    report_df = warehouse.table("scoring_report").read()
    assert sorted(
        collect_values(report_df, "route", "outcome", "activity_count", by="route")
    ) == [
        ("heart_rate", "scored", 1),
        ("power", "no_power", 1),
        ("power", "no_samples", 1),
        ("power", "scored", 1),
    ]

    quarantined_df = activities.quarantine_activities(spark, data_dir, warehouse.root)
    assert collect_values(quarantined_df, "reason") == [
        "no_power",
        "no_samples",
        "no_summary",
    ]
    accepted_df = warehouse.table("accepted_samples").read()
    assert set(collect_values(accepted_df, "activity_id")) == {
        "a_no_monitor",
        "b_silent_monitor",
    }


def test_upsert_replaces_entire_row_only_for_newer_uploads(spark, warehouse):
    table = warehouse.table("uploads", ACTIVITY_KEY, UPLOADS)
    first_batch = [
        make_upload(2, "a", threshold_power=2),
        make_upload(1, "a"),
        make_upload(5, "b", threshold_power=300),
    ]
    second_batch = [
        make_upload(3, "a"),
        make_upload(4, "b", threshold_power=1),
        make_upload(6, "A"),
    ]
    for batch in (first_batch, second_batch, first_batch):
        upsert_uploads(
            table, spark.createDataFrame(build_arrow_table("activities_raw", batch))
        )
    assert collect_values(table.read(), "upload_id", "threshold_power") == [
        (6, None),
        (3, None),
        (5, 300),
    ]
