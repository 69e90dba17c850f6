"""Streaming jobs must recover after a restart and update earlier results when late data arrives."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paceline.cli import jobs
from paceline.plans import ingest, load
from paceline.runtime import filesystem
from paceline.schemas import ACTIVITY_KEY, DAY_KEY
from paceline.statements import build_statement, statement_names
from paceline.streaming.files import stream_ingest_files
from paceline.streaming.samples import stream_intervals, stream_recording_sessions
from paceline.streaming.uploads import stream_daily_load
from tests.builders import (
    START,
    build_arrow_table,
    block,
    collect_values,
    write_arrival_files,
    make_recording,
    make_upload,
)
from tests.comparing import assert_same_rows, run_sql
from tests.fit_files import build_ride_file


def run_with_restart(spark, job_name: str, data_dir: str, out_dir: str, monkeypatch):
    """Fail the job right after the first commit of its second micro-batch, then restart it."""
    create_marker = filesystem.create_marker

    def commit_then_fail(session, path: str) -> None:
        create_marker(session, path)
        if "-batch1-" in path:
            raise OSError("a stop made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "create_marker", commit_then_fail)
        jobs()[job_name](spark, data_dir, out_dir)
    return jobs()[job_name](spark, data_dir, out_dir)


@pytest.mark.parametrize(
    "name", sorted(n for n in statement_names() if n.startswith("stream_"))
)
def test_stream_restarts_without_data_loss_or_duplicates(
    spark, small_dir, warehouse, monkeypatch, name
):
    result = run_with_restart(spark, name, small_dir, warehouse.root, monkeypatch)
    assert_same_rows(result, run_sql(build_statement(name), small_dir))


def test_streaming_ingest_matches_batch_ingest(
    spark, medium_dir, warehouse, monkeypatch
):
    run_with_restart(
        spark, "stream_ingest_files", medium_dir, warehouse.root, monkeypatch
    )
    for table, batch_job in (
        ("summaries", ingest.ingest_activities),
        ("samples", ingest.ingest_samples),
    ):
        streamed_df = warehouse.within("live_files").table(table, ACTIVITY_KEY).read()
        assert_same_rows(streamed_df, batch_job(spark, medium_dir))


def test_only_newer_valid_file_replaces_stored_samples(spark, data_folder, warehouse):
    def make_file_row(file_id: int, path: str, content: bytes) -> dict:
        return {"file_id": file_id, "athlete_id": 1, "path": path, "content": content}

    data_dir = data_folder()
    originals = [
        [make_file_row(5 + i, f"{i}.fit", build_ride_file([9]))] for i in range(3)
    ]
    write_arrival_files(data_dir, "activity_files", *originals)
    stream_ingest_files(spark, data_dir, warehouse.root)
    resent = [
        make_file_row(10, "0.fit", build_ride_file([])),
        make_file_row(1, "1", build_ride_file([1])),
        make_file_row(11, "2", b""),
    ]
    write_arrival_files(data_dir, "activity_files", resent)
    stored_df = stream_ingest_files(spark, data_dir, warehouse.root)
    expected = [(10, 0, None), (6, 1, 9), (7, 1, 9)]
    assert collect_values(stored_df, "file_id", "sample_count", "power_sum") == expected
    rejected_df = warehouse.within("live_files").table("rejected_files").read()
    assert collect_values(rejected_df, "reason") == ["superseded", "bad_header"]


def test_late_samples_merge_previously_emitted_intervals(spark, data_folder, warehouse):
    ride = make_recording("ride_01", [390] * 40 + [10, 390, 390] * 20 + [390] * 40)
    late_samples = [sample for sample in ride[40:100] if sample["power"] > 10]
    data_dir = data_folder(activities_raw=[make_upload(1)])

    write_arrival_files(
        data_dir,
        "samples",
        ride[:40],
        [sample for sample in ride[40:] if sample not in late_samples],
    )
    before_df = stream_intervals(spark, data_dir, warehouse.root)
    assert collect_values(before_df, "status", "duration", by="interval_id") == [
        (1, 40),
        (0, 20),
        (1, 40),
    ]
    write_arrival_files(data_dir, "samples", late_samples + ride[:10])
    after_df = stream_intervals(spark, data_dir, warehouse.root)
    assert collect_values(after_df, "status", "duration", by="interval_id") == [
        (1, 140)
    ]


def test_late_sample_merges_sessions_across_midnight(spark, data_folder, warehouse):
    midnight = datetime(2024, 11, 3, tzinfo=UTC)
    timestamps = [midnight + timedelta(seconds=s) for s in (-36, -20, 10, 10, -5)] + [
        None
    ]
    ride = make_recording("night", [100, 200, None, 400, 300, 999], ts=timestamps)
    data_dir = data_folder()

    write_arrival_files(data_dir, "samples", ride[:2], ride[2:4])
    sessions_df = stream_recording_sessions(spark, data_dir, warehouse.root)
    assert collect_values(sessions_df, "sample_count", by="first_ts") == [1, 1, 2]
    write_arrival_files(data_dir, "samples", ride[3:])
    sessions_df = stream_recording_sessions(spark, data_dir, warehouse.root)
    assert collect_values(sessions_df, "sample_count", "avg_power", by="first_ts") == [
        (1, 100),
        (4, 300),
    ]


def test_date_change_retracts_load_from_original_day(spark, data_folder, warehouse):
    data_dir = data_folder()
    originals = [make_upload(2, "a", stored_load=50)], [
        make_upload(5, "b", day=1, stored_load=7)
    ]
    write_arrival_files(data_dir, "activities_raw", *originals)
    stream_daily_load(spark, data_dir, warehouse.root)
    updates = [
        make_upload(3, "a", day=1, stored_load=60),
        make_upload(4, "b", day=9, stored_load=1),
    ]
    write_arrival_files(data_dir, "activities_raw", updates)
    daily_load_df = stream_daily_load(spark, data_dir, warehouse.root)
    assert collect_values(daily_load_df, "date", "etrimp", by=DAY_KEY) == [
        (START.date() + timedelta(1), 67)
    ]


@pytest.mark.parametrize(
    "first_file", ["", "/0.parquet"], ids=["plain file", "folder of one"]
)
def test_stream_processes_new_files_and_appended_rows(
    spark, data_folder, warehouse, first_file
):
    data_dir = data_folder()
    uploads = [make_upload(n, day=n, stored_load=10 + n) for n in range(4)]
    second_write = ("/1.parquet", uploads[3:]) if first_file else ("", uploads[:2])
    for path_suffix, rows in [
        (first_file, uploads[:1]),
        second_write,
        (first_file, uploads[:3]),
    ]:
        path = Path(f"{data_dir}/activities_raw.parquet{path_suffix}")
        path.parent.mkdir(exist_ok=True)
        pq.write_table(build_arrow_table("activities_raw", rows), path)
        streamed_df = stream_daily_load(spark, data_dir, warehouse.root)
        assert_same_rows(streamed_df, load.daily_load(spark, data_dir))


def test_stream_ingests_files_from_directory_tree(spark, tmp_path, warehouse):
    source_dir = tmp_path / "tree"
    source_dir.mkdir()
    for filename, power in (("a.fit", [1]), ("_b.fit", [2, 3])):
        (source_dir / filename).write_bytes(build_ride_file(power))
        stored_df = stream_ingest_files(spark, str(source_dir), warehouse.root)
    assert collect_values(stored_df, "activity_id", "power_sum") == [
        ("_b", 5),
        ("a", 1),
    ]


def test_activity_scores_and_rolling_power_deduplicate_samples(spark, data_folder):
    timestamps = [
        START,
        START + timedelta(seconds=9),
        START + timedelta(seconds=10),
        None,
    ]
    ride = make_recording(
        "ride_01", [100, None, 400, 7], ts=timestamps, heart_rate=[100, 150, None, 200]
    )
    data_dir = data_folder(activities_raw=[make_upload(1)])
    write_arrival_files(data_dir, "samples", ride[1:], ride[:2])

    (score,) = jobs()["stream_activity_scores"](spark, data_dir).collect()
    assert score[2:] == (4, 1 + 3 + 2 + 5, 0.18)
    windows_df = jobs()["stream_rolling_power"](spark, data_dir)
    assert collect_values(windows_df, *windows_df.columns[2:], by="span_start") == [
        (START - timedelta(seconds=20), 2, 100, 125, 100),
        (START - timedelta(seconds=10), 3, 250, 125, 400),
        (START, 3, 250, 125, 400),
        (START + timedelta(seconds=10), 1, 400, None, 400),
    ]


def test_late_first_ride_reinitializes_fitness_state(spark, data_folder):
    data_dir = data_folder()
    batches = [make_upload(1, day=7, stored_load=10)], [
        make_upload(2, stored_load=80),
        make_upload(3, day=9),
    ]
    write_arrival_files(data_dir, "activities_raw", *batches)
    (state,) = jobs()["stream_fitness_state"](spark, data_dir).collect()
    fitness, fatigue = (
        80 * 2 ** (-7 / half_life) + 10 * (1 - 2 ** (-1 / half_life))
        for half_life in (42, 7)
    )
    assert state[1:4] == (START.date(), START.date() + timedelta(7), 2)
    assert state[4:] == pytest.approx((fitness, fatigue, fitness - fatigue))


def test_weekly_label_seconds_deduplicates_blocks(spark, data_folder):
    data_dir = data_folder()
    monday_block = block(1, 80, 300)
    second_batch = [
        monday_block,
        block(1, 84, 200, day=6, avg_hr=0),
        block(1, 76, 150, day=7),
    ]
    write_arrival_files(
        data_dir,
        "ride_blocks",
        [monday_block, block(2, 80, 999, start_time=None)],
        second_batch,
    )
    weeks = sorted(jobs()["stream_label_seconds"](spark, data_dir).collect())
    assert [week[2:] for week in weeks] == [
        ("Tempo", 2, 500, 0.8),
        ("Tempo", 1, 150, 0.76),
    ]
