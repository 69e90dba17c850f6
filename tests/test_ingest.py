"""Test ingestion of device files and decoded messages. Files built here, valid or corrupt, are synthetic."""

import os
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paceline.plans import ingest
from paceline.sources.folders import union_batches
from tests.builders import START, collect_values
from tests.comparing import assert_same_rows
from tests.fit_files import (
    FILE_ID,
    RECORD,
    SESSION,
    TIMESTAMP_FIELD,
    USER_METRICS,
    FitMessage,
    crc,
    build_fit_file,
    reference_decode,
    build_ride_file,
)


def fit_time_to_datetime(seconds: int | None) -> datetime | None:
    return (
        None
        if seconds is None
        else datetime(1989, 12, 31, tzinfo=UTC) + timedelta(0, seconds)
    )


def make_upload_rows(*files: tuple[str, bytes]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "athlete_id": 1,
            "path": path,
            "uploaded_at": START,
            "content": content,
        }
        for file_id, (path, content) in enumerate(files)
    ]


def test_crc_helper_matches_standard_check_value():
    assert crc(b"123456789") == 0xBB3D


def test_classifies_corrupt_files_and_only_valid_files_supersede(
    spark, data_folder, warehouse
):
    valid = build_ride_file([100, 200])
    record = FitMessage(RECORD, {7: "H"})
    cases = [
        ("empty.fit", b"", "bad_header", None),
        ("notes.txt", b"not an activity at all", "bad_header", None),
        ("cut.fit", valid[:-1], "truncated", None),
        (
            "flipped.fit",
            valid[:20] + bytes([valid[20] ^ 3]) + valid[21:],
            "bad_checksum",
            None,
        ),
        ("undefined.fit", build_fit_file(record.data(1)), "bad_record", None),
        ("overrun.fit", build_fit_file(record.once(1)[:-1]), "bad_record", None),
        ("half_defined.fit", build_fit_file(record.definition[:3]), "bad_record", None),
        ("old/ride.FIT", valid, "superseded", 2),
        ("ride.fit", valid + b"padding", "ok", 2),
        ("ride.bak", valid[:30], "truncated", None),
        ("Ride.fit", build_fit_file(header_size=12), "ok", 0),
    ]
    folder = data_folder(activity_files=make_upload_rows(*(case[:2] for case in cases)))
    verdicts = ingest.validate_files(spark, folder, warehouse.root)
    assert collect_values(verdicts, "verdict", "record_count", by="file_id") == [
        case[2:] for case in cases
    ]
    rejected = collect_values(
        warehouse.table("rejected_files").read(), "path", "reason", by="file_id"
    )
    assert rejected == [(case[0], case[2]) for case in cases if case[2] != "ok"]


def test_decodes_records_in_order_with_time_offsets_endianness_and_nulls(
    spark, data_folder
):
    timestamped_record = FitMessage(
        RECORD,
        {TIMESTAMP_FIELD: "I", 7: "H", 13: "b", 99: "H"},
        order=">",
        developer_bytes=3,
    )
    offset_record = FitMessage(RECORD, {7: "H", 3: "B", 4: "H"}, local=2)
    event = FitMessage(21, {TIMESTAMP_FIELD: "I"}, local=9)
    content = build_fit_file(
        offset_record.definition,
        offset_record.data(1, 255, 90, time_offset=4),
        timestamped_record.once(62, 0, -5, 7),
        offset_record.data(0xFFFF, 255, 90, time_offset=1),
        event.once(320),
        offset_record.data(300, 255, 90, time_offset=0),
        timestamped_record.data(0xFFFFFFFF, 4, 0x7F, 7),
    )
    samples = ingest.ingest_samples(
        spark, data_folder(activity_files=make_upload_rows(("a.fit", content)))
    )
    assert collect_values(samples, "ts", "power", "temperature", by="seq") == [
        (None, 1, None),
        (fit_time_to_datetime(62), 0, -5),
        (fit_time_to_datetime(65), None, None),
        (fit_time_to_datetime(320), 300, None),
        (None, 4, None),
    ]
    assert set(collect_values(samples, "heart_rate", "cadence", "has_hr")) == {
        (None, None, True)
    }


def test_summary_is_last_write_wins_with_speed_and_ascent_from_last_session(
    spark, data_folder
):
    first_session = FitMessage(
        SESSION, {2: "I", 9: "I", 14: "H", 20: "H", 22: "H", 110: "8s"}
    )
    last_session = FitMessage(SESSION, {14: "H", 124: "I", 20: "H"})
    content = build_fit_file(
        FitMessage(FILE_ID, {1: "H"}).once(260),
        first_session.once(5, 4219450, 7000, 180, 900, b" Ru\xffn\0x"),
        last_session.once(0, 8500, 0xFFFF),
        FitMessage(USER_METRICS, {0: "H", 11: "H"}).once(55, 168),
    )
    folder = data_folder(
        activity_files=make_upload_rows(("2024/v1.2 hills.fit", content))
    )
    (summary,) = ingest.ingest_activities(spark, folder).toArrow().to_pylist()
    assert {name: value for name, value in summary.items() if value is not None} == {
        "athlete_id": 1,
        "activity_id": "v1.2 hills",
        "file_id": 0,
        "source_file": "v1.2 hills.fit",
        "start_time": fit_time_to_datetime(5),
        "unknown_110": " Ru\ufffdn",
        "total_distance": 42194.5,
        "avg_speed": 8.5,
        "manufacturer": "zwift",
        "unknown_0": 55.0,
        "unknown_11": 168,
    }


def test_ingest_matches_reference_decoder_on_dataset_and_fuzzed_files(
    spark, medium_dir, data_folder, warehouse
):
    rng = np.random.default_rng(5)
    contents = pq.read_table(f"{medium_dir}/activity_files.parquet")[
        "content"
    ].to_pylist()
    for length in range(1, 150):
        corrupted = bytearray(build_ride_file([200] * length))
        corrupted[rng.integers(14, len(corrupted))] = rng.integers(256)
        with_valid_crc = build_fit_file(bytes(corrupted[14:-2]))
        contents += [
            bytes(corrupted),
            with_valid_crc,
            build_fit_file(rng.bytes(length)),
        ]
    files = make_upload_rows(
        *((f"{index:04d}", content) for index, content in enumerate(contents))
    )

    expected_rejections, expected_records = [], []
    for file in files:
        messages = reference_decode(file["content"])
        if isinstance(messages, str):
            expected_rejections.append((file["path"], messages))
            continue
        for message_type, timestamp, values in messages:
            readings = [values.get(field) for field in ((7, 2), (3, 1))]
            readings = [
                None if r == sentinel else r
                for r, sentinel in zip(readings, (0xFFFF, 0xFF))
            ]
            expected_records += [
                (file["path"], fit_time_to_datetime(timestamp), *readings)
            ] * (message_type == RECORD)

    samples = ingest.ingest_samples(
        spark, data_folder(activity_files=files), warehouse.root
    )
    sort_keys = ["activity_id", "seq"]
    assert (
        collect_values(
            samples, "activity_id", "ts", "power", "heart_rate", by=sort_keys
        )
        == expected_records
    )
    assert (
        collect_values(warehouse.table("rejected_files").read(), "path", "reason")
        == expected_rejections
    )
    report = warehouse.table("ingest_report").read().where("verdict = 'ok'").first()
    assert report.files_with_samples == len({record[0] for record in expected_records})


def test_directory_scan_includes_hidden_and_empty_files(spark, tmp_path):
    valid_paths = ("a.fit", "_b.fit", ".c.fit", "_old/d.fit", ".trash/deep/e [1].fit")
    for name, content in (
        dict.fromkeys(valid_paths, build_ride_file([1])) | {"empty.fit": b""}
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    (tmp_path / "nothing inside").mkdir()
    verdicts = dict(
        collect_values(
            ingest.validate_files(spark, str(tmp_path)), "activity_id", "verdict"
        )
    )
    assert verdicts.pop("empty") == "bad_header"
    assert verdicts == dict.fromkeys(["a", "_b", ".c", "d", "e [1]"], "ok")


def test_directory_ingest_is_recursive_and_idempotent(spark, tmp_path, warehouse):
    files = {
        "athlete_id=7/old device/ride.FIT": build_ride_file([1]),
        "athlete_id=7/ride.fit": build_ride_file([1], sport=b"MTB"),
        "athlete_id=8/2024/Hügel 100%.fit": build_ride_file([1]),
        "2024/ride.fit": build_ride_file([1], sport=b"Run"),
        "readme.txt": b"not an activity at all",
    }
    for mtime_offset, (name, content) in enumerate(files.items()):
        path = tmp_path / "my files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (10**9 + mtime_offset, 10**9 + mtime_offset))

    first_run = ingest.ingest_activities(
        spark, str(tmp_path / "my files"), warehouse.root
    )
    assert collect_values(
        first_run, "athlete_id", "activity_id", "unknown_110", by="athlete_id"
    ) == [
        (0, "ride", "Run"),
        (7, "ride", "MTB"),
        (8, "Hügel 100%", "Road Bike"),
    ]
    ingest.ingest_activities(spark, str(tmp_path / "my files"), warehouse.root)
    assert_same_rows(warehouse.table("summaries").read(), first_run)
    assert collect_values(
        warehouse.table("rejected_files").read(), "path", "reason"
    ) == [
        ("readme.txt", "bad_header"),
        ("old device/ride.FIT", "superseded"),
    ]


def test_scan_extracts_file_stems_and_detects_duplicate_content(spark, data_folder):
    files = {
        "a.b/.hidden": b"",
        "x.tar.FiT": b"1",
        "bare": b"",
        "d/end.": b"1",
        "..": b"2",
    }.items()
    listing = ingest.scan_activity_files(
        spark, data_folder(activity_files=make_upload_rows(*files))
    )
    assert collect_values(
        listing, "activity_id", "is_fit", "top_level", "copy_of", by="file_id"
    ) == [
        (".hidden", False, False, None),
        ("x.tar", True, True, None),
        ("bare", False, True, 0),
        ("end", False, False, 1),
        (".", False, True, None),
    ]


def make_message_row(seq: int, name: str, entries: list[tuple] | None) -> dict:
    keys = {
        "athlete_id": 1,
        "source_file": "a.fit",
        "message_seq": seq,
        "message_name": name,
    }
    return keys | {"entries": entries}


def test_merges_summary_messages_by_type_then_sequence(spark, data_folder):
    messages = [
        make_message_row(
            0, "file_id", [("manufacturer", " maker "), ("avg_speed", "99")]
        ),
        make_message_row(
            1,
            "session",
            [("avg_power", "200"), ("max_power", "9"), ("total_ascent", "5")],
        ),
        make_message_row(
            2,
            "session",
            [("manufacturer", "relay"), ("avg_power", "1"), ("avg_power", None)],
        ),
        make_message_row(
            3, "session", [("avg_speed", "0.0"), ("enhanced_avg_speed", " 8.5 ")]
        ),
        make_message_row(4, "lap", [("max_power", "1000")]),
    ]
    merged = ingest.merge_messages(spark, data_folder(file_messages=messages))
    fields = ("manufacturer", "avg_power", "max_power", "total_ascent", "avg_speed")
    assert collect_values(merged, *fields, by="source_file") == [
        (" maker ", None, 9, None, 8.5)
    ]


def test_parses_record_entries_strictly_and_keeps_unknown_fields_in_extras(
    spark, data_folder
):
    invalid_values = [
        "nan",
        "1e3",
        "+5",
        "5.",
        "5\n",
        "٥",
        "",
        "2024-02-30T00:00:00Z",
        "2024-07-01 08:00:00",
    ]
    messages = [
        make_message_row(
            1, "record", [("timestamp", " 2024-07-01T08:00:00Z "), ("power", "-1.5")]
        ),
        make_message_row(
            5, "record", [("z", "1"), ("Power", "2"), (None, "3"), None, ("z", None)]
        ),
        make_message_row(7, "record", None),
        *(
            make_message_row(10 + n, "record", [("power", v), ("timestamp", v)])
            for n, v in enumerate(invalid_values)
        ),
    ]
    samples = ingest.records_to_samples(spark, data_folder(file_messages=messages))
    expected_extras = [{"name": "Power", "value": "2"}, {"name": "z", "value": None}]
    assert collect_values(samples, "ts", "power", "extras", by="seq") == [
        (START, -1.5, []),
        (None, None, expected_extras),
        *[(None, None, [])] * (1 + len(invalid_values)),
    ]


@pytest.mark.parametrize("names", [["whole", "text", "empty", "absent"], []])
def test_union_batches_handles_schema_drift(spark, tmp_path, names):
    batches = {
        "whole": pa.table({"seq": [0], "power": [200]}),
        "text": pa.table(
            {"heart_rate": ["141.0", "None", "nan"], "seq": [1, 2, 3], "x": [0] * 3}
        ),
    }
    for name in [*batches, "empty"]:
        (tmp_path / name).mkdir()
    for name, table in batches.items():
        pq.write_table(table, tmp_path / name / "part.parquet")

    union_df = union_batches(spark, [str(tmp_path / name) for name in names])
    expected = [(0, 200.0, None), (1, None, 141.0), (1, None, None), (1, None, None)]
    assert collect_values(union_df, "batch", "power", "heart_rate", by="seq") == (
        expected if names else []
    )
