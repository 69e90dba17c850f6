"""Tests that streams deduplicate samples using stored bitmaps, without Python UDFs."""

import math

import numpy as np
import pytest
from pyspark.sql.udf import UserDefinedFunction

from paceline.cli import jobs
from paceline.operators import joins
from paceline.runtime.sizing import create_small_df
from paceline.streaming.copies import deduplicate_across_batches
from tests.builders import (
    collect_values,
    write_arrival_files,
    make_recording,
    make_upload,
)


@pytest.fixture
def without_python_steps(monkeypatch):
    def fail_on_udf_call(*_, **__):
        raise AssertionError("Rows would pass through Python")

    monkeypatch.setattr(UserDefinedFunction, "__call__", fail_on_udf_call)


@pytest.mark.parametrize(
    "filter_words", [1, 1 << 20], ids=["crowded filter", "roomy filter"]
)
def test_deduplication_keeps_first_occurrence_across_batches(
    spark, warehouse, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    seq_values = [*range(-70, 700), 2**63 - 1, -(2**63), None]
    rows = [
        (key, n, f"{key} {n}" if n else None)
        for key in ("a", "b", None)
        for n in seq_values
    ]
    rng, seen = np.random.default_rng(0), set()
    boundary_rows = [row for row in rows if row[1] in (-1, 0, 63, *seq_values[-3:])]

    def deduplicate_batch(batch_rows: list[tuple], batch_id: int) -> list[tuple]:
        batch_df = create_small_df(
            spark, batch_rows, "key string, seq bigint, value string"
        )
        deduped_df = deduplicate_across_batches(
            batch_df, ["key"], "seq", warehouse, batch_id
        )
        return sorted(map(tuple, deduped_df.collect()), key=str)

    for batch_id in range(3):
        batch_rows = [
            rows[i] for i in rng.integers(0, len(rows), 200)
        ] + boundary_rows * batch_id
        expected = sorted(set(batch_rows) - seen, key=str)
        assert deduplicate_batch(batch_rows, batch_id) == expected
        seen |= set(batch_rows)
    assert deduplicate_batch(batch_rows, batch_id) == expected
    assert deduplicate_batch(batch_rows, batch_id + 1) == []


def test_recording_sessions_use_no_python_udfs(
    spark, data_folder, without_python_steps
):
    data_dir = data_folder()
    ride = make_recording("ride_01", [*range(200), None, math.nan])
    write_arrival_files(data_dir, "samples", ride[:150] + ride[:3], ride[100:])
    sessions_df = jobs()["stream_recording_sessions"](spark, data_dir)
    assert collect_values(sessions_df, "sample_count", "avg_power") == [(202, 99.5)]


def test_activity_scores_use_no_python_udfs(spark, data_folder, without_python_steps):
    data_dir = data_folder(activities_raw=[make_upload(1)])
    ride = make_recording(
        "ride_01", [200] * 200, heart_rate=[100, 150, None, math.nan, 200] * 40
    )
    write_arrival_files(data_dir, "samples", ride[:150] + ride[:3], ride[100:])
    scores_df = jobs()["stream_activity_scores"](spark, data_dir)
    assert collect_values(scores_df, "sample_count", "points") == [
        (200, 40 * (1 + 3 + 2 + 2 + 5))
    ]
