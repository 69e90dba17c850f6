"""Tests that Python worker batches stay bounded regardless of recording length or count."""

import pytest
from pyspark.sql import GroupedData

from paceline.cli import jobs
from tests.builders import (
    collect_values,
    write_arrival_files,
    make_recording,
    make_upload,
)
from tests.fit_files import build_ride_file


@pytest.fixture
def long_ride(data_folder, monkeypatch) -> str:
    """Write a partly duplicated ride and fail stateful functions on long input or output arrays."""
    apply_with_state = GroupedData.applyInPandasWithState

    def check_array_lengths(batches):
        for batch in batches:
            if batch["seq"].map(len).max() > 32:
                raise ValueError("An array is too long")
            yield batch

    def checked_apply_with_state(grouped_data, func, *args):
        def wrapper(key, batches, state):
            yield from check_array_lengths(
                func(key, check_array_lengths(batches), state)
            )

        return apply_with_state(grouped_data, wrapper, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", checked_apply_with_state)
    data_dir = data_folder(activities_raw=[make_upload(1)])
    ride = make_recording("ride_01", range(1000))
    write_arrival_files(data_dir, "samples", ride[:700], ride[500:])
    return data_dir


def test_rolling_power_processes_long_ride_in_chunks(spark, long_ride):
    windows_df = jobs()["stream_rolling_power"](spark, long_ride)
    windows = [
        range(max(start, 0), min(start + 30, 1000)) for start in range(-20, 1000, 10)
    ]
    expected = [(len(window), sum(window) / len(window)) for window in windows]
    assert (
        collect_values(windows_df, "sample_count", "avg_power", by="span_start")
        == expected
    )


@pytest.fixture
def many_files(spark, data_folder, monkeypatch) -> str:
    """Write synthetic FIT files and make mapInArrow fail on output batches over 4 MB."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def wrapper(batches):
            for batch in func(batches):
                if batch.nbytes > 4 << 20:
                    raise ValueError("A batch is too large")
                yield batch

        return map_in_arrow(df, wrapper, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    base_file = {"athlete_id": 1, "content": build_ride_file(list(range(1000)))}
    files = [
        base_file | {"file_id": file_id, "path": f"{file_id}.fit"}
        for file_id in range(400)
    ]
    return data_folder(activity_files=files)


def test_ingest_samples_limits_output_batch_size(spark, many_files):
    samples_df = jobs()["ingest_samples"](spark, many_files)
    counts_df = samples_df.where("power = seq").groupBy("activity_id").count()
    assert (
        collect_values(counts_df, "count") == [1000] * 400
        and samples_df.count() == 400_000
    )


def test_stage_ingest_limits_output_batch_size(spark, many_files, warehouse):
    assert jobs()["stage_ingest"](spark, many_files, warehouse.root).count() == 400
    assert warehouse.table("samples").read().count() == 400_000


def test_recording_sessions_process_long_ride_in_chunks(spark, long_ride):
    sessions_df = jobs()["stream_recording_sessions"](spark, long_ride)
    assert collect_values(sessions_df, "sample_count", "avg_power") == [(1000, 499.5)]


def test_activity_scores_process_long_ride_in_chunks(spark, long_ride):
    scores_df = jobs()["stream_activity_scores"](spark, long_ride)
    assert collect_values(scores_df, "sample_count") == [1000]


def test_stage_ingest_limits_input_batch_size(
    spark, many_files, warehouse, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4.2 * 2**20:
                raise ValueError("A batch is too large")
            yield batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df.coalesce(1), lambda batches: func(check_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert jobs()["stage_ingest"](spark, many_files, warehouse.root).count() == 400
    assert warehouse.table("samples").read().count() == 400_000
