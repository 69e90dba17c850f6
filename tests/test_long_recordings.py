"""Test that chunked recordings produce the same results as unchunked recordings."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.cli import jobs
from paceline.operators.pieces import ChunkPlan
from paceline.schemas import ACTIVITY_KEY
from paceline.sources.tables import InputTables
from paceline.statements import build_statement
from tests.builders import START, block, make_recording, make_upload, write_tables
from tests.comparing import assert_same_rows, run_sql


def generate_runs(rng, values: list, lengths: list[int], count: int) -> list:
    """Generate `count` values in runs of the given lengths, some spanning several chunks."""
    series = []
    while len(series) < count:
        series += [values[rng.integers(len(values))]] * rng.choice(lengths)
    return series[:count]


def make_edge_case_ride(rng, name: str, count: int, seq_steps: list[int]) -> list[dict]:
    seconds = np.cumsum(rng.choice([1, 1, 1, 1, 0, -2, 40], count)).tolist()
    has_timestamp = generate_runs(rng, [True, True, False], [1, 30, 200], count)
    return make_recording(
        name,
        generate_runs(
            rng,
            [None, 0, 120, 199, 200, 260, 420],
            [1, 2, 13, 15, 16, 17, 33, 210],
            count,
        ),
        seq=(np.cumsum(rng.choice(seq_steps, count)) - 300).tolist(),
        ts=[
            START + timedelta(0, seconds[n]) if has_timestamp[n] else None
            for n in range(count)
        ],
        heart_rate=generate_runs(rng, [None, 0, 120, 150, 175], [1, 5, 20, 150], count),
    )


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory) -> str:
    rng = np.random.default_rng(3)
    rides = {
        "dense": make_edge_case_ride(rng, "dense", 2_500, [1]),
        "gappy": make_edge_case_ride(rng, "gappy", 1_500, [1, 1, 1, 2, 70]),
        "sparse": make_edge_case_ride(rng, "sparse", 400, [10**9]),
        "short": make_edge_case_ride(rng, "short", 50, [1]),
        "echoed": make_recording("echoed", [300] * 20)
        + make_recording("echoed", [300]) * 3_000,
        "late_meter": make_recording("late_meter", [None] * 299 + [250]),
        "no_meter": make_recording("no_meter", [None] * 300),
    }
    records = [
        {
            "athlete_id": 1,
            "source_file": "long.fit",
            "message_seq": 3 * n,
            "message_name": "record",
        }
        | {
            "entries": [
                {"name": "heart_rate" if n == 290 else "power", "value": str(n)}
            ]
        }
        for n in range(300)
    ]
    block_watts = generate_runs(rng, [100, 110, 90, None], [1, 3, 150], 500)
    return write_tables(
        tmp_path_factory.mktemp("long"),
        samples=[sample for ride in rides.values() for sample in ride]
        + rides["dense"][60:140],
        activities_raw=[make_upload(index, name) for index, name in enumerate(rides)],
        file_messages=records + records[:70],
        ride_blocks=[
            block(2 * n, watts, 150, rest=n) for n, watts in enumerate(block_watts)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "aerobic_decoupling",
        "compact_samples",
        "detect_intervals",
        "detection_sweep",
        "flag_work",
        "interval_sets",
        "power_curve",
        "recording_quality",
        "records_to_samples",
        "segment_blocks",
    ],
)
def test_chunked_results_match_sql(spark, small_pieces, long_dir, name):
    assert_same_rows(
        jobs()[name](spark, long_dir), run_sql(build_statement(name), long_dir)
    )


def test_chunk_size_is_bounded_regardless_of_recording_length_or_duplicates(
    spark, small_pieces, long_dir
):
    samples = InputTables(spark, long_dir).samples
    chunked_df = ChunkPlan.plan(
        samples, ACTIVITY_KEY, "seq", reach_back=30, reach_ahead=30
    ).place(samples)
    (max_chunk_size,) = (
        chunked_df.groupBy(*ACTIVITY_KEY, "_piece").count().agg(F.max("count")).first()
    )
    # A chunk spans its own page, one preceding and two following; each is at most half duplicates.
    assert max_chunk_size <= 4 * 64 * 2


def test_normal_length_recordings_are_not_chunked(spark, long_dir):
    assert (
        ChunkPlan.plan(InputTables(spark, long_dir).samples, ACTIVITY_KEY, "seq")
        is None
    )
