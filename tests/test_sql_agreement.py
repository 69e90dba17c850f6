"""Tests that every job with a reference SQL query matches it, even on dirty data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from paceline.cli import jobs
from paceline.schemas import ACTIVITY_KEY, BLOCK_KEY, DECODED_FILE_KEY
from paceline.statements import build_statement, statement_names
from tests.builders import write_tables
from tests.comparing import assert_same_rows, run_sql

NON_NULL_COLUMNS = {
    "athlete_id",
    "activity_id",
    "source_file",
    "upload_id",
    "uploaded_at",
    "seq",
    "has_hr",
    "message_seq",
    "message_name",
    "interval_id",
    "status",
    "duration",
    "rest",
    "date",
}

# Deduplication keys for the tables that may contain exact duplicate rows.
DEDUP_KEYS = {
    "samples": [*ACTIVITY_KEY, "seq"],
    "ride_blocks": BLOCK_KEY,
    "file_messages": [*DECODED_FILE_KEY, "message_seq"],
}


def inject_nulls_and_duplicates(
    table: pa.Table, dedup_keys: list[str] | None
) -> pa.Table:
    """Simulate dirty data: inject nulls, add duplicates if keys are given, and shuffle the rows."""
    rng = np.random.default_rng(11)
    if dedup_keys:
        table = table.filter(
            ~table.select(dedup_keys).to_pandas().duplicated().to_numpy()
        )
    for index, name in enumerate(table.column_names):
        # Leave some features intact so that there are correlations to compare.
        if name not in NON_NULL_COLUMNS and "_28d" not in name:
            with_nulls = pc.if_else(
                rng.random(table.num_rows) < 0.03, None, table[name]
            )
            table = table.set_column(index, name, with_nulls)
    duplicate_indices = rng.integers(
        0, table.num_rows, table.num_rows // 10 if dedup_keys else 0
    )
    return table.take(
        rng.permutation(np.concatenate([np.arange(table.num_rows), duplicate_indices]))
    )


@pytest.fixture(scope="module")
def rough_dir(spark, small_dir, tmp_path_factory) -> str:
    def read_table(name: str) -> pa.Table:
        return pq.read_table(Path(small_dir) / f"{name}.parquet")

    tables = {name: read_table(name) for name in ("activity_files", "forest_nodes")}
    for name in ("activities_raw", "training_days", *DEDUP_KEYS):
        tables[name] = inject_nulls_and_duplicates(
            read_table(name), DEDUP_KEYS.get(name)
        )
    return write_tables(tmp_path_factory.mktemp("rough"), **tables)


@pytest.mark.parametrize("name", sorted(jobs().keys() & statement_names()))
def test_job_matches_reference_sql(spark, rough_dir, name):
    expected = run_sql(build_statement(name), rough_dir)
    assert expected.num_rows > 0
    assert_same_rows(jobs()[name](spark, rough_dir), expected)
