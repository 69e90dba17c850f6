"""Helpers for comparing Spark results with DuckDB results or other Spark results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, floats last so rounding errors don't reorder rows."""
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order; floats use `tolerance`."""
    actual, expected = (
        _sort_rows(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(expected_col.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} != {expected_col.type}"
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            values = (
                column.drop_null().to_numpy() for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                *values, 1e-12, tolerance, equal_nan=False, err_msg=name
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual.filter(pc.not_equal(actual_col, expected_col))[:3]}"
