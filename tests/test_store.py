"""Tests that stored table writes are atomic, idempotent per batch and never delete files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from paceline.runtime.sizing import create_small_df
from paceline.sources import store

SCHEMA = "ride string, block int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


def content(table: store.StoredTable, **options) -> list[tuple]:
    return sorted(map(tuple, table.read(**options).collect()))


def test_merge_replaces_rows_by_key_and_deletes_touched_keys(
    warehouse, rows, plain_shuffles
):
    table = warehouse.table("blocks", ["ride"])
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.merge(rows(("a", 9), ("d", 1)), touched=rows(("a", 0), ("b", 0)))
    assert content(warehouse.table("blocks", ["ride"])) == [
        ("a", 9),
        ("c", 1),
        ("d", 1),
    ]
    table.merge(rows(("b", 5)))
    assert content(table) == [("a", 9), ("b", 5), ("c", 1), ("d", 1)]


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table("blocks", ["ride"])
    table.replace(rows(("a", 1), ("b", 0)))
    with pytest.raises(PySparkException):
        table.merge(table.read().withColumn("block", expr("int(1 / block)")))
    assert content(warehouse.table("blocks", ["ride"])) == [("a", 1), ("b", 0)]


def test_batch_retry_is_idempotent_and_reads_previous_snapshot(warehouse, rows):
    table = warehouse.table("log", schema=SCHEMA)
    assert content(table) == []
    for batch_id in (0, 1, 1):
        table.append(rows(("a", batch_id)), batch_id)
    assert content(table) == [("a", 0), ("a", 1)]
    assert content(table, before_batch=1) == [("a", 0)]


def test_merges_are_compacted_into_one_folder_without_deleting_files(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    table = warehouse.table("blocks", ["ride"])
    for batch_id in (0, 1, 2, 1):
        table.merge(rows(("a", batch_id), (f"new_{batch_id}", 0)), batch_id)
    assert content(table) == [("a", 2), ("new_0", 0), ("new_1", 0), ("new_2", 0)]
    assert len(table.folders()) == 1
    assert len(list(Path(table.path).glob("0*"))) == 4


@pytest.mark.parametrize("keys", [["ride"], []], ids=["merged", "appended"])
def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, warehouse, rows, monkeypatch, plain_shuffles, keys
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 3)
    table = warehouse.table("blocks", keys, numbered_by="block")
    table.replace(spark.range(20_000).selectExpr("string(id) AS ride", "0 AS block"))
    (base_folder,) = table.folders()
    for batch_id in range(1, 8):
        batch_df = rows(("new", batch_id))
        if keys:
            table.merge(batch_df, batch_id, touched=rows((str(batch_id), 0)))
        else:
            table.append(batch_df, batch_id)
        assert table.folders()[0] == base_folder and len(table.folders()) <= 3

    expected = (
        {0: 19_993, 7: 1} if keys else {0: 20_000} | dict.fromkeys(range(1, 8), 1)
    )
    assert dict(table.read().groupBy("block").count().collect()) == expected
    assert table.read(before_batch=5).agg(F.max("block")).first()[0] == 4


def test_invalid_operations_raise_errors(warehouse, rows):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()
    with pytest.raises(ValueError, match="no keys"):
        warehouse.table("log").merge(rows())
    with pytest.raises(ValueError, match="has keys"):
        warehouse.table("blocks", ["ride"]).append(rows())
    warehouse.table("blocks", ["ride"]).merge(rows(("a", 1)))
    with pytest.raises(ValueError, match="keys"):
        warehouse.table("blocks").read()
