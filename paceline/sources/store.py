"""Parquet-backed result tables with atomic commits.

Each write goes to a new directory under the table path and is committed by creating an empty marker
file of the same name in `_commits`. A failed job therefore leaves the previous version readable,
and a job can read the table it is replacing. A merge writes only the changed rows. Files are never
overwritten or deleted. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from paceline.operators.joins import sparse_lookup, range_salt
from paceline.runtime import filesystem
from paceline.runtime.concurrency import run_concurrently
from paceline.runtime.scratch import new_scratch_path
from paceline.runtime.sizing import create_small_df

MAX_FOLDERS = 32

_MERGE_FIELDS = [
    StructField("_commit", LongType()),
    StructField("_is_removal", BooleanType()),
]
_NO_BATCH = "job"
_COMPACTED_FROM = "from"


class _Commit(NamedTuple):
    number: str
    kind: str
    batch: str
    attempt: str

    @property
    def name(self) -> str:
        return "-".join(self)


class StoredTable:
    """A table that supports full replacement, appends, and upserts by `keys`.

    Passing a streaming `batch_id` makes a write idempotent across retries of that micro-batch.
    For skewed keys, `numbered_by` names the column used to salt their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        numbered_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._numbered_by = numbered_by
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with `rows`, and return them read back from storage."""
        rows = self._conform(rows)
        return self.spark.read.schema(self._schema).parquet(
            self.publish(rows.write.parquet)
        )

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Replace the table with a new directory written by `write_fn`, and return its path."""
        return self._commit("replace", _NO_BATCH, write_fn)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append `rows` to a table without keys, and return them read back from storage."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; merge into it instead")
        commit_dir = self._commit_once("append", self._conform(rows), batch_id)
        return self.spark.read.schema(self._schema).parquet(commit_dir)

    def merge(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        touched: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `rows` by key, and return them read back from storage.

        All existing rows for each key in `rows` are replaced. Keys that are in `touched` but not
        in `rows` are deleted.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to merge by")
        changes_df = self._conform(rows).withColumn("_is_removal", lit(False))
        if touched is not None:
            tombstones_df = touched.select(*self.keys, lit(True).alias("_is_removal"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn(
            "_commit", lit(self._next_number()).cast("bigint")
        )
        commit_dir = self._commit_once("merge", changes_df, batch_id)
        written_df = self.spark.read.schema(changes_df.schema).parquet(commit_dir)
        return written_df.where(~col("_is_removal")).select(*self._schema.names)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current snapshot or, on a retry, the one before `before_batch` was committed.

        Later writes do not affect the returned DataFrame.
        """
        commits = self._live_commits(before_batch)
        commit_dirs = [self._folder(commit) for commit in commits]
        if self._schema is None:
            if not commits:
                raise FileNotFoundError(f"Nothing has been stored in {self.path}")
            last_commit_df = self.spark.read.parquet(commit_dirs[-1])
            self._schema = last_commit_df.drop(
                *(field.name for field in _MERGE_FIELDS)
            ).schema
        if not commits:
            return create_small_df(self.spark, [], self._schema.toDDL())

        if all(commit.kind != "merge" for commit in commits):
            return self.spark.read.schema(self._schema).parquet(*commit_dirs)
        if not self.keys:
            raise ValueError(f"{self.path} was merged into; reading it needs its keys")
        snapshot_df = self._latest_rows(commits).where(
            ~col("_is_removal").eqNullSafe(True)
        )
        return snapshot_df.select(*self._schema.names)

    def folders(self) -> list[str]:
        """Return the current snapshot's directories. Other data directories may be deleted."""
        return [self._folder(commit) for commit in self._live_commits()]

    def _latest_rows(self, commits: Sequence[_Commit]) -> DataFrame:
        """Return the rows and tombstones in `commits` that no later merge among them supersedes."""
        reader = self.spark.read.schema(StructType(self._schema.fields + _MERGE_FIELDS))
        merges_df = reader.parquet(
            *(self._folder(c) for c in commits if c.kind == "merge")
        )
        latest_commits_df = merges_df.groupBy(*self.keys).agg(
            F.max("_commit").alias("_latest")
        )
        df = reader.parquet(*map(self._folder, commits))
        salt = range_salt(self._numbered_by) if self._numbered_by else lit(0)
        joined_df = sparse_lookup(df, latest_commits_df, self.keys, salt)
        return joined_df.where(col("_commit").eqNullSafe(col("_latest"))).select(
            *df.columns
        )

    def _fold_recent(self) -> None:
        """Compact the most recent commits once there are more than `MAX_FOLDERS` live commits.

        A commit is skipped while it is larger than all later commits combined. Small batches thus
        never rewrite a large table, and a row is rewritten about once each time the table doubles.
        """
        commits = self._live_commits()
        if len(commits) <= MAX_FOLDERS:
            return
        sizes = [
            filesystem.get_folder_size(self.spark, self._folder(commit))
            for commit in commits
        ]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        to_compact = commits[min(next(candidate_indices, len(sizes)), len(sizes) - 2) :]
        if to_compact == commits:
            self.replace(self.read())
            return
        if self.keys:
            df = self._latest_rows(to_compact)
        else:
            df = self.spark.read.schema(self._schema).parquet(
                *map(self._folder, to_compact)
            )
        self._commit(
            to_compact[-1].kind,
            _COMPACTED_FROM + to_compact[0].number,
            df.write.parquet,
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        if self._schema is None:
            self._schema = rows.schema.toNullable()
            return rows
        return rows.to(self._schema)

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _commits(self) -> list[_Commit]:
        names = filesystem.list_names(self.spark, f"{self.path}/_commits")
        return [_Commit(*name.split("-")) for name in names]

    def _live_commits(self, before_batch: int | None = None) -> list[_Commit]:
        commits = self._commits()
        if before_batch is not None:
            commits = list(
                takewhile(lambda c: c.batch != _batch_name(before_batch), commits)
            )
        live = []
        for commit in commits:
            if commit.kind == "replace":
                live = []
            elif commit.batch.startswith(_COMPACTED_FROM):
                live = [
                    c
                    for c in live
                    if c.number < commit.batch.removeprefix(_COMPACTED_FROM)
                ]
            live.append(commit)
        return live

    def _next_number(self) -> int:
        return max((int(commit.number) for commit in self._commits()), default=0) + 1

    def _commit_once(self, kind: str, rows: DataFrame, batch_id: int | None) -> str:
        batch_name = _batch_name(batch_id)
        existing = [
            commit
            for commit in self._commits()
            if commit.batch == batch_name != _NO_BATCH
        ]
        if not existing:
            commit_dir = self._commit(kind, batch_name, rows.write.parquet)
            self._fold_recent()
            return commit_dir
        # Run a no-op write, since Spark only saves streaming state when the batch is consumed.
        rows.write.format("noop").mode("append").save()
        return self._folder(existing[0])

    def _commit(
        self, kind: str, batch_name: str, write_fn: Callable[[str], None]
    ) -> str:
        commit = _Commit(
            f"{self._next_number():010d}", kind, batch_name, uuid.uuid4().hex[:8]
        )
        write_fn(self._folder(commit))
        filesystem.create_marker(self.spark, f"{self.path}/_commits/{commit.name}")
        return self._folder(commit)


def _batch_name(batch_id: int | None) -> str:
    return _NO_BATCH if batch_id is None else f"batch{batch_id}"


class Warehouse:
    """The root directory for a job's tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark)

    def within(self, name: str) -> "Warehouse":
        """Return a warehouse in a subdirectory, for grouping related tables."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        numbered_by: str | None = None,
    ) -> StoredTable:
        """Return the named table. `keys` is required to read a table that has merge commits."""
        return StoredTable(self.spark, f"{self.root}/{name}", keys, schema, numbered_by)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the named table, and return its rows read back from storage."""
        return self.table(name).replace(rows)

    def replace_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace independent tables concurrently, and return each one read back from storage."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))
