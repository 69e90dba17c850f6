"""Recursive file listing and reading, distributed across executors.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore.
Athlete directories contain both, so this module uses Arrow filesystems instead.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftleft,
    substr,
    timestamp_micros,
    unix_seconds,
    xxhash64,
)

from paceline.runtime import filesystem
from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import create_small_df, repartition_across_cores

_ATHLETE_FOLDER = r"\Aathlete_id=([0-9]+)/"
_PATH_HASH_BITS = 30
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 16 << 20
_ENTRY_SCHEMA = "location string, is_folder boolean, size bigint, modified_nanos bigint"

Batches = Iterator[pa.RecordBatch]


def _list_tree(spark: SparkSession, fs: FileSystem, root: str) -> DataFrame:
    """List all files under `root` breadth-first, with one job per directory level."""

    def list_directories(batches: Batches) -> Batches:
        for path in (
            path for batch in batches for path in batch["location"].to_pylist()
        ):
            if entries := fs.get_file_info(FileSelector(path)):
                yield pa.record_batch(
                    {
                        "location": [entry.path for entry in entries],
                        "is_folder": [
                            entry.type == FileType.Directory for entry in entries
                        ],
                        "size": [entry.size or 0 for entry in entries],
                        "modified_nanos": [entry.mtime_ns or 0 for entry in entries],
                    }
                )

    level_dfs = []
    dirs_df = create_small_df(spark, [(root,)], "location string")
    while not dirs_df.isEmpty():
        level_dfs.append(
            materialize(
                repartition_across_cores(dirs_df, "location").mapInArrow(
                    list_directories, _ENTRY_SCHEMA
                )
            )
        )
        dirs_df = level_dfs[-1].where("is_folder").select("location")
    return reduce(DataFrame.unionByName, level_dfs).where(~col("is_folder"))


def _with_content(files_df: DataFrame, fs: FileSystem) -> DataFrame:
    def read_file(location: str) -> bytes:
        with fs.open_input_file(location) as file:
            return file.read()

    def append_content(batches: Batches) -> Batches:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for index, file in enumerate(
                batch.select(["location", "size"]).to_pylist(), start=1
            ):
                contents.append(read_file(file["location"]) if file["size"] else b"")
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or index == batch.num_rows:
                    batch_slice = batch[index - len(contents) : index]
                    yield batch_slice.append_column("content", pa.array(contents))
                    contents, buffered_bytes = [], 0

    (total_bytes,) = files_df.agg(F.sum("size")).first()
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = files_df.repartition(
        max(math.ceil((total_bytes or 0) / _BYTES_PER_TASK), cores), "location"
    )
    return partitioned_df.mapInArrow(
        append_content, f"{files_df.schema.toNullable().toDDL()}, content binary"
    )


def read_file_tree(
    spark: SparkSession,
    root: str,
    default_athlete_id: int = 0,
    known: DataFrame | None = None,
) -> DataFrame:
    """Read all files under `root`, regardless of name or size, in the `activity_files` schema.

    Files in `root/athlete_id=<number>/` belong to that athlete, and others to `default_athlete_id`.
    If two files share a stem, the one modified later gets the higher `file_id` and has precedence.
    Files that match `known` on `file_id`, `athlete_id` and `path` are skipped without being opened.
    """
    fs, root_path = FileSystem.from_uri(filesystem.to_uri(spark, root))
    relative_path = substr("location", lit(len(root_path.rstrip("/")) + 2))
    athlete_id = regexp_extract(relative_path, _ATHLETE_FOLDER, 1).try_cast("bigint")
    modified_at = timestamp_micros(expr("modified_nanos div 1000"))
    mtime_bits = shiftleft(unix_seconds(modified_at), _PATH_HASH_BITS)
    files_df = _list_tree(spark, fs, root_path).select(
        (mtime_bits + pmod(xxhash64(relative_path), 1 << _PATH_HASH_BITS)).alias(
            "file_id"
        ),
        coalesce(athlete_id, lit(default_athlete_id)).alias("athlete_id"),
        regexp_replace(relative_path, _ATHLETE_FOLDER, "").alias("path"),
        modified_at.alias("uploaded_at"),
        "location",
        "size",
    )
    if known is not None:
        files_df = files_df.join(known, ["file_id", "athlete_id", "path"], "left_anti")
    return _with_content(files_df, fs).drop("location", "size")
