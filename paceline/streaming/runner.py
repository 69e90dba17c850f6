"""Helpers for reading tables as streams and running streaming queries to completion."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from paceline.runtime import filesystem
from paceline.sources.store import Warehouse

_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 4_000
_FILE_VERSIONS_SCHEMA = "path string, length bigint, modificationTime timestamp"

# Small row groups let Spark split one file across several tasks.
_ROWS_PER_ROW_GROUP = 100_000


def as_stream(df: DataFrame, path: str, warehouse: Warehouse) -> DataFrame:
    """Stream the Parquet table at `path` in several micro-batches, using the schema of `df`.

    Directories are streamed in place. Spark's file source cannot stream a single-file table and
    never rereads a file, so rows from single-file tables and rewritten files are staged in the
    `arrivals` directory. The stream always has both sources, so it can resume from its checkpoint
    even if the table layout changes. Rewritten files may produce duplicate rows, and rows are
    never retracted.
    """
    spark = df.sparkSession
    staging_dir = f"{warehouse.root}/arrivals"
    is_folder = filesystem.is_folder(spark, path)
    filesystem.create_folder(spark, staging_dir)

    file_versions = warehouse.table("file_versions", schema=_FILE_VERSIONS_SCHEMA)
    previous_files = file_versions.read()
    current_files = (
        spark.read.format("binaryFile").load(path).select(*previous_files.columns)
    )
    changed_files = current_files.subtract(previous_files)
    if is_folder:
        changed_files = changed_files.join(previous_files, "path", "left_semi")
    # Safe to collect: Spark has already listed these file names on the driver.
    if file_names := [row.path.rpartition("/")[2] for row in changed_files.collect()]:
        table = spark.read.schema(df.schema).parquet(path)
        _stage_missing_rows(
            table.where(col("_metadata.file_name").isin(file_names)), staging_dir
        )
    file_versions.replace(current_files)

    source_dir = path if is_folder else f"{warehouse.root}/no_files"
    filesystem.create_folder(spark, source_dir)
    return _read_parquet_stream(df, source_dir).unionByName(
        _read_parquet_stream(df, staging_dir)
    )


def _stage_missing_rows(df: DataFrame, path: str) -> None:
    """Append rows not yet staged at `path`, in a few files. A retry writes only the remainder."""
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    missing = df.exceptAll(staged) if staged.inputFiles() else df
    writer = missing.write.mode("append").option(
        "parquet.block.row.count.limit", _ROWS_PER_ROW_GROUP
    )
    writer.option(
        "maxRecordsPerFile", math.ceil(missing.count() / _BACKLOG_BATCHES)
    ).parquet(path)


def _read_parquet_stream(template: DataFrame, path: str) -> DataFrame:
    spark = template.sparkSession
    file_count = len(spark.read.schema(template.schema).parquet(path).inputFiles())
    files_per_batch = min(
        math.ceil(max(file_count, 1) / _BACKLOG_BATCHES), _MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(template.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def foreach_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a `foreachBatch` writer that checkpoints under the warehouse root.

    On restart, Spark replays the unfinished batch with the same batch ID. `process_batch` must
    pass that ID to its writes so that those already committed are skipped.
    """
    checkpoint = f"{warehouse.root}/_progress"
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
