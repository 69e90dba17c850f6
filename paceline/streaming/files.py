"""Streaming ingestion of uploaded device files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from paceline.runtime import filesystem
from paceline.runtime.concurrency import run_concurrently
from paceline.schemas import ACTIVITY_KEY, ACTIVITY_FILES, FILE_SAMPLES, FILE_SUMMARIES
from paceline.sources.file_tree import read_file_tree
from paceline.sources.store import StoredTable, Warehouse
from paceline.sources.tables import InputTables
from paceline.streaming.runner import as_stream, run_available_now, foreach_batch_writer
from paceline.transforms import files


def _get_ingest_tables(warehouse: Warehouse) -> tuple[StoredTable, StoredTable]:
    summaries = warehouse.table("summaries", ACTIVITY_KEY, FILE_SUMMARIES)
    return summaries, warehouse.table(
        "samples", ACTIVITY_KEY, FILE_SAMPLES, numbered_by="seq"
    )


def maintain_ingested_files(
    uploads: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that upserts `summaries` and `samples` and appends to `rejected_files`.

    A readable file replaces all stored rows from an older file with the same stem.
    """
    summaries, samples = _get_ingest_tables(warehouse)
    rejected = warehouse.table("rejected_files")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = files.decode_files(
            batch, stored=summaries.read(before_batch=batch_id)
        )
        accepted = files.accepted_files(decoded)
        run_concurrently(
            warehouse.spark,
            partial(summaries.merge, files.file_summaries(accepted), batch_id),
            partial(
                samples.merge, files.file_samples(accepted), batch_id, touched=accepted
            ),
            partial(rejected.append, files.rejected_files(decoded), batch_id),
        )

    return foreach_batch_writer(uploads, warehouse, process_batch)


def _upload_stream(tables: InputTables, warehouse: Warehouse) -> DataFrame:
    """Stream `activity_files` if it exists; otherwise stage the file tree and stream that."""
    if tables.has("activity_files"):
        return as_stream(
            tables.activity_files, tables.path("activity_files"), warehouse
        )
    spark = tables.spark
    path = f"{warehouse.root}/uploads"
    filesystem.create_folder(spark, path)
    staged = spark.read.schema(ACTIVITY_FILES).parquet(path)
    read_file_tree(spark, tables.folder, known=staged).write.mode("append").parquet(
        path
    )
    return as_stream(staged, path, warehouse)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest uploaded files and return each activity's summary and sample totals."""
    warehouse = Warehouse(spark, out_dir).within("live_files")
    uploads = _upload_stream(InputTables(spark, data_dir), warehouse)
    run_available_now(maintain_ingested_files(uploads, warehouse))

    summaries, samples = (table.read() for table in _get_ingest_tables(warehouse))
    totals = samples.groupBy(*ACTIVITY_KEY).agg(
        count("*").alias("sample_count"), F.sum("power").alias("power_sum")
    )
    activities = summaries.select(
        *ACTIVITY_KEY, "file_id", "start_time", "unknown_110", "avg_power"
    )
    return activities.join(totals, ACTIVITY_KEY, "left").fillna({"sample_count": 0})
