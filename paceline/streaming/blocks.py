"""Streaming job that labels incoming ride blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paceline.settings import IntervalRule
from paceline.sources.store import Warehouse
from paceline.sources.tables import InputTables
from paceline.streaming.runner import as_stream, run_available_now, foreach_batch_writer
from paceline.transforms import labels, periods

_WEEK_LABEL_KEY = ("athlete_id", "week_start", "interval_label")


def maintain_label_seconds(
    blocks_df: DataFrame, rules: Sequence[IntervalRule], warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that upserts only each micro-batch's changed totals into `weekly_labels`."""
    labelled_df = labels.label_blocks(labels.deduplicate_blocks(blocks_df), rules)
    table = warehouse.table("weekly_labels", _WEEK_LABEL_KEY)
    return foreach_batch_writer(
        periods.label_seconds_by_week(labelled_df), warehouse, table.merge, "update"
    )


def stream_label_seconds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label incoming blocks and update each athlete's weekly duration per label.

    Returns one row per athlete, week (starting Monday) and label. Duplicate blocks count once.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir).within("live_labels")
    blocks_df = as_stream(tables.ride_blocks, tables.path("ride_blocks"), warehouse)
    run_available_now(maintain_label_seconds(blocks_df, tables.rules, warehouse))
    return warehouse.table("weekly_labels", _WEEK_LABEL_KEY).read()
