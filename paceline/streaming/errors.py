"""Streaming job that scores training days with a saved forest and tracks prediction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, date_from_unix_date, unix_date
from pyspark.sql.streaming import DataStreamWriter

from paceline.functions.dates import month_start
from paceline.functions.statistics import mean_absolute_error
from paceline.models.design import RACE_EFFICIENCY, DesignMatrix
from paceline.models.forest import Forest
from paceline.models.prediction import predict
from paceline.schemas import ATHLETE_KEY
from paceline.sources.store import Warehouse
from paceline.sources.tables import InputTables
from paceline.streaming.copies import deduplicate_across_batches
from paceline.streaming.runner import as_stream, run_available_now, foreach_batch_writer


def maintain_predictions(
    days_df: DataFrame, forest: Forest, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that deduplicates and scores training days, appending to `predictions`."""
    design = DesignMatrix.of(days_df, RACE_EFFICIENCY, forest.features)
    predictions_table = warehouse.table("predictions")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_days_df = deduplicate_across_batches(
            batch_df, ATHLETE_KEY, "date", warehouse, batch_id
        )
        features_df = new_days_df.withColumn("date", date_from_unix_date("date"))
        predictions_table.append(
            predict(design.with_rows(features_df), forest), batch_id
        )

    return foreach_batch_writer(
        design.rows.withColumn("date", unix_date("date")), warehouse, write_batch
    )


def read_monthly_errors(warehouse: Warehouse) -> DataFrame:
    """Aggregate stored predictions into monthly counts, mean prediction, MAE and bias."""
    actual = col("actual")
    predicted = col("predicted")
    predictions_df = warehouse.table("predictions").read()
    return predictions_df.groupBy(month_start("date").alias("month_start")).agg(
        count("*").alias("day_count"),
        avg(predicted).alias("mean_predicted"),
        count(actual).alias("target_count"),
        mean_absolute_error(actual, predicted).alias("mae"),
        avg(predicted - actual).alias("bias"),
    )


def stream_model_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming training days with the saved forest and track monthly prediction error.

    Returns one row per month. A growing `bias` indicates drift from the model's training data.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir).within("live_errors")
    days_df = as_stream(tables.training_days, tables.path("training_days"), warehouse)
    run_available_now(
        maintain_predictions(days_df, Forest.from_nodes(tables.forest_nodes), warehouse)
    )
    return read_monthly_errors(warehouse)
