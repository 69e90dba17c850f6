"""End-to-end pipelines from device files to model explanations, persisting every stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from paceline.functions.numbers import finite
from paceline.models.design import DECOUPLING, RACE_EFFICIENCY
from paceline.models.validation import MIN_ROWS
from paceline.operators.joins import lookup
from paceline.plans.forests import report_decoupling, report_efficiency
from paceline.plans.stages import STAGES
from paceline.runtime.scratch import materialize
from paceline.schemas import ACTIVITY_KEY, DAY_KEY
from paceline.sources.store import Warehouse


def features_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all six stages to build the daily feature table from device files alone."""
    warehouse = Warehouse(spark, out_dir)
    for stage in STAGES:
        stage(spark, data_dir, warehouse.root)
    return warehouse.table("features").read()


def trace_files(warehouse: Warehouse) -> DataFrame:
    """Return one lineage row per ingested file, with its results from the stages' output tables."""

    def read_table(table: str, *columns: str) -> DataFrame:
        return warehouse.table(table).read().select(*columns)

    score_columns = (
        "date",
        "activity_cat",
        "route",
        "ftp",
        "thhr",
        "etrimp",
        "origin",
        "sample_count",
    )
    blocks_by_activity = read_table(
        "intervals", *ACTIVITY_KEY, "status", "duration"
    ).groupBy(*ACTIVITY_KEY)
    work_seconds = F.sum(col("status") * col("duration")).alias("work_seconds")
    accepted_df = materialize(
        read_table("activities", "upload_id", *ACTIVITY_KEY, *score_columns)
        .join(
            blocks_by_activity.agg(count("*").alias("block_count"), work_seconds),
            ACTIVITY_KEY,
            "left",
        )
        .select(
            col("upload_id").alias("file_id"),
            *ACTIVITY_KEY,
            lit("ok").alias("verdict"),
            *score_columns,
            *(zeroifnull(name).alias(name) for name in ("block_count", "work_seconds")),
        )
    )
    daily_df = (
        read_table("calendar", *DAY_KEY, "etrimp", "ctl_today")
        .withColumnRenamed("etrimp", "day_etrimp")
        .join(read_table("features", *DAY_KEY, DECOUPLING, RACE_EFFICIENCY), DAY_KEY)
    )
    columns = [*accepted_df.columns, *daily_df.drop(*DAY_KEY).columns]
    lineage_df = lookup(accepted_df, daily_df, DAY_KEY, salt_by="file_id").select(
        *columns
    )
    rejected_df = read_table("rejected_files", "file_id", *ACTIVITY_KEY, "reason")
    return lineage_df.unionByName(
        rejected_df.withColumnRenamed("reason", "verdict"), True
    )


def staged_file_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the six stages, chained through their output tables, and report each file's lineage.

    Returns one row per file: its `verdict` and, if that is `ok`, its activity's route, load and
    blocks, and its day's load, fitness and targets. Use it to audit how an upload was processed.
    """
    warehouse = Warehouse(spark, out_dir)
    features_from_files(spark, data_dir, warehouse.root)
    return trace_files(warehouse)


def _model_status(features_df: DataFrame) -> DataFrame:
    targets = {"efficiency": RACE_EFFICIENCY, "decoupling": DECOUPLING}
    counts_df = features_df.agg(
        *(count(finite(col(t))).alias(model) for model, t in targets.items())
    )
    skipped_status = f"left out: fewer than {MIN_ROWS} days with a target"
    status = when(col("target_days") < MIN_ROWS, skipped_status).otherwise("fitted")
    return counts_df.unpivot([], list(targets), "model", "target_days").withColumn(
        "status", status
    )


def models_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the features from device files, then validate, fit and explain both models.

    Returns one row per model and feature. A model with too few target days gets a single row with
    a null feature and the reason in `status`. Both models' statuses are written to `model_status`.
    """
    warehouse = Warehouse(spark, out_dir)
    features_df = features_from_files(spark, data_dir, warehouse.root)
    efficiency_df = report_efficiency(features_df, warehouse).select(
        lit("efficiency").alias("model"), "*"
    )
    decoupling_df = report_decoupling(features_df, warehouse).select(
        lit("decoupling").alias("model"), "*"
    )
    reports_df = efficiency_df.unionByName(decoupling_df, allowMissingColumns=True)
    return warehouse.replace("model_status", _model_status(features_df)).join(
        reports_df, "model", "left"
    )
