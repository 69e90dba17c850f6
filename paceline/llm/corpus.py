"""Readers for the tables in a corpus directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read documents with `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read raw web pages with `page_id`, `url` and `html` columns."""
    return spark.read.parquet(f"{corpus_dir}/pages.parquet")


def benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def quality_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read `labels` as `doc_id` and a boolean `good` derived from `quality` (0 or 1)."""
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    return labels_df.select("doc_id", (col("quality") == 1).alias("good"))
