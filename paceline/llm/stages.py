"""Pipeline stages, each a function of a Spark session, documents and the corpus directory.

Every stage except `export_tokens` returns rows of `docs` with the schema unchanged, regardless of
column names. Filter results are joined back on `doc_id`, so rows with the same id are kept or
dropped together, and rows with a null id are dropped because they cannot be joined. Every stage
accepts an empty DataFrame.
"""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    crc32,
    explode,
    lit,
    sequence,
    struct,
)

from paceline.llm import corpus, phrase_index
from paceline.llm.importance import resample
from paceline.llm.jaccard_join import JaccardJoin
from paceline.llm.mixing import mix_sources
from paceline.llm.token_store import read_tokens, write_tokens
from paceline.llm.words import with_word_counts
from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import broadcast_if_small
from paceline.sources.store import Warehouse

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Select each non-null `doc_id` with its row as a `row` struct, to avoid name collisions."""
    return docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )


def _select_ids_where(df: DataFrame, condition: Column) -> DataFrame:
    return broadcast_if_small(df.where(condition).select("doc_id"))


def _exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return _wrap_in_struct(docs).join(ids, "doc_id", "left_anti").select("row.*")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling towards the high-quality examples.

    Long texts are scored without truncation. Null and empty texts have a neutral weight and are
    normally kept. All rows tied at the cutoff are kept.
    """
    resampled = resample(docs, corpus.quality_labels(spark, data_dir))
    return _exclude_ids(docs, _select_ids_where(resampled, ~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per cluster linked by 80% Jaccard similarity of five-word shingles.

    If a retained id has several rows, only the one whose text sorts first is kept. Long texts are
    compared without truncation. Null and empty texts never count as near-duplicates and are kept.
    """
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    id_stats = (
        JaccardJoin(docs)
        .components()
        .groupBy("doc_id")
        .agg(is_canonical, count("*").alias("rows"))
    )
    id_stats = materialize(id_stats)
    is_duplicate_id = col("rows") > 1
    unique_docs = _exclude_ids(
        docs, _select_ids_where(id_stats, ~col("leads") | is_duplicate_id)
    )

    duplicates = _wrap_in_struct(docs).join(
        _select_ids_where(id_stats, col("leads") & is_duplicate_id), "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    return unique_docs.union(
        duplicates.withColumn("place", row_number).where("place = 1").select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Long texts are searched without truncation. Null and empty texts are kept, and duplicate rows
    are kept or dropped together.
    """
    report = phrase_index.index_and_check_contamination(
        docs, corpus.benchmark(spark, data_dir), Warehouse(spark)
    )
    return _exclude_ids(docs, _select_ids_where(report, col("contaminated")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document as many times as the source mixture samples it, possibly zero.

    Tokens are counted as words, so null and empty texts are never sampled. Long texts are never
    truncated. A null source is treated as a separate source, and sources of equal size get equal
    weights.
    """
    plan = mix_sources(
        with_word_counts(docs.select("doc_id", "source", "text"), "n_tokens")
    )
    last_epochs = broadcast_if_small(
        plan.groupBy("doc_id").agg(F.max("epoch").alias("last_epoch"))
    )
    epoch = explode(sequence(lit(0), "last_epoch"))
    return (
        _wrap_in_struct(docs)
        .join(last_epochs, "doc_id")
        .select("row", epoch)
        .select("row.*")
    )


def export_tokens(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token ids to the `tokens` table and return a manifest read back from its files.

    The manifest has `doc_id`, `start`, `n_tokens` and `ids_crc32`. The tokenizer defaults to
    `TOKENIZER_NAME` in the directory given by the `TOKENIZER_DIR` environment variable.
    See `write_tokens` for the handling of null, empty, very long and duplicate rows.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    table = Warehouse(spark, out_dir).table("tokens")
    path = table.publish(
        lambda directory: write_tokens(docs, directory, tokenizer_file, END_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", checksum)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Run named stages on the corpus in order, each reading the previous stage's saved output."""
    warehouse = Warehouse(spark, out_dir)
    docs = corpus.documents(spark, data_dir)
    for name, stage in stages:
        docs = warehouse.replace(name, stage(spark, docs, data_dir))
    return docs
