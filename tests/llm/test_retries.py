"""Tests that results are unchanged when tasks fail mid-partition and are retried."""

import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

import corpus_pipeline
from paceline.llm import corpus
from paceline.llm.arrays import Batches
from paceline.llm.language_model import LanguageModelSpec, score_texts
from paceline.llm.secret_ledger import open_ledger, scan_history
from paceline.llm.spans import format_spans
from paceline.session import local_session
from paceline.sources.store import Warehouse
from tests.llm.texts import to_multiset

STEPS = (*dict(corpus_pipeline.STAGES), "secrets", "token_counts")


def fail_first_attempt(docs_df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after partial output."""

    def inject_failure(batches: Batches) -> Batches:
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: batch.num_rows // 2]
                raise RuntimeError("A made-up loss of a task")
            yield batch

    return docs_df.mapInArrow(inject_failure, docs_df.schema)


def collect_step_results(
    spark: SparkSession, docs_df: DataFrame, folder: str
) -> dict[str, Counter]:
    results = {
        name: stage(spark, docs_df, folder) for name, stage in corpus_pipeline.STAGES
    }
    secrets_df = scan_history(docs_df, ["doc_id"], open_ledger(Warehouse(spark)))
    findings = format_spans(col("findings")).alias("findings")
    results["secrets"] = secrets_df.select("path.doc_id", findings)
    scores_df = score_texts(
        docs_df.withColumn("held_out", lit(False)), LanguageModelSpec(iterations=1)
    )
    results["token_counts"] = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens"
    )
    return {name: to_multiset(df) for name, df in results.items()}


def results_with_retries(folder: str) -> dict[str, Counter]:
    spark = local_session(
        2, "1g", {"spark.master": "local[2,2]", "spark.log.level": "OFF"}
    )
    try:
        return collect_step_results(
            spark, fail_first_attempt(corpus.documents(spark, folder)), folder
        )
    finally:
        spark.stop()


@pytest.fixture(scope="module")
def retried(small_dir) -> dict[str, Counter]:
    """Compute results in a separate process, since the shared session never retries tasks."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(results_with_retries, small_dir).result()


@pytest.fixture(scope="module")
def undisturbed(spark, small_dir) -> dict[str, Counter]:
    return collect_step_results(spark, corpus.documents(spark, small_dir), small_dir)


def test_injected_failure_raises_without_retries(spark, small_dir):
    with pytest.raises(PythonException, match="made-up loss"):
        fail_first_attempt(corpus.documents(spark, small_dir)).collect()


@pytest.mark.parametrize("step", STEPS)
def test_task_retries_do_not_drop_or_duplicate_rows(retried, undisturbed, step):
    assert undisturbed[step] and retried[step] == undisturbed[step]
