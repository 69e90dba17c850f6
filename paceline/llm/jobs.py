"""Jobs that run each operator on the full tables of a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from paceline.llm import corpus, phrase_index, secret_ledger, stages
from paceline.llm.anomalies import judge_documents
from paceline.llm.importance import resample
from paceline.llm.jaccard_join import JaccardJoin, JoinSpec
from paceline.llm.language_model import score_texts
from paceline.llm.mixing import mix_sources
from paceline.llm.page_outcomes import label_pages
from paceline.llm.personal_data import CORE_KINDS, find_personal_data
from paceline.llm.reputation import classify_urls
from paceline.llm.spans import filter_by_kind, format_spans
from paceline.llm.urls import ALLOW, BLOCK, UrlRule
from paceline.llm.words import with_word_counts
from paceline.sources.store import Warehouse

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
NEAR_DUPLICATE_SPEC = JoinSpec(shingle_words=3, percent=90)
FOLDS, HELD_OUT_FOLD = 7, 2


def _span_summary_columns(spans: Column, core_kinds: tuple[str, ...]) -> list[Column]:
    return [
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *core_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan which documents to read, how often and in what order, for a balanced mix of sources."""
    docs = corpus.documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(with_word_counts(docs, "n_tokens"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its host's reputation."""
    return classify_urls(label_pages(corpus.pages(spark, data_dir)), URL_RULES)


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled good, and sample the ones to keep."""
    return resample(
        corpus.documents(spark, data_dir), corpus.quality_labels(spark, data_dir)
    )


def quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that fail the base rules or whose rule statistics are anomalous."""
    docs = corpus.documents(spark, data_dir)
    labels = corpus.quality_labels(spark, data_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = judge_documents(docs, labels)
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure benchmark contamination in each document and persist the `phrase_index`."""
    report = phrase_index.index_and_check_contamination(
        corpus.documents(spark, data_dir),
        corpus.benchmark(spark, data_dir),
        Warehouse(spark, out_dir),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the core kinds."""
    findings = find_personal_data(corpus.documents(spark, data_dir))
    return findings.select("doc_id", *_span_summary_columns(col("spans"), CORE_KINDS))


def secret_spans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the core kinds.

    Updates the `secret_ledger`, so later runs with the same `out_dir` scan incrementally.
    """
    ledger = secret_ledger.open_ledger(Warehouse(spark, out_dir))
    findings = secret_ledger.scan_history(
        corpus.documents(spark, data_dir), ["doc_id"], ledger
    )
    core_kinds = tuple(rule.kind for rule in secret_ledger.CORE_RULES)
    return findings.select(
        "path.doc_id", *_span_summary_columns(col("findings"), core_kinds)
    )


def token_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all documents as token ids to `tokens`, and return the results of reading them back."""
    return stages.export_tokens(
        spark, corpus.documents(spark, data_dir), data_dir, out_dir
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 90% Jaccard similarity of their three-word shingles."""
    return JaccardJoin(
        corpus.documents(spark, data_dir), NEAR_DUPLICATE_SPEC
    ).components()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on all but one of seven folds."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = (fold == HELD_OUT_FOLD).alias("held_out")
    return score_texts(
        corpus.documents(spark, data_dir).select("doc_id", "text", held_out)
    )
