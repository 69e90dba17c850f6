"""Test importance resampling and the isolation forest using exact counts and held-out accuracy."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from paceline.llm import corpus
from paceline.llm.anomalies import (
    IsolationForestSpec,
    fit_isolation_forest,
    judge_documents,
)
from paceline.llm.importance import ResamplingSpec, gumbel_top_k, resample
from paceline.llm.sampling import calibrate_threshold
from paceline.runtime.sizing import create_small_df
from tests.llm.texts import (
    to_multiset,
    documents,
    labels,
    edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def held_out_keep_rates(spark, data_dir: str, quality_filter) -> tuple[float, float]:
    """Return the fractions of good and bad held-out documents that `quality_filter` keeps."""
    labels_df = corpus.quality_labels(spark, data_dir)
    is_held_out = col("doc_id") % 3 == 0
    scored_df = quality_filter(
        corpus.documents(spark, data_dir), labels_df.where(~is_held_out)
    )
    held_out_df = scored_df.where("n_words >= 10").join(
        labels_df.where(is_held_out), "doc_id"
    )
    rates = dict(
        held_out_df.groupBy("good").agg(avg(col("kept").cast("int"))).collect()
    )
    return rates[True], rates[False]


@pytest.mark.parametrize("judge", [resample, judge_documents])
def test_keeps_high_quality_and_drops_low_quality_documents(spark, data_root, judge):
    good_keep_rate, bad_keep_rate = held_out_keep_rates(
        spark, str(data_root / "sf0.1"), judge
    )
    assert good_keep_rate > 0.99 and bad_keep_rate < 0.08


def test_rule_statistics_match_reference_counts(spark, small_dir):
    ngram = "a b c d e"
    filler = " ".join(map(str, range(40)))
    boundary_texts = [
        f"{ngram} {filler} {ngram}",
        f"{ngram} {filler[2:]} {ngram}",
        ngram,
        "x\nx\r\nx\n \n \nX",
    ]
    input_rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    rows = [*input_rows, *enumerate(boundary_texts, 5000), *edge_case_rows()]
    scored_df = judge_documents(
        documents(spark, rows), labels(spark, [(None, True), (1, None)])
    )
    expected = [(doc_id, *expected_base_statistics(text)) for doc_id, text in rows]
    actual = to_multiset(scored_df, "doc_id", *BASE_COUNTS, "base_failed", "kept")
    assert actual == to_multiset((*row, not row[-1]) for row in expected)


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(500, 3)), [[9, -9, 9]]])
    scores = fit_isolation_forest(points, IsolationForestSpec()).scores(points)
    assert scores.argmax() == 500 and scores[500] > 0.7 and np.median(scores) < 0.5


@pytest.mark.parametrize("count", [0, 1, 300])
def test_identical_points_have_neutral_anomaly_score(count):
    forest = fit_isolation_forest(np.ones((count, 2)), IsolationForestSpec(trees=3))
    np.testing.assert_allclose(forest.scores(np.ones((2, 2))), 0.5)


def test_threshold_trades_off_false_negatives_and_false_positives(spark):
    quality_labels = [False, True, False, False, False, True, True]
    df = create_small_df(
        spark,
        ((i - 3.0, label) for i, label in enumerate(quality_labels)),
        "s double, good boolean",
    )
    assert [calibrate_threshold(df, col("s"), cost_ratio) for cost_ratio in (2, 3)] == [
        1.5,
        -2.5,
    ]
    assert calibrate_threshold(df.where("NOT good"), col("s"), 2) == -math.inf


def test_log_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    rows = [(1, "a a b"), (2, "b c c c"), (3, "a c " * 8), (4, None)]
    spec = ResamplingSpec(orders=(1,), pseudo_count=1.0, example_words=4)
    resampled_df = resample(
        documents(spark, rows), labels(spark, [(1, True), (99, True)]), 2, spec
    )
    raw_counts = np.array([10, 2, 11])
    target_counts = np.array([2, 1, 0])
    target_model = raw_counts * (target_counts + 1) / (raw_counts * 3 / 23 + 1)
    a, b, c = np.log(target_model / target_model.sum() / (raw_counts / 23))
    actual = resampled_df.orderBy("doc_id").collect()
    expected = [2 * a + b, b + 3 * c, 2 * (a + c), 0]
    assert [row.log_weight for row in actual] == pytest.approx(expected)
    assert sum(row.kept for row in actual) == 2


def test_gumbel_top_k_samples_exactly_k_in_proportion_to_weights(spark):
    columns = ("id AS doc_id", "1 AS n_words", "ln(1 + id % 2 * 3) AS log_weight")
    weights_df = spark.range(40_000).selectExpr(*columns)
    sampled_rows = gumbel_top_k(weights_df, 1000, seed=1).where("kept").collect()
    assert len(sampled_rows) == 1000
    assert sum(row.doc_id % 2 for row in sampled_rows) == pytest.approx(800, abs=45)
    counts = [
        gumbel_top_k(weights_df.limit(9), k, 1).where("kept").count()
        for k in (0, 9, 50)
    ]
    assert counts == [0, 9, 9]


def test_resampling_keeps_all_rows_without_usable_labels(spark):
    rows = [(1, generate_text(1, 50)), *edge_case_rows()]
    labels_df = labels(spark, [(None, True), (1, None), (9003, True), (9003, False)])
    resampled_df = resample(documents(spark, rows), labels_df)
    assert to_multiset(resampled_df, "doc_id", "log_weight", "kept") == to_multiset(
        (row[0], 0.0, True) for row in rows
    )
