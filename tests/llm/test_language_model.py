"""Test the hidden Markov model against brute-force path enumeration and on held-out text."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from paceline.llm import jobs
from paceline.llm.hidden_markov import HiddenMarkovModel
from paceline.llm.language_model import LanguageModelSpec, score_texts
from tests.llm.texts import (
    documents,
    lower,
    edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)

SEQUENCES = [[0, 1, 3], [2], [3, 3, 0, 1, 2], [1, 0, 2]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = np.cumsum([0, *map(len, SEQUENCES)])


@pytest.fixture
def model() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def path_probabilities(
    model: HiddenMarkovModel, sequence: list[int]
) -> dict[tuple, float]:
    return {
        path: model.initial[path[0]]
        * math.prod(model.transitions[step] for step in pairwise(path))
        * model.emissions[sequence, path].prod()
        for path in product(range(len(model.initial)), repeat=len(sequence))
    }


def expected_unigram_scores(rows: list[tuple]) -> list[tuple]:
    """Compute unigram scores with add-one smoothing for (doc_id, text, held_out) rows.

    Return sorted (n_tokens, n_known, train_tokens, base_score) tuples, one per row.
    """
    tokenized = [[*split_words(lower(text)), None] for _, text, _ in rows]
    counts = Counter(
        t
        for tokens, row in zip(tokenized, rows, strict=True)
        if not row[2]
        for t in tokens
    )
    denominator = counts.total() + len(counts) + 1
    return sorted(
        (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
        )
        for tokens in tokenized
    )


def assert_unigram_scores(scores: list, rows: list[tuple]) -> None:
    actual = sorted(
        (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scores
    )
    np.testing.assert_allclose(actual, expected_unigram_scores(rows), rtol=1e-11)


def test_forward_algorithm_matches_sum_over_all_paths(model):
    expected = [
        sum(path_probabilities(model, sequence).values()) for sequence in SEQUENCES
    ]
    np.testing.assert_allclose(10 ** model.log10_likelihoods(SYMBOLS, BOUNDS), expected)


def test_expected_counts_weight_paths_by_posterior(model):
    expected = np.zeros(model.counts_shape)
    for sequence in SEQUENCES:
        paths = path_probabilities(model, sequence)
        total = sum(paths.values())
        for path, probability in paths.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (row_indices, path + path), probability / total)
    np.testing.assert_allclose(model.expected_counts(SYMBOLS, BOUNDS), expected)


def test_training_recovers_alternating_states():
    rng = np.random.default_rng(0)
    symbols = np.arange(4000) // 10 % 2 * 3 + rng.integers(3, size=4000)
    bounds = np.arange(0, 4001, 40)
    model = HiddenMarkovModel.around(np.ones(6), 2, seed=1)
    for _ in range(12):
        model = HiddenMarkovModel.from_counts(model.expected_counts(symbols, bounds))
    assert sorted(model.emissions[:3].sum(axis=0).round(1)) == [0, 1]


def test_token_counts_are_exact_via_lookup_and_join(spark):
    texts = [
        *enumerate(generate_text(seed, 30).title() for seed in range(40)),
        *edge_case_rows(),
    ]
    rows = [(*row, (True, False, None)[index % 3]) for index, row in enumerate(texts)]
    spec = LanguageModelSpec(states=2, symbols=16, iterations=1, head_tokens=40)
    scores = score_texts(documents(spark, rows, "held_out boolean"), spec).collect()
    assert_unigram_scores(scores, rows)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_single_state_token_probabilities_sum_to_one(spark):
    held_out_texts = ["", "a", "b", "c", "d", "unseen"]
    rows = [(-1, "a a a b b c", False), (-2, "d a", False)]
    rows += [(doc_id, text, True) for doc_id, text in enumerate(held_out_texts)]
    spec = LanguageModelSpec(states=1, symbols=3, iterations=1, head_tokens=3)
    scored_df = score_texts(documents(spark, rows, "held_out boolean"), spec).where(
        "held_out"
    )
    eos_prob, *text_probs = (
        10**row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert eos_prob + sum(text_probs) / eos_prob == pytest.approx(1)


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    input_rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    rows = [(i, text, zlib.crc32(str(i).encode()) % 7 == 2) for i, text in input_rows]
    scores = jobs.language_model_scores(spark, medium_dir).collect()
    assert_unigram_scores(scores, rows)
    held_out = [row for row in scores if row.held_out]
    assert {row.doc_id for row in held_out} == {row[0] for row in rows if row[2]}
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.15
