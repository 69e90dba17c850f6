"""Test temperature mixing: exponent search, token budgets and sampling order."""

from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from paceline.llm.mixing import (
    MixSpec,
    find_exponent,
    mix_sources,
    compute_source_weights,
)
from paceline.runtime.sizing import create_small_df
from tests.llm.texts import to_multiset

SIZES = np.array([100.0, 1000.0, 50_000.0])
COUNTS = np.array([2.0, 3.0, 1.0])
SCHEMA = "doc_id long, source string, n_tokens long, block string"


def expected_weights(exponent: float) -> np.ndarray:
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


def test_exponent_reaches_target_entropy():
    weights = expected_weights(
        find_exponent(SIZES, COUNTS, MixSpec(0.8, max_epochs=1000))
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(6))


def test_max_epochs_limits_upsampling():
    weights = expected_weights(
        find_exponent(SIZES, COUNTS, MixSpec(0.99, max_epochs=3, budget_ratio=2))
    )
    assert 2 * (SIZES @ COUNTS) * weights[0] / SIZES[0] == pytest.approx(3)


def test_exponent_is_one_when_target_entropy_is_already_met():
    assert find_exponent(SIZES, COUNTS, MixSpec(target_entropy=0.1)) == 1
    assert find_exponent(SIZES[:1], np.ones(1), MixSpec()) == 1
    with pytest.raises(ValueError, match="budget_ratio"):
        MixSpec(max_epochs=1, budget_ratio=2)


def test_sources_are_sampled_to_budget_in_shuffled_blocks(spark, plain_shuffles):
    sources = ["hot"] * 900 + ["small"] * 120 + [None] * 180
    rows = [(i, source, 5 + i % 11, "extra") for i, source in enumerate(sources)]
    docs_df = create_small_df(spark, rows, SCHEMA)
    spec = MixSpec(0.99, max_epochs=2.5, block_tokens=100)
    budgets = {
        row.source: row.budget
        for row in compute_source_weights(docs_df, spec).collect()
    }
    plan = mix_sources(docs_df, spec).orderBy("position").collect()
    assert sum(budgets.values()) == pytest.approx(sum(row[2] for row in rows), abs=3)

    for source, budget in budgets.items():
        source_rows = [row for row in plan if row.source == source]
        *offsets, total = accumulate((row.n_tokens for row in source_rows), initial=0)
        assert [row.offset for row in source_rows] == offsets and abs(
            total - budget
        ) <= 8
        block_keys = [
            key for key, _ in groupby(source_rows, lambda row: (row.epoch, row.block))
        ]
        assert len(block_keys) == len(set(block_keys))

    small_rows = [row for row in plan if row.source == "small"]
    first_epoch, second_epoch = (
        [row.doc_id for row in small_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(900, 1020))
    assert set(Counter(row.doc_id for row in small_rows).values()) == {2, 3}
    prefix = plan[: len(plan) // 4]
    share = sum(r.n_tokens for r in prefix if r.source == "small") / sum(
        r.n_tokens for r in prefix
    )
    assert share == pytest.approx(small_rows[0].weight, abs=0.01)
    assert to_multiset(mix_sources(docs_df.repartition(5), spec)) == to_multiset(plan)


def test_keeps_duplicate_and_null_ids_but_drops_rows_without_tokens(spark):
    valid_rows = [(1, "a", 4), (1, "a", 4), (None, "a", 10**12), (2, "b", 10**12 + 8)]
    rows = [(*row, None) for row in [*valid_rows, (3, "a", 0), (4, "c", None)]]
    plan_df = mix_sources(create_small_df(spark, rows, SCHEMA))
    assert to_multiset(
        plan_df, "doc_id", "source", "n_tokens", "weight"
    ) == to_multiset((*r, 0.5) for r in valid_rows)
