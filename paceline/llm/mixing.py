"""Temperature-based mixing: rebalance a token budget across sources and schedule their epochs."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from paceline.operators.joins import lookup
from paceline.operators.ranks import with_cumulative_weight
from paceline.runtime.scratch import materialize

_BISECTION_STEPS = 50
_SHELF_BITS = 14


@dataclass(frozen=True)
class MixSpec:
    """Mixing configuration: sources are weighted by token share raised to an exponent in [0, 1].

    The exponent decreases from 1 until the weights' entropy is `target_entropy` times that of
    uniform weights, or until a source would exceed `max_epochs`. The mix contains `budget_ratio`
    times the corpus's token count, and is shuffled in blocks of about `block_tokens` tokens.
    """

    target_entropy: float = 0.999
    max_epochs: float = 2.0
    budget_ratio: float = 1.0
    block_tokens: int = 1 << 15
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.budget_ratio <= self.max_epochs:
            raise ValueError("budget_ratio must be above 0 and at most max_epochs")


def find_exponent(sizes: np.ndarray, counts: np.ndarray, spec: MixSpec) -> float:
    """Find the exponent by bisection, given `counts[i]` sources of `sizes[i]` tokens each.

    Both the entropy and the smallest source's epoch count increase as the exponent decreases.
    """
    shares = sizes / (sizes @ counts)

    def is_feasible(exponent: float) -> bool:
        weights = shares**exponent / (shares**exponent @ counts)
        entropy = -(weights * np.log(weights)) @ counts
        epochs = spec.budget_ratio * (weights / shares).max()
        return (
            entropy < spec.target_entropy * np.log(counts.sum())
            and epochs <= spec.max_epochs
        )

    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS if len(sizes) else 0):
        mid = (low + high) / 2
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return high


def _filter_nonempty_docs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", "n_tokens").where(col("n_tokens") > 0)


def compute_source_weights(docs: DataFrame, spec: MixSpec = MixSpec()) -> DataFrame:
    """Return `source_tokens`, `exponent`, `weight` and the token `budget` for each `source`."""
    totals = (
        _filter_nonempty_docs(docs)
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("source_tokens"))
    )
    totals = materialize(totals)
    # Safe to collect: n total tokens give fewer than sqrt(2n) distinct source sizes.
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = find_exponent(sizes, counts, spec)
    weight = try_divide(F.pow("source_tokens", exponent), lit(sizes**exponent @ counts))
    budget = F.round(weight * (spec.budget_ratio * (sizes @ counts))).cast("long")
    max_budget = floor(col("source_tokens") * spec.max_epochs)
    return totals.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": least(budget, max_budget),
        }
    )


def _schedule_block_reads(docs_with_blocks: DataFrame, seed: int) -> DataFrame:
    """For each block, list every `epoch` that reads it and its starting token offset (`before`)."""
    tokens = col("source_tokens")
    budget = col("budget")
    epoch = col("epoch")
    blocks = docs_with_blocks.groupBy("origin", "block", "source_tokens", "budget").sum(
        "n_tokens"
    )
    reads = blocks.withColumn(
        "epoch", explode(sequence(lit(0), floor(budget / tokens)))
    )
    reads = reads.where(epoch * tokens < budget)
    reads = reads.withColumn("turn", xxhash64(lit(seed), "origin", "epoch", "block"))
    bucket = shiftright("turn", 64 - _SHELF_BITS)
    ordered = with_cumulative_weight(
        reads, ["origin", "epoch"], "turn", bucket, col("sum(n_tokens)")
    )
    return (
        ordered.withColumn("before", epoch * tokens + col("weight_before"))
        .where(col("before") < budget)
        .groupBy("origin", "block")
        .agg(collect_list(struct("epoch", "before")).alias("readings"))
    )


def _token_offset_in_block() -> Column:
    block_window = Window.partitionBy("origin", "block").orderBy(
        "draw", "doc_id", "n_tokens"
    )
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("n_tokens").over(cumulative_window) - col("n_tokens")


def mix_sources(docs: DataFrame, spec: MixSpec = MixSpec()) -> DataFrame:
    """Build a mixing plan from `doc_id`, `source` and `n_tokens`, with one row per document read.

    Each epoch reshuffles a source's blocks, and reading stops at its budget: a document is included
    if at least half of it fits. Rows contain the input columns, `epoch`, `block`, the source's
    `weight`, the `offset` in the source's token stream, and `position` (offset divided by budget).
    When sorted by position, every contiguous range of the mix has the target weights. No source
    requires a global sort, and the plan does not depend on input partitioning.

    A null source is treated as a regular source. Duplicate rows and rows with a null `doc_id` are
    separate documents, and equally sized sources get equal weights. Documents with a null or zero
    token count are skipped, long documents are never truncated, and empty input returns no rows.
    Other columns are ignored.
    """
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("origin")
    docs = materialize(_filter_nonempty_docs(docs))
    sources = compute_source_weights(docs, spec).select(
        source_key, "source_tokens", "weight", "budget"
    )
    hashed = docs.select(
        "*", source_key, xxhash64(lit(spec.seed), *docs.columns).alias("draw")
    )
    block = pmod("draw", ceil(col("source_tokens") / spec.block_tokens))
    docs_with_blocks = materialize(
        lookup(hashed, sources, ["origin"], "draw").withColumn("block", block)
    )

    offset = (col("before") + col("earlier")).alias("offset")
    position = (offset / col("budget")).alias("position")
    return (
        docs_with_blocks.withColumn("earlier", _token_offset_in_block())
        .join(_schedule_block_reads(docs_with_blocks, spec.seed), ["origin", "block"])
        .select("*", inline("readings"))
        .where(2 * offset + col("n_tokens") <= 2 * col("budget"))
        .select(*docs.columns, "epoch", "block", "weight", offset, position)
    )
