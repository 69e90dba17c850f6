"""Score texts with a hidden Markov language model trained on the corpus by Baum-Welch.

States emit the most frequent tokens directly. All other tokens map to a single "rare" symbol, whose
probability is split by add-one smoothed counts, with one pseudo-count for all unseen tokens. The
vocabulary size is therefore unbounded: it stays in a DataFrame, and only its head is sent to tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from paceline.llm import arrays
from paceline.llm.arrays import Batches, segment_sums
from paceline.llm.hidden_markov import HiddenMarkovModel
from paceline.llm.words import LOWER_CASE, Words, split_words
from paceline.runtime.scratch import materialize

END_TOKEN = b""

_BYTES_PER_HEAD_SLOT = 64
_TEXT_BYTES_PER_COUNT = 8 << 20
_BELIEFS_PER_BATCH = 1 << 22
_SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class LanguageModelSpec:
    """HMM configuration: the number of `states`, `symbols` (at most 65,536) and `iterations`.

    Counts for up to `head_tokens` frequent tokens are looked up locally in each task; all other
    counts come from a join. This limit does not affect the counts.
    """

    states: int = 8
    symbols: int = 8192
    iterations: int = 5
    head_tokens: int = 1 << 18
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.symbols <= 1 << 8 * _SYMBOL_DTYPE.itemsize:
            raise ValueError("symbols must be between 1 and 65,536")


class Vocabulary(NamedTuple):
    """Training vocabulary: the `head` sorted by descending count, the `tail`, and overall totals."""

    head: pa.Array
    head_counts: np.ndarray
    tail: DataFrame
    tokens: int
    distinct: int


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words, lower-casing A to Z, and append `END_TOKEN`."""
    vocabulary, codes, offsets = split_words(texts, LOWER_CASE)
    return Words(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN])]),
        np.insert(codes, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def count_tokens(texts: DataFrame, head_tokens: int) -> Vocabulary:
    """Count the tokens in the `text` column and split the vocabulary into head and tail."""

    def count_partition(batches: Batches) -> Batches:
        for chunk in arrays.split_batches(batches, "text", _TEXT_BYTES_PER_COUNT):
            tokens = _tokenize(chunk["text"])
            yield pa.record_batch(
                {"token": tokens.vocabulary, "n": np.bincount(tokens.codes)}
            )

    partial_counts = arrays.map_wide_rows(
        texts.select("text"), count_partition, "token binary, n long"
    )
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    # Long tokens occupy multiple head slots, so prioritize tokens by count per slot.
    slots = floor(length("token") / _BYTES_PER_HEAD_SLOT) + 1
    priority = floor(col("n") / slots)
    # Safe to collect: N token occurrences give fewer than sqrt(2N) distinct priorities.
    histogram = counts.groupBy(priority.alias("worth")).agg(
        F.sum(slots), F.sum("n"), count("*")
    )
    histogram = histogram.toArrow().sort_by([("worth", "descending")])
    priorities, slot_counts, *totals = (
        column.to_numpy() for column in histogram.columns
    )
    in_head = priority > int(
        priorities[np.cumsum(slot_counts) > head_tokens].max(initial=0)
    )
    head = (
        counts.where(in_head)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    num_tokens, num_distinct = (int(total.sum()) for total in totals)
    tail = counts.where(~in_head)
    return Vocabulary(
        head["token"].combine_chunks(),
        head["n"].to_numpy(),
        tail,
        num_tokens,
        num_distinct,
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary, rare_symbol: int) -> DataFrame:
    """Replace `text` with its encoded `symbols`, head token aggregates and remaining tokens."""
    head = vocabulary.head
    log_counts = np.log10(np.append(vocabulary.head_counts, 0) + 1)

    def encode_batch(texts: pa.Array) -> dict:
        unique_tokens, codes, offsets = _tokenize(texts)
        ranks = pc.index_in(unique_tokens, head).fill_null(len(head)).to_numpy()[codes]
        is_tail = ranks == len(head)
        token_log_counts = log_counts[ranks]
        tail_lengths = segment_sums(is_tail, offsets)
        return {
            "n_tokens": np.diff(offsets),
            "head_known": np.diff(offsets) - tail_lengths,
            "head_logs": segment_sums(token_log_counts, offsets),
            "n_rare": segment_sums(ranks >= rare_symbol, offsets),
            "rare_logs": segment_sums(
                token_log_counts * (ranks >= rare_symbol), offsets
            ),
            "symbols": arrays.to_binary_array(
                np.minimum(ranks, rare_symbol).astype(_SYMBOL_DTYPE), offsets
            ),
            "tail": arrays.to_list_array(
                unique_tokens.take(codes[is_tail]),
                arrays.lengths_to_offsets(tail_lengths),
            ),
        }

    schema = (
        "n_tokens long, head_known long, head_logs double, n_rare long, rare_logs double, "
        "symbols binary, tail array<binary>"
    )
    encoded = arrays.map_texts(docs, encode_batch, schema)
    # Batch similar lengths together: the HMM recursions run for as many steps as the longest text.
    by_length = encoded.sortWithinPartitions("n_tokens")
    return materialize(by_length.withColumn("row", monotonically_increasing_id()))


def _iter_sequence_batches(batches: Batches, num_states: int) -> Iterator[tuple]:
    """Yield each chunk of rows with its flattened symbols and sequence offsets."""
    for chunk in arrays.split_batches(
        batches, "symbols", _BELIEFS_PER_BATCH * _SYMBOL_DTYPE.itemsize // num_states
    ):
        data, byte_offsets = arrays.flatten_bytes(chunk["symbols"])
        yield chunk, data.view(_SYMBOL_DTYPE), byte_offsets // _SYMBOL_DTYPE.itemsize


def _run_baum_welch_step(
    model: HiddenMarkovModel, sequences: DataFrame
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration: sum expected counts across partitions and update the model."""
    # Single precision is sufficient for posteriors. Their totals and all scores use doubles.
    model = HiddenMarkovModel(*(params.astype(np.float32) for params in model))
    shape = model.counts_shape

    def sum_expected_counts(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for _, symbols, offsets in _iter_sequence_batches(batches, len(model.initial)):
            counts += model.expected_counts(symbols, offsets)
        return counts

    counts = arrays.sum_partition_arrays(
        sequences.select("symbols"), sum_expected_counts, math.prod(shape), np.float64
    )
    return HiddenMarkovModel.from_counts(counts.reshape(shape))


def _with_likelihood(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    def score_partition(batches: Batches) -> Batches:
        for chunk, symbols, offsets in _iter_sequence_batches(
            batches, len(model.initial)
        ):
            likelihoods = pa.array(model.log10_likelihoods(symbols, offsets))
            yield chunk.drop_columns("symbols").append_column("likelihood", likelihoods)

    schema = f"{encoded.drop('symbols').schema.toDDL()}, likelihood double"
    return arrays.map_wide_rows(encoded, score_partition, schema)


def score_texts(
    docs: DataFrame, spec: LanguageModelSpec = LanguageModelSpec()
) -> DataFrame:
    """Train on every `text` that is not `held_out`, and score all texts.

    Returns `doc_id`, `held_out`, `n_tokens` (words plus the end token), `n_known` (tokens seen in
    training), `train_tokens`, and two log10 probabilities of the full text: `base_score` from an
    add-one smoothed unigram model, and `score` from the hidden Markov model.

    Each input row produces one output row, and duplicates are counted separately. A null `held_out`
    is treated as false, and a null or empty text contains only the end token. Scaling prevents
    underflow at any length. Ties in token count are broken by byte order. With no training rows,
    every token is out of vocabulary and both scores are 0. Other columns are ignored, and empty
    input returns no rows.
    """
    docs = docs.select(
        "doc_id", col("held_out").eqNullSafe(True).alias("held_out"), "text"
    )
    vocabulary = count_tokens(docs.where(~col("held_out")), spec.head_tokens)
    # Tokens seen once always map to the rare symbol, so the states learn the rate of unseen tokens.
    frequent_counts = vocabulary.head_counts[: spec.symbols - 1]
    frequent_counts = frequent_counts[frequent_counts > 1]
    smoothed_total = vocabulary.tokens + vocabulary.distinct + 1
    rare_total = smoothed_total - int((frequent_counts + 1).sum())

    encoded = _encode(docs, vocabulary, rare_symbol=len(frequent_counts))
    model = HiddenMarkovModel.around(
        np.append(frequent_counts + 1, rare_total), spec.states, spec.seed
    )
    for _ in range(spec.iterations):
        model = _run_baum_welch_step(model, encoded.where(~col("held_out")))

    # All frequent tokens are in the head, so this join has no hot keys.
    tail_stats = (
        encoded.select("row", explode("tail").alias("token"))
        .join(vocabulary.tail, "token")
        .groupBy("row")
        .agg(
            count("*").alias("tail_known"),
            F.sum(log10(col("n") + 1)).alias("tail_logs"),
        )
    )
    scored = _with_likelihood(encoded.drop("tail"), model).join(
        tail_stats, "row", "left"
    )
    tail_logs = coalesce("tail_logs", lit(0.0))
    rare_log_prob = (
        col("rare_logs") + tail_logs - col("n_rare") * math.log10(rare_total)
    )
    unigram_log_prob = (
        col("head_logs") + tail_logs - col("n_tokens") * math.log10(smoothed_total)
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("head_known") + coalesce("tail_known", lit(0))).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        unigram_log_prob.alias("base_score"),
        (col("likelihood") + rare_log_prob).alias("score"),
    )
