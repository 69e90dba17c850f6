"""Quality selection by importance resampling (Xie et al., 2023, arXiv:2302.03169).

Two bag-of-n-gram models over hashed features describe the target text and the raw corpus. A
document's importance weight is its likelihood ratio under the two models. Taking the top `k`
documents by log weight plus Gumbel noise gives a weighted sample without replacement.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from paceline.llm.arrays import (
    Batches,
    split_batches,
    map_texts,
    segment_sums,
    sum_partition_arrays,
)
from paceline.llm.sampling import (
    bounded_sample,
    calibrate_threshold,
    resolve_labels,
    uniform,
)
from paceline.llm.words import Words, hash_ngrams, split_words
from paceline.operators.ranks import kth_smallest
from paceline.runtime.scratch import materialize


@dataclass(frozen=True)
class ResamplingSpec:
    """Configuration for importance weighting and document selection.

    Features are case-sensitive word n-grams of the given `orders`, hashed into `2 ** bucket_bits`
    buckets. `pseudo_count` smooths the target model towards the raw model. Log weights of texts
    longer than `example_words` are normalized to that length, so length does not dominate. The
    target model is fitted on at most `max_target_docs` good documents. `loss_ratio` is the cost of
    dropping a good document relative to keeping a bad one.
    """

    orders: tuple[int, ...] = (1, 2)
    bucket_bits: int = 18
    pseudo_count: float = 8.0
    example_words: int = 128
    max_target_docs: int = 200_000
    loss_ratio: float = 20.0
    seed: int = 42


def _hash_ngram_features(
    words: Words, spec: ResamplingSpec
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the n-gram bucket indices and per-text offsets for each n-gram order."""
    hashes = words.hashes()
    shift = np.uint64(64 - spec.bucket_bits)
    ngrams_by_order = [
        hash_ngrams(hashes, words.bounds, order) for order in spec.orders
    ]
    return [
        ((ngrams.hashes >> shift).astype(np.intp), ngrams.bounds)
        for ngrams in ngrams_by_order
    ]


def fit_log_ratios(
    docs: DataFrame, target_ids: pa.Array, spec: ResamplingSpec
) -> np.ndarray:
    """Return each bucket's log probability ratio of the target documents to the full corpus."""
    num_buckets = 1 << spec.bucket_bits

    def count_features(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 * num_buckets, np.int64)
        flagged = (
            b.append_column("is_target", pc.is_in(b["doc_id"], target_ids))
            for b in batches
        )
        for chunk in split_batches(flagged, "text"):
            bucket_offsets = num_buckets * chunk["is_target"].to_numpy(
                zero_copy_only=False
            )
            for buckets, offsets in _hash_ngram_features(
                split_words(chunk["text"]), spec
            ):
                np.add.at(
                    counts, buckets + np.repeat(bucket_offsets, np.diff(offsets)), 1
                )
        return counts

    other, target = sum_partition_arrays(
        docs.select("doc_id", "text"), count_features, 2 * num_buckets, np.int64
    ).reshape(2, -1)
    raw = other + target
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratios = (target + spec.pseudo_count) / (expected + spec.pseudo_count)
    return np.log(ratios / (np.average(ratios, weights=raw) if raw.any() else 1.0))


def compute_log_weights(
    docs: DataFrame, log_ratios: np.ndarray, spec: ResamplingSpec
) -> DataFrame:
    """Return `doc_id`, `n_words` and the `log_weight` of the full text for each row."""

    def compute_batch_weights(texts: pa.Array) -> dict:
        words = split_words(texts)
        sums = sum(
            segment_sums(log_ratios[buckets], offsets)
            for buckets, offsets in _hash_ngram_features(words, spec)
        )
        length_norm = np.maximum(words.lengths / spec.example_words, 1)
        return {"n_words": words.lengths, "log_weight": sums / length_norm}

    return map_texts(
        docs.select("doc_id", "text"),
        compute_batch_weights,
        "n_words long, log_weight double",
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int) -> DataFrame:
    """Add `gumbel_key` and flag the top `k` rows as `kept`, including ties at the cutoff."""
    noise = -log(-log(uniform(seed, "doc_id", "n_words")))
    keyed = weights.withColumn("gumbel_key", col("log_weight") + noise)
    num_dropped = max(keyed.count() - k, 0)
    threshold = -math.inf
    if num_dropped:
        threshold = (
            kth_smallest(keyed, "gumbel_key", num_dropped + 1) if k else math.inf
        )
    return keyed.withColumn("kept", col("gumbel_key") >= threshold)


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    spec: ResamplingSpec = ResamplingSpec(),
) -> DataFrame:
    """Weight documents by similarity to those labelled `good` in `labels`, and sample `k` of them.

    Returns `doc_id`, `n_words`, `log_weight`, `gumbel_key` and `kept`. The raw model is fitted on
    all documents and the target model on half of the good ones, up to `spec.max_target_docs`. If
    `k` is None, the remaining labels calibrate a weight threshold, and `k` is the number of
    documents above it.

    Each input row produces one output row. Duplicate rows get the same key and `kept` flag, and a
    null `doc_id` is treated as unlabelled. Null and empty texts have log weight 0, and long texts
    are not truncated. With no usable labels, all weights are equal and every row is kept. Other
    columns are ignored, and empty input returns no rows.
    """
    labels = materialize(
        resolve_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    good_ids = labels.where("good").select("doc_id")
    sample_size = min(spec.max_target_docs, math.ceil(good_ids.count() / 2))
    target_ids = materialize(bounded_sample(good_ids, sample_size, spec.seed))
    log_ratios = fit_log_ratios(
        docs, target_ids.toArrow()["doc_id"].combine_chunks(), spec
    )
    weights = materialize(compute_log_weights(docs, log_ratios, spec))
    if k is None:
        held_out = weights.join(
            labels.join(target_ids, "doc_id", "left_anti"), "doc_id"
        )
        threshold = calibrate_threshold(held_out, col("log_weight"), spec.loss_ratio)
        k = weights.where(col("log_weight") > threshold).count()
    return gumbel_top_k(weights, k, spec.seed)
