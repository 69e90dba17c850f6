"""Hashed word shingle sets and their summaries for set similarity joins."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from paceline.llm import arrays
from paceline.llm.words import LOWER_CASE, hash_ngrams, split_words

GROUPS = 256

_SKETCH_CELLS = 1 << 20
_RANK_BITS = 10
_LENGTH_BITS = 6


class ShingleSets(NamedTuple):
    """Sorted, distinct shingle hashes per text. Text `i` has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return an array view of each set."""
        offsets = self.bounds.tolist()
        return [self.hashes[start:end] for start, end in zip(offsets, offsets[1:])]


def _sort_sets_in_place(hashes: np.ndarray, offsets: np.ndarray) -> None:
    for shingle_set in ShingleSets(hashes, offsets).each():
        shingle_set.sort()


def _prefix_hashes(hashes: np.ndarray, prefixes: np.ndarray, bits: int) -> np.ndarray:
    return prefixes.astype(np.uint64) << np.uint64(64 - bits) | hashes >> np.uint64(
        bits
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Compute 64-bit hashes of each text's shingles of `shingle_words` words, with A-Z lowercased.

    A shorter text yields one shingle, and a text without words yields none. The top bits of a hash
    decrease with the shingle's byte length, so that long shingles sort first.
    """
    words = split_words(texts, LOWER_CASE)
    hashes, starts, offsets = hash_ngrams(
        words.hashes(), words.bounds, shingle_words, short_as_one=True
    )
    byte_offsets = arrays.lengths_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    )
    ends = np.minimum(
        starts + shingle_words, np.repeat(words.bounds[1:], np.diff(offsets))
    )
    length_ranks = np.maximum(
        (1 << _LENGTH_BITS) - 1 - byte_offsets[ends] + byte_offsets[starts], 0
    )
    hashes = _prefix_hashes(hashes, length_ranks, _LENGTH_BITS)
    _sort_sets_in_place(hashes, offsets)
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return ShingleSets(
        hashes[is_first[:-1]],
        arrays.lengths_to_offsets(arrays.segment_sums(is_first[:-1], offsets)),
    )


def _sketch_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_SKETCH_CELLS - 1)


def estimate_rarity_ranks(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Count shingles in a fixed-size hash sketch and rank the cells with above-median counts.

    This makes boilerplate sort last. The counts cannot distinguish the remaining shingles, so they
    share rank 0 and ties are broken by length, since long words are rare in a corpus of any size.
    """

    def count_shingles(batches: arrays.Batches) -> np.ndarray:
        counts = np.zeros(_SKETCH_CELLS, np.int64)
        for chunk in arrays.split_batches(batches, "text"):
            np.add.at(
                counts,
                _sketch_indices(
                    build_shingle_sets(chunk["text"], shingle_words).hashes
                ),
                1,
            )
        return counts

    counts = arrays.sum_partition_arrays(
        docs.select("text"), count_shingles, _SKETCH_CELLS, np.int64
    )
    percent_ranks = np.searchsorted(np.sort(counts), counts) / len(counts)
    return (np.maximum(2 * percent_ranks - 1, 0) * (1 << _RANK_BITS)).astype(np.uint16)


def _build_count_vectors(sets: ShingleSets) -> pa.Array:
    sizes = np.diff(sets.bounds)
    offsets = GROUPS * np.arange(len(sizes) + 1)
    bucket_indices = (
        np.repeat(offsets[:-1], sizes) + (sets.hashes.view(np.int64) >> 32) % GROUPS
    )
    counts = np.bincount(bucket_indices, minlength=offsets[-1])
    return arrays.to_binary_array(np.minimum(counts, 255).astype(np.uint8), offsets)


def _select_prefix_shingles(
    sets: ShingleSets, ranks: np.ndarray, similarity_pct: int
) -> pa.Array:
    """Select each set's first shingles in a global order, for prefix filtering.

    The prefix length is one more than the number of shingles a similar set can be missing.
    """
    keys = _prefix_hashes(sets.hashes, ranks[_sketch_indices(sets.hashes)], _RANK_BITS)
    _sort_sets_in_place(keys, sets.bounds)
    sizes = np.diff(sets.bounds)
    prefix_lengths = np.minimum(sizes * (100 - similarity_pct) // 100 + 1, sizes)
    _, indices = arrays.expand_ranges(sets.bounds[:-1], prefix_lengths)
    return arrays.to_list_array(
        keys[indices].view(np.int64), arrays.lengths_to_offsets(prefix_lengths)
    )


def summarize_sets(
    docs: DataFrame, shingle_words: int, similarity_pct: int
) -> DataFrame:
    """Replace `text` with a shingle set summary for a join at `similarity_pct` Jaccard similarity.

    The summary has the set's `size`, a 128-bit `digest`, its `rarest` shingles (any two similar
    sets share at least one), and `point`, a vector of one-byte shingle counts over `GROUPS` hash
    buckets.
    """
    ranks = estimate_rarity_ranks(docs, shingle_words)

    def summarize_batch(texts: pa.Array) -> dict:
        sets = build_shingle_sets(texts, shingle_words)
        return {
            "size": np.diff(sets.bounds),
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets.each()],
            "point": _build_count_vectors(sets),
            "rarest": _select_prefix_shingles(sets, ranks, similarity_pct),
        }

    schema = "size long, digest binary, point binary, rarest array<long>"
    return arrays.map_texts(docs, summarize_batch, schema)
