"""Word splitting and n-gram hashing for batches of texts, using flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from paceline.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    flatten_bytes,
    map_texts,
)

# Byte translation tables applied before splitting on ASCII whitespace. Both lowercase A to Z only;
# `ALPHANUMERIC` also replaces every non-alphanumeric ASCII character with a space.
LOWER_CASE = bytes(range(256)).lower()
ALPHANUMERIC = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in LOWER_CASE)

# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ngrams(NamedTuple):
    """Hashed n-grams in text order. Text `i` spans the slice `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    first_words: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def _to_word_lists(texts: pa.Array, translation: bytes | None = None) -> pa.ListArray:
    data, offsets = flatten_bytes(texts)
    if translation:
        data = data.tobytes().translate(translation)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    texts = pc.ascii_trim_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))


def split_words(texts: pa.Array, translation: bytes | None = None) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = _to_word_lists(texts, translation)
    words = word_lists.values.cast(pa.binary()).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.intp)
    return Words(
        words.dictionary, codes, word_lists.offsets.to_numpy().astype(np.int64)
    )


def with_word_counts(df: DataFrame, output_col: str) -> DataFrame:
    """Replace `text` with a word count column named `output_col`."""

    def count_words(texts: pa.Array) -> dict:
        return {output_col: np.diff(_to_word_lists(texts).offsets).astype(np.int64)}

    return map_texts(df, count_words, f"{output_col} long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers. The mapping is bijective, so it never collides."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int, short_as_one=False
) -> Ngrams:
    """Hash the word n-grams of each text.

    A text with fewer than `n` words has no n-grams, unless `short_as_one` is set and it has at
    least one word, in which case it is hashed as a single n-gram.
    """
    lengths = np.diff(offsets)
    ngram_counts = np.maximum(lengths - n + 1, (lengths > 0) & short_as_one)
    _, starts = expand_ranges(offsets[:-1], ngram_counts)
    ngram_offsets = lengths_to_offsets(ngram_counts)

    running_hashes = mix64(word_hashes)
    short_ngrams = []
    for step in range(1, n):
        short_texts = np.flatnonzero((lengths == step) & short_as_one)
        short_ngrams.append(
            (ngram_offsets[short_texts], running_hashes[offsets[short_texts]])
        )
        running_hashes[:-step] = mix64(running_hashes[:-step] + word_hashes[step:])
    hashes = running_hashes[starts]
    for indices, text_hashes in short_ngrams:
        hashes[indices] = text_hashes
    return Ngrams(hashes, starts, ngram_offsets)
