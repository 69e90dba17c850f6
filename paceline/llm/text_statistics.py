"""Text statistics for quality rules, computed in a single pass over each full text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from paceline.llm.arrays import flatten_bytes, map_texts, segment_sums
from paceline.llm.words import Words, hash_ngrams, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Byte values included in each character count. Every UTF-8 character has exactly one byte outside
# 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": set(b"#*$%&|<>"),
    "n_upper": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_punctuation": set(b".,;:!?"),
}
_MASKS = {
    name: bytes(b in byte_set for b in range(256))
    for name, byte_set in _COUNTED_BYTES.items()
}

COUNT_COLUMNS = (
    *_MASKS,
    "n_words",
    "n_repeat_words",
    "n_stutters",
    "n_lines",
    "n_dup_lines",
)


def _count_repeated_window_words(words: Words, word_keys: np.ndarray) -> np.ndarray:
    ngrams = hash_ngrams(word_keys, words.bounds, REPEAT_WINDOW)
    order = np.argsort(ngrams.hashes)
    equal_to_next = np.flatnonzero(np.diff(ngrams.hashes[order]) == 0)
    starts = ngrams.first_words[
        order[np.concatenate([equal_to_next, equal_to_next + 1])]
    ]
    is_covered = np.zeros(len(word_keys), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return segment_sums(is_covered, words.bounds)


def _word_counts(texts: pa.Array) -> dict:
    words = split_words(texts)
    # Pack the text index into the upper 32 bits so that words from different texts never match.
    word_keys = (words.owners << 32 | words.codes).astype(np.uint64)
    repeats_previous = np.zeros(len(word_keys), bool)
    repeats_previous[1:] = word_keys[1:] == word_keys[:-1]
    return {
        "n_words": words.lengths,
        "n_repeat_words": _count_repeated_window_words(words, word_keys),
        "n_stutters": segment_sums(repeats_previous, words.bounds),
    }


def _line_counts(texts: pa.Array) -> dict:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists)
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_indices = text_indices.filter(has_word).to_numpy()
    codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_keys = np.unique(text_indices << 32 | codes)
    line_counts = np.bincount(text_indices, minlength=len(texts))
    duplicate_counts = line_counts - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )
    return {"n_lines": line_counts, "n_dup_lines": duplicate_counts}


def _count(texts: pa.Array) -> dict:
    data, offsets = flatten_bytes(texts)
    data = data.tobytes()
    char_counts = {
        name: segment_sums(np.frombuffer(data.translate(mask), bool), offsets)
        for name, mask in _MASKS.items()
    }
    return char_counts | _word_counts(texts) | _line_counts(texts)


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace `text` with the `COUNT_COLUMNS`, which are all 0 for a null or empty text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points.
    `n_repeat_words` counts words covered by a 5-gram that occurs more than once in the text
    (compared by 64-bit hash), and `n_stutters` counts words equal to the previous word. `n_lines`
    counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    """
    return map_texts(df, _count, ", ".join(f"{name} long" for name in COUNT_COLUMNS))


def fails_base_rules() -> Column:
    """Flag rows of `compute_text_statistics` that are too short or too repetitive to be usable."""
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive
