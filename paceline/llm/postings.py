"""Positional postings for one index segment, and phrase search by posting list intersection."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paceline.llm.arrays import lengths_to_offsets, expand_ranges, slice_by_weight
from paceline.llm.words import Words, hash_ngrams

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_WINDOWS_PER_BATCH = 1 << 15
_CANDIDATES_PER_BATCH = 1 << 19


def build_postings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return posting counts per term and delta-encoded postings sorted by term and position.

    Positions are numbered across all texts in the segment. Deltas wrap around at term boundaries.
    """
    keys = np.sort(words.codes << _POSITION_BITS | np.arange(len(words.codes)))
    gaps = np.diff(keys, prepend=0).astype("<u4")
    return np.bincount(words.codes, minlength=len(words.vocabulary)), gaps


class Windows(NamedTuple):
    """The distinct sliding windows (word n-grams) of each phrase."""

    words: Words
    phrases: np.ndarray
    first_words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Words, size: int) -> "Windows":
        """Build windows of `size` words. A shorter, non-empty phrase becomes a single window."""
        word_phrase_ids = words.owners
        phrase_term_keys = (word_phrase_ids << 32 | words.codes).astype(np.uint64)
        ngrams = hash_ngrams(phrase_term_keys, words.bounds, size, short_as_one=True)
        starts = ngrams.first_words[np.unique(ngrams.hashes, return_index=True)[1]]
        phrase_ids = word_phrase_ids[starts]
        return cls(
            words, phrase_ids, starts, np.minimum(words.lengths[phrase_ids], size)
        )


def _merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping (phrase, start, end) intervals within each phrase."""
    if not len(matches):
        return matches
    phrase_ids, starts, ends = matches[np.lexsort((matches[:, 1], matches[:, 0]))].T
    max_ends = np.maximum.accumulate(phrase_ids << _POSITION_BITS | ends)
    run_offsets = np.flatnonzero(
        np.append(True, (phrase_ids << _POSITION_BITS | starts)[1:] >= max_ends[:-1])
    )
    return np.stack(
        [
            phrase_ids[run_offsets],
            starts[run_offsets],
            np.maximum.reduceat(ends, run_offsets),
        ],
        axis=1,
    )


class Segment:
    """A searchable index segment, built from `build_postings` output and per-text word counts."""

    def __init__(
        self, terms: pa.Array, counts: np.ndarray, gaps: np.ndarray, lengths: np.ndarray
    ):
        self.text_bounds = lengths_to_offsets(lengths)
        self._terms = terms
        self._counts = counts
        self._list_starts = lengths_to_offsets(counts)
        term_prefixes = np.repeat(np.arange(len(counts)) << _POSITION_BITS, counts)
        self._keys = np.append(
            term_prefixes | np.cumsum(gaps, dtype=np.uint32), np.iinfo(np.int64).max
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.text_bounds, positions, "right") - 1

    def search(self, windows: Windows, slop: int) -> np.ndarray:
        """Return (phrase, start, end) rows where a window's words occur in order within one text.

        A match may contain up to `slop` extra words. Overlapping matches of a phrase are merged.
        """
        vocab_term_ids = (
            pc.index_in(windows.words.vocabulary, self._terms).fill_null(-1).to_numpy()
        )
        terms = vocab_term_ids.astype(np.int64)[windows.words.codes]
        unknown_cumsum = lengths_to_offsets(terms < 0)
        starts = windows.first_words
        ends = windows.first_words + windows.lengths
        candidates = np.flatnonzero(unknown_cumsum[starts] == unknown_cumsum[ends])

        matches = np.empty((0, 3), np.int64)
        for length in np.unique(windows.lengths[candidates]):
            length_group = candidates[windows.lengths[candidates] == length]
            for batch_start in range(0, len(length_group), _WINDOWS_PER_BATCH):
                batch = length_group[batch_start : batch_start + _WINDOWS_PER_BATCH]
                term_matrix = terms[starts[batch, None] + np.arange(length)]
                for rows, *span in self._intersect(term_matrix, slop):
                    new_matches = np.stack(
                        [windows.phrases[batch[rows]], *span], axis=1
                    )
                    matches = _merge_overlaps(np.concatenate([matches, new_matches]))
        return matches

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after its position, or `_POSITION_MASK` if none."""
        term_prefixes = terms << _POSITION_BITS
        next_positions = (
            self._keys[np.searchsorted(self._keys, term_prefixes + positions)]
            - term_prefixes
        )
        return np.minimum(next_positions, _POSITION_MASK)

    def _intersect(
        self, term_matrix: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Intersect the posting lists for each row of terms.

        The rarest term generates candidate starts, and the others filter them in frequency order.
        """
        frequency_order = np.argsort(self._counts[term_matrix], axis=1)
        rarest_terms = term_matrix[np.arange(len(term_matrix)), frequency_order[:, 0]]
        for batch in slice_by_weight(
            self._counts[rarest_terms], _CANDIDATES_PER_BATCH // (slop + 1)
        ):
            terms = rarest_terms[batch]
            rows, posting_indices = expand_ranges(
                self._list_starts[terms], self._counts[terms]
            )
            rows += batch.start
            max_starts = (
                self._keys[posting_indices] & _POSITION_MASK
            ) - frequency_order[rows, 0]
            min_starts = np.maximum(max_starts - slop, 0)
            range_indices, starts = expand_ranges(
                min_starts, np.maximum(max_starts - min_starts + 1, 0)
            )
            rows = rows[range_indices]
            for offsets in frequency_order.T[1:]:
                min_positions = starts + offsets[rows]
                within_slop = (
                    self._next(term_matrix[rows, offsets[rows]], min_positions)
                    <= min_positions + slop
                )
                rows = rows[within_slop]
                starts = starts[within_slop]
            yield self._in_order(term_matrix, rows, starts, slop)

    def _in_order(
        self, term_matrix: np.ndarray, rows: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Greedily match terms in order, keeping candidates that fit within `slop` in one text."""
        starts = last = self._next(term_matrix[rows, 0], starts)
        for terms in term_matrix.T[1:]:
            last = self._next(terms[rows], last + 1)
        in_same_text = self.text_at(starts) == self.text_at(last)
        is_match = in_same_text & (last - starts < term_matrix.shape[1] + slop)
        return rows[is_match], starts[is_match], last[is_match] + 1
