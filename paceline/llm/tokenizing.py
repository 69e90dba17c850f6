"""Batch tokenization that caches token ids to avoid re-encoding repeated words."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from paceline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    slice_by_weight,
)

_CACHE_BYTES = 16 << 20
_BYTES_PER_CALL = 1 << 12

_SPLIT_PUNCTUATION = ".,"
_IS_SPACE = bytes(byte in string.whitespace.encode() for byte in range(256))
_IS_SPLIT_PUNCTUATION = bytes(
    byte in _SPLIT_PUNCTUATION.encode() for byte in range(256)
)
_IS_LETTER = bytes(byte in string.ascii_letters.encode() for byte in range(256))
# Non-ASCII characters that a tokenizer may treat as whitespace, matched by their last two bytes.
_UNICODE_SPACES = [
    chr(code) for code in range(0x80, 0x3001) if chr(code).isspace() or code == 0x180E
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
]
_SPACE_AND_WORD_PATTERN = f"^ [^{string.whitespace}{''.join(_UNICODE_SPACES)}]+$"


def _splits_after_words(definition: dict) -> bool:
    """Return whether tokens never span a `_find_word_ends` boundary, as in plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            c.isspace() or c in _SPLIT_PUNCTUATION
            for token in added_tokens
            for c in token["content"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find offsets where whitespace follows non-whitespace, or `.` or `,` follows a letter."""
    text = data.tobytes()
    is_space, is_punctuation, is_letter = (
        np.frombuffer(text.translate(table), bool)
        for table in (_IS_SPACE, _IS_SPLIT_PUNCTUATION, _IS_LETTER)
    )
    ends = (
        np.flatnonzero(
            is_space[2:] & ~is_space[1:-1] | is_punctuation[2:] & is_letter[1:-1]
        )
        + 2
    )
    suffixes = data[ends - 2].astype(np.uint16) << 8 | data[ends - 1]
    return ends[~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES, kind="table")]


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark does not reject, with replacement characters."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = _to_numpy(texts.cast(pa.large_binary()).fill_null(b""))
        return pa.array([text.decode(errors="replace") for text in raw])
    return texts


class Encoder:
    """Encoder that matches `tokenizers` output on full texts with `add_special_tokens=False`.

    When the tokenizer definition guarantees the same result, texts are split after each word
    and the token ids of the segments are cached, up to a fixed memory limit.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        config = json.loads(definition)
        self._may_cut, vocabulary = (
            _splits_after_words(config),
            self._tokenizer.get_vocab(),
        )
        max_id = max(end_id, *vocabulary.values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

        # Each character of a byte-level token represents one input byte.
        self._token_bytes = np.zeros(max_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config.get("added_tokens", []):
            self._token_bytes[token["id"]] = len(token["content"].encode())
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with the end id after each text, and the per-text offsets."""
        data, text_offsets = flatten_bytes(_sanitize_utf8(texts))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self._may_cut:
            is_split[_find_word_ends(data)] = True
        split_offsets = np.flatnonzero(is_split)
        segments = to_binary_array(data, split_offsets).dictionary_encode()
        ids, segment_offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        id_offsets = (
            segment_offsets[np.searchsorted(split_offsets, text_offsets)]
            // self.dtype.itemsize
        )
        terminated_ids = np.insert(ids.view(self.dtype), id_offsets[1:], self._end_id)
        return terminated_ids, id_offsets + np.arange(len(id_offsets))

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, encoding only cache misses.

        Eviction keeps the oldest entries, because frequent segments tend to be seen first.
        """
        segment_indices = pc.index_in(self._known, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            segment_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            segments.take(misses).cast(pa.string()), _SPACE_AND_WORD_PATTERN
        )
        is_word = _to_numpy(is_word) & self._may_cut
        cache_indices[np.append(misses[is_word], misses[~is_word])] = len(
            self._known
        ) + np.arange(len(misses))
        words = segments.take(misses[is_word])
        non_words = segments.take(misses[~is_word])
        encoded = [
            self._known_ids,
            self._encode_in_a_row(words),
            self._encode_each(non_words),
        ]
        cache_keys = pa.concat_arrays([self._known, words, non_words])
        ids = pa.concat_arrays(encoded)

        cache_size = (
            len(cache_keys)
            if cache_keys.nbytes + ids.nbytes <= _CACHE_BYTES
            else len(self._known) // 2
        )
        self._known, self._known_ids = cache_keys[:cache_size], ids[:cache_size]
        return ids.take(cache_indices)

    def _encode_text(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode_text(s).tobytes() for s in _to_numpy(segments)], pa.binary()
        )

    def _encode_in_a_row(self, words: pa.Array) -> pa.Array:
        """Encode concatenated space-prefixed words, then split the ids per word by byte offset."""
        data, offsets = flatten_bytes(words)
        chunks = slice_by_weight(np.diff(offsets), _BYTES_PER_CALL)
        texts = (
            data[offsets[chunk.start] : offsets[chunk.stop]].tobytes()
            for chunk in chunks
        )
        ids = np.concatenate([np.empty(0, self.dtype), *map(self._encode_text, texts)])
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
