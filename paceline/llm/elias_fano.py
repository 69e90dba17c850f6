"""Elias-Fano encoding: stores `n` sorted integers up to `u` in about `2 + log2(u / n)` bits each."""

import struct
from typing import NamedTuple

import numpy as np

SELECT_STRIDE = 256

# Serialized header: number of values, low bits per value, and number of high words.
_HEADER_FORMAT = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ALL_ONES = np.uint64(2**64 - 1)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


class EliasFano(NamedTuple):
    """Encoded sequence with the low `width` bits of each value packed and the high bits in unary.

    Value `i` sets bit `i + (value >> width)` of `high`. `samples` stores the position of every
    `SELECT_STRIDE`-th set bit, so a lookup only scans a few words.
    """

    size: int
    width: int
    high: np.ndarray
    samples: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of fewer than a billion non-negative integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs ascending values")
        size = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        bit_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(size)
        unary = np.zeros(((max_value >> width) + size + 63) // 64 * 64, np.uint8)
        unary[bit_positions] = 1
        high = np.packbits(unary, bitorder="little").view("<u8")
        low = np.packbits(_unpack_bits(values)[:, :width], bitorder="little")
        return cls(size, width, high, bit_positions[::SELECT_STRIDE].astype("<u4"), low)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize as zero-copy views of `data`, without decoding any values."""
        size, width, num_words = struct.unpack_from(_HEADER_FORMAT, data)
        high = np.frombuffer(data, "<u8", num_words, _HEADER_BYTES)
        samples_offset = _HEADER_BYTES + high.nbytes
        samples = np.frombuffer(data, "<u4", -(-size // SELECT_STRIDE), samples_offset)
        low = np.frombuffer(data, np.uint8, offset=samples_offset + samples.nbytes)
        return cls(size, width, high, samples, low)

    def to_bytes(self) -> bytes:
        """Serialize the header, high words, select samples and low bits, all little-endian."""
        header = struct.pack(_HEADER_FORMAT, self.size, self.width, len(self.high))
        return (
            header + self.high.tobytes() + self.samples.tobytes() + self.low.tobytes()
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Decode only the values at the given indices."""
        ranks = np.asarray(ranks, np.int64)
        if ((ranks < 0) | (ranks >= self.size)).any():
            raise IndexError(f"There are only {self.size} values")
        bit_positions = ranks[:, None] * self.width + np.arange(self.width)
        bits = (self.low[bit_positions >> 3] >> (bit_positions & 7) & 1).astype(
            np.uint64
        )
        low = (bits << np.arange(self.width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self._set_bits(ranks) - ranks).astype(np.uint64) << np.uint64(
            self.width
        ) | low

    def _set_bits(self, ranks: np.ndarray) -> np.ndarray:
        sample_positions = self.samples[ranks // SELECT_STRIDE].astype(np.int64)
        to_skip = ranks % SELECT_STRIDE
        word_index = sample_positions >> 6
        words = self.high[word_index] & _ALL_ONES << (sample_positions & 63).astype(
            np.uint64
        )
        active = np.arange(len(ranks))
        while len(active := active[np.bitwise_count(words[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(words[active])
            word_index[active] += 1
            words[active] = self.high[word_index[active]]
        return 64 * word_index + (
            _unpack_bits(words).cumsum(axis=1) <= to_skip[:, None]
        ).sum(axis=1)
