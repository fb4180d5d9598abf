"""Vectorized word tokenization, hashing and shingling for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from leadledger.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `text_starts[t]` and spans the
    word range `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
        """Split texts on the given ASCII separators, which must include the space character."""
        raw, bounds = to_utf8_buffer(texts)
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        # Prefix each text with a space, and pad the end with eight so words can be read as uint64s.
        parts = [
            b"",
            *(raw[start:end] for start, end in zip(bounds, bounds[1:])),
            b" " * 7,
        ]
        data = np.frombuffer(b" ".join(parts).translate(table), np.uint8)
        is_word_byte = data != ord(" ")
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = word_boundaries[::2] + 1
        ends = word_boundaries[1::2] + 1
        text_starts = bounds + np.arange(1, len(bounds) + 1)
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles, in order, and the per-text offsets.

        A text shorter than `size` yields one shingle of all its words; a text with no words yields
        none.
        """
        counts, n_words = self.counts, len(self.starts)
        padded = np.append(self.hashes, np.zeros(size, np.uint64))
        short_texts = np.flatnonzero((counts > 0) & (counts < size))
        rolling_hashes = np.zeros(n_words, np.uint64)
        short_hashes = np.zeros(len(short_texts), np.uint64)
        for step in range(size):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[step : step + n_words]
            short_hashes = np.where(
                counts[short_texts] > step,
                rolling_hashes[self.offsets[short_texts]],
                short_hashes,
            )
        rolling_hashes[self.offsets[short_texts]] = short_hashes
        lengths = np.maximum(counts - size + 1, counts > 0)
        return splitmix64(
            rolling_hashes[concat_ranges(self.offsets[:-1], lengths)]
        ), lengths_to_offsets(lengths)

    def code_points(self, text_index: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets within one text to code point offsets."""
        text_bytes = self.data[
            self.text_starts[text_index] : self.text_starts[text_index + 1]
        ]
        continuation_offsets = np.flatnonzero((text_bytes & 0xC0) == 0x80)
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def read_prefix_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight leading bytes of each span as a uint64. `data` needs eight padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. `data` needs eight trailing padding bytes."""
    hashes = splitmix64(
        read_prefix_uint64(data, starts, lengths)
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ read_prefix_uint64(data, starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] :][: lengths[span]])
    return hashes
