"""Simple-8b encoding of 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word are a selector giving the count and bit width of the ids in the other
60. Ids are stored as id + 1, reserving zero as an escape for outliers, which go in a separate array
so they do not increase the bit width of their neighbours. Each block of ids starts a new word and
records its offsets into the words and escapes, so blocks can be decoded independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from leadledger.llm.arrays import lengths_to_offsets

IDS_PER_BLOCK = 1024

# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

# An escape costs 32 bits, so it only saves space when few ids in a block need one.
MAX_ESCAPES_PER_BLOCK = IDS_PER_BLOCK // 128

_SELECTOR_SHIFT = 60
_PADDED_BLOCK_LENGTH = IDS_PER_BLOCK + int(SELECTOR_COUNTS[0])
_BLOCKS_PER_CHUNK = 512


@dataclass(frozen=True)
class EncodedIds:
    """`n_ids` ids encoded as packed words and escapes, with per-block offsets into both."""

    n_ids: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in [start, stop), reading only the blocks that contain them."""
        stop = self.n_ids if stop is None else stop
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        offsets = self.word_offsets[start_block : stop_block + 1]
        values, value_offsets = _unpack_words(self.words[offsets[0] : offsets[-1]])
        # Skip any unused slots in the last word of each block.
        blocks = np.lib.stride_tricks.sliding_window_view(values, IDS_PER_BLOCK)
        ids = blocks[value_offsets[offsets[:-1] - offsets[0]]].ravel()[
            : self.n_ids - start_block * IDS_PER_BLOCK
        ]
        escape_indices = np.flatnonzero(ids == 0)
        ids -= 1
        ids[escape_indices] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return ids[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
    chunk_size = _BLOCKS_PER_CHUNK * IDS_PER_BLOCK
    chunks = [
        _encode_blocks(ids[start : start + chunk_size])
        for start in range(0, len(ids) or 1, chunk_size)
    ]
    word_counts, escape_counts, words, escapes = map(np.concatenate, zip(*chunks))
    return EncodedIds(
        len(ids),
        lengths_to_offsets(word_counts),
        lengths_to_offsets(escape_counts),
        words,
        escapes,
    )


def _encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the per-block word counts, per-block escape counts, packed words and escapes."""
    blocks = np.pad(ids.astype(np.uint64) + 1, (0, -len(ids) % IDS_PER_BLOCK)).reshape(
        -1, IDS_PER_BLOCK
    )
    # Zero-pad each block so the lookahead for its last word does not read into the next block.
    values = np.pad(blocks, ((0, 0), (0, _PADDED_BLOCK_LENGTH - IDS_PER_BLOCK)))
    bit_widths = np.frexp(values.view(np.int64))[1].astype(np.uint8)

    cutoff_widths = np.sort(bit_widths, axis=1, kind="stable")[
        :, -MAX_ESCAPES_PER_BLOCK - 1
    ]
    is_escaped = (
        bit_widths
        > np.minimum(
            SELECTOR_BIT_WIDTHS[np.searchsorted(SELECTOR_BIT_WIDTHS, cutoff_widths)], 30
        )[:, None]
    )
    escapes = (values[is_escaped] - 1).astype(np.uint32)
    values[is_escaped] = bit_widths[is_escaped] = 0

    selectors = _choose_selectors(bit_widths.ravel())
    starts = _find_word_starts(selectors, len(blocks), len(ids))
    words = _pack_words(values.ravel(), starts, selectors[starts])
    return (
        np.bincount(starts // _PADDED_BLOCK_LENGTH),
        np.count_nonzero(is_escaped, axis=1),
        words,
        escapes,
    )


def _choose_selectors(bit_widths: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most ids into a word starting there."""
    selectors = np.full(len(bit_widths), len(SELECTOR_COUNTS) - 1, np.uint8)
    max_widths, prev_count = bit_widths.copy(), 1
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_BIT_WIDTHS[-2::-1].tolist()
    ):
        step, prev_count = count - prev_count, count
        max_widths[:-step] = np.maximum(max_widths[:-step], max_widths[step:])
        selectors -= max_widths <= width
    return selectors


def _find_word_starts(selectors: np.ndarray, n_blocks: int, n_ids: int) -> np.ndarray:
    """Return the start position of each word, vectorizing the scan across blocks."""
    block_indices = np.arange(n_blocks)
    positions = block_indices * _PADDED_BLOCK_LENGTH
    ends = positions + np.minimum(IDS_PER_BLOCK, n_ids - block_indices * IDS_PER_BLOCK)
    is_word_start = np.zeros(len(selectors), bool)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_word_start)


def _pack_words(
    values: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        packed = words[word_indices]
        word_starts = starts[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= values[slot:][word_starts] << int(
                slot * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] = packed
    return words


def _unpack_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all slot values, zero-padded at the end, and each word's offset into them."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    value_offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(value_offsets[-1] + IDS_PER_BLOCK, np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        packed = words[word_indices]
        word_starts = value_offsets[word_indices]
        width = int(SELECTOR_BIT_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            values[slot:][word_starts] = (packed >> slot * width) & ((1 << width) - 1)
    return values, value_offsets
