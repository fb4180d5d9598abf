"""Batch tokenization of texts into token ids.

Texts are pre-split at boundaries the tokenizer would split on anyway: before whitespace that
follows non-whitespace, and before punctuation that follows a letter. The resulting pieces are
processed in batches of similar byte size, regardless of text length, and only those missing from
the worker's cache are sent to the tokenizer backend. Because most words in a corpus are repeats,
this is many times faster than encoding whole texts and produces the same ids.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)
from leadledger.llm.tasks import slice_by_size
from leadledger.llm.words import read_prefix_uint64, hash_spans

PIECE_BATCH_BYTES = 1 << 20
MAX_REMEMBERED_PIECES = 1 << 20

_PIECES_PER_CALL = 128
_PUNCTUATION = b".,;:!?#$%&*"

# If pre-splitting changes a tokenizer's ids for this text, fall back to encoding whole texts.
_PROBE_TEXT = "It's one  of the,\n\nend.\n 12 345\t\tx \r\ny; z.z?! é  Σ 世 界 ́a \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the worker's encoder, which is cached across tasks."""
    return Encoder(path)


class Encoder:
    """Encodes text with a `tokenizers` `.json` file or a SentencePiece `.model` file.

    No special tokens, padding or truncation are applied. Null texts are treated as empty.
    """

    def __init__(self, path: str, batch_bytes: int = PIECE_BATCH_BYTES):
        self._library = (
            _SentencePieceBackend(path)
            if path.endswith(".model")
            else _TokenizersBackend(path)
        )
        self._batch_bytes = batch_bytes
        self._memory = _PieceCache(len(_PROBE_TEXT))
        if (
            self.ids(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._library.encode_each([_PROBE_TEXT])[0]
        ):
            self._library.splits = False
        self._memory = _PieceCache(MAX_REMEMBERED_PIECES)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, piece_offsets, first_pieces = self._split(texts)
        token_counts = [lengths for _, lengths in self._remembered(data, piece_offsets)]
        return np.diff(
            lengths_to_offsets(_concat_arrays(token_counts, np.int64))[first_pieces]
        )

    def ids(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `end_id` to each text if given."""
        data, piece_offsets, first_pieces = self._split(texts)
        id_batches, token_counts = [], []
        for starts, lengths in self._remembered(data, piece_offsets):
            id_batches.append(self._memory.ids[concat_ranges(starts, lengths)])
            token_counts.append(lengths)
        ids = _concat_arrays(id_batches, np.uint32)
        offsets = lengths_to_offsets(_concat_arrays(token_counts, np.int64))[
            first_pieces
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded byte buffer, the piece offsets, and each text's first piece index."""
        data, text_offsets = to_utf8_buffer(texts)
        data = np.append(data, np.zeros(8, np.uint8))
        is_boundary = np.zeros(len(data), bool)
        if self._library.splits:
            class_table, safe_splits = _build_split_tables()
            byte_classes = np.frombuffer(
                data[2:].tobytes().translate(class_table), np.uint8
            )
            candidates = np.flatnonzero(byte_classes != 0)
            preceding_bytes = (
                data[candidates].astype(np.uint16) << 8 | data[candidates + 1]
            )
            is_boundary[candidates + 2] = (
                safe_splits[preceding_bytes] & byte_classes[candidates]
            )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        return data, piece_offsets, np.searchsorted(piece_offsets, text_offsets)

    def _remembered(
        self, data: np.ndarray, piece_offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Per batch, encode cache misses and yield the start and length of each piece's cached ids."""
        for batch in slice_by_size(piece_offsets, self._batch_bytes):
            offsets = piece_offsets[batch.start : batch.stop + 1]
            spans = data, offsets[:-1], np.diff(offsets)
            hashes = hash_spans(*spans)
            prefixes = read_prefix_uint64(*spans)
            starts, lengths, misses = self._memory.recall(hashes, prefixes)
            if len(misses):
                pieces = to_binary_array(data, offsets).take(misses).dictionary_encode()
                codes = pieces.indices.to_numpy()
                unique_misses = misses[np.unique(codes, return_index=True)[1]]
                encoded = self._library.encode(
                    pieces.dictionary.cast(pa.large_string())
                )
                cached_starts = self._memory.learn(
                    hashes[unique_misses], prefixes[unique_misses], *encoded
                )
                starts[misses], lengths[misses] = (
                    cached_starts[codes],
                    encoded[2][codes],
                )
            yield starts, lengths


class _PieceCache:
    """A direct-mapped cache from pieces to token ids, cleared when full.

    Pieces are keyed by their hash and first eight bytes. A slot collision evicts the older entry.
    """

    def __init__(self, capacity: int):
        self.ids = np.zeros(0, np.uint32)
        self._capacity = capacity
        self._slots = np.zeros(4 << (capacity - 1).bit_length(), np.int32)
        self._entries = np.zeros((1, 3), np.uint64)
        self._n_entries, self._n_ids = 1, 0

    def recall(
        self, hashes: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start and length of each piece's ids, and the indices of cache misses."""
        if self._n_entries > self._capacity or self._n_ids > 4 * self._capacity:
            self._slots[:], self._n_entries, self._n_ids = 0, 1, 0
        entry_indices = self._slots[self._slot_of(hashes)]
        entries = self._entries.take(entry_indices, axis=0)
        is_miss = (
            (entries[:, 0] != hashes)
            | (entries[:, 1] != prefixes)
            | (entry_indices == 0)
        )
        packed_spans = entries[:, 2].view(np.int64)
        return packed_spans >> 32, packed_spans & 0xFFFFFFFF, np.flatnonzero(is_miss)

    def learn(
        self, hashes: np.ndarray, prefixes: np.ndarray, *encoded: np.ndarray
    ) -> np.ndarray:
        """Insert distinct pieces with their (ids, starts, lengths) and return their cache offsets."""
        ids, starts, lengths = encoded
        starts = starts + self._n_ids
        entries = np.column_stack(
            [hashes, prefixes, (starts << 32 | lengths).view(np.uint64)]
        )
        self._slots[self._slot_of(hashes)] = self._n_entries + np.arange(len(hashes))
        self._entries = _write_to_buffer(
            self._entries, self._n_entries, entries, self._capacity
        )
        self.ids = _write_to_buffer(self.ids, self._n_ids, ids, 4 * self._capacity)
        self._n_entries += len(entries)
        self._n_ids += len(ids)
        return starts

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._slots) - 1


class _SentencePieceBackend:
    """SentencePiece backend. Tokens depend on surrounding whitespace, so texts are not pre-split."""

    splits = False

    def __init__(self, path: str):
        self._processor = SentencePieceProcessor(model_file=path)

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, lengths = _flatten_ids(self.encode_each(pieces.to_pylist()))
        return ids, lengths_to_offsets(lengths)[:-1], lengths


class _TokenizersBackend:
    """Hugging Face `tokenizers` backend, single-threaded because each task has one core."""

    splits = True

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [encoded.ids for chunk in _chunks(texts) for encoded in encode(chunk)]

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat token ids of all pieces, and each piece's start and length within them.

        Pieces that tokenize independently of their neighbours are concatenated, halving their cost.
        """
        texts = pieces.to_numpy(zero_copy_only=False)
        can_concat = np.array(
            [text[0] in " \n" and not text[-1].isspace() for text in texts]
        )
        can_concat &= self.splits
        encoded = [_flatten_ids(self.encode_each(texts[~can_concat].tolist()))]
        encoded += map(self._encode_strung, _chunks(texts[can_concat].tolist()))
        ids, lengths = map(np.concatenate, zip(*encoded))
        inverse_order = np.argsort(np.argsort(can_concat, kind="stable"))
        return ids, lengths_to_offsets(lengths)[inverse_order], lengths[inverse_order]

    def _encode_strung(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenizer.encode("".join(pieces), add_special_tokens=False)
        ends = np.cumsum(list(map(len, pieces)))
        piece_indices = np.searchsorted(
            ends, [start for start, _ in encoded.offsets], "right"
        )
        return np.array(encoded.ids, np.uint32), np.bincount(
            piece_indices, minlength=len(pieces)
        )


@lru_cache(maxsize=1)
def _build_split_tables() -> tuple[bytes, np.ndarray]:
    """Build lookup tables from byte to class, and from byte pair to the classes safe to split before."""
    whitespace, punctuation = 1, 2
    class_table = bytes(
        whitespace * (b in b" \n") + punctuation * (b in _PUNCTUATION)
        for b in range(256)
    )
    safe_splits = np.full((256, 256), whitespace, np.uint8)
    safe_splits[:, list(string.ascii_letters.encode())] |= punctuation
    for character in filter(str.isspace, map(chr, range(0x3001))):
        utf8 = character.encode()
        safe_splits[utf8[-2] if len(utf8) > 1 else slice(None), utf8[-1]] = 0
    return class_table, safe_splits.ravel()


def _chunks(items: list) -> Iterator[list]:
    return (
        items[i : i + _PIECES_PER_CALL] for i in range(0, len(items), _PIECES_PER_CALL)
    )


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain(*id_lists), np.uint32), np.fromiter(
        map(len, id_lists), np.int64
    )


def _write_to_buffer(
    buffer: np.ndarray, offset: int, values: np.ndarray, headroom: int
) -> np.ndarray:
    """Write `values` at `offset` and return the buffer, reallocated with headroom if too small."""
    if offset + len(values) > len(buffer):
        existing = buffer[:offset]
        buffer = np.zeros((len(values) + headroom + 1, *buffer.shape[1:]), buffer.dtype)
        buffer[:offset] = existing
    buffer[offset : offset + len(values)] = values
    return buffer


def _concat_arrays(parts: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *parts])
