"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are hash-partitioned into pools of similar byte size, and each pool is packed by one
task. Long documents are first split into full sequences. Each remaining sequence starts with the
longest pending piece, and a subset-sum search selects the lengths that best fill its capacity.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from leadledger.llm.arrays import to_binary_array, lengths_to_offsets
from leadledger.llm.corpus import estimate_text_bytes, select_id_and_text
from leadledger.llm.encoding import PIECE_BATCH_BYTES, encoder_for
from leadledger.llm.tasks import (
    Batches,
    repartition_by_index,
    map_batches,
    rebatch_by_text_size,
)

POOL_BYTES = 8 << 20

_PIECES_PER_BATCH = 1024
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint,"
    " length bigint, ids binary"
)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first `length` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and assign every token to exactly one sequence.

    Returns one row per piece: `doc_id`, its `start` within the document's `doc_tokens` tokens, its
    `sequence_id`, `offset` and `length`, and its `ids` as little-endian unsigned 32-bit integers.
    If the best fit leaves more than `max_slack` positions unused, another piece is split to fill
    them, so only the last sequence in a pool can exceed that slack. Sequence ids are unique but
    not consecutive, and do not depend on the input partitioning.

    A null or empty text is encoded as just `end_id`. Every row is packed, including rows with null
    or duplicate ids. Pieces of equal length are placed in ascending id order. Empty input produces
    no rows. Other columns are ignored.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "capacity must be positive, and max_slack must not be negative"
        )
    texts = select_id_and_text(docs)
    n_pools = estimate_text_bytes(texts) // pool_bytes + 1
    pooled = texts.withColumn(
        "pool", pmod(xxhash64("doc_id", "text"), n_pools).cast("int")
    )
    fill = partial(fill_sequences, capacity=capacity, max_slack=max_slack)
    pack = partial(
        _pack_pools,
        partial(_encode_documents, tokenizer_path, end_id),
        fill,
        pool_bytes,
    )
    return map_batches(
        repartition_by_index(pooled, "pool", n_pools, "doc_id", "text"),
        pack,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, the start `offsets` of its pieces, and `ids`.

    The ids are padded to `capacity` unless the token count is already a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> Counter[int]:
    """Return how many of each length to select for the largest sum that is at most `target`.

    Uses a bitset in which bit `s` is set if some subset sums to `s`. Each (length, count) pair is
    added in groups of 1, 2, 4 and so on until the target is reachable, and the selection is then
    recovered by backtracking. Lengths earlier in `length_counts` are preferred.
    """
    reachable, mask, groups = 1, (2 << target) - 1, []
    for length, count in length_counts:
        remaining = min(count, target // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            groups.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, reachable_before in reversed(groups):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def fill_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[list]:
    """Pack one pool's documents into sequences, yielding each as a list of pieces."""
    pending = _PendingPieces()
    for piece in documents:
        while len(piece.ids) > capacity:
            full_piece, piece = piece.cut(capacity)
            yield [full_piece]
        pending.add(piece)

    while pending.lengths:
        sequence = [pending.take(pending.lengths[-1])]
        slack = capacity - len(sequence[0].ids)
        for length in solve_subset_sum(pending.stock(slack), slack).elements():
            sequence.append(pending.take(length))
            slack -= length
        if slack > max_slack and pending.lengths:
            filler, remainder = pending.take(pending.lengths[-1]).cut(slack)
            sequence.append(filler)
            pending.add(remainder)
        yield sequence


class _PendingPieces:
    """Pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, deque[Piece]] = {}

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._pieces:
            insort(self.lengths, length)
            self._pieces[length] = deque()
        self._pieces[length].append(piece)

    def take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        return piece

    def stock(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield the (length, count) pairs that fit, longest first to save short pieces for last."""
        for i in reversed(range(bisect_right(self.lengths, max_length))):
            yield self.lengths[i], len(self._pieces[self.lengths[i]])


def _pack_pools(
    encode: Callable, fill: Callable, max_tokens: int, batches: Batches
) -> Iterator:
    for pool, group in groupby(encode(batches), itemgetter(0)):
        chunks = _split_pool(map(itemgetter(1), group), max_tokens)
        rows = _assign_positions(
            chain.from_iterable(map(fill, chunks)), first_id=pool << 32
        )
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            *columns, lengths, ids = zip(*batch_rows)
            yield *columns, lengths, to_binary_array(
                np.concatenate(ids), lengths_to_offsets(lengths)
            )


def _encode_documents(
    tokenizer_path: str, end_id: int, batches: Batches
) -> Iterator[tuple[int, Piece]]:
    # Use small batches because the worker also holds the tokenizer and a whole pool's token ids.
    for batch in rebatch_by_text_size(batches, limit=PIECE_BATCH_BYTES):
        ids, offsets = encoder_for(tokenizer_path).ids(batch["text"], end_id)
        pools = batch["pool"].to_pylist()
        doc_ids = batch["doc_id"].to_pylist()
        for pool, doc_id, token_ids in zip(
            pools, doc_ids, np.split(ids, offsets[1:-1])
        ):
            yield pool, Piece(doc_id, 0, len(token_ids), token_ids)


def _split_pool(documents: Iterable[Piece], max_tokens: int) -> Iterator[list[Piece]]:
    """Split a pool into chunks of about `max_tokens` tokens.

    A pool is a single chunk unless it is skewed by exact duplicate rows, which share a hash.
    """
    chunk, n_tokens = [], 0
    for document in documents:
        chunk.append(document)
        n_tokens += document.doc_tokens
        if n_tokens >= max_tokens:
            yield chunk
            chunk, n_tokens = [], 0
    yield chunk


def _assign_positions(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for doc_id, start, doc_tokens, ids in sequence:
            yield doc_id, start, doc_tokens, sequence_id, offset, len(ids), ids
            offset += len(ids)
