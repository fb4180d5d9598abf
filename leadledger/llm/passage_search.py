"""Task-local search for passages that the pieces in a batch of tiles repeat from earlier documents.

The search removes the same words as an all-pairs comparison within each tile. Three optimizations
reduce the work without changing that result: exact matches are resolved by grouping, a piece is
pruned once all its matchable words are covered, and a source is skipped if its tokens cannot
increase coverage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leadledger.llm import compact_windows
from leadledger.llm.arrays import (
    find_sorted,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from leadledger.llm.compact_windows import PassageRule, Shingles, CompactWindows
from leadledger.llm.tasks import slice_by_size
from leadledger.llm.words import TokenizedTexts

# Each round multiplies the cumulative number of sources searched in a tile by this factor.
_WAVE_GROWTH_FACTOR = 4
_MAX_BATCH_ELEMENTS = 1 << 18


class TileSearch:
    """Repeated-passage search over pieces sorted by `tile` and `doc_id`.

    Each piece is a query (`seeks`), a source (`offers`) or both. Token and word indices are global
    across all pieces. A target span is an inclusive (first, last) token range that could match an
    earlier piece. Words in `covered` are already marked for removal.
    """

    def __init__(self, pieces: pa.RecordBatch, rule: PassageRule):
        self.rule, self.count = rule, len(pieces)
        words = TokenizedTexts.of(pieces["text"])
        tiles = pieces["tile"].to_numpy()
        self.tokens, self.offsets = words.shingles(rule.shingle_words)
        self.owners = np.repeat(np.arange(self.count), np.diff(self.offsets))
        self._seeks, self._offers = (
            pieces[flag].to_numpy(zero_copy_only=False) for flag in ("seeks", "offers")
        )
        self._salts = splitmix64(tiles)
        self._tile_begins = np.repeat(*find_runs(tiles))
        self._document_begins = np.repeat(
            *find_runs(tiles, pieces["doc_id"].to_numpy())
        )
        self._to_word = words.offsets - self.offsets
        self._cover_steps = np.zeros(len(words.starts) + 1, np.int64)
        self._found = [np.empty((3, 0), np.int64)]

        rows = pc.list_parent_indices(pieces["covered"]).to_numpy()
        covered = (
            np.array(pieces["covered"].flatten().flatten())
            - pieces["start"].to_numpy()[rows]
        )
        self._cover(
            *words.offsets[rows]
            + np.clip(covered, 0, words.counts[rows]).astype(np.int64)
        )

        self._token_codes, _ = pd.factorize(self.tokens + self._salts[self.owners])
        self.is_older = self._earlier_holders(self._token_codes, self.owners) >= 0

    def repeats(self) -> np.ndarray:
        """Return the piece, piece-relative start and end word, and source piece of each repeat."""
        self._settle_equal_passages()
        targets = compact_windows.find_candidate_spans(
            self.is_older, self.offsets, self.rule
        )
        source_start, source_stop = 0, 1
        while True:
            queries = self.owners[targets[0]]
            has_more = (
                self._tile_begins[queries] + source_start
                < self._document_begins[queries]
            )
            targets = targets[:, has_more & (self._open_words(targets) > 0)]
            if not targets.size:
                return self._fewest_repeats()
            for target_idx, sources in self._candidates(
                targets, source_start, source_stop
            ):
                self._verify_best_first(
                    *self._prospects(targets[:, target_idx], sources)
                )
            source_start = source_stop
            source_stop = source_stop * _WAVE_GROWTH_FACTOR

    def _earlier_holders(self, codes: np.ndarray, piece_idx: np.ndarray) -> np.ndarray:
        """Return the first source piece from an earlier document with each queried code, or -1."""
        first_source = np.full(len(codes), self.count)
        np.minimum.at(
            first_source,
            codes,
            np.where(self._offers[piece_idx], piece_idx, self.count),
        )
        cutoffs = np.where(self._seeks, self._document_begins, 0)
        return np.where(
            first_source[codes] < cutoffs[piece_idx], first_source[codes], -1
        )

    def _settle_equal_passages(self) -> None:
        size = self.rule.min_tokens
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - size + 1, 0)
        )
        piece_idx = self.owners[starts]
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.tokens))
        codes, _ = pd.factorize(
            prefix_sums[starts + size] - prefix_sums[starts] + self._salts[piece_idx]
        )
        sources = self._earlier_holders(codes, piece_idx)
        starts = starts[sources >= 0]
        sources = sources[sources >= 0]
        run_starts, run_lengths = find_runs(starts - np.arange(len(starts)), sources)
        last_tokens = starts[run_starts] + run_lengths + size - 2
        self._record(np.stack([starts[run_starts], last_tokens]), sources[run_starts])

    def _record(self, spans: np.ndarray, sources: np.ndarray) -> None:
        adds_coverage = self._open_words(spans) > 0
        self._found.append(np.vstack([spans, sources])[:, adds_coverage])
        self._cover(*self._in_words(spans[:, adds_coverage]))

    def _cover(self, starts: np.ndarray, ends: np.ndarray) -> None:
        np.add.at(self._cover_steps, starts, 1)
        np.add.at(self._cover_steps, ends, -1)
        self._open_words_before = lengths_to_offsets(np.cumsum(self._cover_steps) == 0)

    def _fewest_repeats(self) -> np.ndarray:
        """Return the repeats that are not contained in another repeat."""
        matches = np.hstack(self._found)
        matches = matches[:, np.lexsort([-matches[1], matches[0]])]
        matches = matches[:, np.diff(np.maximum.accumulate(matches[1]), prepend=-1) > 0]
        piece_idx = self.owners[matches[0]]
        first, last = matches[:2] - self.offsets[piece_idx]
        return np.stack([piece_idx, first, last + self.rule.shingle_words, matches[2]])

    def _in_words(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, last = spans + self._to_word[self.owners[spans[0]]]
        return first, last + self.rule.shingle_words

    def _open_words(self, spans: np.ndarray) -> np.ndarray:
        """Count the words in each span that are not yet covered by a repeat."""
        starts, ends = self._in_words(spans)
        return self._open_words_before[ends] - self._open_words_before[starts]

    @cached_property
    def _windows(self) -> CompactWindows:
        """All compact windows sorted by start, with signatures encoded as per-tile integer codes."""
        raw_windows = compact_windows.build_compact_windows(
            self.tokens, self.offsets, self.rule
        )
        piece_idx, signatures, *bounds = raw_windows
        codes, _ = pd.factorize(signatures.view(np.uint64) + self._salts[piece_idx])
        windows = np.vstack([piece_idx, codes, bounds + self.offsets[piece_idx]])
        return CompactWindows(*windows[:, np.argsort(windows[2], kind="stable")])

    @cached_property
    def _holders(self) -> tuple[np.ndarray, np.ndarray]:
        """Inverted index: sorted (signature, source piece) keys and the first window of each key."""
        source_windows = np.flatnonzero(self._offers[self._windows.texts])
        keys = (
            self._windows.signatures[source_windows] * self.count
            + self._windows.texts[source_windows]
        )
        keys, first_idx = np.unique(keys, return_index=True)
        return keys, source_windows[first_idx]

    @cached_property
    def _held_tokens(self) -> pd.Index:
        return pd.Index(pd.unique(self._token_codes * self.count + self.owners))

    def _candidates(
        self, targets: np.ndarray, source_start: int, source_stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield this round's (target index, source) pairs with enough nearby signature collisions."""
        windows, (keys, _), queries = (
            self._windows,
            self._holders,
            self.owners[targets[0]],
        )
        earliest = np.maximum(
            targets[0] - 2 * self.rule.min_tokens, self.offsets[queries]
        )
        starts, stops = np.searchsorted(windows.starts, [earliest, targets[1] + 1])
        window_targets = np.repeat(np.arange(len(queries)), stops - starts)
        base_keys = (
            windows.signatures[concat_ranges(starts, stops - starts)] * self.count
        )
        source_range = self._tile_begins[queries] + np.array(
            [[source_start], [source_stop]]
        )
        source_range = np.minimum(source_range, self._document_begins[queries])
        lows, highs = np.searchsorted(keys, base_keys + source_range[:, window_targets])

        target_offsets = lengths_to_offsets(stops - starts)
        for batch in slice_by_size(
            lengths_to_offsets(highs - lows)[target_offsets], _MAX_BATCH_ELEMENTS
        ):
            window_slice = slice(
                target_offsets[batch.start], target_offsets[batch.stop]
            )
            counts = highs[window_slice] - lows[window_slice]
            sources = keys[concat_ranges(lows[window_slice], counts)] % self.count
            pairs = (
                np.repeat(window_targets[window_slice], counts) * self.count + sources
            )
            pairs, collisions = np.unique(pairs, return_counts=True)
            target_idx, sources = np.divmod(
                pairs[collisions >= self.rule.min_collisions], self.count
            )
            lengths = targets[1, target_idx] - targets[0, target_idx]
            for sub_batch in slice_by_size(
                lengths_to_offsets(lengths), _MAX_BATCH_ELEMENTS
            ):
                yield target_idx[sub_batch], sources[sub_batch]

    def _prospects(
        self, targets: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the target subspans that share enough tokens with their source, and those sources."""
        lengths = targets[1] - targets[0] + 1
        positions = concat_ranges(targets[0], lengths)
        offsets = lengths_to_offsets(lengths)
        keys = self._token_codes[positions] * self.count + np.repeat(sources, lengths)
        in_source = self._held_tokens.get_indexer(keys) >= 0
        spans = compact_windows.find_candidate_spans(in_source, offsets, self.rule)
        return (
            positions[spans],
            sources[np.searchsorted(offsets, spans[0], "right") - 1],
        )

    def _verify_best_first(self, spans: np.ndarray, sources: np.ndarray) -> None:
        """Verify each piece's candidates by descending potential gain until none adds coverage."""
        top_k = 1
        while (gains := self._open_words(spans)).any():
            order = np.lexsort([sources, -gains, self.owners[spans[0]]])
            order = order[gains[order] > 0]
            spans, sources = spans[:, order], sources[order]
            queries = self.owners[spans[0]]
            selected = np.arange(len(queries)) - np.repeat(*find_runs(queries)) < top_k
            pairs = np.unique(queries[selected] * self.count + sources[selected])
            self._verify(*np.divmod(pairs, self.count))
            spans = spans[:, ~selected]
            sources = sources[~selected]
            top_k = top_k * _WAVE_GROWTH_FACTOR

    def _verify(self, queries: np.ndarray, sources: np.ndarray) -> None:
        """Join the windows of each (query, source) pair and compare the colliding passages."""
        sizes = np.diff(self.offsets)
        for batch in slice_by_size(
            lengths_to_offsets(sizes[queries] + sizes[sources]), _MAX_BATCH_ELEMENTS
        ):
            pairs, *bounds = self._collisions(queries[batch], sources[batch])
            if len(pairs):
                query = self._shingles(*bounds[:2])
                source = self._shingles(*bounds[2:])
                matches = compact_windows.find_similar_spans(query, source, self.rule)
                passage_idx = np.searchsorted(query[1], matches[0], "right") - 1
                self._record(
                    matches + (bounds[0] - query[1][:-1])[passage_idx],
                    sources[batch][pairs[passage_idx]],
                )

    def _collisions(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        windows, (keys, first_windows) = self._windows, self._holders
        starts, stops = np.searchsorted(windows.texts, [queries, queries + 1])
        query_idx = concat_ranges(starts, stops - starts)
        pairs = np.repeat(np.arange(len(queries)), stops - starts)
        hits = find_sorted(
            keys, windows.signatures[query_idx] * self.count + sources[pairs]
        )
        query_idx = query_idx[hits >= 0]
        pairs = pairs[hits >= 0]
        source_idx = first_windows[hits[hits >= 0]]
        return compact_windows.find_colliding_passages(
            pairs,
            np.stack(
                [
                    windows.starts[query_idx],
                    windows.stops[query_idx],
                    windows.ends[query_idx],
                ]
            ),
            np.stack([windows.starts[source_idx], windows.ends[source_idx]]),
            self.rule.min_collisions,
        )

    def _shingles(self, starts: np.ndarray, ends: np.ndarray) -> Shingles:
        return self.tokens[concat_ranges(starts, ends - starts)], lengths_to_offsets(
            ends - starts
        )
