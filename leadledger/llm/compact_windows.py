"""Compact window generation, interval joins and candidate verification for a batch of texts.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale" (2023). Each token is a
shingle. In the Cartesian tree over a text's token hashes, a node is the minimum of its subtree, so
it is the min-hash of every passage in that subtree that contains it. One window therefore
represents many passages, and only about 2 in every t nodes have a subtree wide enough for a
passage of t tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from leadledger.llm.arrays import (
    find_sorted,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

MAX_HASHES = 16

# The concatenated tokens of several texts, and the offsets of the text boundaries.
Shingles = tuple[np.ndarray, np.ndarray]

_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_POSITION_BITS = 32


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for a duplicate passage, and the min-hash collisions required for a candidate."""

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 4
    min_collisions: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.min_collisions <= self.hashes <= MAX_HASHES:
            raise ValueError(f"need 1 <= min_collisions <= hashes <= {MAX_HASHES}")
        if not 1 <= self.shingle_words < self.min_words or not 0 < self.percent <= 100:
            raise ValueError(
                "a passage must be longer than a shingle, and percent from 1 to 100"
            )

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1


class CompactWindows(NamedTuple):
    """Compact windows stored as parallel arrays.

    A window's minimum-length passages begin at token positions [start, stop) of its text, and the
    last one ends at `end` (exclusive). A signature identifies a hash function and a token.
    """

    texts: np.ndarray
    signatures: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    ends: np.ndarray


def build_cartesian_nodes(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> np.ndarray:
    """Return the text index, left bound, position and exclusive right bound of each tree node.

    Only nodes whose subtree spans at least `min_width` tokens are included. The trees of all texts
    are built together, level by level. Ties are broken by hashed position, which keeps the tree of
    a repetitive text shallow.
    """
    positions = concat_ranges(
        np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
    ).astype(np.uint32)
    keys = np.append(
        hashes >> _POSITION_BITS << _POSITION_BITS | positions * _HASH_MULTIPLIER,
        np.uint64(0),
    )
    text_indices = np.arange(len(offsets) - 1)
    lefts = offsets[:-1]
    rights = offsets[1:]
    levels = [np.empty((4, 0), np.int64)]
    while (is_wide := rights - lefts >= min_width).any():
        text_indices = text_indices[is_wide]
        lefts = lefts[is_wide]
        rights = rights[is_wide]
        min_keys = np.minimum.reduceat(
            keys[: rights[-1] + 1], _interleave(lefts, rights)
        )[::2]
        nodes = (
            offsets[text_indices]
            + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.stack([text_indices, lefts, nodes, rights]))
        text_indices = np.repeat(text_indices, 2)
        lefts = _interleave(lefts, nodes + 1)
        rights = _interleave(nodes, rights)
    return np.concatenate(levels, axis=1)


def build_compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, rule: PassageRule
) -> CompactWindows:
    """Build the compact windows of all texts for each hash function."""
    windows = []
    for seed in range(rule.hashes):
        hashes = splitmix64(tokens + seed)
        text_indices, lefts, nodes, rights = build_cartesian_nodes(
            hashes, offsets, rule.min_tokens
        )
        starts = np.maximum(lefts, nodes - rule.min_tokens + 1) - offsets[text_indices]
        last_starts = (
            np.minimum(nodes, rights - rule.min_tokens) - offsets[text_indices]
        )
        signatures = tokens[nodes].view(np.int64) * MAX_HASHES + seed
        windows.append(
            np.stack(
                [
                    text_indices,
                    signatures,
                    starts,
                    last_starts + 1,
                    last_starts + rule.min_tokens,
                ]
            )
        )
    return CompactWindows(*np.concatenate(windows, axis=1))


def find_covered_intervals(
    groups: np.ndarray, windows: np.ndarray, depth: int
) -> np.ndarray:
    """Return (group, start, stop, end) for intervals covered by `depth` windows of one group."""
    starts, stops, ends = (
        np.sort(groups << _POSITION_BITS | bound) for bound in windows
    )
    # With sorted bounds, the interval from start i + depth - 1 to stop i lies in `depth` windows.
    starts = starts[depth - 1 :]
    covered = np.flatnonzero(starts < stops[: len(starts)])
    starts = starts[covered]
    stops = stops[covered]
    ends = ends[covered]
    run_starts, lengths = _find_islands(starts, stops)
    bounds = np.stack(
        [
            starts[run_starts],
            stops[run_starts + lengths - 1],
            ends[run_starts + lengths - 1],
        ]
    )
    return np.vstack([bounds[0] >> _POSITION_BITS, bounds & (1 << _POSITION_BITS) - 1])


def find_colliding_passages(
    groups: np.ndarray, windows: np.ndarray, partner_spans: np.ndarray, depth: int
) -> np.ndarray:
    """Return (group, start, end) for each run of windows in which `depth` overlap at some point.

    Two additional array rows hold the start and end of the range spanned by the run's partners.
    """
    order = np.argsort(groups << _POSITION_BITS | windows[0])
    groups = groups[order]
    windows = windows[:, order]
    partner_spans = partner_spans[:, order]
    starts, _, ends = groups << _POSITION_BITS | windows
    run_starts, lengths = _find_islands(starts, np.maximum.accumulate(ends))
    run_ids = np.repeat(np.arange(len(run_starts)), lengths)
    spans = [
        groups[run_starts],
        windows[0, run_starts],
        np.maximum.reduceat(windows[2], run_starts),
    ]
    spans += [
        np.minimum.reduceat(partner_spans[0], run_starts),
        np.maximum.reduceat(partner_spans[1], run_starts),
    ]
    return np.stack(spans)[
        :, np.unique(find_covered_intervals(run_ids, windows, depth)[0])
    ]


def find_context_spans(
    text_indices: np.ndarray, windows: np.ndarray, depth: int
) -> np.ndarray:
    """Find the windows that intersect an interval covered by at least `depth` windows.

    Returns each window's index, and the start and end of the range it spans with its neighbours.
    """
    covered = find_covered_intervals(text_indices, windows, depth)
    lows, highs = covered[0] << _POSITION_BITS | covered[1:3]
    starts, stops, ends = text_indices << _POSITION_BITS | windows
    selected = np.flatnonzero(
        np.searchsorted(lows, stops) > np.searchsorted(highs, starts, "right")
    )
    order = np.argsort(starts)
    sorted_starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    bounds = np.stack(
        [
            sorted_starts[np.searchsorted(max_ends, starts[selected], "right")],
            max_ends[np.searchsorted(sorted_starts, ends[selected]) - 1],
        ]
    )
    return np.vstack([selected, bounds & (1 << _POSITION_BITS) - 1])


def find_similar_spans(
    query: Shingles, source: Shingles, rule: PassageRule
) -> np.ndarray:
    """Return the first and last token of each `query` span that duplicates its `source` text.

    The nth occurrence of a token is matched to its nth occurrence in the source. Each
    minimum-length passage is then compared with the source range spanned by its matches. Passages
    that meet the rule's Jaccard threshold are merged and trimmed to their first and last matched
    token. Longer passages can be similar even when no minimum-length one is, so two more kinds are
    checked: each text from its first match to its last, regardless of token order, and the longest
    span starting at each match.
    """
    min_tokens = rule.min_tokens
    offsets = query[1]
    source_keys = _occurrence_keys(*source)
    order = np.argsort(source_keys)
    match_indices = find_sorted(source_keys[order], _occurrence_keys(*query))
    is_matched = match_indices >= 0
    source_positions = order[match_indices].astype(np.int32)
    source_max = _sliding_max(np.where(is_matched, source_positions, -1), min_tokens)
    source_min = -_sliding_max(
        np.where(is_matched, -source_positions, -len(order)), min_tokens
    )
    dense_spans = _find_dense_passages(
        is_matched, offsets, np.maximum(source_max - source_min + 1, min_tokens), rule
    )

    positions = np.flatnonzero(is_matched)
    source_positions = source_positions[is_matched].astype(np.int64)
    run_starts, num_matches = find_runs(np.searchsorted(offsets, positions, "right"))
    steps = np.diff(positions, prepend=0)
    steps[run_starts] = 1
    # An edit that breaks shingles in one text also breaks the overlapping shingles in the other.
    min_steps = np.minimum(steps, rule.shingle_words)
    source_width = (
        np.maximum.reduceat(source_positions, run_starts)
        - np.minimum.reduceat(source_positions, run_starts)
        + 1
    )
    total_width = np.add.reduceat(steps, run_starts) + np.maximum(
        source_width, np.add.reduceat(min_steps, run_starts)
    )
    full_spans = np.stack(
        [positions[run_starts], positions[run_starts + num_matches - 1]]
    )
    full_spans = full_spans[
        :, 100 * num_matches >= rule.percent * (total_width - num_matches)
    ]

    # Source steps sum to the width of the source span if matches are in order, and to more if not.
    steps += np.maximum(np.abs(np.diff(source_positions, prepend=0)), min_steps)
    longest_spans = _find_longest_spans(
        positions, 100 - rule.percent * (steps - 1), run_starts, rule
    )
    return _merge_token_spans([dense_spans, full_spans, longest_spans], min_tokens)


def find_candidate_spans(
    in_source: np.ndarray, offsets: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the first and last token of each span that could be similar to a source.

    `in_source` marks the only tokens that the source may contain.
    """
    min_tokens = rule.min_tokens
    positions = np.flatnonzero(in_source)
    first_matches, _ = find_runs(np.searchsorted(offsets, positions, "right"))
    steps = np.diff(positions, prepend=0)
    scores = 100 - rule.percent * steps
    # The source may omit a short run entirely, so cap the gap penalty at the run's score.
    run_starts, lengths = find_runs(positions - np.arange(len(positions)))
    broken_shingles = np.minimum(steps[run_starts], rule.shingle_words) - 1
    scores[run_starts] -= np.minimum(rule.percent * broken_shingles, 100 * lengths)
    dense_spans = _find_dense_passages(
        in_source, offsets, np.broadcast_to(min_tokens, len(in_source)), rule
    )
    return _merge_token_spans(
        [dense_spans, _find_longest_spans(positions, scores, first_matches, rule)],
        min_tokens,
    )


def _find_dense_passages(
    is_matched: np.ndarray,
    offsets: np.ndarray,
    source_widths: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return the first and last matched token of each run of similar minimum-length passages."""
    min_tokens = rule.min_tokens
    prefix_sums = lengths_to_offsets(is_matched)
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - min_tokens + 1, 0)
    )
    num_matches = prefix_sums[starts + min_tokens] - prefix_sums[starts]
    starts = starts[
        100 * num_matches
        >= rule.percent * (min_tokens + source_widths[starts] - num_matches)
    ]
    run_starts, lengths = _find_islands(starts, starts + min_tokens - 1)
    match_indices = (
        prefix_sums[starts[run_starts]],
        prefix_sums[starts[run_starts + lengths - 1] + min_tokens] - 1,
    )
    return np.flatnonzero(is_matched)[np.stack(match_indices)]


def _find_longest_spans(
    positions: np.ndarray,
    scores: np.ndarray,
    first_matches: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return the longest span from each position, within its text, with a non-negative score."""
    scores[first_matches] = -100 * len(positions)
    return np.stack(
        [
            positions,
            positions[_last_index_within_margin(np.cumsum(scores), 100 - rule.percent)],
        ]
    )


def _merge_token_spans(span_arrays: list[np.ndarray], min_tokens: int) -> np.ndarray:
    spans = np.hstack(span_arrays)
    spans = spans[:, spans[1] - spans[0] + 1 >= min_tokens]
    starts, ends = spans[:, np.argsort(spans[0], kind="stable")]
    max_ends = np.maximum.accumulate(ends)
    run_starts, lengths = _find_islands(starts, max_ends)
    return np.stack([starts[run_starts], max_ends[run_starts + lengths - 1]])


def _last_index_within_margin(values: np.ndarray, margin: int) -> np.ndarray:
    """For each value, return the last index whose value is at most `margin` below it."""
    suffix_bounds = np.maximum.accumulate(values[::-1])[::-1] + margin
    return np.searchsorted(-suffix_bounds, -values, "right") - 1


def _occurrence_keys(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Key each token by its value, its text and its occurrence number within that text."""
    keys = splitmix64(
        tokens
        + np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    )
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    starts = starts[lengths > 1]
    lengths = lengths[lengths > 1]
    duplicates = order[concat_ranges(starts, lengths)]
    duplicates = duplicates[np.lexsort([duplicates, keys[duplicates]])]
    keys[duplicates] += concat_ranges(np.zeros_like(starts), lengths).view(np.uint64)
    return keys


def _find_islands(
    starts: np.ndarray, max_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and size of each gap-free group of sorted intervals."""
    gaps = np.append(True, starts[1:] > max_ends[:-1])[: len(starts)]
    return find_runs(np.cumsum(gaps))


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.maximum(values[:-step], values[step:])
        covered = covered + step
    return values


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
