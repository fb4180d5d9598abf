"""A learned index over sorted offsets, stored as a piecewise linear model plus residuals.

Based on Boffa, Ferragina and Vinciguerra, "A learned approach to design compressed rank/select data
structures" (2022). It uses one byte per offset instead of eight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from leadledger.llm.arrays import lengths_to_offsets, concat_ranges

MAX_ERROR = 127
MAX_SEGMENT_LENGTH = 1024

# Slopes are fixed-point so that predictions are identical at fit time and lookup time.
_SLOPE_BITS = 20


@dataclass(frozen=True)
class RankIndex:
    """Piecewise linear index. Segment `s` covers ranks from `first_ranks[s]` to the next segment."""

    first_ranks: np.ndarray
    intercepts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, max_error: int = 31) -> RankIndex:
        """Fit a line through each segment's endpoints, bisecting segments that exceed `max_error`."""
        if not 0 <= max_error <= MAX_ERROR:
            raise ValueError(f"the error bound must lie between 0 and {MAX_ERROR}")
        residuals = np.empty(len(offsets), np.int8)
        fitted = [np.empty((3, 0), np.int64)]
        starts = np.arange(0, len(offsets), MAX_SEGMENT_LENGTH)
        lengths = np.diff(starts, append=len(offsets))
        while len(starts):
            intercepts = offsets[starts]
            deltas = offsets[starts + lengths - 1] - intercepts
            slopes = (deltas << _SLOPE_BITS) // np.maximum(lengths - 1, 1)
            segments = np.stack([starts, intercepts, slopes])
            ranks = concat_ranges(starts, lengths)
            errors = offsets[ranks] - _predict_offsets(
                ranks, *np.repeat(segments, lengths, axis=1)
            )
            within_bound = (
                np.maximum.reduceat(np.abs(errors), lengths_to_offsets(lengths)[:-1])
                <= max_error
            )
            # Residuals of a segment that exceeds the bound are overwritten when its halves are fitted.
            residuals[ranks] = errors.astype(np.int8)
            fitted.append(segments[:, within_bound])
            starts, lengths = _bisect_segments(
                starts[~within_bound], lengths[~within_bound]
            )
        segments = np.hstack(fitted)
        return cls(*segments[:, np.argsort(segments[0])], residuals)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Return the approximate offset of each rank, within the error bound."""
        segment = np.searchsorted(self.first_ranks, ranks, "right") - 1
        return _predict_offsets(
            ranks,
            self.first_ranks[segment],
            self.intercepts[segment],
            self.slopes[segment],
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offset of each rank."""
        return self.predict(ranks) + self.residuals[ranks]


def _predict_offsets(
    ranks: np.ndarray,
    first_ranks: np.ndarray,
    intercepts: np.ndarray,
    slopes: np.ndarray,
) -> np.ndarray:
    return intercepts + ((ranks - first_ranks) * slopes >> _SLOPE_BITS)


def _bisect_segments(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    half = lengths // 2
    return np.append(starts, starts + half), np.append(half, lengths - half)
