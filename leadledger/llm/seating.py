"""Sample per-dish table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through these counts. Given a restaurant's
auxiliary gamma variable z and the parent probability g of a dish, the dish's c customers occupy t
tables with probability proportional to S(c, t) * (d * z * g) ** t, independently of other dishes.
Here d is the discount, and the generalised Stirling number S is the total weight of all such
arrangements (Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006).

Samples follow this distribution for any c. Small counts use a lookup table of Stirling numbers.
Large counts use rejection sampling and compute the few Stirling numbers needed on demand.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from leadledger.llm.arrays import find_runs

MAX_TABULATED_CUSTOMERS = 1024

# Double-exponential quadrature for integrals from 0 to infinity (Takahasi and Mori, 1974).
_QUADRATURE_STEPS = np.arange(-3.2, 5.6, 0.08)
_QUADRATURE_NODES = np.exp(_QUADRATURE_STEPS - np.exp(-_QUADRATURE_STEPS))
_QUADRATURE_WEIGHTS = 0.08 * _QUADRATURE_NODES * (1 + np.exp(-_QUADRATURE_STEPS))

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def sample_table_counts(
    customers: np.ndarray,
    dish_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish, where `dish_weights` holds z * g."""
    tables = np.ones(len(customers), np.int64)
    sizes = np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1).astype(np.uint16)
    order = np.argsort(sizes, kind="stable")
    for start, count in zip(*find_runs(sizes[order])):
        dishes = order[start : start + count]
        size = int(sizes[dishes[0]])
        if size > MAX_TABULATED_CUSTOMERS:
            tables[dishes] = _sample_by_rejection(
                customers[dishes], dish_weights[dishes], discount, rng
            )
        elif size > 1:
            tables[dishes] = _sample_by_inversion(
                size, dish_weights[dishes], discount, rng
            )
    return tables


@lru_cache(maxsize=2)
def log_stirling(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) using the recurrence S(c + 1, t) = S(c, t - 1) + (c - d * t) * S(c, t)."""
    log_s = np.full((MAX_TABULATED_CUSTOMERS + 1,) * 2, -np.inf)
    log_s[1, 1] = 0.0
    for c in range(1, MAX_TABULATED_CUSTOMERS):
        prev_row = log_s[c, 1 : c + 1]
        join_terms = prev_row + np.log(c - discount * np.arange(1, c + 1))
        log_s[c + 1, 2 : c + 2] = prev_row
        log_s[c + 1, 1 : c + 1] = np.logaddexp(log_s[c + 1, 1 : c + 1], join_terms)
    return log_s


def log_seating_weights(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log(S(c, t) * d ** t / (c - 1)!) for large c, to about nine decimal places.

    With F(s) = 1 - (1 - s) ** d, the weight is the coefficient of s ** (c - 1) in
    F' * F ** (t - 1) / (t - 1)!. Its Cauchy integral is evaluated along a ray from the saddle
    point, tilted in the direction in which the integrand decays.
    """
    all_singletons, d = tables == customers, discount
    c = customers.astype(float)
    extra_tables = np.minimum(tables, customers - 1) - 1.0

    def expected_customers(s: np.ndarray, log1m_s: np.ndarray) -> np.ndarray:
        return (
            s * np.exp(-log1m_s) * (extra_tables * d / np.expm1(-d * log1m_s) + 1 - d)
        )

    s, log1m_s = _solve_increasing(expected_customers, c - 1)
    odds = s * np.exp(-log1m_s)
    tail = 1 / np.expm1(-d * log1m_s)
    width = (
        c - 1 + odds**2 * (extra_tables * d * tail * (1 - d - d * tail) + 1 - d)
    ) ** -0.5
    ray = width * np.exp(1j * np.pi * np.where(s < 0.5, 5 / 8, 3 / 8))
    nodes = _QUADRATURE_NODES[:, None] * ray
    log_ratio = _complex_log1p(-odds * nodes)
    exponent = (
        extra_tables * _complex_log1p(-tail * np.expm1(d * log_ratio))
        + (d - 1) * log_ratio
    )
    integral = (
        _QUADRATURE_WEIGHTS @ np.exp(exponent - c * _complex_log1p(nodes)) * ray
    ).imag / np.pi
    log_at_saddle = (
        -extra_tables * np.log1p(tail)
        + (d - 1) * log1m_s
        + (c - 1) * np.log1p(1 / odds)
    )
    log_coeffs = np.where(
        all_singletons, (c - 1) * math.log(d), log_at_saddle + np.log(integral)
    )
    return log_coeffs + math.log(d) - _log_gamma(tables)


def _sample_by_inversion(
    num_customers: int,
    dish_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    log_table_weight = np.log(np.maximum(discount * dish_weights, np.finfo(float).tiny))
    weights = np.outer(np.arange(num_customers), log_table_weight)
    weights += log_stirling(discount)[num_customers, 1 : num_customers + 1, None]
    weights = np.exp(np.maximum(weights - weights.max(axis=0), -50)).cumsum(axis=0)
    return 1 + np.count_nonzero(
        weights < rng.random(len(dish_weights)) * weights[-1], axis=0
    )


def _sample_by_rejection(
    customers: np.ndarray,
    dish_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by rejection from a two-piece geometric envelope.

    The weights are log-concave in t, so a line through two adjacent log weights is an upper bound
    on all of them. The envelope uses one such line on each side of the mode. The mode estimate
    affects only the acceptance rate.
    """
    dish_weights = np.maximum(dish_weights, np.finfo(float).tiny)

    def log_weight(
        tables: np.ndarray, dishes: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return log_seating_weights(
            customers[dishes], tables, discount
        ) + tables * np.log(dish_weights[dishes])

    mean, std = _approximate_moments(customers, dish_weights, discount)
    anchors = np.clip([mean - std - 1, mean + std + 1], 1, customers - 1).astype(
        np.int64
    )
    heights, next_heights = (
        np.stack(list(map(log_weight, points))) for points in (anchors, anchors + 1)
    )
    slopes = np.where(next_heights == heights, 1e-30, next_heights - heights)
    height_gap = heights[1] - heights[0] - slopes[1] * (anchors[1] - anchors[0])
    crossover = anchors[0] + height_gap / np.maximum(slopes[0] - slopes[1], 1e-30)
    crossover = np.clip(crossover, *anchors).astype(np.int64)

    # Each segment starts at its peak: 1 or crossover on the left, crossover + 1 or c on the right.
    sizes = np.stack([crossover, customers - crossover])
    rates = -np.abs(slopes)
    peaks = np.where(
        slopes > 0, [crossover, customers], [np.ones_like(crossover), crossover + 1]
    )
    log_masses = (
        heights
        + slopes * (peaks - anchors)
        + np.log(np.expm1(rates * sizes) / np.expm1(rates))
    )
    right_prob = np.exp(log_masses[1] - np.logaddexp(*log_masses))

    samples = np.zeros(len(customers), np.int64)
    pending = np.arange(len(customers))
    while len(pending):
        u_segment, u_position, u_accept = rng.random((3, len(pending)))
        segment = (u_segment < right_prob[pending]).astype(int), pending
        steps = (
            np.log1p(u_position * np.expm1(rates[segment] * sizes[segment]))
            / rates[segment]
        )
        steps = np.minimum(steps.astype(np.int64), sizes[segment] - 1)
        samples[pending] = peaks[segment] + np.where(slopes[segment] > 0, -steps, steps)
        envelope = heights[segment] + slopes[segment] * (
            samples[pending] - anchors[segment]
        )
        pending = pending[
            np.log1p(-u_accept) > log_weight(samples[pending], pending) - envelope
        ]
    return samples


def _approximate_moments(
    customers: np.ndarray, dish_weights: np.ndarray, d: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the approximate mean and standard deviation of each table count."""

    def expected_customers(s: np.ndarray, log1m_s: np.ndarray) -> np.ndarray:
        return s * np.exp(-log1m_s) * (dish_weights * d * np.exp(d * log1m_s) + 1 - d)

    s, log1m_s = _solve_increasing(expected_customers, customers - 1)
    extra_tables = -dish_weights * np.expm1(d * log1m_s)
    one_minus_s = np.exp(log1m_s)
    variance = extra_tables - customers * one_minus_s / (one_minus_s + (1 - d) * s)
    return 1 + extra_tables, np.sqrt(np.maximum(variance, 0))


def _solve_increasing(
    func: Callable, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve func(s, log(1 - s)) = target by bisection for s in (0, 1), returning s and log(1 - s).

    `func` must be increasing in s.
    """
    log_odds, step = np.zeros(len(targets)), 32.0
    for _ in range(36):
        s = 1 / (1 + np.exp(-log_odds))
        log1m_s = -np.logaddexp(0, log_odds)
        log_odds += np.where(func(s, log1m_s) < targets, step, -step)
        step /= 2
    return s, log1m_s


def _complex_log1p(z: np.ndarray) -> np.ndarray:
    """Compute log(1 + z). `np.log1p` loses precision for small complex inputs."""
    return np.log1p(z.real * (2 + z.real) + z.imag**2) / 2 + 1j * np.arctan2(
        z.imag, 1 + z.real
    )
