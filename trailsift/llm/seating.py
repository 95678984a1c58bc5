"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Conditioned on the rest of the franchise, the ``n`` customers of a dish occupy ``t`` tables with
probability proportional to ``S(n, t) * z ** t``. The generalised Stirling number ``S`` sums over
all seating arrangements with ``t`` tables, and ``z`` is the weight of a new table for the dish.
Predictions depend on the arrangement only through ``t``, so one draw resamples all ``n`` customers.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np

from trailsift.llm.arrays import mix64, find_run_starts, uniform

MAX_TABULATED_CUSTOMERS = 64

_SMALL_TABLE_COUNT = 6
_POISSON_TERMS = 22
_SAMPLE_BATCH_SIZE = 4_096

# Prevent overflow in the power series. At the largest base, each customer gets its own table anyway.
_FIRST_TERM, _LARGEST_BASE = 1e-280, 1e9


def _log_stirling_rows(discount: float) -> Iterator[np.ndarray]:
    """Yield ``log S(n, t)`` for ``t`` from 1 to ``n``, one row per successive ``n``."""
    row = np.zeros(1)
    while True:
        yield row
        existing_table_term = row + np.log(
            len(row) - discount * np.arange(1, len(row) + 1)
        )
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Return a matrix of ``log S(n, t)`` for ``n`` and ``t`` up to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    for row in islice(_log_stirling_rows(discount), max_customers):
        log_stirling[len(row), 1 : len(row) + 1] = row
    return log_stirling


def _sample_power_series(
    ratios: np.ndarray, bases: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """For each base, sample ``k`` with probability proportional to ``prod(ratios[:k]) * base ** k``."""
    samples = np.empty(len(keys), np.int64)
    for start in range(0, len(keys), _SAMPLE_BATCH_SIZE):
        batch = slice(start, start + _SAMPLE_BATCH_SIZE)
        base = np.minimum(bases[batch], _LARGEST_BASE)
        term = np.full(len(base), _FIRST_TERM)
        cumulative = np.empty((len(ratios) + 1, len(base)))
        cumulative[0] = term
        for ratio, (prev_sum, next_sum) in zip(ratios.tolist(), pairwise(cumulative)):
            term *= ratio * base
            np.add(prev_sum, term, out=next_sum)
        samples[batch] = (cumulative < uniform(keys[batch]) * cumulative[-1]).sum(
            axis=0, dtype=np.uint8
        )
    return samples


def _solve_saddle_points(
    targets: np.ndarray, weights: np.ndarray, discount: float
) -> np.ndarray:
    """Solve ``(1 - discount) x + weight x / (1 + x) ** discount = target`` for ``x``.

    The left-hand side is concave, so Newton's method converges monotonically from below the root.
    """
    complement = 1 - discount
    roots = targets / (weights + complement)
    active = np.arange(len(targets))
    while len(active):
        x, target = roots[active], targets[active]
        damped_weights = weights[active] * (1 + x) ** -discount
        residual = target - (complement + damped_weights) * x
        roots[active] = x + residual / (
            complement + damped_weights * (1 + complement * x) / (1 + x)
        )
        active = active[residual > 1e-3 * target]
    return roots


def _sample_tables_approx(
    customers: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample table counts by saddle-point approximation, at a cost independent of ``customers``.

    Tables other than the first customer's form a Poisson process, tilted by ``x`` so that the
    expected number of customers matches the actual one. Their count is sampled from a Poisson
    distribution if its mean is small, and from a normal distribution otherwise.
    """
    x = _solve_saddle_points(customers - 1.0, weights, discount)
    complement = 1 - discount
    decay = (1 + x) ** -discount
    mean = weights / discount * (1 - decay)
    other_customers = weights * x * decay
    first_var = complement * x * (1 + x)
    others_var = other_customers * (1 + complement * x)
    variance = first_var + others_var
    skew = (
        first_var * (1 + 2 * x + other_customers) + others_var * (1 + complement * x)
    ) / variance
    # Conditioning on the exact customer count reduces the variance and slightly shifts the mean.
    stddev = np.sqrt(np.maximum(mean - other_customers**2 / variance, 0))
    mean = np.maximum(mean + (other_customers * skew - others_var) / (2 * variance), 0)
    normal = np.sqrt(-2 * np.log(uniform(keys))) * np.cos(
        2 * np.pi * uniform(mix64(keys))
    )
    extra_tables = np.rint(mean + stddev * normal).astype(np.int64)
    is_small = mean < _SMALL_TABLE_COUNT
    extra_tables[is_small] = _sample_power_series(
        1 / np.arange(1, _POISSON_TERMS), mean[is_small], keys[is_small]
    )
    return np.clip(1 + extra_tables, 1, customers)


def _sample_tables_exact(
    customers: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample table counts exactly, in time quadratic in the largest customer count."""
    tables = np.empty(len(keys), np.int64)
    stirling_rows = _log_stirling_rows(discount)
    row = ()
    uniforms = uniform(keys)
    for dish in np.argsort(customers):
        while len(row) < customers[dish]:
            row = next(stirling_rows)
        logits = row + np.arange(len(row)) * np.log(weights[dish])
        cumulative = np.exp(logits - logits.max()).cumsum()
        tables[dish] = 1 + cumulative.searchsorted(uniforms[dish] * cumulative[-1])
    return tables


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    keys: np.ndarray,
    exact_up_to: float = MAX_TABULATED_CUSTOMERS,
) -> np.ndarray:
    """Sample the table count of each dish. The same arguments give the same result in every task.

    Sampling is approximate only for dishes whose customer count exceeds both ``exact_up_to`` and
    ``MAX_TABULATED_CUSTOMERS``.
    """
    tables = np.minimum(customers, 1)
    to_sample = np.flatnonzero(customers > 1)
    size_buckets = np.minimum(customers[to_sample], MAX_TABULATED_CUSTOMERS + 1).astype(
        np.uint8
    )
    size_buckets += customers[to_sample] > max(exact_up_to, MAX_TABULATED_CUSTOMERS)
    order = np.argsort(size_buckets, kind="stable")
    log_stirling = log_stirling_numbers(discount, MAX_TABULATED_CUSTOMERS)
    for dishes in np.split(to_sample[order], find_run_starts(size_buckets[order]))[1:]:
        if (n := customers[dishes[0]]) <= MAX_TABULATED_CUSTOMERS:
            ratios = np.exp(np.diff(log_stirling[n, 1 : n + 1]))
            tables[dishes] = 1 + _sample_power_series(
                ratios, weights[dishes], keys[dishes]
            )
        else:
            sampler = (
                _sample_tables_exact if n <= exact_up_to else _sample_tables_approx
            )
            tables[dishes] = sampler(
                customers[dishes], weights[dishes], discount, keys[dishes]
            )
    return tables
