"""Vectorised Gibbs sampling for Pitman-Yor processes in the Chinese restaurant representation.

In a restaurant with discount ``d`` and strength ``s``, the seating arrangements of a dish's ``c``
customers at ``t`` tables have total weight ``S(c, t)``, a generalised Stirling number (Teh, "A
Hierarchical Bayesian Language Model based on Pitman-Yor Processes", 2006). Predictions depend on
the arrangement only through ``t``.

The dishes of a restaurant with ``T`` tables are coupled by a factor ``d^T Gamma(s/d + T)``, which
can be written as an integral over one auxiliary variable. The dishes are conditionally independent
given that variable, so a Gibbs step can resample a dish's whole seating at once, on any executor.
"""

import math
from dataclasses import dataclass

import numpy as np

STRENGTH_GRID = 2.0 ** np.arange(-2, 18)

# Above this many customers, a dish's table count is sampled from an asymptotic approximation.
_EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYorParams:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float = 0.5
    strength: float = 1.0

    def draw_openness(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary variable given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count from ``P(t) ~ S(c, t) table_weight^t``.

        ``table_weight`` is the restaurant's auxiliary variable times the dish's parent probability.
        """
        tables = np.minimum(customers, 1)
        table_weight = np.maximum(table_weight, 1e-100)
        exact_indices = np.flatnonzero(
            (customers > 1) & (customers <= _EXACT_CUSTOMERS)
        )
        exact_indices = exact_indices[
            np.argsort(customers[exact_indices], kind="stable")
        ]
        ends = np.cumsum(np.bincount(customers[exact_indices]))
        log_stirling = np.zeros(1)
        for count in range(2, len(ends)):
            # Stirling recurrence: the last customer joins an existing table or starts a new one.
            log_existing = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_new = np.append(-np.inf, log_stirling)
            log_stirling = np.logaddexp(np.append(log_existing, -np.inf), log_new)
            if len(dishes := exact_indices[ends[count - 1] : ends[count]]):
                log_weights = log_stirling + np.outer(
                    np.log(table_weight[dishes]), np.arange(count)
                )
                tables[dishes] = 1 + np.argmax(
                    log_weights + rng.gumbel(size=log_weights.shape), axis=1
                )
        use_approx = customers > _EXACT_CUSTOMERS
        tables[use_approx] = self._draw_for_crowds(
            customers[use_approx], table_weight[use_approx], rng
        )
        return tables

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return a dish's probability given its counts, restaurant totals and parent probability."""
        discounted_count = customers - self.discount * tables
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (discounted_count + backoff_mass) / (self.strength + total_customers)

    def strength_fit(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the log likelihood of each ``STRENGTH_GRID`` value given per-restaurant totals."""
        log_numerator = _sum_log_rising(STRENGTH_GRID / self.discount, tables)
        return log_numerator - _sum_log_rising(STRENGTH_GRID, customers)

    def _draw_for_crowds(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Approximate table counts with Poisson samples scaled to the saddle-point mean and variance.

        The weights have the generating function ``exp(table_weight (1 - (1 - z)^d) / d)``. Its
        saddle point solves ``table_weight z (1 - z)^(d - 1) = customers`` and is found by bisection
        on the logit of z.
        """
        discount = self.discount
        logit = np.zeros(len(customers))
        for step in 2.0 ** np.arange(8, -24, -1):
            log_z = -np.logaddexp(0, -logit)
            log_1m_z = -np.logaddexp(0, logit)
            logit -= step * np.sign(
                np.log(table_weight / customers) + log_z + (discount - 1) * log_1m_z
            )
        mean = -table_weight * np.expm1(discount * log_1m_z) / discount
        variance = mean - customers / (1 + (1 - discount) * np.exp(logit))
        # Each customer after the first starts or joins a table. Sample the count of the rarer outcome.
        new_is_rarer = mean < customers / 2
        rate = np.maximum(np.where(new_is_rarer, mean, customers - mean), 1e-100)
        deviation = (rng.poisson(rate) - rate) * np.sqrt(np.maximum(variance, 0) / rate)
        samples = np.clip(np.rint(rate + deviation), 0, customers - 1).astype(np.int64)
        return np.where(new_is_rarer, 1 + samples, customers - samples)


def estimate_discount(once: float, twice: float) -> float:
    """Estimate the discount from the counts of dishes with one and two customers (Ney et al., 1994)."""
    return min(max((once + 1) / (once + 2 * twice + 2), 0.05), 0.95)


def _sum_log_rising(bases: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each base, sum ``log(base (base + 1) ... (base + count - 1))`` over ``counts``."""
    counts, frequencies = np.unique(counts, return_counts=True)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return (
        log_gamma(bases[:, None] + counts) - log_gamma(bases)[:, None]
    ) @ frequencies
