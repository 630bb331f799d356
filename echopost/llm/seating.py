"""Predictive probabilities and Gibbs sampling for the Pitman-Yor Chinese restaurant process.

A seating arrangement is stored as the table count per dish, since predictions need no further detail.
The total weight of all seatings of c customers at t tables is a generalised Stirling number S(c, t); see Teh,
"A Bayesian Interpretation of Interpolated Kneser-Ney", 2006.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from echopost.llm.tasks import ragged_indices, iter_key_runs

MAX_EXACT_CUSTOMERS = 1024

_OPTION_BATCH_SIZE = 2**18
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class Restaurant:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each dish's predictive probability from its counts, the restaurant totals and the parent probability."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_probs
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )

    def draw_openness(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's new-table weight. Conditioned on it, dishes can be resampled independently."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count t with probability proportional to S(customers, t) * weight^t.

        Each weight is the restaurant's new-table weight times the dish's parent probability. Sampling is exact up
        to ``MAX_EXACT_CUSTOMERS``. Above that, it matches the mean and variance of the saddle-point approximation.
        """
        tables = np.minimum(customers, 1)
        weights = np.maximum(weights, 1e-100)
        exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
        for batch in iter_key_runs(
            np.cumsum(customers[exact_idx]) // _OPTION_BATCH_SIZE
        ):
            tables[exact_idx[batch]] = self._draw_exactly(
                customers[exact_idx[batch]], weights[exact_idx[batch]], rng
            )
        use_approx = customers > MAX_EXACT_CUSTOMERS
        tables[use_approx] = 1 + self._draw_by_moments(
            customers[use_approx] - 1, weights[use_approx], rng
        )
        return tables

    def _draw_exactly(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        dish_idx, offsets = ragged_indices(customers)
        candidates = offsets + 1
        starts = np.cumsum(customers) - customers
        scores = (
            log_stirling(self.discount)[customers[dish_idx], candidates]
            + candidates * np.log(weights)[dish_idx]
        )
        scores -= np.log(rng.standard_exponential(len(scores)))
        return np.maximum.reduceat(
            candidates * (scores == np.maximum.reduceat(scores, starts)[dish_idx]),
            starts,
        )

    def _draw_by_moments(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts from a moment-matched binomial distribution.

        Table sizes are exponentially tilted by (1 - gap)^size. Bisection finds the gap at which the expected
        customer count equals ``customers``.
        """
        discount = self.discount
        low = np.full(len(customers), -500.0)
        high = np.zeros(len(customers))
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            exceeds_target = (
                -weights * np.expm1(middle) * np.exp(middle * (discount - 1))
                > customers
            )
            low = np.where(exceeds_target, middle, low)
            high = np.where(exceeds_target, high, middle)
        gap = np.exp(low)
        mean = -weights * np.expm1(discount * low) / discount
        success_prob = np.clip(
            customers * gap / (gap + (1 - discount) * (1 - gap)) / mean, 1e-6, 1
        )
        return np.minimum(
            rng.binomial(np.rint(mean / success_prob).astype(np.int64), success_prob),
            customers,
        )


@lru_cache(maxsize=2)
def log_stirling(discount: float, size: int = MAX_EXACT_CUSTOMERS) -> np.ndarray:
    """Tabulate log S(c, t) by recurrence: each new customer either starts a table or joins an existing one."""
    log_s = np.full((size + 1, size + 1), -np.inf)
    table_counts = np.arange(size + 1)
    log_s[0, 0] = 0
    for n_customers in range(size):
        table_range = slice(1, n_customers + 1)
        log_join_weights = log_s[n_customers, table_range] + np.log(
            n_customers - discount * table_counts[table_range]
        )
        log_s[n_customers + 1, table_range] = np.logaddexp(
            log_s[n_customers, :n_customers], log_join_weights
        )
        log_s[n_customers + 1, n_customers + 1] = 0
    return log_s
