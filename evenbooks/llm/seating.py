"""Gibbs sampling of the number of tables per dish in a Pitman-Yor Chinese restaurant process.

Predictions need only the table count, so seatings with the same count are marginalized out. With
``c`` customers, the probability of ``t`` tables is proportional to ``S(c, t) * weight^t``. ``S`` is the
generalized Stirling number for the discount, and the new-table ``weight`` is the restaurant's auxiliary
variable times the parent's probability of the dish (Teh, 2006; Buntine and Hutter, 2012).
"""

import numpy as np

from evenbooks.llm.arrays import group_indices_by_label

# The conditional is tabulated up to this many customers. Larger counts use its saddle-point approximation.
MAX_TABULATED_CUSTOMERS = 256


def compute_log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return log S(c, t) for all c and t from 0 to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for customers in range(max_customers):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_stirling[customers, tables] + np.log(
            customers - discount * tables
        )
        log_stirling[customers + 1, tables] = np.logaddexp(
            log_stirling[customers, tables - 1], existing_table_term
        )
        log_stirling[customers + 1, customers + 1] = 0
    return log_stirling


def sample_auxiliary_variables(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable, whose mean is ``strength + discount * tables``.

    Conditioned on it, a restaurant's dishes are independent, so separate tasks can resample them in parallel.
    """
    return discount * rng.standard_gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, from 1 to its customer count, given its new-table weight."""
    tables = np.ones(len(customers), np.int64)
    dishes_by_size = group_indices_by_label(
        np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1)
    )
    log_stirling = compute_log_stirling(
        min(max(dishes_by_size, default=0), MAX_TABULATED_CUSTOMERS), discount
    )
    for size, dishes in dishes_by_size.items():
        if size > MAX_TABULATED_CUSTOMERS:
            new_table_prob = (
                _estimate_table_counts(customers[dishes], weights[dishes], discount)
                / customers[dishes]
            )
            tables[dishes] += rng.binomial(
                customers[dishes] - 1, np.minimum(new_table_prob, 1)
            )
        elif size > 1:
            log_probs = log_stirling[size, 1 : size + 1, None] + np.arange(size)[
                :, None
            ] * np.log(weights[dishes])
            cumulative = np.exp(log_probs - log_probs.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
    return tables


def _estimate_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate table counts by solving ``weights * z * (1 - z)^(discount - 1) = customers`` with Newton's method on logit(z)."""
    target = np.log(customers / weights.astype(np.float64))
    logit = target.copy()
    for _ in range(30):
        softplus = np.logaddexp(0, logit)
        logit -= (logit - discount * softplus - target) / (
            1 - discount * np.exp(logit - softplus)
        )
    return weights * -np.expm1(-discount * np.logaddexp(0, logit)) / discount
