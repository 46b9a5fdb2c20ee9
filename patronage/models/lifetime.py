"""Customer lifetime value using the MBG/NBD model (Batislam, Denizel and Filiztekin, 2007).

Active customers purchase as a Poisson process and may churn permanently after each purchase.
Across customers, purchase rates are gamma distributed and dropout probabilities beta distributed.
Repeat purchase days, time of last purchase and customer age are sufficient statistics, so the
likelihood is summed over their distinct combinations rather than over customers.
"""

from collections.abc import Callable, Mapping
from itertools import combinations
from math import lgamma, log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count_distinct,
    datediff,
    exp,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    sequence,
    sqrt,
)

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.dates import truncate_to_date
from patronage.operators.frames import literal_rows
from patronage.plans import rfm
from patronage.plans.fact import filter_dated, filter_identified
from patronage.sources.scratch import materialize

YEARLY_DISCOUNT_RATE = 0.10
# Prior weight, in purchase days, for shrinking a customer's average spend toward the overall mean.
PURCHASE_VALUE_PRIOR = 3

MAX_NEWTON_STEPS = 40
# Step size in log-parameter space for estimating the gradient and Hessian.
_FINITE_DIFFERENCE_STEP = 1e-3
# Integration grid points on each side of the mode, spaced half a standard deviation apart.
_GRID_STEPS = 10


class PopulationParams(NamedTuple):
    """Daily purchase rates follow Gamma(r, alpha) and dropout probabilities follow Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float


# Initial values for the fit, and the prior that regularizes it when there are few customers.
PRIOR_PARAMS = PopulationParams(r=1.0, alpha=60.0, a=1.0, b=3.0)
_PRIOR_LOG_STD = 2.0
POPULATION_SCHEMA = "r double, alpha double, a double, b double"


def summarize_purchases(fact_df: DataFrame) -> DataFrame:
    """Compute ``repeats``, days from first to ``last`` purchase, ``age`` and ``spend`` per customer."""
    day = truncate_to_date(PURCHASED_AT)
    extra_aggs = [
        F.min(day).alias("first_day"),
        (count_distinct(day) - 1).alias("repeats"),
    ]
    totals_df, snapshot = rfm.with_snapshot(
        rfm.person_totals(filter_dated(fact_df), extra=extra_aggs)
    )
    return filter_identified(totals_df).select(
        CUSTOMER_UNIQUE_ID,
        "repeats",
        datediff(truncate_to_date("last_purchase"), "first_day").alias("last"),
        datediff(snapshot.cast("date"), "first_day").alias("age"),
        col("spend").cast("double"),
    )


def fit_population(summary_df: DataFrame) -> PopulationParams:
    """Fit maximum a posteriori parameters with a weak prior centered on ``PRIOR_PARAMS``."""
    counts_df = materialize(summary_df.groupBy("repeats", "last", "age").count())
    customers_by_repeats = dict(
        counts_df.groupBy("repeats").agg(F.sum("count")).collect()
    )
    timing_term = col("count") * (
        _log1p_exp(_churn_log_odds()) - expr("(r + repeats) * ln(alpha + age)")
    )
    prior_mean = np.log(PRIOR_PARAMS)

    def compute_log_posteriors(points: np.ndarray) -> np.ndarray:
        candidates = [PopulationParams(*np.exp(point).tolist()) for point in points]
        param_rows = [(index, *candidate) for index, candidate in enumerate(candidates)]
        expanded_df = counts_df.select(
            "*", literal_rows(param_rows, f"number int, {POPULATION_SCHEMA}")
        )
        timing_sums = dict(
            expanded_df.groupBy("number").agg(F.sum(timing_term)).collect()
        )
        log_likelihoods = [
            timing_sums.get(index, 0.0)
            + _frequency_log_likelihood(candidate, customers_by_repeats)
            for index, candidate in enumerate(candidates)
        ]
        return (
            log_likelihoods
            - np.square((points - prior_mean) / _PRIOR_LOG_STD).sum(axis=1) / 2
        )

    return PopulationParams(
        *np.exp(_maximise(compute_log_posteriors, prior_mean)).tolist()
    )


def lifetime_values(
    summary_df: DataFrame,
    params: PopulationParams,
    yearly_discount: float = YEARLY_DISCOUNT_RATE,
) -> DataFrame:
    """Predict each customer's probability of being active and discounted residual lifetime value.

    ``discounted_purchases`` is the expected number of future purchase days, discounted to the
    present, and ``purchase_value`` is the expected spend per purchase day.
    """
    discount = log(1 + yearly_discount) / 365
    if_alive = _posterior_expectation(
        lambda rate, dropout: rate / (rate * dropout + discount)
    )
    return (
        with_population_params(summary_df, params)
        .select(
            CUSTOMER_UNIQUE_ID,
            (col("repeats") + 1).alias("purchase_days"),
            (col("age") - col("last")).alias("silent_days"),
            col("alive").alias("alive_probability"),
            (col("alive") * if_alive).alias("discounted_purchases"),
            expected_purchase_value(mean_purchase_value(summary_df)).alias(
                "purchase_value"
            ),
        )
        .withColumn(
            "lifetime_value", col("discounted_purchases") * col("purchase_value")
        )
    )


def with_population_params(
    summary_df: DataFrame, params: PopulationParams
) -> DataFrame:
    """Add the parameter and ``alive`` probability columns required by the predictions below."""
    return (
        summary_df.withColumns(dict(zip(PopulationParams._fields, map(lit, params))))
        # For a customer who is still active, the posterior dropout probability is Beta(a, stays).
        .withColumn("stays", expr("b + repeats + 1")).withColumn(
            "alive", exp(-_log1p_exp(_churn_log_odds()))
        )
    )


def purchase_probability(days: int) -> Column:
    """Return the probability of at least one purchase in the next ``days``."""
    return -col("alive") * expr(
        f"expm1(-(r + repeats) * log1p({days} / (alpha + age)))"
    )


def expected_purchases(days: int) -> Column:
    """Return the expected number of purchase days in the next ``days``."""
    if_alive = _posterior_expectation(
        lambda rate, dropout: -expm1(-rate * dropout * days) / dropout
    )
    return col("alive") * if_alive


def mean_purchase_value(summary_df: DataFrame) -> float:
    """Return the spend per purchase day, averaged across customers."""
    return summary_df.agg(avg(expr("spend / (repeats + 1)"))).first()[0] or 0.0


def expected_purchase_value(mean_value: float) -> Column:
    """Return a customer's expected spend per purchase day, shrunk toward ``mean_value``."""
    smoothed_spend = col("spend") + PURCHASE_VALUE_PRIOR * mean_value
    return greatest(
        smoothed_spend / (col("repeats") + 1 + PURCHASE_VALUE_PRIOR), lit(0.0)
    )


def _churn_log_odds() -> Column:
    """Return the log odds that a customer churned after their last purchase versus staying active."""
    return expr(
        "ln(a / (b + repeats)) + (r + repeats) * ln((alpha + age) / (alpha + last))"
    )


def _log1p_exp(value: Column) -> Column:
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def _frequency_log_likelihood(
    params: PopulationParams, customers_by_repeats: Mapping[int, int]
) -> float:
    """Sum the log-likelihood terms that depend only on the repeat purchase count."""
    r, alpha, a, b = params
    constant = r * log(alpha) - lgamma(r) + lgamma(a + b) - lgamma(b)
    return sum(
        count * (constant + lgamma(r + x) + lgamma(b + x + 1) - lgamma(a + b + x + 1))
        for x, count in customers_by_repeats.items()
    )


def _posterior_expectation(purchases_fn: Callable[[Column, Column], Column]) -> Column:
    """Approximate the posterior expectation of ``purchases_fn`` for an active customer.

    ``purchases_fn`` maps a purchase rate and dropout probability to expected purchases. It varies
    slowly with the rate, so two-point quadrature matching the first three moments is enough. It
    rises sharply as the dropout probability nears 0, so that is integrated on a log-odds grid.
    """
    shape = col("r") + col("repeats")
    root = sqrt(shape + 1)
    rate_nodes = [
        ((shape + 1 + sign * root) / expr("alpha + age"), (1 - sign / root) / 2)
        for sign in (-1, 1)
    ]
    logit_std = expr("sqrt((a + 1) / (a * a) + (stays + 1) / (stays * stays))")

    def add_grid_point(acc: Column, step: Column) -> Column:
        shift = step * logit_std / 2
        dropout = 1 / (1 + expr("stays / a") * exp(-shift))
        # Beta density on the log-odds scale, normalized by its peak to avoid underflow.
        weight = exp(
            col("a") * shift
            - expr("a + stays") * log1p(expr("a / (a + stays)") * expm1(shift))
        )
        purchases = sum(
            rate_weight * purchases_fn(rate, dropout)
            for rate, rate_weight in rate_nodes
        )
        return array(acc[0] + weight * purchases, acc[1] + weight)

    steps = sequence(lit(-_GRID_STEPS), lit(_GRID_STEPS))
    return aggregate(
        steps, lit([0.0, 0.0]), add_grid_point, lambda acc: acc[0] / acc[1]
    )


def _maximise(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    """Maximize ``objective`` by Newton's method with finite differences, one data pass per step."""
    axes = np.eye(len(point)) * _FINITE_DIFFERENCE_STEP
    pairs = list(combinations(range(len(point)), 2))
    offsets = np.array(
        [0 * point, *axes, *-axes, *(axes[i] + axes[j] for i, j in pairs)]
    )
    best, step = -np.inf, 0 * point
    for _ in range(MAX_NEWTON_STEPS):
        (center,), forward, backward, corners = np.split(
            objective(point + step + offsets), [1, 1 + len(point), 1 + 2 * len(point)]
        )
        if center < best:
            step = step / 2
        else:
            point, best = point + step, center
            hessian = np.diag(forward + backward - 2 * center)
            for (i, j), corner in zip(pairs, corners):
                hessian[i, j] = hessian[j, i] = (
                    corner - forward[i] - forward[j] + center
                )
            # Absolute eigenvalues ensure an ascent direction where the objective is not concave.
            eigvals, eigvecs = np.linalg.eigh(hessian)
            step = eigvecs @ (
                eigvecs.T
                @ (forward - backward)
                * _FINITE_DIFFERENCE_STEP
                / 2
                / np.abs(eigvals)
            )
            step /= max(1.0, np.abs(step).max())
        if np.abs(step).max() < 10 * _FINITE_DIFFERENCE_STEP:
            break
    return point
