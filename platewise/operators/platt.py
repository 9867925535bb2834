"""Platt scaling (Platt, 1999): fit a slope and intercept on the log-odds to correct for class weighting.

Each group gets a two-parameter logistic regression, L2-regularized towards slope 1 and intercept 0 so that the optimum
is finite even with a single class. All groups are fitted together with damped Newton steps: each iteration is one
aggregation over the scores, and the optimizer state is a DataFrame with one row per group.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.errors import PlatewiseError
from platewise.functions.calls import STRIKE, log_odds, sigmoid
from platewise.functions.columns import clamp
from platewise.operators.merging import join_null_safe
from platewise.session import broadcast_if_small, materialize

# Probabilities are clipped to at least this far from 0 and 1, which bounds the absolute log-odds by 14.
PROBABILITY_CLIP = 1e-6

# Bins per unit of log-odds for the initial estimate: at most 57,000 rows per group across both labels.
START_BINS = 1024

_TOLERANCE = 1e-8
_LOSS_NOISE = 1e-11
_MAX_STEPS = 200


def _fit_histogram(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Fit a weighted, regularized logistic regression and return its slope and intercept."""
    design = np.column_stack([x, np.ones_like(x)])
    params = prior = np.array([1.0, 0.0])

    def objective(theta: np.ndarray) -> float:
        return (
            weight @ np.logaddexp(0, (1 - 2 * label) * (design @ theta))
            + (theta - prior) @ (theta - prior) / 2
        )

    for _ in range(_MAX_STEPS):
        fitted = np.exp(-np.logaddexp(0, -design @ params))
        gradient = design.T @ (weight * (fitted - label)) + params - prior
        step = np.linalg.solve(
            (design.T * (weight * fitted * (1 - fitted))) @ design + np.eye(2), gradient
        )
        max_objective = objective(params) * (1 + _LOSS_NOISE)
        while objective(params - step) > max_objective:
            step = step / 2
        params = params - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return params


def _fit_initial_estimates(samples: DataFrame, group: str, bins: int) -> DataFrame:
    """Fit each group's log-odds histogram as a warm start, so that only one or two exact Newton steps are needed."""

    def fit(histogram: pa.Table) -> pa.Table:
        slope, intercept = _fit_histogram(
            *(histogram[name].to_numpy() for name in ("x", "is_strike", "weight"))
        )
        return pa.table(
            {group: histogram[group][:1], "slope": [slope], "intercept": [intercept]}
        )

    return (
        samples.groupBy(group, "is_strike", F.floor(F.col("x") * bins))
        .agg(F.avg("x").alias("x"), F.count("*").alias("weight"))
        .select(group, "is_strike", "x", "weight")
        .groupBy(group)
        .applyInArrow(
            fit,
            f"{group} {dict(samples.dtypes)[group]}, slope double, intercept double",
        )
    )


def _margin_log_loss(margin: Column) -> Column:
    """Compute the log loss from a margin, using a numerically stable form that cannot overflow."""
    negated_signed_margin = F.when(F.col("is_strike") == STRIKE, -margin).otherwise(
        margin
    )
    return F.greatest(negated_signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(margin))
    )


def _newton_aggregates() -> list[Column]:
    """Build the aggregate expressions for a group's losses, objective and Newton step at its current estimate."""
    x = F.col("x")
    slope = F.col("slope")
    intercept = F.col("intercept")
    margin = slope * x + intercept
    fitted = sigmoid(margin)
    loss = _margin_log_loss(margin)
    error = fitted - F.col("is_strike")
    variance = fitted * (1 - fitted)
    g_slope = F.sum(error * x) + slope - 1
    g_intercept = F.sum(error) + intercept
    h_slope = F.sum(variance * x * x) + 1
    h_mixed = F.sum(variance * x)
    h_intercept = F.sum(variance) + 1
    determinant = h_slope * h_intercept - h_mixed * h_mixed
    return [
        F.count("*").alias("examples"),
        F.avg(_margin_log_loss(x)).alias("log_loss_before"),
        F.avg(loss).alias("log_loss_after"),
        (F.sum(loss) + F.hypot(slope - 1, intercept) ** 2 / 2).alias("objective"),
        ((h_mixed * g_intercept - h_intercept * g_slope) / determinant).alias(
            "newton_slope"
        ),
        ((h_mixed * g_slope - h_slope * g_intercept) / determinant).alias(
            "newton_intercept"
        ),
    ]


def _next_state_columns() -> dict[str, Column]:
    """Build the state update: stop if converged, take a Newton step if the objective improved, else backtrack by half."""
    converged = F.hypot("newton_slope", "newton_intercept") < _TOLERANCE * (
        1 + F.hypot("slope", "intercept")
    )
    improved = F.col("objective") <= F.col("best_objective") * (1 + _LOSS_NOISE)
    state_updates = {
        "done": converged,
        "best_objective": F.when(improved, F.col("objective")).otherwise(
            F.col("best_objective")
        ),
    }
    for name in ("slope", "intercept"):
        newton_step = F.col(f"newton_{name}")
        half_step = F.col(f"step_{name}") / 2
        state_updates[name] = F.col(name) + F.when(converged, 0.0).when(
            improved, newton_step
        ).otherwise(-half_step)
        state_updates[f"step_{name}"] = F.when(improved, newton_step).otherwise(
            half_step
        )
    return state_updates


def sigmoid_recalibration(
    scores: DataFrame, group: str, start_bins: int = START_BINS
) -> DataFrame:
    """Fit Platt scaling per group, returning `examples`, `slope`, `intercept` and the mean log loss before and after."""
    x = log_odds(clamp("strike_probability", PROBABILITY_CLIP, 1 - PROBABILITY_CLIP))
    samples = scores.select(group, "is_strike", x.alias("x"))
    initial_state_cols = {
        "step_slope": F.lit(0.0),
        "step_intercept": F.lit(0.0),
        "best_objective": F.lit(math.inf),
    }
    state = materialize(
        _fit_initial_estimates(samples, group, start_bins).withColumns(
            initial_state_cols
        )
    )
    agg_exprs = _newton_aggregates()
    state_updates = _next_state_columns()
    converged_dfs = []
    active_group_count = state.count()
    for _ in range(_MAX_STEPS):
        samples_with_state = join_null_safe(
            samples, broadcast_if_small(state, active_group_count), [group]
        )
        next_state = materialize(
            samples_with_state.groupBy(*state.columns)
            .agg(*agg_exprs)
            .withColumns(state_updates)
        )
        converged_dfs.append(next_state.filter("done"))
        state = next_state.filter(~F.col("done")).select(*state.columns)
        active_group_count = state.count()
        if not active_group_count:
            fits = reduce(DataFrame.unionByName, converged_dfs)
            return fits.select(
                group,
                "examples",
                "slope",
                "intercept",
                "log_loss_before",
                "log_loss_after",
            )
    raise PlatewiseError(
        f"Recalibration of {active_group_count} groups did not converge in {_MAX_STEPS} steps."
    )
