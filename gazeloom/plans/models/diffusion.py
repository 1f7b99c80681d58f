"""A drift-diffusion model of the decision to look at the target or the distractor.

Spark extracts each trial's decision and counts decisions by subject, reaction time and outcome.
Each task then fits a batch of subjects at once, vectorising every optimiser step across the batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    least,
    nullif,
    pandas_udf,
    sort_array,
    struct,
)

from gazeloom.plans.analysis.shifts import (
    TRIAL_KEYS,
    find_first_visits,
    build_visit_bitmaps,
)
from gazeloom.plans.analysis.star import StarSchema
from gazeloom.session import get_target_partition_count, register_module_by_value

register_module_by_value(__name__)

# Shifts up to this latency began before the word. Fewer decisions leave the model unidentifiable.
ANTICIPATION_MS = 100
MIN_DECISIONS = 5

# Initial values and iteration limit for the optimiser.
INITIAL_PARAMS = {"separation": 1.0, "non_decision": 0.1, "bias": 0.1, "drift": 1.0}
MAX_ITERATIONS = 500

FIT_COLUMNS = (*INITIAL_PARAMS, "deviance")

# The optimiser works on log and log-odds scales. Beyond these limits the density would overflow,
# or a proportion would be indistinguishable from 1 in floating point.
_LOG_LIMIT = 50
_LOG_ODDS_LIMIT = 25


def _log_density(
    seconds: np.ndarray, separation: np.ndarray, bias: np.ndarray, drift: np.ndarray
) -> np.ndarray:
    """Return the log first-passage time density at the lower boundary (Navarro and Fuss, 2009).

    Uses their small-time and large-time series, each of which converges in a few terms in its own
    range. The leading exponential is factored out of each sum to avoid underflow.
    """
    scaled_time = seconds / separation**2
    small_t = np.minimum(scaled_time, 0.5)
    large_t = np.maximum(scaled_time, 0.5)
    offsets = bias + 2 * np.arange(-3, 4)[:, None]
    log_pdf_small = np.log(
        (offsets * np.exp((bias**2 - offsets**2) / (2 * small_t))).sum(axis=0)
    )
    log_pdf_small -= bias**2 / (2 * small_t) + np.log(2 * np.pi * small_t**3) / 2
    frequencies = np.pi * np.arange(1, 5)[:, None]
    log_pdf_large = np.log(
        (
            frequencies
            * np.sin(frequencies * bias)
            * np.exp((np.pi**2 - frequencies**2) * large_t / 2)
        ).sum(0)
    )
    log_pdf_large -= np.pi**2 * large_t / 2
    drift_term = drift * separation * bias + drift**2 * seconds / 2
    return (
        np.where(scaled_time < 0.5, log_pdf_small, log_pdf_large)
        - 2 * np.log(separation)
        - drift_term
    )


def _nelder_mead(
    objective: Callable[[np.ndarray], np.ndarray], initial_points: np.ndarray
) -> np.ndarray:
    """Minimise a batch of independent problems; ``objective`` takes one point per problem."""
    n_dimensions = initial_points.shape[1]
    simplex = (
        initial_points
        + np.vstack([np.zeros(n_dimensions), np.eye(n_dimensions) / 2])[:, None]
    )
    costs = np.array([objective(vertex) for vertex in simplex])
    for _ in range(MAX_ITERATIONS):
        sort_order = costs.argsort(axis=0, kind="stable")
        costs = np.take_along_axis(costs, sort_order, axis=0)
        simplex = np.take_along_axis(simplex, sort_order[:, :, None], axis=0)
        active_mask = costs[-1] - costs[0] > 1e-7
        if not active_mask.any():
            break
        centroid = simplex[:-1].mean(axis=0)
        direction = centroid - simplex[-1]
        reflected_cost = objective(centroid + direction)
        conditions = [
            reflected_cost < costs[0],
            reflected_cost < costs[-2],
            reflected_cost < costs[-1],
        ]
        step_size = np.select(conditions, [2, 1, 0.5], -0.5)
        candidate_cost = objective(centroid + step_size[:, None] * direction)
        shrink_mask = (
            active_mask
            & (step_size < 1)
            & (candidate_cost >= np.minimum(reflected_cost, costs[-1]))
        )
        update_mask = active_mask & ~shrink_mask
        best_step_size = np.where(candidate_cost < reflected_cost, step_size, 1)
        simplex[-1, update_mask] = (centroid + best_step_size[:, None] * direction)[
            update_mask
        ]
        costs[-1, update_mask] = np.minimum(candidate_cost, reflected_cost)[update_mask]
        if shrink_mask.any():
            simplex[1:, shrink_mask] = (
                simplex[1:, shrink_mask] + simplex[0, shrink_mask]
            ) / 2
            costs[1:] = [objective(vertex) for vertex in simplex[1:]]
    return simplex[costs.argmin(axis=0), np.arange(len(initial_points))]


def _fit_batch(
    reaction_times: pd.Series, outcomes: pd.Series, counts: pd.Series
) -> pd.DataFrame:
    """Fit one model per row from its reaction times in ms, their outcomes and their counts."""
    model_index = np.repeat(np.arange(len(reaction_times)), reaction_times.map(len))
    rt_seconds = np.concatenate(reaction_times.to_numpy()) / 1000
    is_upper = np.concatenate(outcomes.to_numpy())
    weights = np.concatenate(counts.to_numpy())
    min_rt = reaction_times.map(min).to_numpy() / 1000

    def to_model_params(points: np.ndarray) -> np.ndarray:
        separation = np.exp(points[:, 0].clip(-_LOG_LIMIT, _LOG_LIMIT))
        non_decision_fraction, bias = 1 / (
            1 + np.exp(-points[:, 1:3].T.clip(-_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT))
        )
        return np.array(
            [separation, non_decision_fraction * min_rt, bias, points[:, 3]]
        )

    def compute_deviance(points: np.ndarray) -> np.ndarray:
        separation, non_decision, bias, drift = to_model_params(points)[:, model_index]
        # The upper-boundary density equals the lower-boundary density of the reflected process.
        bias = np.where(is_upper, 1 - bias, bias)
        drift = np.where(is_upper, -drift, drift)
        log_densities = _log_density(rt_seconds - non_decision, separation, bias, drift)
        return -2 * np.bincount(model_index, weights * log_densities)

    initial_values = np.broadcast_arrays(
        np.log(INITIAL_PARAMS["separation"]),
        np.log(
            INITIAL_PARAMS["non_decision"] / (min_rt - INITIAL_PARAMS["non_decision"])
        ),
        np.log(INITIAL_PARAMS["bias"] / (1 - INITIAL_PARAMS["bias"])),
        INITIAL_PARAMS["drift"],
    )
    best_points = _nelder_mead(compute_deviance, np.column_stack(initial_values))
    return pd.DataFrame(
        dict(
            zip(
                FIT_COLUMNS,
                [*to_model_params(best_points), compute_deviance(best_points)],
            )
        )
    )


def extract_gaze_decisions(timepoints: DataFrame) -> DataFrame:
    """Return the time of each trial's first shift to a new picture and whether it is the target."""
    visits = find_first_visits(build_visit_bitmaps(timepoints))
    rt = least(nullif("target", "start"), nullif("distractor", "start"))
    is_upper = rt.eqNullSafe(col("target"))
    decisions = visits.select(*TRIAL_KEYS, rt.alias("rt"), is_upper.alias("upper"))
    return decisions.where(col("rt") > ANTICIPATION_MS)


def fit_drift_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate boundary separation, non-decision time, bias and drift per subject and condition.

    The target is the upper boundary. Times are in seconds and the diffusion coefficient is 1.
    Subjects with too few decisions are returned with their counts and null parameters.
    """
    star = StarSchema.read(spark, data_dir)
    group_keys = ["subject_id", "condition_name"]
    histograms = (
        star.with_condition(extract_gaze_decisions(star.aoi_timepoints))
        .where("subject_id IS NOT NULL")
        .groupBy(*group_keys, "rt", "upper")
        .count()
        .repartition(get_target_partition_count(spark), *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_trials"),
            expr("sum(IF(upper, count, 0)) AS n_upper"),
            sort_array(collect_list(struct("rt", "upper", "count"))).alias("bars"),
        )
    )

    @pandas_udf(", ".join(f"{name} double" for name in FIT_COLUMNS))
    def fit_udf(
        reaction_times: pd.Series, outcomes: pd.Series, counts: pd.Series
    ) -> pd.DataFrame:
        fits = pd.DataFrame(
            index=reaction_times.index, columns=FIT_COLUMNS, dtype=float
        )
        can_fit = counts.map(sum) >= MIN_DECISIONS
        if can_fit.any():
            fits[can_fit] = _fit_batch(
                reaction_times[can_fit], outcomes[can_fit], counts[can_fit]
            ).to_numpy()
        return fits

    fitted = histograms.withColumn(
        "fit", fit_udf("bars.rt", "bars.upper", "bars.count")
    )
    return fitted.select(*group_keys, "n_trials", "n_upper", "fit.*")
