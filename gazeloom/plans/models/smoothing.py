"""Penalised cubic spline (P-spline) smoothing of accuracy across administrations.

A subject's neighbouring timepoints are strongly autocorrelated, so a confidence band that assumes
independence is far too narrow. Spark therefore also computes each administration's score vector:
its residuals from the mean curve, weighted by the spline basis and summed. Their covariance gives a
cluster-robust band, clustered by administration (Eilers and Marx, 1996; Liang and Zeger, 1986).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    flatten,
    greatest,
    lit,
    posexplode,
    transform,
    var_pop,
)

from gazeloom.operators.joins import join_null_safe
from gazeloom.plans.analysis.star import StarSchema
from gazeloom.session import register_module_by_value
from gazeloom.workspace import materialize

register_module_by_value(__name__)

FIRST_MS = -500
LAST_MS = 2000
KNOT_SPACING_MS = 250
KNOTS = range(
    FIRST_MS - KNOT_SPACING_MS, LAST_MS + KNOT_SPACING_MS + 1, KNOT_SPACING_MS
)

# Grid of candidate penalties, and the normal quantile for a 95% confidence band.
SMOOTHING_PENALTIES = np.logspace(-2, 7, 46)
Z_95 = 1.959964

CURVE_KEYS = ("dataset_id", "condition_name")
FITTED_CURVE_SCHEMA = (
    "dataset_id bigint, condition_name string, t_norm int, n bigint, accuracy double, "
    "fitted double, se double, ci_lower double, ci_upper double, edf double"
)


def _bspline_basis() -> Column:
    """Evaluate the cubic B-spline centred on each knot at ``t_norm``."""

    def evaluate_spline(knot: Column) -> Column:
        distance = F.abs(col("t_norm") - knot) / KNOT_SPACING_MS
        outer, inner = (greatest(radius - distance, lit(0.0)) ** 3 for radius in (2, 1))
        return (outer - 4 * inner) / 6

    return transform(lit(list(KNOTS)), evaluate_spline)


def _fit_curve(means: pd.DataFrame, spread: pd.DataFrame) -> pd.DataFrame:
    """Fit one curve from per-timepoint ``means`` and summed score outer products (``spread``)."""
    means = means.sort_values("t_norm")
    basis = np.stack(means["basis"])
    n = means["n"].to_numpy()
    observed = means["accuracy"].to_numpy()
    gram = basis.T @ (n[:, None] * basis)
    moments = basis.T @ (n * observed)
    second_diff = np.diff(np.eye(len(KNOTS)), 2, axis=0)
    n_clusters = spread["n_units"].iloc[0]
    cluster_cov = spread.sort_values("cell")["product"].to_numpy().reshape(gram.shape)
    cluster_cov = cluster_cov * n_clusters / max(n_clusters - 1, 1)

    def solve(penalty: float) -> tuple[np.ndarray, np.ndarray]:
        inverse = np.linalg.pinv(
            gram + penalty * second_diff.T @ second_diff, rcond=1e-13, hermitian=True
        )
        return inverse, basis @ inverse @ moments

    def weighted_rss(fitted: np.ndarray) -> float:
        return n @ (observed - fitted) ** 2

    # With few clusters the robust estimate can be too small by chance, so i.i.d. errors are a floor.
    iid_cov = (
        gram
        * (means["squares"].sum() + weighted_rss(solve(SMOOTHING_PENALTIES[0])[1]))
        / n.sum()
    )

    def covariance_penalty(inverse: np.ndarray) -> float:
        return max(
            np.trace(inverse @ score_cov) for score_cov in (cluster_cov, iid_cov)
        )

    def pointwise_variance(covariance: np.ndarray) -> np.ndarray:
        return ((basis @ covariance) * basis).sum(axis=1).clip(0)

    # Select the smoothing penalty that minimises expected error on new subjects (Mallows' Cp).
    solutions = map(solve, SMOOTHING_PENALTIES)
    inverse, fitted = min(
        solutions, key=lambda fit: weighted_rss(fit[1]) + 2 * covariance_penalty(fit[0])
    )
    edf = np.trace(inverse @ gram)
    sampling_variance = np.maximum(
        *(
            pointwise_variance(inverse @ score_cov @ inverse)
            for score_cov in (cluster_cov, iid_cov)
        )
    )
    # Widen the band to account for the smoothing bias introduced by the penalty.
    squared_bias = (
        pointwise_variance(inverse - inverse @ gram @ inverse)
        * covariance_penalty(inverse)
        / edf
    )
    se = np.sqrt(sampling_variance + squared_bias)
    return means.drop(columns=["basis", "squares"]).assign(
        fitted=fitted.clip(0, 1),
        se=se,
        ci_lower=(fitted - Z_95 * se).clip(0, 1),
        ci_upper=(fitted + Z_95 * se).clip(0, 1),
        edf=edf,
    )


def smooth_timecourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth accuracy curve with a 95% band per dataset and condition, from -500 to 2000 ms.

    Each timepoint has the administration count ``n``, mean ``accuracy`` and ``fitted`` value.
    ``edf`` is the curve's effective degrees of freedom (2 for a straight line). Each fit receives
    one row per timepoint and one per pair of knots, regardless of the number of subjects.
    """
    star = StarSchema.read(spark, data_dir)
    timepoint_keys = [*CURVE_KEYS, "t_norm"]
    looks = star.with_condition(
        star.scored.where(col("t_norm").between(FIRST_MS, LAST_MS))
    )
    shares = looks.groupBy(*timepoint_keys, "administration_id").agg(
        avg("score").alias("share")
    )
    shares = materialize(shares)
    means = shares.groupBy(*timepoint_keys).agg(
        count("*").alias("n"),
        avg("share").alias("accuracy"),
        (var_pop("share") * count("*")).alias("squares"),
    )
    means = materialize(means.withColumn("basis", _bspline_basis()))
    cluster_scores = [
        expr(f"sum((share - accuracy) * basis[{index}])") for index in range(len(KNOTS))
    ]
    outer_product = flatten(
        transform("pulls", lambda a: transform("pulls", lambda b: a * b))
    )
    score_products = (
        join_null_safe(shares, means, timepoint_keys)
        .groupBy(*CURVE_KEYS, "administration_id")
        .agg(array(*cluster_scores).alias("pulls"))
        .select(*CURVE_KEYS, posexplode(outer_product).alias("cell", "product"))
        .groupBy(*CURVE_KEYS, "cell")
        .agg(F.sum("product").alias("product"), count("*").alias("n_units"))
    )
    return (
        means.groupBy(*CURVE_KEYS)
        .cogroup(score_products.groupBy(*CURVE_KEYS))
        .applyInPandas(_fit_curve, FITTED_CURVE_SCHEMA)
    )
