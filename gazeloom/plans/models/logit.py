"""Logistic regression of target looking on time and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gazeloom.functions.arithmetic import is_finite, logistic
from gazeloom.operators.reshape import union_by_name
from gazeloom.plans.analysis.star import StarSchema, count_looks, target_share
from gazeloom.plans.analysis.timecourses import RESPONSE_LAG_MS
from gazeloom.workspace import materialize, releases_intermediates

# Reference time and age at which the fitted probability is reported. Both predictors are centred
# on these values during the fit, which keeps the equations well conditioned.
TYPICAL_SECONDS = 1
TYPICAL_YEARS = 2

# Newton's method converges quadratically, so iterating past a step this small adds no precision.
# Step halving guarantees convergence, so exceeding the iteration limit is an error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 500

# Predictors are collinear if the determinant falls below this fraction of its upper bound.
SINGULARITY_THRESHOLD = 1e-12

# Relative differences below this tolerance are treated as rounding error.
ROUNDING_TOLERANCE = 1e-9

# Solver state: the current coefficients (a*), the proposed step (e*) and the current loss.
_STATE_COLUMNS = ("a0", "a1", "a2", "e0", "e1", "e2", "loss_before")


def _run_newton_iteration(
    look_counts: DataFrame, active_fits: DataFrame, key: str
) -> DataFrame:
    """Run one Newton iteration for all active fits in a single pass over the look counts.

    A step that increases the loss is halved. A step that improves the likelihood of some looks and
    worsens none could be repeated indefinitely. This indicates separation, so the fit is dropped.
    """
    candidates = active_fits.selectExpr(
        "*", *(f"a{i} + e{i} AS b{i}" for i in range(3))
    )
    aggregates = (
        look_counts.join(candidates, key)
        .selectExpr(
            "*", "b0 + b1 * x1 + b2 * x2 AS z", "e0 + e1 * x1 + e2 * x2 AS push"
        )
        .withColumns({"p": logistic(col("z")), "q": logistic(-col("z"))})
        .selectExpr(
            "*", "n_looks * p * q AS w", "n_target * q - (n_looks - n_target) * p AS r"
        )
        .groupBy(key, "b0", "b1", "b2", *_STATE_COLUMNS)
        .agg(
            expr(
                "sum(n_looks * (greatest(z, 0) + log1p(exp(-abs(z)))) - n_target * z) AS loss"
            ),
            expr("max(abs(push)) AS reach"),
            expr(
                "max(IF(IF(push > 0, n_target < n_looks, n_target > 0), abs(push), 0)) AS harm"
            ),
            expr("sum(w) AS w"),
            expr("try_divide(sum(w * x1), sum(w)) AS m1"),
            expr("try_divide(sum(w * x2), sum(w)) AS m2"),
            expr("sum(w * x1 * x1) AS s11"),
            expr("sum(w * x1 * x2) AS s12"),
            expr("sum(w * x2 * x2) AS s22"),
            expr("sum(r) AS r"),
            expr("sum(r * x1) AS r1"),
            expr("sum(r * x2) AS r2"),
        )
    )
    # Centring on the weighted means eliminates the intercept, leaving a 2x2 system for the slopes.
    centred = aggregates.where(f"harm >= {ROUNDING_TOLERANCE} * reach").selectExpr(
        "*",
        f"loss > loss_before * (1 + {ROUNDING_TOLERANCE}) AS overshot",
        "s11 - w * m1 * m1 AS c11",
        "s12 - w * m1 * m2 AS c12",
        "s22 - w * m2 * m2 AS c22",
        "r1 - m1 * r AS g1",
        "r2 - m2 * r AS g2",
    )
    newton_steps = (
        centred.selectExpr("*", "c11 * c22 - c12 * c12 AS det")
        .where(f"overshot OR det > {SINGULARITY_THRESHOLD} * s11 * s22")
        .selectExpr("*", "try_divide(c22 * g1 - c12 * g2, det) AS d1")
        .selectExpr("*", "try_divide(c11 * g2 - c12 * g1, det) AS d2")
        .selectExpr("*", "try_divide(r, w) - m1 * d1 - m2 * d2 AS d0")
    )
    return newton_steps.selectExpr(
        key,
        *(f"IF(overshot, a{i}, b{i}) AS a{i}" for i in range(3)),
        *(f"IF(overshot, e{i} / 2, d{i}) AS e{i}" for i in range(3)),
        "IF(overshot, loss_before, loss) AS loss_before",
        f"NOT overshot AND greatest(abs(d0), abs(d1), abs(d2)) < {TOLERANCE} AS converged",
    )


def fit_logit(look_counts: DataFrame, key: str) -> DataFrame:
    """Estimate b0, b1 and b2 per key by maximum likelihood from x1, x2, n_looks and n_target.

    All keys are fitted in parallel. Keys with collinear predictors or separated outcomes have no
    unique finite maximum and are omitted from the result. No other keys are dropped.
    """
    target_shares = look_counts.groupBy(key).agg(target_share())
    active_fits = target_shares.where("share > 0 AND share < 1").selectExpr(
        key,
        *(f"0D AS {name}" for name in _STATE_COLUMNS[:-1]),
        "double('inf') AS loss_before",
    )
    converged_fits = []
    for _ in range(MAX_ITERATIONS):
        updated_fits = materialize(_run_newton_iteration(look_counts, active_fits, key))
        converged_fits.append(updated_fits.where("converged"))
        active_fits = updated_fits.where("NOT converged")
        if active_fits.isEmpty():
            coefficients = union_by_name(converged_fits).selectExpr(
                key, *(f"a{i} + e{i} AS b{i}" for i in range(3))
            )
            return materialize(coefficients)
    raise ArithmeticError(
        f"The fit of {key} {active_fits.first()[key]} doesn't converge."
    )


@releases_intermediates
def fit_accuracy_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's change in target-looking log-odds per second and per year of age.

    Coefficients are null when they aren't identifiable, such as when all subjects are the same age.
    """
    star = StarSchema.read(spark, data_dir)
    responses = star.with_administration(
        star.scored.where(col("t_norm") > RESPONSE_LAG_MS)
    )
    predictors = {
        "x1": col("t_norm") / 1000 - TYPICAL_SECONDS,
        "x2": col("age") / 12 - TYPICAL_YEARS,
    }
    look_counts = count_looks(
        responses.where(is_finite("age")), "dataset_id", "t_norm", "age"
    )
    look_counts = materialize(look_counts.withColumns(predictors))
    sample_sizes = look_counts.groupBy("dataset_id").agg(F.sum("n_looks").alias("n"))
    return sample_sizes.join(
        fit_logit(look_counts, "dataset_id"), "dataset_id", "left"
    ).select(
        "dataset_id",
        "n",
        expr(f"b0 - b1 * {TYPICAL_SECONDS} - b2 * {TYPICAL_YEARS} AS intercept"),
        col("b1").alias("b_time"),
        col("b2").alias("b_age"),
        logistic(col("b0")).alias("p_typical"),
    )
