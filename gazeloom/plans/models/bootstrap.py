"""Bootstrap confidence bands."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    sort_array,
    struct,
    xxhash64,
)

from gazeloom.plans.analysis.star import StarSchema
from gazeloom.plans.analysis.timecourses import compute_subject_shares
from gazeloom.session import get_target_partition_count, register_module_by_value

register_module_by_value(__name__)

NUM_RESAMPLES = 1000
CI_QUANTILES = (0.025, 0.975)


def _bootstrap_interval(
    values: np.ndarray, counts: np.ndarray, seed: int, resamples: int
) -> np.ndarray:
    n = counts.sum()
    resampled_counts = np.random.default_rng(seed % 2**64).multinomial(
        n, counts / n, resamples
    )
    return np.quantile(resampled_counts @ values / n, CI_QUANTILES).clip(
        values[0], values[-1]
    )


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    resamples: int = NUM_RESAMPLES,
) -> DataFrame:
    """Compute ``n``, the ``mean`` and its 95% percentile bootstrap interval for each key.

    Sampling n rows with replacement is a multinomial draw over their distinct values. Each group is
    therefore aggregated to a histogram, and the cost doesn't grow with n. This suits proportions
    over a few trials, which have low cardinality. Groups are seeded by key for reproducibility.
    """

    @pandas_udf("array<double>")
    def interval_udf(
        values: pd.Series, counts: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _bootstrap_interval(*group, resamples)
                for group in zip(values, counts, seeds)
            ]
        )

    histograms = (
        df.groupBy(*keys, value_column)
        .count()
        .repartition(get_target_partition_count(df.sparkSession), *keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n"),
            (F.sum(col(value_column) * col("count")) / F.sum("count")).alias("mean"),
            sort_array(collect_list(struct(value_column, "count"))).alias("bars"),
        )
    )
    bounds = interval_udf(col("bars")[value_column], col("bars.count"), xxhash64(*keys))
    return histograms.withColumn("bounds", bounds).selectExpr(
        *keys, "n", "mean", "bounds[0] AS ci_lower", "bounds[1] AS ci_upper"
    )


def bootstrap_timecourse(
    spark: SparkSession, data_dir: str, resamples: int = NUM_RESAMPLES
) -> DataFrame:
    """Compute the proportion of all looks on target over time, with a by-subject bootstrap band."""
    subject_shares = compute_subject_shares(StarSchema.read(spark, data_dir))
    confidence_bands = bootstrap_mean(
        subject_shares, ["dataset_id", "t_norm"], "target", resamples
    )
    return confidence_bands.withColumnRenamed("mean", "mean_share")
