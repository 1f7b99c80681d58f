"""Aggregations that reduce rows before the shuffle so that hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bround,
    col,
    count,
    desc,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
)

from gazeloom.functions import bitmaps
from gazeloom.operators.joins import join_null_safe

Keys = Sequence[str]


def first_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark runs this filter as a window group limit before and after the shuffle, so each task
    shuffles at most one row per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def last_per_key(df: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return first_per_key(df, keys, [desc(column) for column in order_by])


def count_distinct_integers(
    df: DataFrame, keys: Keys, value_col: Column | str, output_col: str
) -> DataFrame:
    """Compute the exact distinct count per key of an integer column, such as a line number.

    Adjacent integers share a bitmap word, so this shuffles up to 64 times fewer rows than
    ``count_distinct``.
    """
    counts_df = df.groupBy(*keys, bitmaps.word_index(value_col)).agg(
        bit_count(bit_or(bitmaps.bit_mask(value_col))).alias(output_col)
    )
    return counts_df.groupBy(*keys).agg(F.sum(output_col).alias(output_col))


def mean_with_spread(value_col: str, output_col: str) -> list[Column]:
    """Return aggregate expressions for the count, mean, standard deviation and standard error.

    They are aliased ``n``, ``<output_col>``, ``sd_<output_col>`` and ``se_<output_col>``. The last
    two require at least two values.
    """
    n = count(value_col)
    stddev = stddev_samp(value_col)
    return [
        n.alias("n"),
        avg(value_col).alias(output_col),
        stddev.alias(f"sd_{output_col}"),
        try_divide(stddev, sqrt(n)).alias(f"se_{output_col}"),
    ]


def mean_of_means(
    df: DataFrame, keys: Keys, unit_keys: Keys, value_col: str, output_col: str
) -> DataFrame:
    """Average within each unit (e.g. a child), then across units, weighting them equally."""
    unit_means_df = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, *unit_keys)
        .agg(avg(value_col).alias("_mean"))
    )
    return unit_means_df.groupBy(*keys).agg(*mean_with_spread("_mean", output_col))


def trim_outliers(
    df: DataFrame, keys: Keys, value_col: str, n_stddevs: float = 2.0
) -> DataFrame:
    """Keep rows within ``n_stddevs`` standard deviations of the group mean and add the cutoffs.

    Single-row groups are dropped because their standard deviation is undefined.
    """
    mean = avg(value_col)
    margin = stddev_samp(value_col) * n_stddevs
    cutoffs_df = df.groupBy(*keys).agg(
        bround(mean - margin, 3).alias("cut_lower"),
        bround(mean + margin, 3).alias("cut_upper"),
    )
    joined_df = join_null_safe(df, cutoffs_df, keys, "inner")
    return joined_df.where(col(value_col).between(col("cut_lower"), col("cut_upper")))
