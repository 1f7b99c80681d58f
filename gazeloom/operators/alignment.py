"""Align timestamps to the start of each trial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gazeloom.operators.joins import semi_join
from gazeloom.workspace import materialize


def zero_timestamps(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    only: DataFrame | None = None,
) -> DataFrame:
    """Add ``t_zeroed``, the time since the earliest sample with the same keys.

    ``only`` contains a subset of the key columns and selects the trials to keep. It filters the
    aggregated start times, which avoids an extra join on the samples.
    """
    starts_df = samples.groupBy(*keys).agg(F.min(time_col).alias("_start"))
    if only is not None:
        starts_df = semi_join(starts_df, only, only.columns)
    joined_df = samples.join(materialize(starts_df), list(keys))
    return joined_df.withColumn("t_zeroed", col(time_col) - col("_start")).drop(
        "_start"
    )
