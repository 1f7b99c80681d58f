"""Resampling to a regular grid.

A trial's grid consists of the multiples of the step between its first and last timestamps,
inclusive. Each source row is exploded into the grid points it covers, which avoids building a
separate grid and joining to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gazeloom.functions.arithmetic import ceil_div
from gazeloom.operators.intervals import explode_range
from gazeloom.operators.series import Series
from gazeloom.schemas import STEP_MS


def forward_fill_to_grid(
    df: DataFrame,
    start: Column,
    end: Column,
    ticks_per_ms: Column | int = 1,
    step_ms: int = STEP_MS,
    short: bool = False,
) -> DataFrame:
    """Repeat each row at every grid point ``t_norm`` in ``[start, end)``.

    Both bounds are in ticks. The last row of a trial has a null ``end`` and covers only its own
    timestamp. Set ``short`` to skip the shuffle when the intervals are known to be short.
    """
    step_ticks = ticks_per_ms * step_ms
    last_index = ceil_div(coalesce(end, start + 1), step_ticks) - 1
    grid_df = explode_range(
        df, "t_norm", ceil_div(start, step_ticks), last_index, short
    )
    return grid_df.withColumn("t_norm", col("t_norm") * step_ms)


def _fill_until_next_sample(
    series: Series, values: Sequence[str], ticks_per_ms: Column | int, step_ms: int
) -> DataFrame:
    """Forward-fill samples to the grid, adding the next sample's time and ``values`` as ``_next``.

    Only the last sample of a block can be followed by a long gap.
    """
    interior_df, boundary_df = series.following_apart("_next", struct("_time", *values))
    fill_args = col("_time"), col("_next._time"), ticks_per_ms, step_ms
    return forward_fill_to_grid(interior_df, *fill_args, short=True).unionByName(
        forward_fill_to_grid(boundary_df, *fill_args)
    )


def resample_previous(
    samples: DataFrame,
    keys: Sequence[str],
    time: Column,
    values: Sequence[str],
    ticks_per_ms: Column | int = 1,
    tie: str = "line_no",
    step_ms: int = STEP_MS,
) -> DataFrame:
    """Resample by taking the latest sample at or before each grid point ``t_norm``.

    ``time`` is in integer ticks. For duplicate timestamps, the sample with the smallest ``tie`` is
    kept. Nulls are carried forward like any other value. Samples are shuffled once, by time block.
    """
    timestamped_df = samples.select(
        *keys,
        tie,
        *values,
        time.alias("_time"),
        lit(ticks_per_ms).cast("bigint").alias("_rate"),
    )
    step_index = ceil_div(col("_time"), col("_rate") * step_ms)
    series = Series.of(timestamped_df, keys, "_time", coarse=step_index).settle_ties(
        tie
    )
    grid_df = _fill_until_next_sample(series, [], col("_rate"), step_ms)
    return grid_df.select(*keys, "t_norm", *values)


def resample_linear(
    samples: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    values: Sequence[str],
    tie: str = "line_no",
    step_ms: int = STEP_MS,
) -> DataFrame:
    """Resample by linearly interpolating between the samples around each grid point ``t_norm``.

    A sample exactly on a grid point is used as is. Otherwise a null on either side yields null, so
    missing gaze data is never interpolated. For duplicate timestamps, the sample with the smallest
    ``tie`` is kept.
    """
    timestamped_df = samples.select(*keys, tie, *values, time_ms.alias("_time"))
    series = Series.of(timestamped_df, keys, "_time").settle_ties(tie)
    start, end = col("_time"), col("_next._time")
    elapsed = col("t_norm") - start

    def interpolate(value_col: str) -> Column:
        start_value = col(value_col)
        end_value = col("_next")[value_col]
        interpolated = start_value + (end_value - start_value) * elapsed / (end - start)
        return when(elapsed == 0, start_value).otherwise(interpolated).alias(value_col)

    grid_df = _fill_until_next_sample(series, values, 1, step_ms)
    return grid_df.select(*keys, "t_norm", *map(interpolate, values))
