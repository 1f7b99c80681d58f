"""Encode a trial's timestamps as bitmap words of 64 steps each.

Timepoints are stored clustered by trial, so each task reduces its rows to a few words per trial.
Timestamps off the 25 ms grid go into separate words by ``phase``, so no precision is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, count, pmod, when

from gazeloom.functions import bitmaps
from gazeloom.functions.arithmetic import ceil_div, floor_div
from gazeloom.schemas import STEP_MS

WORD = ("phase", "word")


def _step_index() -> Column:
    return floor_div(col("t_norm").cast("bigint"), STEP_MS)


def with_word_columns(timepoints_df: DataFrame) -> DataFrame:
    """Add ``WORD``, which identify the bitmap word for each row's timestamp."""
    word_exprs = {
        "phase": pmod("t_norm", STEP_MS),
        "word": bitmaps.word_index(_step_index()),
    }
    return timepoints_df.withColumns(word_exprs)


def aggregate_time_bitmaps(
    timepoints_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``steps``, ``n_rows``, distinct ``n_times`` and ``extra_aggs`` per key and word."""
    steps_bitmap = bit_or(bitmaps.bit_mask(_step_index()))
    counts = (count("*").alias("n_rows"), bit_count(steps_bitmap).alias("n_times"))
    grouped = with_word_columns(timepoints_df).groupBy(*keys, *WORD)
    return grouped.agg(steps_bitmap.alias("steps"), *counts, *extra_aggs)


def last_time_before(cutoff: Column) -> Column:
    """Return the latest timestamp in a bitmap word strictly before ``cutoff``, or null if none."""
    word = col("word")
    steps = col("steps")
    phase = col("phase")
    cutoff_step = ceil_div(cutoff.cast("bigint") - phase, STEP_MS)
    earlier_steps = when(word < bitmaps.word_index(cutoff_step), steps).when(
        word == bitmaps.word_index(cutoff_step), bitmaps.bits_below(steps, cutoff_step)
    )
    return (bitmaps.max_in_word(word, earlier_steps) * STEP_MS + phase).cast("int")
