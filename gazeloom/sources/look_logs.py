"""Helpers for hand-coded look intervals from frame logs and annotation tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, replace

from gazeloom.operators.series import Series
from gazeloom.sources.logs import count_expected_trials, filter_by_sessions

# Frame log codes for trial start, trial stop and look direction.
BEGIN_MARKER = "B"
STOP_MARKER = "S"
LOOK_SIDES = {"L": "left", "R": "right"}

# Tiers are annotated on 25 fps video.
TIER_STEP_MS = 40


def is_look() -> Column:
    """Return whether a frame log row is a look rather than a trial marker."""
    return col("code").isin(*LOOK_SIDES)


def tier_code() -> Column:
    """Return the annotation code with spaces removed, since coders enter them by accident."""
    return replace("code", lit(" "), lit(""))


def assign_log_trials(intervals_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return the coded frame log rows for the given sessions, with a 0-based ``trial_order``."""
    coded_df = filter_by_sessions(
        sessions_df,
        intervals_df.where(col("code").isin(BEGIN_MARKER, STOP_MARKER, *LOOK_SIDES)),
    )
    coded_df = coded_df.select(
        "session_id", "line_no", "code", "start_pos", "end_pos"
    ).distinct()
    begin_flag = (col("code") == BEGIN_MARKER).cast("int")
    running_counts_df = (
        Series.of(coded_df, ["session_id"], "line_no")
        .running_sum(n_begun=begin_flag)
        .rows
    )
    trial_order = (col("n_begun") - 1).cast("int")
    return (
        running_counts_df.where("n_begun > 0")
        .withColumn("trial_order", trial_order)
        .drop("n_begun")
    )


def count_session_trials(
    intervals_df: DataFrame, sessions_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Count the begin markers, stop markers and expected trials for each session."""
    markers_df = intervals_df.where(col("code").isin(BEGIN_MARKER, STOP_MARKER))
    counts_df = (
        markers_df.select("session_id", "line_no", "code")
        .distinct()
        .groupBy("session_id")
        .agg(
            count_if(col("code") == BEGIN_MARKER).alias("n_begun"),
            count_if(col("code") == STOP_MARKER).alias("n_stopped"),
        )
    )
    return (
        sessions_df.join(counts_df, "session_id", "left")
        .join(count_expected_trials(orders_df), "order_id", "left")
        .select("session_id", "study", "n_begun", "n_stopped", "n_expected")
        .fillna(0, ["n_begun", "n_stopped"])
    )
