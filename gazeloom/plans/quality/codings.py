"""Consistency checks within and between look codings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from gazeloom.functions.arithmetic import ceil_div
from gazeloom.functions.recode import recode
from gazeloom.operators.aggregates import count_distinct_integers
from gazeloom.operators.intervals import (
    compute_interval_coverage,
    explode_intervals_by_priority,
)
from gazeloom.sources import look_logs
from gazeloom.sources.logs import filter_by_family
from gazeloom.sources.tables import read_tables
from gazeloom.workspace import materialize

# Maps the accuracy codes used in step studies to outcome labels.
OUTCOMES = {"1": "hit", "0": "miss"}

# Name prefix for coder tiers, and the placeholder for frames that a coder left blank.
CODER_TIER_PREFIX = "coder_"
UNCODED = "missing"


def count_look_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uncovered, overlapping and conflicting frames for each trial in the frame logs."""
    intervals, sessions = read_tables(spark, data_dir, "look_intervals", "lab_sessions")
    trial_keys = ["session_id", "trial_order"]
    start = col("start_pos")
    end = col("end_pos")
    frame_log = look_logs.assign_log_trials(
        intervals, filter_by_family(sessions, "frames")
    )
    looks = materialize(frame_log.where(look_logs.is_look() & (end > start)))
    side_filters = {
        f"n_{side}": col("code") == code for code, side in look_logs.LOOK_SIDES.items()
    }
    frame_counts = (
        compute_interval_coverage(looks, trial_keys, start, end, side_filters)
        .groupBy(*trial_keys)
        .agg(
            expr("sum(length) AS n_frames"),
            expr("sum(IF(n_left + n_right = 0, length, 0)) AS n_uncovered"),
            expr("sum(IF(n_left + n_right > 1, length, 0)) AS n_overlapping"),
            expr("sum(IF(n_left > 0 AND n_right > 0, length, 0)) AS n_conflicting"),
        )
    )
    return (
        looks.groupBy(*trial_keys)
        .agg(count("*").alias("n_looks"))
        .join(frame_counts, trial_keys)
    )


def crosstab_look_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate gaze direction and coded accuracy in step studies to check their agreement."""
    exports, sessions = read_tables(spark, data_dir, "gaze_exports", "lab_sessions")
    recoded = exports.withColumn("outcome", recode("target_hit", OUTCOMES, "uncoded"))
    counts = count_distinct_integers(
        recoded, ["session_id", "look_label", "outcome"], "line_no", "n"
    )
    agg_exprs = [
        F.sum(when(col("outcome") == outcome, col("n")).otherwise(0)).alias(
            f"n_{outcome}"
        )
        for outcome in (*OUTCOMES.values(), "uncoded")
    ]
    step_study_counts = counts.join(filter_by_family(sessions, "steps"), "session_id")
    return step_study_counts.groupBy("study", "look_label").agg(*agg_exprs)


def crosstab_coder_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the primary coder's codes against the other coders' codes, frame by frame.

    Frames covered only by the primary coder are counted by subtracting the overlap with another
    tier from the primary total. This avoids replicating the primary tier for each other coder.
    """
    intervals, sessions = read_tables(spark, data_dir, "look_intervals", "lab_sessions")
    coders = filter_by_family(sessions, "tiers").select(
        "session_id", "study", "primary_coder"
    )
    coded_intervals = intervals.join(coders, "session_id").withColumn(
        "code", coalesce(look_logs.tier_code(), lit(UNCODED))
    )
    is_primary = col("tier") == col("primary_coder")
    other_intervals = coded_intervals.where(
        ~is_primary & col("tier").startswith(CODER_TIER_PREFIX)
    )
    tier_keys = ["study", "session_id", "tier"]
    other_tiers = other_intervals.select(*tier_keys).distinct()

    def explode_frames(df: DataFrame, keys: list[str], code_col: str) -> DataFrame:
        step_ms = look_logs.TIER_STEP_MS
        first = ceil_div(col("start_pos"), step_ms)
        last = ceil_div(col("end_pos"), step_ms) - 1
        return explode_intervals_by_priority(
            df, keys, "frame", first, last, ["code"]
        ).withColumnRenamed("code", code_col)

    primary_intervals = coded_intervals.where(is_primary).join(
        other_tiers, "session_id", "left_semi"
    )
    primary_frames = explode_frames(primary_intervals, ["session_id"], "primary_code")
    # Force a sort-merge join: Spark estimates the size of the exploded frames from the source
    # intervals and would otherwise broadcast them.
    pair_counts = materialize(
        explode_frames(other_intervals, tier_keys, "other_code")
        .join(primary_frames.hint("merge"), ["session_id", "frame"], "left")
        .groupBy(*tier_keys, "primary_code", "other_code")
        .count()
    )
    primary_totals = (
        primary_frames.groupBy("session_id", "primary_code")
        .count()
        .join(other_tiers, "session_id")
    )
    negated_overlap = pair_counts.where("primary_code IS NOT NULL").withColumn(
        "count", -col("count")
    )
    primary_only = primary_totals.unionByName(
        negated_overlap.drop("other_code")
    ).withColumn("other_code", lit(UNCODED))
    group_cols = ["study", "primary_code", "other_code"]
    return (
        pair_counts.fillna(UNCODED, ["primary_code"])
        .unionByName(primary_only)
        .groupBy(*group_cols, "session_id")
        .agg(F.sum("count").alias("n"))
        .where("n > 0")
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n_points"), count("*").alias("n_sessions"))
    )
