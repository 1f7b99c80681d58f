"""Import looks that coders annotated as video intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from gazeloom.functions.arithmetic import ceil_div, floor_div
from gazeloom.functions.recode import recode, side_to_aoi
from gazeloom.operators.aggregates import first_per_key
from gazeloom.operators.intervals import join_overlapping, explode_intervals_by_priority
from gazeloom.operators.joins import with_join_hint
from gazeloom.operators.numbering import number_rows
from gazeloom.operators.resample import forward_fill_to_grid
from gazeloom.operators.reshape import union_by_name
from gazeloom.plans.imports.common_tables import publish_sessions
from gazeloom.schemas import FRAME_RATE, SIDES
from gazeloom.sources import look_logs
from gazeloom.sources.logs import filter_by_family, build_order_lookup
from gazeloom.sources.settings import setting_or_default
from gazeloom.sources.tables import read_tables
from gazeloom.workspace import materialize, releases_intermediates

INPUTS = ("look_intervals", "lab_sessions", "trial_orders")

# Default word onsets, unless overridden by study settings: in frames for logs, in ms for tiers.
LOG_ONSET_FRAME = 68
TIER_ONSET_MS = 3155

# Tiers are coded from the coder's perspective, so left and right are swapped for the child.
TIER_SIDES = {"L": "right", "R": "left"}

# Sentinel line number that sorts last, so coded looks take priority over a trial's filler interval.
_LOWEST_LINE_PRIORITY = 2**63 - 1


def _explode_coded_frames(
    coded_intervals: DataFrame, trials: DataFrame, trial_keys: list[str]
) -> DataFrame:
    """Explode each trial into frames 0 to ``last_frame``, resolving overlaps by lowest line number.

    Rows of ``coded_intervals`` span frames ``first`` to ``last``; uncovered frames get a null code.
    """
    filler_intervals = trials.withColumns(
        {
            "first": lit(0),
            "last": col("last_frame"),
            "line_no": lit(_LOWEST_LINE_PRIORITY),
        }
    )
    value_columns = ["code", "last_frame", "order_line", "target_side", "onset"]
    return explode_intervals_by_priority(
        union_by_name([coded_intervals, filler_intervals]),
        trial_keys,
        "frame",
        col("first"),
        col("last"),
        value_columns,
    )


def find_trial_count_mismatches(
    intervals: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return sessions whose log can't be matched to their order list because trial counts differ."""
    trial_counts = look_logs.count_session_trials(intervals, sessions, orders)
    return trial_counts.where("n_begun IS DISTINCT FROM n_expected").withColumn(
        "family", lit("frames")
    )


def _repair_boundaries(log_rows: DataFrame, trial_keys: list[str]) -> DataFrame:
    """Adjust begin and stop markers to cover the time before a trial's first look and after its last."""
    start, end = col("start_pos"), col("end_pos")
    looks_by_trial = log_rows.where(look_logs.is_look()).groupBy(*trial_keys)
    look_bounds = looks_by_trial.agg(
        (F.min(start) - 1).alias("before"), (F.max(end) + 1).alias("after")
    )
    adjusted_bounds = {
        "start_pos": recode("code", {look_logs.STOP_MARKER: col("after")}, start),
        "end_pos": recode(
            "code",
            {look_logs.BEGIN_MARKER: col("before"), look_logs.STOP_MARKER: start + 1},
            end,
        ),
    }
    repaired = log_rows.join(
        with_join_hint(look_bounds, log_rows), trial_keys, "left"
    ).withColumns(adjusted_bounds)
    return repaired.where(end > start).select(*log_rows.columns)


def log_looks(
    intervals: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Derive looks from frame logs, matching trials to the order list by position."""
    trial_keys = ["session_id", "trial_order"]
    trial_counts = look_logs.count_session_trials(intervals, sessions, orders)
    log_rows = materialize(
        look_logs.assign_log_trials(
            intervals, trial_counts.where("n_begun = n_expected")
        )
    )
    log_rows = _repair_boundaries(log_rows, trial_keys)
    onset = setting_or_default(
        sessions, "onset_ms", LOG_ONSET_FRAME * 1000, FRAME_RATE
    ).alias("onset")
    trials = materialize(
        log_rows.groupBy(*trial_keys)
        .agg(
            F.min("start_pos").alias("origin"),
            (F.max("end_pos") - F.min("start_pos")).alias("last_frame"),
        )
        .withColumn("trial_num", col("trial_order") + 1)
        .join(sessions.select("session_id", "order_id", onset), "session_id")
        .join(
            build_order_lookup(orders, "trial_num", "target_side"),
            ["order_id", "trial_num"],
        )
        .where(col("target_side").isin(*SIDES))
    )
    coded_intervals = log_rows.join(with_join_hint(trials), trial_keys).withColumns(
        {
            "first": col("start_pos") - col("origin"),
            "last": col("end_pos") - col("origin"),
        }
    )
    frame_start = col("frame") * 1000 - col("onset")
    frame_end = when(col("frame") < col("last_frame"), frame_start + 1000)
    looks = forward_fill_to_grid(
        _explode_coded_frames(coded_intervals, trials, trial_keys),
        frame_start,
        frame_end,
        FRAME_RATE,
        short=True,
    )
    aoi = side_to_aoi(recode("code", look_logs.LOOK_SIDES), col("target_side"))
    return looks.select(
        *trial_keys,
        "t_norm",
        "order_line",
        "target_side",
        coalesce(aoi, lit("missing")).alias("aoi"),
        (col("onset") / FRAME_RATE).alias("onset_ms"),
    )


def _get_marked_trials(
    intervals: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each session's first annotation of every listed stimulus, numbered in recording order."""
    stimulus_intervals = intervals.select(
        "session_id",
        col("code").alias("stimulus"),
        "line_no",
        col("start_pos").alias("origin"),
        col("end_pos").alias("finish"),
    )
    onset = setting_or_default(sessions, "onset_ms", TIER_ONSET_MS).alias("onset")
    trials = (
        first_per_key(stimulus_intervals, ["session_id", "stimulus"], ["line_no"])
        .drop("line_no")
        .join(sessions.select("session_id", "order_id", onset), "session_id")
        .join(
            build_order_lookup(orders, "stimulus", "target_side"),
            ["order_id", "stimulus"],
        )
        .where(col("target_side").isin(*SIDES) & (col("origin") <= col("finish")))
    )
    return number_rows(trials, "trial_order", ["origin", "stimulus"], ["session_id"])


def tier_looks(
    intervals: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Derive looks from the primary coder's tier, sampled at each video frame within a trial."""
    trial_keys = ["session_id", "trial_order", "stimulus"]
    step_ms = look_logs.TIER_STEP_MS
    sessions = sessions.where(col("primary_coder").isNotNull())
    trial_start = col("origin")
    trial_end = col("finish")
    trials = _get_marked_trials(intervals, sessions, orders)
    trials = materialize(
        trials.withColumn("last_frame", floor_div(trial_end - trial_start, step_ms))
    )
    coders = sessions.select("session_id", col("primary_coder").alias("tier"))
    primary_intervals = intervals.join(coders, ["session_id", "tier"], "left_semi")
    first_ms = col("start_pos")
    last_ms = col("end_pos") - 1
    hinted_trials = with_join_hint(trials)
    coded_intervals = join_overlapping(
        primary_intervals,
        (first_ms, last_ms),
        hinted_trials,
        (trial_start, trial_end),
        ["session_id"],
    )
    coded_intervals = coded_intervals.withColumns(
        {
            "first": ceil_div(greatest(first_ms, trial_start) - trial_start, step_ms),
            "last": floor_div(least(last_ms, trial_end) - trial_start, step_ms),
            "code": look_logs.tier_code(),
        }
    )
    frame_start = col("frame") * step_ms - col("onset")
    frame_end = when(col("frame") < col("last_frame"), frame_start + step_ms)
    looks = forward_fill_to_grid(
        _explode_coded_frames(coded_intervals, trials, trial_keys),
        frame_start,
        frame_end,
        short=True,
    )
    default_aoi = when(col("code").isNull(), "missing").otherwise("other")
    aoi = coalesce(
        side_to_aoi(recode("code", TIER_SIDES), col("target_side")), default_aoi
    )
    onset_ms = col("onset").alias("onset_ms")
    return looks.select(
        *trial_keys, "t_norm", "order_line", "target_side", aoi.alias("aoi"), onset_ms
    )


@releases_intermediates
def import_look_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import frame logs: number the trials, repair their boundaries, explode to frames and resample.

    Sessions with an unexpected trial count are quarantined in their study's ``set_aside`` table.
    """
    intervals, sessions, orders = read_tables(spark, data_dir, *INPUTS)
    sessions = filter_by_family(sessions, "frames")
    looks = log_looks(intervals, sessions, orders)
    set_aside = find_trial_count_mismatches(intervals, sessions, orders)
    looks = publish_sessions(looks, sessions, orders, out_dir, set_aside)
    return looks.select("session_id", "trial_order", "t_norm", "target_side", "aoi")


@releases_intermediates
def import_annotation_tiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import annotations: split the primary coder's tier into trials, swap sides and resample."""
    intervals, sessions, orders = read_tables(spark, data_dir, *INPUTS)
    sessions = filter_by_family(sessions, "tiers")
    looks = publish_sessions(
        tier_looks(intervals, sessions, orders), sessions, orders, out_dir
    )
    return looks.select("session_id", "stimulus", "t_norm", "target_side", "aoi")
