"""Sample timing jobs: message forward fill, binning, sample rate estimation and interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, struct, when

from gazeloom.functions import gaze
from gazeloom.functions.arithmetic import nan_to_null, nearest_div
from gazeloom.operators.alignment import zero_timestamps
from gazeloom.operators.numbering import number_rows
from gazeloom.operators.pieces import join_segments, build_line_segments
from gazeloom.operators.resample import resample_linear
from gazeloom.operators.series import Series
from gazeloom.sources.logs import filter_by_family, filter_by_sessions
from gazeloom.sources.tables import read_table, read_tables
from gazeloom.workspace import materialize, releases_intermediates

US_PER_SECOND = 1_000_000


@releases_intermediates
def fill_messages_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill messages onto samples in file order, with the time since the message changed."""
    session_keys = ["session_id"]
    run_keys = ["session_id", "run_no"]
    tracker_rows = read_table(spark, data_dir, "tracker_samples")
    lines = tracker_rows.where(gaze.is_sample() | gaze.is_message()).withColumns(
        {"is_sample": gaze.is_sample(), "message": gaze.message_text()}
    )
    segments = build_line_segments(
        lines, session_keys, ["is_sample", "message"], F.min("time_us").alias("least")
    )
    filled = Series.of(segments, session_keys, "first_line").fill_down("message")
    segments = materialize(
        filled.where("is_sample").number_runs("run_no", "message").rows
    )
    segments = segments.join(
        segments.groupBy(*run_keys).agg(F.min("least").alias("start_us")),
        run_keys,
        "left",
    )
    samples = tracker_rows.where(gaze.is_sample()).select(
        "session_id", "line_no", "time_us"
    )
    joined = join_segments(
        samples, segments, session_keys, ["message", "run_no", "start_us"], once=True
    )
    return joined.selectExpr(
        "session_id", "line_no", "message", "run_no", "time_us - start_us AS t_us"
    )


def _build_stimulus_runs(trial_samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the sessions' line segments with run time bounds, offset in the run and ``tr_num``."""
    session_keys = ["session_id"]
    run_keys = ["session_id", "run"]
    time_bounds = F.min("time_us").alias("opening"), F.max("time_us").alias("closing")
    segments = build_line_segments(
        trial_samples, session_keys, ["stimulus"], *time_bounds
    )
    series = Series.of(
        filter_by_sessions(sessions, segments), session_keys, "first_line"
    )
    running_counts = (
        series.number_runs("run", "stimulus").running_sum(so_far=col("n_lines")).rows
    )
    segments = materialize(
        running_counts.withColumn("n_before", col("so_far") - col("n_lines"))
    )
    runs = segments.groupBy(*run_keys).agg(
        F.min("opening").alias("start_us"),
        F.max("closing").alias("end_us"),
        F.min("n_before").alias("n_before_run"),
    )
    # Segments never interleave, so their first line numbers are enough to break timestamp ties.
    first_shown = F.min(struct("opening", "first_line")).alias("first_shown")
    first_occurrences = segments.groupBy("session_id", "stimulus").agg(first_shown)
    stimuli = number_rows(
        first_occurrences, "tr_num", ["first_shown"], session_keys, start=1
    )
    joined = segments.join(runs, run_keys, "left").join(
        stimuli, ["session_id", "stimulus"], "left"
    )
    return joined.withColumn("run_index", col("n_before") - col("n_before_run"))


@releases_intermediates
def bin_stimulus_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign jittered samples to evenly spaced bins and number stimuli by first occurrence.

    ``sample_no`` is derived from the timestamp and ``time_bin`` from the position in the run, so
    they diverge where samples were dropped. ``bin_ms`` is null for bins after the run's last sample.
    """
    samples, sessions = read_tables(spark, data_dir, "tracker_samples", "lab_sessions")
    rates = filter_by_family(sessions, "tracker").where("sample_rate > 0")
    rates = rates.select("session_id", "sample_rate")
    trial_samples = samples.where(gaze.is_trial_sample() & col("time_us").isNotNull())
    trial_samples = trial_samples.select("session_id", "line_no", "time_us", "stimulus")
    segments = _build_stimulus_runs(trial_samples, rates).join(rates, "session_id")
    segment_cols = ["tr_num", "start_us", "end_us", "run_index", "sample_rate"]
    rate = col("sample_rate").cast("bigint")
    start_us = col("start_us")
    bin_index = col("run_index") + col("piece_index")
    bin_ms = bin_index * nearest_div(lit(1000), rate)
    return join_segments(
        trial_samples, segments, ["session_id"], segment_cols, once=True
    ).select(
        "session_id",
        "line_no",
        "stimulus",
        col("tr_num").cast("int"),
        nearest_div((col("time_us") - start_us) * rate, US_PER_SECOND).alias(
            "sample_no"
        ),
        (bin_index + 1).alias("time_bin"),
        when(bin_ms * 1000 <= col("end_us") - start_us, bin_ms).alias("bin_ms"),
    )


def approx_sample_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each session's sample rate from its timestamps and report it with the logged rate.

    The median gap comes from a mergeable sketch and is within 0.1% of the middle rank.
    """
    samples, sessions = read_tables(spark, data_dir, "tracker_samples", "lab_sessions")
    timestamps = samples.where(gaze.is_sample() & col("time_us").isNotNull())
    timestamps = timestamps.select("session_id", "line_no", "time_us").distinct()
    gap_stats = (
        Series.of(timestamps, ["session_id"], "line_no")
        .previous("before_us", "time_us")
        .withColumn("gap", col("time_us") - col("before_us"))
        .where("gap > 0")
        .groupBy("session_id")
        .agg(
            count("*").alias("n_gaps"),
            percentile_approx("gap", 0.5, accuracy=1000).alias("median_gap_us"),
        )
    )
    return gap_stats.join(sessions, "session_id", "left").select(
        "session_id",
        "n_gaps",
        col("sample_rate").alias("logged_rate"),
        "median_gap_us",
        (US_PER_SECOND / col("median_gap_us")).alias("estimated_rate"),
    )


def resample_gaze_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly resample each trial's gaze to 25 ms steps, never interpolating over lost samples."""
    exports, sessions = read_tables(spark, data_dir, "gaze_exports", "lab_sessions")
    # block_no is null in studies without blocks; wrapping it in a struct makes the key null-safe.
    trial_key = struct("block_no", "trial_no").alias("trial")
    samples = exports.where("trial_no IS NOT NULL AND clock IS NOT NULL").select(
        "session_id",
        trial_key,
        "line_no",
        "clock",
        nan_to_null("gaze_x").alias("x"),
        nan_to_null("gaze_y").alias("y"),
    )
    group_cols = ["session_id", "trial"]
    sessions_with_positions = filter_by_family(sessions, "flags", "labels").select(
        "session_id"
    )
    zeroed = zero_timestamps(samples, group_cols, "clock", only=sessions_with_positions)
    resampled = resample_linear(zeroed, group_cols, col("t_zeroed"), ["x", "y"])
    return resampled.select("session_id", "trial.*", col("t_norm").alias("t"), "x", "y")
