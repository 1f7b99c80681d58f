"""Imports of raw binocular tracker samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from gazeloom.functions import gaze
from gazeloom.functions.arithmetic import nearest_div
from gazeloom.functions.parsing import parse_number
from gazeloom.operators.as_of import join_as_of
from gazeloom.operators.joins import with_join_hint
from gazeloom.operators.numbering import number_rows
from gazeloom.operators.pieces import join_segments, build_line_segments
from gazeloom.operators.resample import resample_previous
from gazeloom.operators.series import Series
from gazeloom.plans.imports.common_tables import publish_sessions
from gazeloom.schemas import AOI_BOUND_COLUMNS, SIDES
from gazeloom.sources.logs import (
    filter_by_family,
    build_order_lookup,
    filter_by_sessions,
)
from gazeloom.sources.settings import setting_or_default
from gazeloom.sources.tables import read_tables
from gazeloom.workspace import materialize, releases_intermediates

INPUTS = ("tracker_samples", "lab_sessions", "trial_orders")
US_PER_MS = 1000

# Messages are sorted in blocks of 2**30 microseconds (about 18 minutes).
MESSAGE_BLOCK_BITS = 30

# Default screen size for message studies without settings, and the distance from the midline that
# gaze must exceed to be assigned to a side.
SCREEN_WIDTH = 1680
SCREEN_HEIGHT = 1050
MIDDLE_MARGIN = 200

# In message studies, slides whose name matches this pattern are not test trials.
NON_TRIAL_SLIDES = "practice|pos|neg"


def tracker_looks(
    samples: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build looks from stimulus-labelled samples. Each consecutive run of a stimulus is a trial."""
    trial_keys = ["session_id", "trial_order"]
    trial_samples = samples.where(gaze.is_trial_sample() & col("time_us").isNotNull())
    segments = build_line_segments(
        trial_samples, ["session_id"], ["stimulus"], F.min("time_us").alias("least_us")
    )
    series = Series.of(
        filter_by_sessions(sessions, segments), ["session_id"], "first_line"
    )
    segments = materialize(series.number_runs("trial_order", "stimulus").rows)
    order_lookup = build_order_lookup(
        orders, "stimulus", "target_side", "onset_ms", *AOI_BOUND_COLUMNS
    )
    trials = (
        segments.groupBy(*trial_keys, "stimulus")
        .agg(F.min("least_us").alias("start_us"))
        .join(
            sessions.select("session_id", "order_id", "screen_w", "screen_h"),
            "session_id",
        )
        .join(order_lookup, ["order_id", "stimulus"])
        .where(col("onset_ms").isNotNull() & col("target_side").isin(*SIDES))
    )
    scoring_columns = ["order_line", "target_side", "onset_ms"]
    trial_columns = [
        "trial_order",
        "start_us",
        "screen_w",
        "screen_h",
        *scoring_columns,
        *AOI_BOUND_COLUMNS,
    ]
    labelled_samples = (
        join_segments(
            trial_samples,
            segments.join(with_join_hint(trials, segments), trial_keys),
            ["session_id"],
            trial_columns,
        )
        .withColumns(gaze.gaze_position())
        .withColumn(
            "aoi", gaze.classify_region_aoi(col("x"), col("y"), col("target_side"))
        )
    )
    time_from_onset_ms = nearest_div(col("time_us") - col("start_us"), US_PER_MS) - col(
        "onset_ms"
    )
    looks = resample_previous(
        labelled_samples,
        trial_keys,
        time_from_onset_ms,
        ["stimulus", "x", "y", "aoi", *scoring_columns],
    )
    return looks.withColumn("trial_order", col("trial_order").cast("int"))


def message_looks(
    samples: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build looks from samples, taking each sample's stimulus from the latest preceding message."""
    sessions = sessions.where(col("exclude_flag") == 0).select(
        "session_id",
        "order_id",
        setting_or_default(sessions, "screen_w", SCREEN_WIDTH).alias("width"),
        setting_or_default(sessions, "screen_h", SCREEN_HEIGHT).alias("height"),
    )
    slide_samples = _with_slides(
        filter_by_sessions(sessions, samples.where("time_us IS NOT NULL"))
    )
    trials = materialize(_map_slides_to_trials(slide_samples, sessions, orders))
    time_from_onset_us = (
        col("time_us") - col("start_us") - col("onset_ms").cast("bigint") * US_PER_MS
    )
    looks = resample_previous(
        slide_samples.join(
            with_join_hint(trials, hashed=True),
            ["session_id", "message_us", "stimulus"],
        ),
        ["session_id", "trial_order"],
        time_from_onset_us,
        [
            "stimulus",
            "x",
            "y",
            "order_line",
            "target_side",
            "onset_ms",
            "width",
            "height",
        ],
        ticks_per_ms=US_PER_MS,
    )
    x, y, width, height = map(col, ("x", "y", "width", "height"))
    looks = looks.withColumns(
        {"x": when(x.between(1, width), x), "y": when(y.between(1, height), height - y)}
    )
    midline = width / 2
    x_toward_target = when(col("target_side") == "left", width - x).otherwise(x)
    on_target = x_toward_target > midline + MIDDLE_MARGIN
    aoi = (
        when(x.isNull(), "missing")
        .when(on_target, "target")
        .when(x_toward_target < midline - MIDDLE_MARGIN, "distractor")
        .otherwise("other")
    )
    return looks.withColumns(
        {
            "trial_order": col("trial_order").cast("int"),
            "on_target": on_target,
            "aoi": aoi,
        }
    )


def _with_slides(df: DataFrame) -> DataFrame:
    """Return the samples recorded during a slide, with its file name and message timestamp."""
    derived_columns = {
        "x": (parse_number("l_por_x") + col("r_por_x")) / 2,
        "y": (col("l_por_y") + col("r_por_y")) / 2,
        "text": gaze.message_text(),
    }
    timestamp_keys = ("session_id", "time_us")
    df = materialize(
        df.withColumns(derived_columns).select(
            *timestamp_keys, "line_no", "row_type", *derived_columns
        )
    )
    messages = (
        df.where(col("row_type") == "MSG")
        .groupBy(*timestamp_keys)
        .agg(max_by("text", "line_no").alias("stimulus"))
        .withColumn("message_us", col("time_us"))
    )
    labelled_samples = join_as_of(
        df.where(gaze.is_sample()), messages, ["session_id"], "time_us"
    )
    return labelled_samples.where(col("stimulus").contains("."))


def _map_slides_to_trials(
    slide_samples: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Map each test slide message to its trial. Consecutive repeats belong to the same trial."""
    presentations = slide_samples.groupBy("session_id", "message_us", "stimulus")
    presentations = materialize(presentations.agg(F.min("time_us").alias("least_us")))
    series = Series.of(presentations, ["session_id"], "message_us", MESSAGE_BLOCK_BITS)
    runs = series.number_runs("run", "stimulus").rows
    stimulus = col("stimulus")
    test_slides = materialize(
        runs.where(stimulus.contains("item") & ~stimulus.rlike(NON_TRIAL_SLIDES))
    )
    # A negative sentence describes the picture without the item, which flips the target side.
    is_positive = col("condition_name").eqNullSafe("positive")
    target_side = when(stimulus.contains("itemL") == is_positive, "left").otherwise(
        "right"
    )
    order_lookup = build_order_lookup(orders, "stimulus", "condition_name", "onset_ms")
    trials = (
        test_slides.groupBy("session_id", "run", "stimulus")
        .agg(F.min("least_us").alias("start_us"))
        .join(sessions, "session_id")
        .join(order_lookup, ["order_id", "stimulus"])
        .where(col("onset_ms").isNotNull())
        .withColumn("target_side", target_side)
    )
    numbered_trials = number_rows(
        trials, "trial_order", ["run"], ["session_id"], start=1
    )
    return test_slides.join(
        with_join_hint(numbered_trials, test_slides), ["session_id", "run", "stimulus"]
    )


@releases_intermediates
def import_tracker_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import raw samples: combine both eyes, segment trials, classify AOIs, align and resample."""
    samples, sessions, orders = read_tables(spark, data_dir, *INPUTS)
    sessions = filter_by_family(sessions, "tracker")
    looks = publish_sessions(
        tracker_looks(samples, sessions, orders), sessions, orders, out_dir
    )
    return looks.select(
        "session_id", "trial_order", "t_norm", "stimulus", "x", "y", "aoi"
    )


@releases_intermediates
def import_message_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import recordings that log slide names in message rows, scoring gaze by screen half."""
    samples, sessions, orders = read_tables(spark, data_dir, *INPUTS)
    sessions = filter_by_family(sessions, "messages")
    looks = publish_sessions(
        message_looks(samples, sessions, orders), sessions, orders, out_dir
    )
    return looks.select(
        "session_id",
        "trial_order",
        "t_norm",
        "stimulus",
        "target_side",
        "x",
        "on_target",
    )
