"""Import gaze samples already labelled by the lab's own software."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when

from gazeloom.functions.arithmetic import nan_to_null
from gazeloom.functions.parsing import parse_flag
from gazeloom.functions.recode import recode
from gazeloom.operators.numbering import number_rows
from gazeloom.operators.resample import resample_previous
from gazeloom.plans.imports.common_tables import publish_sessions
from gazeloom.sources.logs import filter_by_family, build_order_lookup
from gazeloom.sources.settings import setting_or_default
from gazeloom.sources.tables import read_tables
from gazeloom.workspace import materialize, releases_intermediates

INPUTS = ("gaze_exports", "lab_sessions", "trial_orders")

# "flags" format: default word onset within each trial and screen size, for studies without settings.
FLAGS_ONSET_MS = 5400
FLAGS_SCREEN_WIDTH = 1920
FLAGS_SCREEN_HEIGHT = 1200

# "hits" format: gaze event types that indicate valid tracking.
TRACKED_EVENTS = ("Fixation", "Saccade")

# "labels" format: default word onset (study settings override it) and the label-to-AOI mapping.
LABELS_ONSET_MS = 1015.93
LABEL_AOIS = {"Target": "target", "Distractor": "distractor", "tracked": "other"}
UNKNOWN_LABEL = "none_of"

# "steps" format: away and transition looks map to an AOI by label, all others by accuracy code.
STEP_LABEL_AOIS = {"A": "missing", "T": "other"}
STEP_HIT_AOIS = {"0": "distractor", "1": "target"}


def _get_session_trials(
    samples: DataFrame,
    trial_keys: Sequence[str],
    sessions: DataFrame,
    **settings: Column,
) -> DataFrame:
    """Return one row per trial in ``sessions``, with its minimum clock value as ``start``.

    Lookups are joined to this small table so that the samples only need a single join.
    """
    session_columns = ("session_id", "order_id", "screen_w", "screen_h", "sample_rate")
    session_metadata = sessions.withColumns(settings).select(
        *session_columns, *settings
    )
    return (
        samples.groupBy(*trial_keys)
        .agg(F.min("clock").alias("start"))
        .join(session_metadata, "session_id")
    )


def _join_trial_orders(trials: DataFrame, orders: DataFrame) -> DataFrame:
    order_lookup = build_order_lookup(
        orders, "trial_num", "target_side", "condition_name"
    )
    order_lookup = order_lookup.withColumnRenamed("trial_num", "trial_no")
    return trials.join(order_lookup, ["order_id", "trial_no"], "left")


def flag_looks(exports: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive looks from target and distractor flags; unflagged on-screen gaze maps to ``other``."""
    trial_keys = ["session_id", "trial_no"]
    samples = exports.where("trial_no IS NOT NULL AND clock IS NOT NULL")
    trials = _get_session_trials(
        samples,
        trial_keys,
        sessions,
        onset_ms=setting_or_default(sessions, "onset_ms", FLAGS_ONSET_MS),
        width=setting_or_default(sessions, "screen_w", FLAGS_SCREEN_WIDTH),
        height=setting_or_default(sessions, "screen_h", FLAGS_SCREEN_HEIGHT),
    )
    trials = materialize(_join_trial_orders(trials, orders))
    x = nan_to_null("gaze_x")
    y = nan_to_null("gaze_y")
    aoi = (
        when(col("target_hit") == "1", "target")
        .when(col("distractor_hit") == "1", "distractor")
        .when(x.between(0, col("width")) & y.between(0, col("height")), "other")
        .otherwise("missing")
    )
    looks = resample_previous(
        samples.join(trials, trial_keys).withColumns({"x": x, "y": y, "aoi": aoi}),
        trial_keys,
        col("clock") - col("start") - col("onset_ms"),
        ["x", "y", "aoi", "order_line", "target_side", "condition_name", "onset_ms"],
    )
    return looks.withColumn("trial_order", col("trial_no"))


def hit_looks(exports: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive looks from AOI hits. Each image is a trial, and its name encodes the target and side."""
    trial_keys = ["session_id", "media_name"]
    samples = exports.where("clock IS NOT NULL")
    order_lookup = build_order_lookup(orders, "stimulus", "onset_ms").withColumnRenamed(
        "stimulus", "media_name"
    )
    trials = (
        _get_session_trials(samples, trial_keys, sessions)
        .join(order_lookup, ["order_id", "media_name"])
        .where("onset_ms IS NOT NULL")
    )
    trials = number_rows(trials, "trial_order", ["start", "media_name"], ["session_id"])
    target_hit = parse_flag(col("target_hit"))
    distractor_hit = parse_flag(col("distractor_hit"))
    aoi = (
        when(target_hit & ~distractor_hit, "target")
        .when(distractor_hit & ~target_hit, "distractor")
        .when(col("gaze_type").isin(*TRACKED_EVENTS), "other")
        .otherwise("missing")
    )
    looks = resample_previous(
        samples.join(materialize(trials), trial_keys).withColumn("aoi", aoi),
        trial_keys,
        col("clock") - col("start") - col("onset_ms"),
        ["trial_order", "aoi", "order_line", "onset_ms"],
    )
    media_name = col("media_name")
    side = when(media_name.contains("right"), "right").when(
        media_name.contains("left"), "left"
    )
    return looks.withColumns(
        {"target": substring_index(media_name, "_", 1), "target_side": side}
    )


def label_looks(
    exports: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Derive looks from labelled samples with coordinates normalized to the screen size."""
    trial_keys = ["session_id", "block_no", "trial_no"]
    samples = exports.where(
        "block_no IS NOT NULL AND trial_no IS NOT NULL AND clock IS NOT NULL"
    )
    ticks_per_ms = 100
    onset = setting_or_default(
        sessions, "onset_ms", round(LABELS_ONSET_MS * ticks_per_ms), ticks_per_ms
    )
    trials = _get_session_trials(samples, trial_keys, sessions, onset=onset)
    trials = number_rows(
        trials, "trial_order", ["block_no", "trial_no"], ["session_id"], start=1
    )
    default_aoi = when(col("look_label").isNull(), "missing").otherwise(UNKNOWN_LABEL)
    labelled_samples = samples.join(materialize(trials), trial_keys).withColumns(
        {
            "x": nan_to_null("gaze_x") * col("screen_w"),
            "y": nan_to_null("gaze_y") * col("screen_h"),
            "aoi": recode("look_label", LABEL_AOIS, default_aoi),
            "stimulus": col("media_name"),
        }
    )
    looks = resample_previous(
        labelled_samples,
        trial_keys,
        (col("clock") - col("start")) * ticks_per_ms - col("onset"),
        ["trial_order", "x", "y", "aoi", "order_id", "stimulus", "onset"],
        ticks_per_ms,
    )
    order_lookup = build_order_lookup(
        orders, "stimulus", "target_side", "condition_name"
    )
    looks = looks.join(order_lookup, ["order_id", "stimulus"], "left")
    return looks.withColumns(
        {
            "trial_order": col("trial_order").cast("int"),
            "onset_ms": col("onset") / ticks_per_ms,
        }
    )


def step_looks(exports: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive looks from samples indexed by step, where step 1 is the word onset."""
    trial_keys = ["session_id", "trial_no"]
    samples = exports.where("trial_no IS NOT NULL AND clock IS NOT NULL")
    trials = _get_session_trials(samples, trial_keys, sessions.where("sample_rate > 0"))
    trials = materialize(_join_trial_orders(trials, orders))
    aoi = recode(
        "look_label", STEP_LABEL_AOIS, recode("target_hit", STEP_HIT_AOIS, "missing")
    )
    looks = resample_previous(
        samples.join(trials, trial_keys).withColumn("aoi", aoi),
        trial_keys,
        (col("clock") - 1) * 1000,
        ["aoi", "order_line", "target_side", "condition_name", "start", "sample_rate"],
        ticks_per_ms=col("sample_rate"),
    )
    onset_ms = (1 - col("start")) * 1000 / col("sample_rate")
    return looks.withColumns({"trial_order": col("trial_no"), "onset_ms": onset_ms})


@releases_intermediates
def import_flagged_gaze(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import samples with look flags and pixel coordinates."""
    exports, sessions, orders = read_tables(spark, data_dir, *INPUTS)
    sessions = filter_by_family(sessions, "flags")
    looks = publish_sessions(
        flag_looks(exports, sessions, orders), sessions, orders, out_dir
    )
    return looks.select(
        "session_id",
        "trial_no",
        "t_norm",
        "target_side",
        "condition_name",
        "x",
        "y",
        "aoi",
    )


@releases_intermediates
def import_gaze_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import samples with AOI hits and a gaze event type, timestamped on one continuous clock."""
    exports, sessions, orders = read_tables(spark, data_dir, *INPUTS)
    sessions = filter_by_family(sessions, "hits")
    looks = publish_sessions(
        hit_looks(exports, sessions, orders), sessions, orders, out_dir
    )
    return looks.select(
        "session_id", "media_name", "t_norm", "target", "target_side", "aoi"
    )


@releases_intermediates
def import_labelled_gaze(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import labelled samples, numbering trials across blocks and scaling gaze to pixels.

    Unknown labels map to ``none_of``, which validation reports as an ``aoi`` domain violation.
    """
    exports, sessions, orders = read_tables(spark, data_dir, *INPUTS)
    sessions = filter_by_family(sessions, "labels")
    looks = publish_sessions(
        label_looks(exports, sessions, orders), sessions, orders, out_dir
    )
    keys = ("session_id", "trial_order", "t_norm")
    return looks.select(
        *keys, "block_no", "trial_no", "condition_name", "x", "y", "aoi"
    )


@releases_intermediates
def import_step_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import preprocessed looks that are indexed by sample and already aligned to word onset."""
    exports, sessions, orders = read_tables(spark, data_dir, *INPUTS)
    sessions = filter_by_family(sessions, "steps")
    looks = publish_sessions(
        step_looks(exports, sessions, orders), sessions, orders, out_dir
    )
    return looks.select(
        "session_id", "trial_no", "t_norm", "target_side", "condition_name", "aoi"
    )
