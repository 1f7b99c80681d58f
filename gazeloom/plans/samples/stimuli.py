"""Jobs that match recorded stimuli to trial lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from gazeloom.functions import gaze
from gazeloom.functions.text import split_part
from gazeloom.operators.aggregates import count_distinct_integers, first_per_key
from gazeloom.schemas import SIDES
from gazeloom.sources.logs import filter_by_family, build_order_lookup
from gazeloom.sources.tables import read_tables
from gazeloom.workspace import materialize, releases_intermediates


def _read_tracker_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    samples, sessions, orders = read_tables(
        spark, data_dir, "tracker_samples", "lab_sessions", "trial_orders"
    )
    tracker_sessions = filter_by_family(sessions, "tracker")
    return (
        samples,
        tracker_sessions.select(
            "session_id", "study", "order_id", "screen_w", "screen_h"
        ),
        orders,
    )


@releases_intermediates
def label_named_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample with the named bounding box containing it, using the last if several do."""
    samples, sessions, orders = _read_tracker_tables(spark, data_dir)
    samples = samples.where(gaze.is_sample())
    join_keys = ["session_id", "stimulus"]
    layouts = materialize(
        samples.select(*join_keys)
        .distinct()
        .join(sessions, "session_id")
        .join(build_order_lookup(orders, "stimulus", "boxes"), ["order_id", "stimulus"])
        .select(*join_keys, "screen_w", "screen_h", "boxes")
    )
    labelled = (
        samples.join(layouts, join_keys)
        .withColumns(gaze.gaze_position(keep=gaze.off_the_border))
        .withColumn("roi", gaze.topmost_box(col("x"), col("y"), col("boxes")))
        .select("session_id", "line_no", "stimulus", "x", "y", "roi")
    )
    return labelled.distinct()


def infer_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each session's trial list from its first stimulus and check it against the log."""
    samples, sessions, orders = _read_tracker_tables(spark, data_dir)
    join_keys = ["study", "first_stimulus"]
    by_stimulus = samples.where(gaze.is_trial_sample()).groupBy(
        "session_id", "stimulus"
    )
    first_stimuli = by_stimulus.agg(F.min("line_no").alias("line_no")).groupBy(
        "session_id"
    )
    first_stimuli = first_stimuli.agg(
        min_by("stimulus", "line_no").alias("first_stimulus")
    )
    order_lines = orders.where("stimulus IS NOT NULL").select(
        "order_id", "line_no", "study", col("stimulus").alias("first_stimulus")
    )
    first_order_lines = first_per_key(order_lines, ["order_id"], ["line_no"])
    candidates = first_order_lines.groupBy(*join_keys).agg(
        count("*").alias("n"), F.min("order_id").alias("candidate")
    )
    joined = (
        first_stimuli.join(sessions, "session_id")
        .join(candidates, join_keys, "left")
        .join(first_order_lines, ["order_id", *join_keys], "left")
    )
    return joined.select(
        "session_id",
        "first_stimulus",
        zeroifnull("n").alias("n_candidates"),
        when(col("n") == 1, col("candidate")).alias("inferred_order_id"),
        when(col("order_id").isNotNull(), col("line_no").isNotNull()).alias("agrees"),
    )


@releases_intermediates
def match_trials_by_picture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each recorded image pair to a trial by target image, preferring left over right."""
    samples, sessions, orders = _read_tracker_tables(spark, data_dir)
    trial_samples = samples.where(gaze.is_trial_sample())
    stem = regexp_replace("stimulus", r"\.jpg\z", "")
    image_pairs = (
        count_distinct_integers(
            trial_samples, ["session_id", "stimulus"], "line_no", "n_samples"
        )
        .join(sessions, "session_id")
        .withColumns(
            {
                "left_pic": split_part(stem, "_", 1),
                "right_pic": split_part(stem, "_", 2),
            }
        )
    )
    trial = struct("target_side", "trial_num", "condition_name")
    for side in SIDES:
        targets = orders.where(col("target_side") == side)
        targets = targets.withColumnRenamed(f"{side}_image", f"{side}_pic")
        lookup = build_order_lookup(
            targets, f"{side}_pic", trial.alias(f"{side}_trial")
        )
        image_pairs = image_pairs.join(
            lookup.drop("order_line"), ["order_id", f"{side}_pic"], "left"
        )
    return image_pairs.withColumn(
        "trial", coalesce("left_trial", "right_trial")
    ).select("session_id", "stimulus", "left_pic", "right_pic", "trial.*", "n_samples")
