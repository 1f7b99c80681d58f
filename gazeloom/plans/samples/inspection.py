"""Sanity checks for tracker studies before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gazeloom.functions.recode import look_score
from gazeloom.operators.aggregates import mean_of_means
from gazeloom.plans.imports import tracker
from gazeloom.sources.logs import filter_by_family, build_order_lookup
from gazeloom.sources.tables import read_tables
from gazeloom.workspace import releases_intermediates


@releases_intermediates
def tracker_timecourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy over time by study and condition from the included sessions' raw samples.

    A curve that does not rise after word onset suggests an incorrect onset, target side or image
    bounding box.
    """
    samples, sessions, orders = read_tables(spark, data_dir, *tracker.INPUTS)
    sessions = filter_by_family(sessions, "tracker").where(col("exclude_flag") == 0)
    looks = (
        tracker.tracker_looks(samples, sessions, orders)
        .select("session_id", "stimulus", "t_norm", look_score("aoi").alias("score"))
        .join(sessions, "session_id")
        .join(
            build_order_lookup(orders, "stimulus", "condition_name"),
            ["order_id", "stimulus"],
        )
    )
    group_cols = ["study", "condition_name", "t_norm"]
    return mean_of_means(looks, group_cols, ["session_id"], "score", "accuracy")
