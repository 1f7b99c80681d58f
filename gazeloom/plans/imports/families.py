"""Import sessions from multiple raw formats in a single batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gazeloom.operators.reshape import union_by_name
from gazeloom.plans.imports import exports, intervals, tracker
from gazeloom.plans.imports.delivery import (
    LOOK_COLUMNS,
    Delivery,
    build_session_delivery,
)
from gazeloom.session import run_concurrently
from gazeloom.sources.logs import filter_by_family
from gazeloom.sources.tables import read_table
from gazeloom.workspace import materialize, releases_intermediates

# Raw format -> (source table, function that transforms its rows into looks).
SESSION_FAMILIES = {
    "tracker": ("tracker_samples", tracker.tracker_looks),
    "messages": ("tracker_samples", tracker.message_looks),
    "frames": ("look_intervals", intervals.log_looks),
    "tiers": ("look_intervals", intervals.tier_looks),
    "flags": ("gaze_exports", exports.flag_looks),
    "hits": ("gaze_exports", exports.hit_looks),
    "labels": ("gaze_exports", exports.label_looks),
    "steps": ("gaze_exports", exports.step_looks),
}


def build_families_delivery(
    data_dir: str, sessions: DataFrame, families: Sequence[str]
) -> Delivery:
    """Build each format's looks and union them into one delivery, so IDs are assigned only once."""
    spark = sessions.sparkSession
    orders = read_table(spark, data_dir, "trial_orders")

    @releases_intermediates
    def build_family_looks(family: str) -> DataFrame:
        table_name, transform = SESSION_FAMILIES[family]
        looks = transform(
            read_table(spark, data_dir, table_name),
            filter_by_family(sessions, family),
            orders,
        )
        columns = (name for name in looks.columns if name in LOOK_COLUMNS)
        return materialize(
            looks.selectExpr(*columns, f"{'x' in looks.columns} AS has_position")
        )

    set_aside = None
    if "frames" in families:
        logs = read_table(spark, data_dir, "look_intervals")
        set_aside = intervals.find_trial_count_mismatches(
            logs, filter_by_family(sessions, "frames"), orders
        )
    looks = union_by_name(run_concurrently(spark, build_family_looks, families))
    return build_session_delivery(looks, sessions, orders, set_aside)
