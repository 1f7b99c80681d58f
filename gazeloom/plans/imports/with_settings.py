"""Imports of studies that share a raw format but differ in word onset, screen size or citation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from gazeloom.functions.recode import recode
from gazeloom.plans.imports import exports, tracker
from gazeloom.plans.imports.common_tables import publish_studies
from gazeloom.plans.imports.families import build_families_delivery
from gazeloom.sources.logs import filter_by_family
from gazeloom.sources.settings import read_settings, with_settings
from gazeloom.sources.tables import read_table
from gazeloom.workspace import materialize, releases_intermediates

# Formats whose files don't record the word onset or the screen size.
CONFIGURABLE_FAMILIES = ("flags", "labels", "tiers", "frames", "messages")


def _resolve_screen_size(
    column_name: str, flags_default: int, messages_default: int
) -> Column:
    """Return the size used to score gaze. Video coding uses the setting, else the logged size."""
    configured = col("settings")[column_name]
    logged = col(column_name)
    default = recode(
        "family", {"flags": flags_default, "messages": messages_default}, logged
    )
    return when(col("family") == "labels", logged).otherwise(
        coalesce(configured, default)
    )


@releases_intermediates
def import_with_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import five formats with per-study onset, screen size, citation and picture mapping.

    Values missing from ``study_settings`` fall back to the defaults of the format's importer. The
    output tables record the values that were used.
    """
    settings = read_settings(spark, data_dir)
    sessions = filter_by_family(
        read_table(spark, data_dir, "lab_sessions"), *CONFIGURABLE_FAMILIES
    )
    screen_columns = {
        "screen_w": _resolve_screen_size(
            "screen_w", exports.FLAGS_SCREEN_WIDTH, tracker.SCREEN_WIDTH
        ),
        "screen_h": _resolve_screen_size(
            "screen_h", exports.FLAGS_SCREEN_HEIGHT, tracker.SCREEN_HEIGHT
        ),
    }
    sessions = materialize(
        with_settings(sessions.drop("notes"), settings).withColumns(screen_columns)
    )
    delivery = build_families_delivery(data_dir, sessions, CONFIGURABLE_FAMILIES)
    publish_studies(replace(delivery, settings=settings), sessions, out_dir)

    session_metadata = sessions.select("session_id", "study", "family").join(
        settings, "study", "left"
    )
    return delivery.looks.join(session_metadata, "session_id", "left").selectExpr(
        "session_id",
        "IF(family = 'tiers', stimulus, string(trial_order)) AS trial",
        "t_norm",
        "study",
        "family",
        "shortcite",
        "IF(family = 'messages', NULL, aoi) AS aoi",
        "on_target",
    )
