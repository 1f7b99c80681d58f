"""Intermediate representation produced by every import: looks and their trial metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, min_by, struct

from gazeloom.functions.recode import select_by_side
from gazeloom.functions.text import normalize_image_name, spoken_phrase
from gazeloom.operators.joins import with_join_hint
from gazeloom.schemas import AOI_BOUND_COLUMNS
from gazeloom.sources.logs import administration_columns, subject_columns

# Composite key of a trial presented to one subject: its session or sheet ID and its number within it.
SOURCE_TRIAL_KEYS = ("source_id", "source_trial")

# Columns of a session's looks. The first seven are required for every format; the rest are optional.
LOOK_COLUMNS = (
    *(
        "session_id",
        "trial_order",
        "t_norm",
        "aoi",
        "order_line",
        "target_side",
        "onset_ms",
    ),
    *("x", "y", "stimulus", "on_target"),
)

# Schema of the source trial metadata. Trials from the same administration share a ``visit`` value.
TRIAL_COLUMNS = {
    "study": "string",
    "source_id": "bigint",
    "source_trial": "bigint",
    "visit": "string",
    "first_t": "bigint",
    "n_timepoints": "bigint",
    "n_positions": "bigint",
    "lab_subject_id": "string",
    "sex": "string",
    "native_language": "string",
    "age": "double",
    "lab_age": "double",
    "lab_age_units": "string",
    "monitor_size_x": "double",
    "monitor_size_y": "double",
    "sample_rate": "double",
    "tracker": "string",
    "coding_method": "string",
    "trial_order": "int",
    "lab_trial_id": "string",
    "condition_name": "string",
    "full_phrase": "string",
    "full_phrase_language": "string",
    "point_of_disambiguation": "double",
    "target_side": "string",
    "target_image": "string",
    "target_label": "string",
    "distractor_image": "string",
    "distractor_label": "string",
    **dict.fromkeys(AOI_BOUND_COLUMNS, "int"),
}


@dataclass(frozen=True)
class Delivery:
    """Imported data for one or more studies, before surrogate keys are assigned.

    ``looks`` has the ``SOURCE_TRIAL_KEYS`` columns, ``t_norm``, ``aoi`` and, for formats with
    coordinates, ``x`` and ``y``; timepoints within a trial are contiguous. ``trials`` has one row
    per source trial, with the subset of ``TRIAL_COLUMNS`` that the format provides. ``set_aside``
    lists, by study, the quarantined sessions that need manual review before import. ``settings``
    holds each study's citations and image metadata.
    """

    looks: DataFrame
    trials: DataFrame
    set_aside: DataFrame | None = None
    settings: DataFrame | None = None

    @property
    def has_positions(self) -> bool:
        """Whether the looks include screen coordinates."""
        return "x" in self.looks.columns


def build_session_delivery(
    looks: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    set_aside: DataFrame | None = None,
) -> Delivery:
    """Build a delivery by aggregating looks per trial and joining session and order metadata.

    In addition to the session ID, ``trial_order`` and times, ``looks`` must include the ``target_side``
    and ``onset_ms`` used for scoring, and the trial's ``order_line`` in its order list. When formats
    with and without coordinates are mixed, ``has_position`` flags rows from formats that have them.
    """
    trial_keys = ("session_id", "trial_order")
    scoring_columns = ("order_line", "target_side", "onset_ms")
    has_mixed_formats = "has_position" in looks.columns
    has_position = (
        col("has_position") if has_mixed_formats else lit("x" in looks.columns)
    )
    segment_stats = looks.groupBy(*trial_keys, *scoring_columns).agg(
        F.min("t_norm").alias("t"),
        count("*").alias("n"),
        count_if(has_position).alias("n_xy"),
    )
    scoring_sort_key = struct(col("order_line").isNull(), "t")
    trial_stats = segment_stats.groupBy(*trial_keys).agg(
        F.min("t").alias("first_t"),
        F.sum("n").alias("n_timepoints"),
        F.sum("n_xy").alias("n_positions"),
        min_by(struct(*scoring_columns), scoring_sort_key).alias("scoring"),
    )
    order_lookup = orders.select(
        "order_id",
        col("line_no").alias("order_line"),
        col("stimulus").alias("lab_trial_id"),
        normalize_image_name("left_image").alias("left_image"),
        normalize_image_name("right_image").alias("right_image"),
        lower("target_word").alias("target_label"),
        lower("distractor_word").alias("distractor_label"),
        spoken_phrase("sound_stimulus").alias("full_phrase"),
        col("word_language").alias("full_phrase_language"),
        "condition_name",
        *AOI_BOUND_COLUMNS,
    ).distinct()
    key_columns = {
        "source_id": col("session_id"),
        "source_trial": col("trial_order").cast("bigint"),
    }
    metadata_columns = {
        "visit": col("session_id"),
        "point_of_disambiguation": col("onset_ms"),
        "target_image": select_by_side("target_side", "left_image", "right_image"),
        "distractor_image": select_by_side("target_side", "right_image", "left_image"),
    }
    trials = (
        trial_stats.select("*", "scoring.*")
        .join(with_join_hint(sessions), "session_id")
        .join(with_join_hint(order_lookup, orders), ["order_id", "order_line"], "left")
        .withColumns(
            {
                **key_columns,
                **metadata_columns,
                **subject_columns(),
                **administration_columns(),
            }
        )
    )
    return Delivery(looks.withColumns(key_columns), trials, set_aside)
