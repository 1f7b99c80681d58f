"""ID assignment and corrections for hand-coded trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from gazeloom.functions.parsing import parse_digits
from gazeloom.operators.aggregates import first_per_key, last_per_key
from gazeloom.operators.joins import fill_from_lookup
from gazeloom.operators.numbering import assign_ids, number_rows
from gazeloom.sources.delimited import COMMA, parse_data_rows, with_header
from gazeloom.sources.files import read_uploads
from gazeloom.sources.sheets import (
    SHEET_ROW_KEYS,
    child_perspective_columns,
    deduplicate_sheet_rows,
    explode_frames,
    frame_ms,
    read_sheets,
    repartition_sheet_rows,
    filter_trial_rows,
    filter_usable_trials,
)
from gazeloom.sources.tables import read_table
from gazeloom.store import Layout, Store
from gazeloom.workspace import materialize, releases_intermediates

CORRECTION_COLUMNS = (
    "action",
    "sub_num",
    "sex",
    "order_name",
    "condition_name",
    "target_image",
    "new_label",
)


@releases_intermediates
def assign_trial_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign stimulus, trial type and trial IDs to coded trials in order of first appearance.

    Writes the ``stimuli``, ``trial_types`` and ``trials`` tables, partitioned by study. Only images
    used as a target count as stimuli, so an image that is always a distractor has no ID.
    """
    image_cols = ("target_image", "distractor_image")
    rows = filter_usable_trials(read_sheets(spark, data_dir)).withColumns(
        child_perspective_columns()
    )
    rows = rows.select(
        *SHEET_ROW_KEYS,
        "study",
        "trial_num",
        "target_side",
        "condition_name",
        *image_cols,
    )
    targets = rows.where("target_image IS NOT NULL").select(
        *SHEET_ROW_KEYS, "study", col("target_image").alias("lab_stimulus_id")
    )
    first_occurrences = first_per_key(
        targets, ["study", "lab_stimulus_id"], SHEET_ROW_KEYS
    )
    stimuli = number_rows(first_occurrences, "stimulus_id", SHEET_ROW_KEYS, ["study"])
    stimuli = stimuli.select("study", "lab_stimulus_id", "stimulus_id")
    rows = rows.distinct()
    for image_col, id_col in zip(image_cols, ("target_id", "distractor_id")):
        rows = rows.join(
            stimuli.toDF("study", image_col, id_col), ["study", image_col], "left"
        )
    design_cols = ("target_side", "target_id", "distractor_id", "condition_name")
    rows_with_ids = assign_ids(
        materialize(rows),
        "study",
        SHEET_ROW_KEYS,
        {"trial_type_id": struct(*design_cols)},
        {"trial_id": struct("trial_num", *design_cols)},
    )
    tables = {
        "stimuli": stimuli,
        "trial_types": rows_with_ids.select(
            "study", "trial_type_id", *design_cols
        ).distinct(),
        "trials": rows_with_ids.select(
            "study", "trial_id", "trial_num", "trial_type_id"
        ).distinct(),
    }
    Store.for_job(spark, out_dir, "trial-ids", Layout("study")).publish(tables)
    id_cols = ("target_id", "distractor_id", "trial_type_id", "trial_id")
    return rows_with_ids.select(*SHEET_ROW_KEYS, "study", "target_side", *id_cols)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the exclusions and label corrections that labs submit after their sheets.

    Only the latest correction for each trial is applied, and corrections are not chained.
    """
    files = with_header(read_uploads(spark, data_dir, "corrections"), COMMA)
    fields = {name: name for name in CORRECTION_COLUMNS}
    rules = parse_data_rows(files, fields, "study", "modified_at")
    subject_keys = ["study", "sub_num", "sex"]
    trial_keys = ["study", "order_name", "condition_name", "target_image"]
    order_cols = ["modified_at", "file_id", "line_no"]
    exclusions = rules.where("action = 'drop'").select(*subject_keys).distinct()
    corrections = rules.where("action = 'relabel' AND new_label IS NOT NULL")
    corrections = last_per_key(
        corrections.select(*trial_keys, *order_cols, "new_label"),
        trial_keys,
        order_cols,
    ).drop(*order_cols)
    return (
        filter_trial_rows(read_sheets(spark, data_dir))
        .join(exclusions, subject_keys, "left_anti")
        .join(corrections, trial_keys, "left")
        .select(
            *SHEET_ROW_KEYS,
            "study",
            "sub_num",
            coalesce("new_label", "target_image").alias("target_label"),
            col("new_label").isNotNull().alias("corrected"),
        )
        .distinct()
    )


def _resolve_noun_onsets(orders: DataFrame, trial_keys: list[str]) -> DataFrame:
    """Return each listed trial's noun onset, falling back to the earliest for the same sound."""
    lines = orders.select(
        *trial_keys, "order_id", "line_no", "sound_stimulus", "onset_ms"
    )
    sound_keys = ["study", "sound_stimulus"]
    onsets_by_sound = (
        lines.dropna(subset=sound_keys)
        .groupBy(*sound_keys)
        .agg(F.min("onset_ms").alias("onset_ms"))
    )
    filled = fill_from_lookup(
        first_per_key(lines, trial_keys, ["order_id", "line_no"]),
        onsets_by_sound,
        sound_keys,
    )
    return filled.select(
        *trial_keys, col("onset_ms").cast("bigint").alias("noun_onset")
    )


def correct_word_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign frame times to the noun onset where they were coded relative to another word.

    A missing coded onset is filled with the earliest onset among trials of the same design.
    """
    design_keys = [
        "study",
        "l_image",
        "r_image",
        "target_side",
        "target_image",
        "condition_name",
    ]
    trial_keys = ["study", "order_name", "trial_num"]
    rows = filter_usable_trials(read_sheets(spark, data_dir))
    rows = rows.withColumn("coded_onset", parse_digits("crit_onset"))
    onsets_by_design = rows.groupBy(*design_keys).agg(
        F.min("coded_onset").alias("coded_onset")
    )
    noun_onsets = _resolve_noun_onsets(
        read_table(spark, data_dir, "trial_orders"), trial_keys
    )
    onset_cols = ("coded_onset", "noun_onset")
    filled = fill_from_lookup(rows, onsets_by_design, design_keys).join(
        noun_onsets, trial_keys, "left"
    )
    trials = repartition_sheet_rows(deduplicate_sheet_rows(filled))
    t = frame_ms(col("frame"))
    t_norm = t - (col("noun_onset") - col("coded_onset"))
    cells = explode_frames(trials, *SHEET_ROW_KEYS, *onset_cols).where(
        "code IS NOT NULL"
    )
    return cells.select(
        *SHEET_ROW_KEYS, t.alias("t"), *onset_cols, t_norm.alias("t_norm"), "code"
    )
