"""Schemas and allowed values for the raw source tables and the common tables."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

# All imports resample to this interval so that studies with different sample rates can be pooled.
STEP_MS = 25

# Allowed values for categorical columns in the common tables.
AOIS = ("target", "distractor", "other", "missing")
SIDES = ("left", "right")
SEXES = ("male", "female", "unspecified")
NOVELTIES = ("familiar", "novel")
AGE_UNITS = ("months", "days", "years", "whole years")
CODING_METHODS = ("eyetracking", "manual gaze coding", "preprocessed eyetracking")

# Bounding boxes of the left and right images, in pixels from the bottom left of the screen.
AOI_BOUND_COLUMNS = (
    "l_x_min",
    "l_x_max",
    "l_y_min",
    "l_y_max",
    "r_x_min",
    "r_x_max",
    "r_y_min",
    "r_y_max",
)

# Manual coding is per video frame. A sheet has 18 frames before word onset and 130 from onset on.
FRAME_RATE = 30
FRAMES_BEFORE_WORD = 18
FRAMES_FROM_WORD = 130


def _build_frame_times() -> dict[str, int]:
    frame_times = {}
    for frame in range(-FRAMES_BEFORE_WORD, FRAMES_FROM_WORD):
        offset_ms = round(frame * 1000 / FRAME_RATE)
        frame_times[
            f"x{frame + FRAMES_BEFORE_WORD + 1}" if frame < 0 else f"f{offset_ms}"
        ] = offset_ms
    return frame_times


# Maps each frame column of a coding sheet to its offset from word onset, in milliseconds.
FRAME_TIMES = _build_frame_times()

RAW_TABLES: dict[str, Columns] = {
    "lab_sessions": {
        "session_id": "bigint",
        "study": "string",
        "family": "string",
        "file_path": "string",
        "lab_subject_id": "string",
        "sex": "string",
        "lab_age": "string",
        "lab_age_units": "string",
        "native_language": "string",
        "exclude_flag": "int",
        "order_id": "bigint",
        "screen_w": "int",
        "screen_h": "int",
        "sample_rate": "int",
        "tracker": "string",
        "primary_coder": "string",
        "tested_at": "timestamp_ntz",
        "notes": "string",
    },
    "trial_orders": {
        "order_id": "bigint",
        "line_no": "bigint",
        "study": "string",
        "order_name": "string",
        "trial_num": "int",
        "stimulus": "string",
        "sound_stimulus": "string",
        "left_image": "string",
        "right_image": "string",
        "target_side": "string",
        "target_word": "string",
        "distractor_word": "string",
        "word_language": "string",
        "condition_name": "string",
        "onset_ms": "int",
        **dict.fromkeys(AOI_BOUND_COLUMNS, "int"),
        "boxes": "array<struct<name:string,x:int,y:int,w:int,h:int>>",
    },
    "tracker_samples": {
        "session_id": "bigint",
        "line_no": "bigint",
        "time_us": "bigint",
        "row_type": "string",
        "tracker_trial": "int",
        "l_por_x": "string",
        "l_por_y": "double",
        "r_por_x": "double",
        "r_por_y": "double",
        "stimulus": "string",
        "recorded_at": "timestamp_ntz",
    },
    "gaze_exports": {
        "session_id": "bigint",
        "line_no": "bigint",
        "block_no": "int",
        "trial_no": "int",
        "media_name": "string",
        "clock": "bigint",
        "gaze_x": "double",
        "gaze_y": "double",
        "target_hit": "string",
        "distractor_hit": "string",
        "gaze_type": "string",
        "look_label": "string",
    },
    "coding_sheets": {
        "sheet_id": "bigint",
        "line_no": "bigint",
        "study": "string",
        "sub_num": "string",
        "months": "string",
        "sex": "string",
        "order_name": "string",
        "tr_num": "string",
        "prescreen_notes": "string",
        "l_image": "string",
        "c_image": "string",
        "r_image": "string",
        "target_side": "string",
        "target_image": "string",
        "condition_name": "string",
        "response": "string",
        "crit_onset": "string",
        "crit_offset": "string",
        **dict.fromkeys(FRAME_TIMES, "string"),
    },
    "look_intervals": {
        "session_id": "bigint",
        "line_no": "bigint",
        "tier": "string",
        "code": "string",
        "start_pos": "bigint",
        "end_pos": "bigint",
        "look_length": "bigint",
    },
    "lab_files": {
        "file_id": "bigint",
        "study": "string",
        "kind": "string",
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "study_folders": {
        "file_id": "bigint",
        "folder": "string",
        "table_name": "string",
        "content": "binary",
    },
    "study_settings": {
        "setting_id": "bigint",
        "study": "string",
        "cite": "string",
        "shortcite": "string",
        "onset_ms": "int",
        "screen_w": "int",
        "screen_h": "int",
        "replacements": "array<struct<old_text:string,new_text:string>>",
        "pictures": "array<struct<image:string,english_label:string,novelty:string>>",
    },
}

# The first column of each common table is its primary key.
COMMON_TABLES: dict[str, Columns] = {
    "datasets": {
        "dataset_id": "bigint",
        "lab_dataset_id": "string",
        "dataset_name": "string",
        "cite": "string",
        "shortcite": "string",
    },
    "subjects": {
        "subject_id": "bigint",
        "sex": "string",
        "native_language": "string",
        "lab_subject_id": "string",
    },
    "administrations": {
        "administration_id": "bigint",
        "dataset_id": "bigint",
        "subject_id": "bigint",
        "age": "double",
        "lab_age": "double",
        "lab_age_units": "string",
        "monitor_size_x": "double",
        "monitor_size_y": "double",
        "sample_rate": "double",
        "tracker": "string",
        "coding_method": "string",
    },
    "stimuli": {
        "stimulus_id": "bigint",
        "original_stimulus_label": "string",
        "english_stimulus_label": "string",
        "stimulus_novelty": "string",
        "stimulus_image_path": "string",
        "lab_stimulus_id": "string",
        "dataset_id": "bigint",
        "image_description": "string",
        "image_description_source": "string",
    },
    "trial_types": {
        "trial_type_id": "bigint",
        "full_phrase": "string",
        "full_phrase_language": "string",
        "point_of_disambiguation": "double",
        "target_side": "string",
        "lab_trial_id": "string",
        "condition_name": "string",
        "aoi_region_set_id": "bigint",
        "dataset_id": "bigint",
        "distractor_id": "bigint",
        "target_id": "bigint",
    },
    "trials": {"trial_id": "bigint", "trial_order": "int", "trial_type_id": "bigint"},
    "aoi_region_sets": {
        "aoi_region_set_id": "bigint",
        **dict.fromkeys(AOI_BOUND_COLUMNS, "int"),
    },
    "xy_timepoints": {
        "xy_timepoint_id": "bigint",
        "x": "double",
        "y": "double",
        "t_norm": "int",
        "administration_id": "bigint",
        "trial_id": "bigint",
    },
    "aoi_timepoints": {
        "aoi_timepoint_id": "bigint",
        "trial_id": "bigint",
        "aoi": "string",
        "t_norm": "int",
        "administration_id": "bigint",
    },
}

# Core tables are required by every analysis. Hand-coded studies have no positions or AOI regions.
CORE_TABLES = ("administrations", "stimuli", "trial_types", "trials", "aoi_timepoints")
POSITION_TABLES = ("aoi_region_sets", "xy_timepoints")

TABLES: dict[str, Columns] = {**RAW_TABLES, **COMMON_TABLES}


def get_primary_key(table_name: str) -> str:
    """Return the name of a common table's primary key column."""
    return next(iter(COMMON_TABLES[table_name]))


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
