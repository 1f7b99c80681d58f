"""Import wide-format hand-coding sheets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    to_json,
)

from gazeloom.functions.parsing import parse_decimal, parse_digits
from gazeloom.functions.recode import frame_code_to_aoi, sex_or_unspecified
from gazeloom.functions.text import normalize_image_name
from gazeloom.operators.numbering import number_rows
from gazeloom.operators.resample import forward_fill_to_grid
from gazeloom.plans.imports.common_tables import publish_studies
from gazeloom.plans.imports.delivery import Delivery
from gazeloom.schemas import FRAME_RATE
from gazeloom.session import run_concurrently
from gazeloom.sources.logs import DEFAULT_LANGUAGE
from gazeloom.sources.sheets import (
    ADMINISTRATION_KEYS,
    FRAME_ARRAY_COLUMNS,
    LAST_FRAME_MS,
    SHEET_ROW_KEYS,
    child_perspective_columns,
    deduplicate_sheet_rows,
    explode_frames,
    frame_ms,
    read_sheets,
    repartition_sheet_rows,
    filter_usable_trials,
)
from gazeloom.workspace import materialize, releases_intermediates

SHEET_FAMILY = "sheet"


def _number_trials(rows: DataFrame) -> DataFrame:
    """Number a subject's repeats of an order list as ``take``, and assign ``trial_order`` within each."""
    trials = rows.drop(*FRAME_ARRAY_COLUMNS).withColumn(
        "target_label", col("target_image")
    )
    trials_with_take = number_rows(
        trials, "take", SHEET_ROW_KEYS, [*ADMINISTRATION_KEYS, "trial_num"], start=1
    )
    numbered_trials = number_rows(
        trials_with_take,
        "trial_order",
        ["trial_num", *SHEET_ROW_KEYS],
        [*ADMINISTRATION_KEYS, "take"],
        start=1,
    )
    int_columns = {name: col(name).cast("int") for name in ("take", "trial_order")}
    return numbered_trials.withColumns({**int_columns, **child_perspective_columns()})


def _build_study_grids(rows: DataFrame, last_frame_ms: int | None) -> DataFrame:
    """Build a ``grid`` array per study that maps each resampled timepoint to its source frame.

    Frames that are never coded in a study are skipped. Each study has at most one row per frame
    column here, so the window partition and the array stay small regardless of study size.
    """
    coded_frames = (
        explode_frames(rows, "study").where("code IS NOT NULL").drop("code").distinct()
    )
    frames = coded_frames.withColumn("t", frame_ms(col("frame")))
    if last_frame_ms is not None:
        frames = frames.where(col("t") <= last_frame_ms)
    frame_intervals = frames.withColumn(
        "until", lead("t").over(Window.partitionBy("study").orderBy("t"))
    )
    grid_points = forward_fill_to_grid(
        frame_intervals, col("t"), col("until"), short=True
    )
    return grid_points.groupBy("study").agg(
        sort_array(collect_list(struct("t_norm", "frame"))).alias("grid")
    )


def build_sheet_delivery(
    sheets: DataFrame,
    set_aside: DataFrame | None = None,
    last_frame_ms: int | None = None,
) -> Delivery:
    """Build a delivery from sheet rows that passed prescreening, truncated at ``last_frame_ms`` if set."""
    rows = materialize(deduplicate_sheet_rows(filter_usable_trials(sheets)))
    key_columns = {"source_id": col("sheet_id"), "source_trial": col("line_no")}
    transforms = [
        _number_trials,
        partial(_build_study_grids, last_frame_ms=last_frame_ms),
    ]
    trials, grids = run_concurrently(
        rows.sparkSession, lambda transform: materialize(transform(rows)), transforms
    )
    trials = trials.withColumns(key_columns)
    # Hint a sort-merge join: the frames compress so well that Spark would otherwise broadcast them.
    frames = rows.select(*SHEET_ROW_KEYS, *FRAME_ARRAY_COLUMNS).hint("merge")
    looks = (
        repartition_sheet_rows(frames.join(trials, list(SHEET_ROW_KEYS)))
        .join(grids, "study")
        .select("*", inline("grid"))
        .withColumn(
            "aoi", frame_code_to_aoi(get("frames", col("frame") + col("n_before")))
        )
    )
    metadata_columns = {
        "family": lit(SHEET_FAMILY),
        "visit": to_json(struct(*ADMINISTRATION_KEYS, "take")),
        "first_t": col("grid")[0]["t_norm"],
        "n_timepoints": size("grid"),
        "lab_subject_id": col("sub_num"),
        "sex": sex_or_unspecified("sex"),
        "native_language": lit(DEFAULT_LANGUAGE),
        "age": parse_decimal("months"),
        "lab_age": parse_decimal("months"),
        "lab_age_units": lit("months"),
        "sample_rate": lit(FRAME_RATE),
        "tracker": lit("video_camera"),
        "coding_method": lit("manual gaze coding"),
        "point_of_disambiguation": parse_digits("crit_onset"),
        "target_image": normalize_image_name("target_image"),
        "distractor_image": normalize_image_name("distractor_image"),
    }
    return Delivery(
        looks, trials.join(grids, "study").withColumns(metadata_columns), set_aside
    )


def publish_sheets(
    delivery: Delivery, sources: DataFrame, out_dir: str | None
) -> DataFrame:
    """Publish a sheet delivery for the studies in ``sources`` and return its looks."""
    publish_studies(delivery, sources, out_dir)
    stimulus_columns = ("target_side", "target_image", "distractor_image")
    return delivery.looks.select(
        *SHEET_ROW_KEYS,
        "t_norm",
        *ADMINISTRATION_KEYS,
        "take",
        "trial_order",
        *stimulus_columns,
        "aoi",
    )


@releases_intermediates
def import_coding_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import hand-coded sheets as one look per trial every 25 ms, from the child's perspective.

    Sheets in this table are truncated at ``LAST_FRAME_MS`` because later frames are too sparse.
    """
    sheets = read_sheets(spark, data_dir)
    return publish_sheets(
        build_sheet_delivery(sheets, last_frame_ms=LAST_FRAME_MS), sheets, out_dir
    )
