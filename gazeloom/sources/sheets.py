"""Wide-format hand-coding sheets, with one row per trial and one column per video frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, when

from gazeloom.functions import bitmaps
from gazeloom.functions.arithmetic import nearest_div
from gazeloom.functions.parsing import DIGITS, matches, parse_digits
from gazeloom.functions.recode import CHILD_VIEW_SIDES, recode
from gazeloom.operators.aggregates import first_per_key
from gazeloom.operators.wide import pack_frames
from gazeloom.schemas import FRAME_RATE, FRAME_TIMES
from gazeloom.session import get_target_partition_count
from gazeloom.sources.tables import read_table

SHEET_ROW_KEYS = ("sheet_id", "line_no")
FRAME_ARRAY_COLUMNS = ("frames", "n_before")

# An administration is one subject tested at one age with one trial order.
ADMINISTRATION_KEYS = ("study", "sub_num", "months", "order_name")

# Coders stop at different frames, so data after this cutoff is too sparse to import.
LAST_FRAME_MS = 3833

# Header of the subject column, also used to detect header rows repeated within a sheet.
SUBJECT_HEADER = "Sub Num"


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sheet rows with a ``frames`` array whose first ``n_before`` items precede word onset."""
    return pack_frames(
        read_table(spark, data_dir, "coding_sheets"), list(FRAME_TIMES), "f0"
    )


def filter_trial_rows(sheets_df: DataFrame) -> DataFrame:
    """Return trial rows with a parsed ``trial_num``, dropping header, blank and comment rows."""
    is_trial = col("sub_num").isNotNull() & matches("tr_num", DIGITS)
    return sheets_df.where(is_trial).withColumn("trial_num", parse_digits("tr_num"))


def filter_usable_trials(sheets_df: DataFrame) -> DataFrame:
    """Return the trials that were not excluded during prescreening."""
    return filter_trial_rows(sheets_df).where(col("prescreen_notes").isNull())


def deduplicate_sheet_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows by sheet ID and line number, without comparing frame values."""
    return first_per_key(df, SHEET_ROW_KEYS, ["line_no"])


def repartition_sheet_rows(df: DataFrame) -> DataFrame:
    """Repartition across all cores before the ~150x frame explode, co-locating adjacent lines."""
    return df.repartition(
        get_target_partition_count(df.sparkSession),
        "sheet_id",
        bitmaps.word_index("line_no"),
    )


def child_perspective_columns() -> dict[str, Column]:
    """Return the target side from the child's perspective, and the target and distractor images."""
    is_coder_left = col("target_side") == "l"
    return {
        "target_side": recode("target_side", CHILD_VIEW_SIDES),
        "target_image": when(is_coder_left, col("l_image")).otherwise(col("r_image")),
        "distractor_image": when(is_coder_left, col("r_image")).otherwise(
            col("l_image")
        ),
    }


def explode_frames(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode to one row per frame, with its ``frame`` number (0 at word onset) and ``code``."""
    frames_df = df.select(
        *keep_cols, "n_before", posexplode_outer("frames").alias("frame", "code")
    )
    return frames_df.withColumn("frame", col("frame") - col("n_before")).drop(
        "n_before"
    )


def frame_ms(frame: Column) -> Column:
    """Convert a frame number to its offset from word onset, rounded to the nearest millisecond."""
    return nearest_div(frame * 1000, FRAME_RATE)
