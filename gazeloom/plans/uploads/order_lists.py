"""Ingest planned trial lists and logs of each child's presentation order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    row_number,
    rtrim,
    transform,
    trim,
)

from gazeloom.functions.parsing import DIGITS, matches, parse_digits, parse_integer
from gazeloom.functions.recode import select_by_side, normalize_side
from gazeloom.functions.text import empty_to_null, extract_participant_code
from gazeloom.sources.delimited import TAB, column_index, parse_data_rows, with_header
from gazeloom.sources.files import read_uploads

# Output column -> accepted trial list headers, normalized to lowercase letters only.
LIST_HEADERS = {
    "order_name": ("name",),
    "trial_num": ("trialnum", "trialnumber"),
    "sound_stimulus": ("soundstimulus",),
    "left_image": ("leftimage",),
    "right_image": ("rightimage",),
    "target_side": ("targetside",),
    "condition_name": ("condition",),
    "used": ("used",),
    "crit_onset": ("critonset",),
}

# Presentation logs have a three-line preamble and trial image names such as "lwl09.png".
LOG_HEADER_LINE = 4
TRIAL_IMAGE_PATTERN = r"\Alwl0*([0-9]+)(?:\.|\z)"


def read_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine trial lists that differ in header spelling, column order, encoding and line endings.

    Lines are deduplicated within each file.
    """
    normalized_header = transform(
        "header", lambda name: lower(regexp_replace(name, r"\P{L}", ""))
    )
    files = with_header(read_uploads(spark, data_dir, "order_list"), TAB)
    indexes = {name: column_index(*headers) for name, headers in LIST_HEADERS.items()}
    rows = parse_data_rows(files.withColumn("header", normalized_header), indexes)
    trimmed_line = rtrim(trim(regexp_replace("line", f" *{TAB} *", TAB)), lit(TAB))
    lines = (
        rows.withColumns({name: empty_to_null(trim(name)) for name in LIST_HEADERS})
        .where(matches("trial_num", DIGITS))
        .groupBy("file_id", trimmed_line, *LIST_HEADERS)
        .agg(F.min("line_no").alias("line_no"))
        .withColumn("target_side", normalize_side("target_side"))
    )
    return lines.select(
        "file_id",
        "line_no",
        "order_name",
        parse_digits("trial_num", "int").alias("trial_num"),
        "sound_stimulus",
        "left_image",
        "right_image",
        "target_side",
        select_by_side("target_side", "left_image", "right_image").alias(
            "target_image"
        ),
        "condition_name",
        "used",
        parse_integer("crit_onset", "int").alias("crit_onset"),
    )


def read_presentation_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each child's trial order from the presentation software's logs."""
    files = with_header(
        read_uploads(spark, data_dir, "presentation_log"), TAB, LOG_HEADER_LINE
    )
    fields = {"event": "Trial", "code": "Code", "time": "Time"}
    events = parse_data_rows(files, fields, "file_path")
    event_window = Window.partitionBy("file_id").orderBy(
        parse_integer("event").asc_nulls_last(), "line_no"
    )
    return events.where(col("code").rlike(TRIAL_IMAGE_PATTERN)).select(
        "file_id",
        (row_number().over(event_window) - 1).alias("trial_order"),
        extract_participant_code("file_path").alias("participant"),
        concat(lit("LWL"), regexp_extract("code", TRIAL_IMAGE_PATTERN, 1)).alias(
            "lab_trial_id"
        ),
        parse_integer("time").alias("shown_at"),
    )
