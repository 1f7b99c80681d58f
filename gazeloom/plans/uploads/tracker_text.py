"""Ingest tracker text exports: header lines prefixed with "##", followed by delimited samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    first,
    get,
    greatest,
    lit,
    min_by,
    nullif,
    size,
    substr,
    transform,
    when,
)

from gazeloom.functions import gaze
from gazeloom.functions.arithmetic import nearest_div
from gazeloom.functions.parsing import parse_integer, parse_number
from gazeloom.functions.recode import recode
from gazeloom.functions.text import empty_to_null, split_part, replace_first, strip
from gazeloom.operators.columns import compute_once
from gazeloom.operators.pieces import join_segments, build_line_segments
from gazeloom.operators.series import Series
from gazeloom.sources.delimited import COMMA, TAB, parse_data_rows, with_header
from gazeloom.sources.files import first_lines, read_uploads, set_aside
from gazeloom.store import Layout, Store
from gazeloom.workspace import materialize, releases_intermediates

COMMENT_PREFIX = "##"
HEADER_END = "## "

# The tracker writes its settings within this many lines.
MAX_SETTINGS_LINES = 40

# Output column -> source header in the tracker export.
SAMPLE_COLUMNS = {
    "time_us": "Time",
    "row_type": "Type",
    "l_por_x": "L POR X [px]",
    "l_por_y": "L POR Y [px]",
    "r_por_x": "R POR X [px]",
    "r_por_y": "R POR Y [px]",
    "stimulus": "Stimulus",
}


def _is_content(line: Column) -> Column:
    return (line != "") & ~line.startswith(COMMENT_PREFIX)


def _with_column_header(files: DataFrame) -> DataFrame:
    return with_header(
        files, header_no=array_position(transform("lines", _is_content), True)
    )


def _parse_setting(key: str) -> Column:
    prefix = f"{COMMENT_PREFIX} {key}:"
    line = get(F.filter("settings", lambda line: line.startswith(prefix)), 0)
    return empty_to_null(strip(substr(line, lit(len(prefix) + 1))))


def with_settings(files: DataFrame) -> DataFrame:
    """Add subject, sample rate and screen size columns parsed from each file's header."""
    monitor_size = replace_first(_parse_setting("Calibration Area"), TAB, "x")
    setting_exprs = {
        "lab_subject_id": _parse_setting("Subject"),
        "sample_rate": parse_integer(_parse_setting("Sample Rate"), "int"),
        "monitor_size": monitor_size,
        "screen_w": parse_integer(split_part(monitor_size, "x", 1), "int"),
        "screen_h": parse_integer(split_part(monitor_size, "x", 2), "int"),
    }
    files = compute_once(files, {"settings": first_lines(MAX_SETTINGS_LINES)})
    return compute_once(files, setting_exprs).drop("settings")


def parse_tracker_rows(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the data lines of tracker files into the ``tracker_samples`` schema."""
    rows = parse_data_rows(
        _with_column_header(files), SAMPLE_COLUMNS, *passthrough_cols
    )
    numeric_exprs = {
        name: parse_number(name) for name in ("l_por_y", "r_por_x", "r_por_y")
    }
    typed_rows = rows.withColumns(
        {"time_us": parse_integer("time_us"), **numeric_exprs}
    )
    return typed_rows.where(_is_content(col("line"))).drop("line", "cells")


def read_tracker_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each file's subject, sample rate, screen size, header length, delimiter and row count."""
    files = _with_column_header(
        with_settings(read_uploads(spark, data_dir, "tracker_text"))
    )
    header_end = nullif(array_position("lines", HEADER_END), lit(0))
    delimiter = recode("delimiter", {TAB: "tab", COMMA: "comma"})
    n_data_lines = greatest(size(F.filter("lines", _is_content)) - 1, lit(0))
    return files.select(
        "file_id",
        "lab_subject_id",
        "sample_rate",
        "monitor_size",
        "screen_w",
        "screen_h",
        header_end.cast("int").alias("header_lines"),
        when(col("header_no") > 0, delimiter).alias("delimiter"),
        n_data_lines.cast("bigint").alias("n_data_lines"),
    )


def clean_tracker_files(files: DataFrame) -> DataFrame:
    """Return trial samples with both eyes' gaze merged and trial-relative times.

    ``files`` must already have the columns added by ``with_settings``.
    """
    file_keys = ["file_id"]
    passthrough_cols = ("study", "lab_subject_id")
    samples = materialize(
        parse_tracker_rows(files, *passthrough_cols, "screen_w", "screen_h")
        .where(gaze.is_trial_sample() & col("time_us").isNotNull())
        .withColumns(gaze.gaze_position())
        .select(
            *file_keys, *passthrough_cols, "line_no", "time_us", "stimulus", "x", "y"
        )
    )
    time_us = col("time_us")
    time_aggs = (
        F.min(time_us).alias("least"),
        min_by(time_us, "line_no").alias("opening"),
    )
    series = Series.of(
        build_line_segments(samples, file_keys, ["stimulus"], *time_aggs),
        file_keys,
        "first_line",
    )
    # Window partitions stay small: about one row per 50 lines of a single size-limited file.
    start_time_exprs = {
        "file_start": first("opening").over(
            Window.partitionBy(*file_keys).orderBy("first_line")
        ),
        "trial_start": F.min("least").over(
            Window.partitionBy(*file_keys, "trial_order")
        ),
    }
    segments = series.number_runs("trial_order", "stimulus").rows.withColumns(
        start_time_exprs
    )
    return join_segments(
        samples, segments, file_keys, ["trial_order", *start_time_exprs]
    ).select(
        "study",
        "file_id",
        "line_no",
        "lab_subject_id",
        "stimulus",
        col("trial_order").cast("int"),
        ((time_us - col("file_start")) / 1000).alias("clock_ms"),
        nearest_div(time_us - col("trial_start"), 1000).alias("t"),
        "x",
        "y",
    )


@releases_intermediates
def import_tracker_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest tracker files and write cleaned ``samples`` with trial numbers, partitioned by study.

    Files are read from a folder or the uploads table, and their columns are resolved by name.
    Validating gaze requires the screen size, so files without one are rejected to ``set_aside``.
    """
    files = with_settings(read_uploads(spark, data_dir, "tracker_text"))
    has_screen_size = col("screen_w").isNotNull() & col("screen_h").isNotNull()
    tables = {
        "samples": clean_tracker_files(files.where(has_screen_size)),
        "set_aside": set_aside(files.where(~has_screen_size), "no calibration area"),
    }
    store = Store.for_job(spark, out_dir, "tracker-files", Layout("study")).publish(
        tables
    )
    return store.read("samples").drop("study")
