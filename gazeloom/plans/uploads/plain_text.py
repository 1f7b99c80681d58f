"""Ingest headerless text files and normalize column names in files with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    lit,
    nullif,
    posexplode,
    row_number,
    split,
)

from gazeloom.functions.parsing import parse_integer, parse_number
from gazeloom.functions.text import (
    file_name,
    first_match,
    extract_participant_code,
    to_snake_case,
)
from gazeloom.operators.columns import compute_once
from gazeloom.sources.delimited import COMMA, TAB, get_cell, detect_delimiter
from gazeloom.sources.files import first_lines, explode_lines, read_uploads, text_lines
from gazeloom.workspace import materialize

# Patterns for the conditions and model parameters in trace file names.
TRACE_CONDITIONS = "plain|hum|whisper"
TRACE_PARAMETERS = "drift|separation|bias|nondecision"

# File kinds with a header on the first line.
KINDS_WITH_HEADER = ("coding_sheet", "order_list", "sample_report", "hit_export")


def read_annotation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse annotation exports with positional columns into typed intervals."""
    files = read_uploads(spark, data_dir, "annotation_text")
    files = compute_once(
        files,
        {"participant": extract_participant_code("file_path"), "lines": text_lines()},
    )
    lines = explode_lines(files, "participant")
    tier, _, start, end, duration, code = (
        get_cell("cells", lit(index)) for index in range(6)
    )
    return lines.withColumn("cells", split("line", TAB)).select(
        "file_id",
        "line_no",
        "participant",
        tier.alias("tier"),
        parse_integer(start).alias("start_ms"),
        parse_integer(end).alias("end_ms"),
        parse_integer(duration).alias("duration"),
        code.alias("code"),
    )


def read_parameter_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode single-line files of model draws into a long table with metadata from file names."""
    files = read_uploads(spark, data_dir, "param_trace").where("length(content) > 0")
    trace_name = file_name("file_path")
    draws = posexplode(split(first_lines(1)[0], COMMA)).alias("index", "draw")
    return files.select("file_id", "file_path", draws).select(
        "file_id",
        (col("index") + 1).alias("draw_no"),
        first_match(trace_name, TRACE_CONDITIONS).alias("condition_name"),
        first_match(trace_name, TRACE_PARAMETERS).alias("param_name"),
        parse_number("draw").alias("param_value"),
    )


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize column names and flag whether each appears in all files of its study and kind."""
    files = read_uploads(spark, data_dir, *KINDS_WITH_HEADER).where(
        "length(content) > 0"
    )
    line = col("line")
    header_cells = files.withColumn("line", first_lines(1)[0]).select(
        "file_id",
        "study",
        "kind",
        posexplode(split(line, detect_delimiter(line))).alias("index", "raw_name"),
    )
    occurrence_no = row_number().over(
        Window.partitionBy("file_id", "name").orderBy("col_no")
    )
    columns = materialize(
        header_cells.withColumn("col_no", col("index") + 1)
        .withColumn("name", to_snake_case("raw_name", col("col_no")))
        .withColumn("clean_name", concat_ws("_", "name", nullif(occurrence_no, lit(1))))
    )
    group_keys = ["study", "kind"]
    files_per_column = columns.groupBy(*group_keys, "clean_name").agg(
        count_distinct("file_id").alias("n_files")
    )
    files_per_group = columns.where("col_no = 1").groupBy(*group_keys).count()
    coverage = files_per_column.join(files_per_group, group_keys).withColumn(
        "in_all", col("n_files") == col("count")
    )
    return columns.join(coverage, [*group_keys, "clean_name"], "left").select(
        "file_id", "col_no", "raw_name", "clean_name", "n_files", "in_all"
    )
