"""Ingest sample exports from eye tracker analysis software."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from gazeloom.functions.parsing import parse_flag, parse_integer, parse_number
from gazeloom.functions.recode import recode
from gazeloom.functions.text import folder_path
from gazeloom.operators.aggregates import last_per_key
from gazeloom.operators.columns import compute_once
from gazeloom.sources.delimited import (
    COMMA,
    TAB,
    column_index,
    parse_data_rows,
    with_header,
)
from gazeloom.sources.files import read_uploads, set_aside
from gazeloom.store import Store
from gazeloom.workspace import materialize, releases_intermediates

# Sample reports: columns that must be constant within a file, per-eye columns (prefixed with
# the eye name), and the null marker.
REPORT_CONSTANT_COLUMNS = {
    "lab_subject_id": "Session_Name_",
    "trial_index": "TRIAL_INDEX",
    "eye": "EYE_TRACKED",
}
REPORT_EYES = ("LEFT", "RIGHT")
REPORT_EYE_COLUMNS = {"x": "GAZE_X", "y": "GAZE_Y", "roi": "INTEREST_AREA_LABEL"}
REPORT_NULL_VALUE = "."

# Hit exports: the fixed columns and the pattern for AOI hit column names.
HIT_EXPORT_COLUMNS = {
    "lab_subject_id": "ParticipantName",
    "stimulus": "MediaName",
    "time_ms": "RecordingTimestamp",
    "gaze_type": "GazeEventType",
}
HIT_HEADER_PATTERN = r"\AAOI\[.*\]Hit\z"

# Column maps: the table and format that identify hit export entries, and the target columns.
MAPPED_TABLE = "xy_data"
MAPPED_FORMAT = "studio"
MAPPED_COLUMNS = ("sub_id", "trial_id", "t", "x", "y")


def _find_invalid_reports(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return reports that don't have exactly one subject, trial and eye, with rejection reasons."""
    values = {name: coalesce(name, lit("")) for name in REPORT_CONSTANT_COLUMNS}
    multiple_value_errors = [
        when(F.min(values[name]) != F.max(values[name]), f"{header} has several values")
        for name, header in REPORT_CONSTANT_COLUMNS.items()
    ]
    invalid_eye_error = when(
        ~upper(F.min(values["eye"])).isin(*REPORT_EYES),
        "EYE_TRACKED is neither left nor right",
    )
    validation_results = lines.groupBy("file_id").agg(
        concat_ws("; ", *multiple_value_errors, invalid_eye_error).alias("fault")
    )
    invalid_files = files.join(validation_results, "file_id", "left").where(
        "fault IS DISTINCT FROM ''"
    )
    return set_aside(invalid_files, coalesce("fault", lit("no data lines")))


@releases_intermediates
def read_sample_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, quoted: bool = False
) -> DataFrame:
    """Read single-trial sample reports, selecting the columns for the tracked eye."""
    files = read_uploads(spark, data_dir, "sample_report")
    eye_fields = {
        f"{eye}_{name}": f"{eye}_{header}"
        for eye in REPORT_EYES
        for name, header in REPORT_EYE_COLUMNS.items()
    }
    fields = {**REPORT_CONSTANT_COLUMNS, "time_ms": "TIMESTAMP", **eye_fields}
    lines = parse_data_rows(
        with_header(files, TAB, quoted=quoted), fields, quoted=quoted
    )
    rejected_files = materialize(_find_invalid_reports(files, lines))
    valid_lines = lines.join(rejected_files, "file_id", "left_anti").withColumn(
        "eye", upper("eye")
    )

    def select_tracked_eye(name: str) -> Column:
        return recode("eye", {eye: col(f"{eye}_{name}") for eye in REPORT_EYES})

    samples = valid_lines.select(
        "file_id",
        "line_no",
        nullif("lab_subject_id", lit(REPORT_NULL_VALUE)).alias("lab_subject_id"),
        parse_integer("trial_index", "int").alias("trial_index"),
        "eye",
        parse_integer("time_ms").alias("time_ms"),
        parse_number(select_tracked_eye("x")).alias("x"),
        parse_number(select_tracked_eye("y")).alias("y"),
        nullif(select_tracked_eye("roi"), lit(REPORT_NULL_VALUE)).alias("roi"),
    )
    store = Store.for_job(spark, out_dir, "sample-reports")
    return store.publish({"samples": samples, "set_aside": rejected_files}).read(
        "samples"
    )


def _hit_column_indexes(distractor: bool) -> Column:
    """Return target or distractor hit column indexes, image-specific AOIs before general ones."""

    def build_sort_key(name: Column, index: Column) -> Column:
        matches_role = name.rlike(HIT_HEADER_PATTERN) & (
            name.rlike("[Dd]") == distractor
        )
        is_general = ~name.rlike("[0-9]")
        return when(
            matches_role, struct(is_general.alias("general"), index.alias("index"))
        )

    return sort_array(array_compact(transform("header", build_sort_key)))["index"]


def _first_non_null_flag(indexes_col: str) -> Column:
    flags = transform(indexes_col, lambda index: parse_flag(get("cells", index)))
    return get(array_compact(flags), 0)


def read_hit_exports(
    spark: SparkSession, data_dir: str, quoted: bool = False
) -> DataFrame:
    """Read exports and coalesce their list-specific hit columns into target/distractor flags."""
    files = compute_once(
        with_header(read_uploads(spark, data_dir, "hit_export"), quoted=quoted),
        {
            "targets": _hit_column_indexes(distractor=False),
            "distractors": _hit_column_indexes(distractor=True),
        },
    )
    rows = parse_data_rows(
        files, HIT_EXPORT_COLUMNS, "targets", "distractors", quoted=quoted
    )
    return rows.withColumn("time_ms", parse_integer("time_ms")).select(
        "file_id",
        "line_no",
        *HIT_EXPORT_COLUMNS,
        _first_non_null_flag("targets").alias("target_hit"),
        _first_non_null_flag("distractors").alias("distractor_hit"),
    )


def _get_latest_column_mappings(mapping_files: DataFrame, quoted: bool) -> DataFrame:
    """Return the source column for each target column from each folder's latest mapping file."""
    versions = mapping_files.select(
        folder_path("file_path").alias("folder"), "modified_at", "file_id"
    )
    latest_versions = last_per_key(versions, ["folder"], ["modified_at", "file_id"])
    fields = {name: name for name in ("table", "format", "raw_column", "mapped_column")}
    lines = parse_data_rows(
        with_header(mapping_files, COMMA, quoted=quoted), fields, quoted=quoted
    ).where(
        (col("table") == MAPPED_TABLE)
        & (col("format") == MAPPED_FORMAT)
        & col("raw_column").isNotNull()
    )

    def get_first_source_column(name: str) -> Column:
        mapping_line_no = when(col("mapped_column") == name, col("line_no"))
        return min_by("raw_column", mapping_line_no).alias(f"raw_{name}")

    mappings = lines.groupBy("file_id").agg(
        *map(get_first_source_column, MAPPED_COLUMNS)
    )
    return latest_versions.join(mappings, "file_id", "left").drop(
        "file_id", "modified_at"
    )


@releases_intermediates
def map_export_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, quoted: bool = False
) -> DataFrame:
    """Select and rename export columns using the mapping file in the same folder."""
    mappings = materialize(
        _get_latest_column_mappings(read_uploads(spark, data_dir, "column_map"), quoted)
    )
    exports = read_uploads(spark, data_dir, "hit_export")
    exports = exports.withColumn("folder", folder_path("file_path"))
    indexes = {name: column_index(col(f"raw_{name}")) for name in MAPPED_COLUMNS}
    files = with_header(exports.join(mappings, "folder"), quoted=quoted)
    samples = (
        parse_data_rows(files, indexes, quoted=quoted)
        .withColumns(
            {"t": parse_integer("t"), "x": parse_number("x"), "y": parse_number("y")}
        )
        .select("file_id", "line_no", *MAPPED_COLUMNS)
    )
    unmapped = set_aside(exports.join(mappings, "folder", "left_anti"), "no column map")
    store = Store.for_job(spark, out_dir, "mapped-exports")
    return store.publish({"samples": samples, "set_aside": unmapped}).read("samples")
