"""Ingest hand-coded sheet files into long-format tables of looks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    get,
    inline,
    regexp_extract,
    rpad,
    struct,
    transform,
    translate,
    when,
)

from gazeloom.functions.ages import DAYS_PER_MONTH
from gazeloom.functions.parsing import parse_integer, parse_number
from gazeloom.functions.recode import frame_code_to_aoi
from gazeloom.operators.columns import compute_once
from gazeloom.sources.delimited import TAB, column_index, parse_data_rows, with_header
from gazeloom.sources.files import read_uploads
from gazeloom.sources.sheet_files import read_sheet_files
from gazeloom.sources.sheets import explode_frames, frame_ms
from gazeloom.store import Layout, Store
from gazeloom.workspace import releases_intermediates

# Matches frame headers that encode a time in seconds: "tm1.00sec" is -1 s and "t0_03" is 0.03 s.
SECONDS_HEADER_PATTERN = r"\At(m?)([0-9]+)[._]([0-9]{0,3})(?:sec)?\z"


@releases_intermediates
def import_sheet_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot coding sheets from a folder or table and write ``looks``, partitioned by study."""
    rows, rejected_files = read_sheet_files(
        read_uploads(spark, data_dir, "coding_sheet")
    )
    row_keys = ("study", "file_id", "line_no")
    trial_keys = ("sub_num", "tr_num")
    rows = rows.where("prescreen_notes IS NULL").withColumnRenamed(
        "sheet_id", "file_id"
    )
    looks = explode_frames(rows, *row_keys, *trial_keys).select(
        *row_keys,
        frame_ms(col("frame")).alias("t"),
        *trial_keys,
        frame_code_to_aoi("code").alias("aoi"),
    )
    store = Store.for_job(spark, out_dir, "sheet-files", Layout("study"))
    return (
        store.publish({"looks": looks, "set_aside": rejected_files})
        .read("looks")
        .drop("study")
    )


def _parse_header_ms(name: Column) -> Column:
    """Parse a column name into milliseconds, using string operations to avoid rounding errors."""
    sign, seconds, fraction = (
        regexp_extract(name, SECONDS_HEADER_PATTERN, n) for n in (1, 2, 3)
    )
    ms = concat(translate(sign, "m", "-"), seconds, rpad(fraction, 3, "0"))
    return when(seconds != "", ms.try_cast("bigint"))


def read_seconds_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sheets whose frame headers are in seconds, and convert ages from days to months."""

    def build_frame_struct(t: Column) -> Column:
        return struct(t.alias("t"), column_index(t, header="times").alias("index"))

    files = with_header(read_uploads(spark, data_dir, "seconds_sheet"), TAB)
    files = compute_once(files, {"times": transform("header", _parse_header_ms)})
    frames = transform(array_distinct(array_compact("times")), build_frame_struct)
    fields = {"lab_subject_id": "subj", "trial": "trial", "days": "days"}
    trials = compute_once(
        parse_data_rows(compute_once(files, {"frames": frames}), fields, "frames"),
        {
            "trial_num": parse_integer("trial", "int"),
            "age": parse_number("days") / DAYS_PER_MONTH,
        },
    )
    return (
        trials.where("lab_subject_id IS NOT NULL")
        .select("*", inline("frames"))
        .withColumn("aoi", frame_code_to_aoi(get("cells", "index")))
        .select("file_id", "line_no", "t", "lab_subject_id", "trial_num", "age", "aoi")
    )
