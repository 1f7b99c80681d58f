"""Ingest trial lists and look logs from lab workbooks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    last,
    lit,
    map_filter,
    map_keys,
    rint,
    row_number,
    substring_index,
    try_element_at,
    when,
)

from gazeloom.functions.parsing import DIGITS, matches, parse_integer, parse_number
from gazeloom.functions.recode import recode, normalize_side
from gazeloom.functions.text import file_name, folder_name, strip
from gazeloom.sources import look_logs
from gazeloom.sources.files import read_uploads
from gazeloom.sources.workbooks import read_cells, group_cells_by_row
from gazeloom.store import Layout, Store
from gazeloom.workspace import releases_intermediates

# Workbooks with one list per sheet: output column -> source header in the first row.
ORDER_HEADERS = {
    "trial_num": "Trial",
    "left_image": "Image Left",
    "right_image": "Image Right",
    "full_phrase": "Target Audio",
    "target_side": "Correct Answer",
    "onset_seconds": "Onset",
}

# Stacked trial lists: the header row number and the output column -> source header mapping.
GROUPED_HEADER_ROW = 2
GROUPED_HEADERS = {
    "word": "WORD",
    "left_image": "LEFT",
    "right_image": "RIGHT",
    "correct_side": "CORRECT SIDE",
}
SIDE_LETTERS = {"LEFT": "L", "RIGHT": "R"}

# In stacked trial lists, column A contains both list titles and trial numbers.
TRIAL_NUMBERS = [str(number) for number in range(1, 19)]

# Limit the CSV column count so that one outlier cell can't widen the schema for every sheet.
MAX_CSV_COLUMNS = 64


def _get_cell(col_no: Column | int) -> Column:
    return try_element_at("cells", lit(col_no))


def _extract_columns_by_header(
    rows: DataFrame, header_row: int, headers: Mapping[str, str]
) -> DataFrame:
    """Add a column per header; values are null above the header row or if the header is missing."""
    sheet_window = Window.partitionBy("file_id", "sheet_no").orderBy("row_no")
    header = last(when(col("row_no") == header_row, col("cells")), True).over(
        sheet_window
    )

    def get_cell_by_header(name: str) -> Column:
        return _get_cell(
            array_min(map_keys(map_filter("header", lambda _, text: text == name)))
        )

    column_exprs = {
        column: get_cell_by_header(name) for column, name in headers.items()
    }
    return rows.withColumn("header", header).withColumns(column_exprs)


def _read_first_sheets(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[DataFrame, DataFrame]:
    cells, unreadable = read_cells(read_uploads(spark, data_dir, kind))
    return group_cells_by_row(cells.where("sheet_no = 1")), unreadable


@releases_intermediates
def unroll_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all order workbook cells and write the rows as CSV, partitioned by sheet name.

    Cells beyond ``MAX_CSV_COLUMNS`` are written to the ``far_cells`` table, one per row.
    """
    files = read_uploads(spark, data_dir, "order_workbook", "grouped_workbook")
    cells, unreadable = read_cells(files)
    is_overflow = col("col_no") > MAX_CSV_COLUMNS
    n_columns = cells.where(~is_overflow).agg(F.max("col_no")).first()[0] or 0
    column_exprs = [
        f"try_element_at(cells, {col_no}) AS col_{col_no}"
        for col_no in range(1, n_columns + 1)
    ]
    rows = group_cells_by_row(cells.where(~is_overflow)).selectExpr(
        "* EXCEPT (cells)", *column_exprs
    )
    store = Store.for_job(spark, out_dir, "sheets", Layout("sheet_name", "csv"))
    sorted_rows = rows.sortWithinPartitions("sheet_name", "file_id", "row_no")
    store.publish({"rows": sorted_rows, "far_cells": cells.where(is_overflow)})
    store.beside("unreadable").publish({"set_aside": unreadable})
    return cells.select(
        "file_id", "sheet_no", "row_no", "col_no", "sheet_name", "cell_text"
    )


@releases_intermediates
def read_workbook_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine trial lists stored one per sheet, using the sheet name as the order name."""
    cells, unreadable = read_cells(read_uploads(spark, data_dir, "order_workbook"))
    rows = _extract_columns_by_header(group_cells_by_row(cells), 1, ORDER_HEADERS)
    trials = rows.where(matches("trial_num", DIGITS)).select(
        "file_id",
        col("sheet_name").alias("order_name"),
        "row_no",
        parse_integer("trial_num", "int").alias("trial_num"),
        "left_image",
        "right_image",
        strip("full_phrase").alias("full_phrase"),
        normalize_side("target_side").alias("target_side"),
        rint(parse_number("onset_seconds") * 1000).try_cast("int").alias("onset_ms"),
    )
    store = Store.for_job(spark, out_dir, "workbook-orders")
    return store.publish({"trials": trials, "set_aside": unreadable}).read("trials")


@releases_intermediates
def read_grouped_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse trial lists stacked on a single sheet, separated by titles and repeated headers."""
    rows, unreadable = _read_first_sheets(spark, data_dir, "grouped_workbook")
    file_window = Window.partitionBy("file_id").orderBy("row_no")
    group_title = last(
        when(~_get_cell(1).isin(TRIAL_NUMBERS), _get_cell(1)), True
    ).over(file_window)
    trials = (
        _extract_columns_by_header(
            rows.withColumn("trial_group", group_title),
            GROUPED_HEADER_ROW,
            GROUPED_HEADERS,
        )
        .dropna(subset=["trial_group", *GROUPED_HEADERS])
        .where(col("word") != GROUPED_HEADERS["word"])
        .withColumn(
            "correct_side", recode("correct_side", SIDE_LETTERS, col("correct_side"))
        )
    )
    position = row_number().over(
        Window.partitionBy("file_id", "trial_group").orderBy("row_no")
    )
    trials = trials.select(
        "file_id",
        "row_no",
        "trial_group",
        (position - 1).alias("trial_order"),
        *GROUPED_HEADERS,
    )
    store = Store.for_job(spark, out_dir, "grouped-orders")
    return store.publish({"trials": trials, "set_aside": unreadable}).read("trials")


@releases_intermediates
def read_look_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read frame logs from headerless workbooks, deriving group and subject from the file path."""
    rows, unreadable = _read_first_sheets(spark, data_dir, "look_workbook")
    is_coded = _get_cell(1).isin(
        look_logs.BEGIN_MARKER, look_logs.STOP_MARKER, *look_logs.LOOK_SIDES
    )
    looks = rows.where(is_coded).select(
        "file_id",
        "row_no",
        folder_name("file_path").alias("group_name"),
        substring_index(file_name("file_path"), "_", 1).alias("lab_subject_id"),
        _get_cell(1).alias("look"),
        parse_integer(_get_cell(2)).alias("start_frame"),
        parse_integer(_get_cell(3)).alias("end_frame"),
        parse_integer(_get_cell(4)).alias("look_length"),
    )
    store = Store.for_job(spark, out_dir, "look-workbooks")
    return store.publish({"looks": looks, "set_aside": unreadable}).read("looks")
