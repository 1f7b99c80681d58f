"""Parse hand-coding sheet files, whose column counts and frame headers vary from file to file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    exists,
    get,
    sequence,
    size,
    split,
    transform,
)

from gazeloom.operators.columns import compute_once
from gazeloom.sources.delimited import (
    TAB,
    get_cell,
    column_index,
    parse_data_rows,
    with_header,
)
from gazeloom.sources.files import set_aside
from gazeloom.sources.sheets import SUBJECT_HEADER

# Maps output column names to sheet headers.
FIELD_HEADERS = {
    "sub_num": SUBJECT_HEADER,
    "months": "Months",
    "sex": "Sex",
    "order_name": "Order",
    "tr_num": "Tr Num",
    "prescreen_notes": "Prescreen Notes",
    "l_image": "L-image",
    "r_image": "R-image",
    "target_side": "Target Side",
    "target_image": "Target Image",
    "condition_name": "Condition",
    "crit_onset": "CritOnSet",
}

# Header of the last column before the frames, and accepted headers for the word onset frame.
LAST_FIELD_HEADER = "CritOffSet"
ONSET_HEADERS = ("F0", "Word Onset Frame")


def read_sheet_files(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a subject ID, in the ``read_sheets`` format, and the rejected files."""
    files_df = with_header(files_df, TAB).withColumns(
        {
            "last_field": column_index(LAST_FIELD_HEADER),
            "onset": column_index(*ONSET_HEADERS),
        }
    )
    has_valid_header = array_contains("header", SUBJECT_HEADER) & (
        col("onset") > col("last_field")
    )
    valid_files_df = _with_frame_columns(files_df.where(has_valid_header))
    lines_df = parse_data_rows(
        valid_files_df, FIELD_HEADERS, "study", "filled", "n_before"
    )
    frames = transform("filled", lambda index: get_cell("cells", index))
    rows_df = compute_once(
        lines_df.where(_is_subject_row(col("sub_num"))), {"frames": frames}
    ).select(
        col("file_id").alias("sheet_id"),
        "line_no",
        "study",
        *FIELD_HEADERS,
        "frames",
        "n_before",
    )
    return rows_df, set_aside(
        files_df.where(~has_valid_header.eqNullSafe(True)), "a needed header is missing"
    )


def _is_subject_row(sub_num: Column) -> Column:
    return sub_num != SUBJECT_HEADER


def _with_frame_columns(files_df: DataFrame) -> DataFrame:
    """Add ``filled`` (non-empty frame column indexes) and ``n_before`` (how many precede onset).

    Most frame headers are blank, so frame times are derived from the offset to the word onset
    column. Columns that are empty in every subject row are padding and aren't counted.
    """
    first_index = col("last_field") + 1
    last_index = size("header") - 1
    rows = transform("lines", lambda line: split(line, TAB))

    def is_populated(index: Column) -> Column:
        return exists("trials", lambda row: get(row, index) != "")

    column_exprs = {
        "subject": column_index(SUBJECT_HEADER),
        "trials": F.filter(
            rows, lambda row: _is_subject_row(get_cell(row, col("subject")))
        ),
        "filled": F.filter(sequence(first_index, last_index), is_populated),
        "n_before": size(F.filter("filled", lambda index: index < col("onset"))),
    }
    for name, expr in column_exprs.items():
        files_df = compute_once(files_df, {name: expr})
    return files_df
