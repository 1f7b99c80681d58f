"""Read Excel (xlsx) workbooks into one row per cell.

Spark has no built-in xlsx reader, so each task parses its partition's files with the standard
library. Downstream steps, such as header detection and forward-filling groups, run on the cells
as DataFrame operations.
"""

from __future__ import annotations

import io
import posixpath
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gazeloom.session import get_target_partition_count, register_module_by_value
from gazeloom.sources.files import set_aside
from gazeloom.workspace import materialize

register_module_by_value(__name__)

_ROWS_PER_BATCH = 20_000
_CELLS_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        **dict.fromkeys(("sheet_no", "row_no", "col_no"), pa.int32()),
        **dict.fromkeys(
            ("study", "file_path", "sheet_name", "cell_text", "problem"), pa.string()
        ),
    }
)

# Exceptions raised when reading corrupt, encrypted or incomplete workbooks.
_WORKBOOK_READ_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)


def read_cells(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty cells of readable workbooks and rejection records for unreadable ones.

    Sheets are numbered in workbook order, and rows and columns by cell address. All numbers are
    1-based.
    """
    workbooks_df = files_df.select("file_id", "study", "file_path", "content")
    workbooks_df = workbooks_df.repartition(
        get_target_partition_count(files_df.sparkSession), "file_id"
    )
    parsed_df = materialize(
        workbooks_df.mapInArrow(
            _parse_workbook_batches, from_arrow_schema(_CELLS_SCHEMA)
        )
    )
    rejected_df = set_aside(parsed_df.where("problem IS NOT NULL"), col("problem"))
    return parsed_df.where("problem IS NULL").drop("problem"), rejected_df


def group_cells_by_row(cells_df: DataFrame) -> DataFrame:
    """Aggregate each sheet row into a ``cells`` map from column number to text.

    The map size is bounded by the xlsx limit of 16,384 cells per row.
    """
    grouped = cells_df.groupBy(
        "file_id", "file_path", "sheet_no", "sheet_name", "row_no"
    )
    entries = sort_array(collect_list(struct("col_no", "cell_text")))
    return grouped.agg(map_from_entries(entries).alias("cells"))


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in batch.to_pylist())
    rows = (row for file in files for row in _parse_workbook_file(file))
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _CELLS_SCHEMA)


def _parse_workbook_file(file: dict) -> list[dict]:
    """Return a workbook's cells, or a single row with ``problem`` set if any part is unreadable."""
    try:
        return [{**file, **cell} for cell in _iter_workbook_cells(file["content"])]
    except _WORKBOOK_READ_ERRORS as error:
        return [{**file, "problem": f"unreadable workbook: {error}"}]


def _iter_workbook_cells(content: bytes) -> Iterator[dict]:
    with ZipFile(io.BytesIO(content)) as archive:

        def read_xml_part(name: str) -> ElementTree.Element:
            path = posixpath.normpath(posixpath.join("/xl", name)).lstrip("/")
            return ElementTree.fromstring(archive.read(path))

        relationships = read_xml_part("_rels/workbook.xml.rels")
        targets_by_id = {rel.get("Id"): rel.attrib["Target"] for rel in relationships}
        has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            [_extract_rich_text(item) for item in read_xml_part("sharedStrings.xml")]
            if has_shared_strings
            else []
        )
        for sheet_no, sheet in enumerate(
            read_xml_part("workbook.xml").iterfind("{*}sheets/{*}sheet"), 1
        ):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            sheet_metadata = {"sheet_no": sheet_no, "sheet_name": attributes["name"]}
            cells = _parse_sheet_cells(
                read_xml_part(targets_by_id[attributes["id"]]), shared_strings
            )
            for (row_no, col_no), text in cells.items():
                yield {
                    **sheet_metadata,
                    "row_no": row_no,
                    "col_no": col_no,
                    "cell_text": text,
                }


def _parse_sheet_cells(
    sheet: ElementTree.Element, shared_strings: list[str]
) -> dict[tuple[int, int], str]:
    """Map (row, column) to cell text. A row or cell with no address follows the previous one."""
    cells, row_no = {}, 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row.iterfind("{*}c"):
            col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
            inline_string = cell.find("{*}is")
            text = cell.findtext("{*}v")
            if inline_string is not None:
                text = _extract_rich_text(inline_string)
            elif text and cell.get("t") == "s":
                text = shared_strings[int(text)]
            if text:
                cells[row_no, col_no] = text
    return cells


def _extract_rich_text(element: ElementTree.Element) -> str:
    text_nodes = [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    return "".join(node.text or "" for node in text_nodes)


def _parse_column_number(address: str) -> int:
    col_no = 0
    for letter in address.rstrip("0123456789"):
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no
