"""Parse delimited text files whose headers vary from file to file.

Spark's CSV source expects one schema for all files, but labs reorder, rename and omit columns.
Each header is resolved once, on the file-level row, before the lines are exploded into rows. This
avoids joining lines back to their header.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    concat,
    format_string,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from gazeloom.functions.text import empty_to_null
from gazeloom.operators.columns import compute_once
from gazeloom.sources.files import LINE_END_PATTERN, decoded, explode_lines, text_lines

TAB = "\t"
COMMA = ","

# An RFC 4180 quoted field. Possessive quantifiers avoid backtracking, so fields can be any length.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'((?:[^"\r\n]++|(?<![^,\t\r\n]){_QUOTED_FIELD_PATTERN}|")*+)(?:{LINE_END_PATTERN}|\z)'


def detect_delimiter(header_line: Column) -> Column:
    """Return a tab if the header line contains one, otherwise a comma."""
    return when(header_line.contains(TAB), TAB).otherwise(COMMA)


def _split_cells(line: Column, delimiter: Column, quoted: bool) -> Column:
    """Split a line into cells, unquoting them if ``quoted`` is true."""
    plain_cells = split(line, delimiter)
    if not quoted:
        return plain_cells

    def unquote(text: Column) -> Column:
        unescaped = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
        return when(text.like('"%"'), unescaped).otherwise(text)

    pattern = format_string(f"({_QUOTED_FIELD_PATTERN}|[^%1$s]*+)%1$s", delimiter)
    cells = regexp_extract_all(concat(line, delimiter), pattern)
    return when(line.contains('"'), transform(cells, unquote)).otherwise(plain_cells)


def with_header(
    files_df: DataFrame,
    delimiter: str | None = None,
    header_no: Column | int = 1,
    quoted: bool = False,
) -> DataFrame:
    """Add the ``lines``, ``header`` (an array), ``header_no`` and ``delimiter`` columns.

    ``header_no`` is 1-based and may be an expression over ``lines``. If ``delimiter`` is omitted,
    it is detected per file. With ``quoted``, quoted cells may contain delimiters, doubled quotes
    and embedded line breaks; otherwise quotes are treated as literal characters.
    """
    header_line = get("lines", col("header_no") - 1)
    lines = (
        regexp_extract_all(decoded(), lit(_RECORD_PATTERN)) if quoted else text_lines()
    )
    files_df = compute_once(files_df, {"lines": lines})
    files_df = compute_once(files_df, {"header_no": lit(header_no).cast("int")})
    delimiter_col = lit(delimiter) if delimiter else detect_delimiter(header_line)
    return compute_once(
        files_df,
        {
            "delimiter": delimiter_col,
            "header": _split_cells(header_line, delimiter_col, quoted),
        },
    )


def column_index(*names: Column | str, header: Column | str = "header") -> Column:
    """Return the 0-based index of the leftmost column matching any of ``names``, or null."""
    positions = [nullif(array_position(header, name), lit(0)) for name in names]
    return (array_min(array(*positions)) - 1).cast("int")


def get_cell(cells: Column | str, index: Column) -> Column:
    """Return the cell at ``index``, or null if it is empty or missing from the line or header."""
    return empty_to_null(get(cells, index))


def parse_data_rows(
    files_df: DataFrame,
    column_mapping: Mapping[str, Column | str],
    *keep_cols: str,
    quoted: bool = False,
) -> DataFrame:
    """Parse each non-empty line below the header into its file ID, number, text and ``cells``.

    ``files_df`` must come from ``with_header``. ``column_mapping`` maps each output string column
    to a header name or an index expression. ``keep_cols`` lists file-level columns to pass through.
    """
    index_exprs = {
        f"_index_{name}": column_index(source) if isinstance(source, str) else source
        for name, source in column_mapping.items()
    }
    indexed_df = compute_once(files_df, index_exprs)
    lines_df = explode_lines(
        indexed_df, *keep_cols, "header_no", "delimiter", *index_exprs
    )
    cells = _split_cells(col("line"), col("delimiter"), quoted)
    rows_df = compute_once(lines_df.where("line_no > header_no"), {"cells": cells})
    mapped_cols = [
        get_cell("cells", col(f"_index_{name}")).alias(name) for name in column_mapping
    ]
    return rows_df.select(
        "file_id", *keep_cols, "line_no", "line", "cells", *mapped_cols
    )
