"""Bulk column operations for wide-format tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column], spare: Sequence[str] = ()
) -> DataFrame:
    """Apply ``transform``, e.g. cleaning rules, to every string column not listed in ``spare``."""
    string_cols = (
        name for name, dtype in df.dtypes if dtype == "string" and name not in spare
    )
    return df.withColumns({name: transform(col(name)) for name in string_cols})


def pack_frames(df: DataFrame, frame_cols: Sequence[str], onset_col: str) -> DataFrame:
    """Replace the frame columns with a ``frames`` array and ``n_before``, the word onset's index.

    Frame times are derived from their offset from the onset frame, so the names are not needed.
    """
    return df.selectExpr(
        *(f"`{name}`" for name in df.columns if name not in frame_cols),
        f"array({', '.join(f'`{name}`' for name in frame_cols)}) AS frames",
        f"{frame_cols.index(onset_col)} AS n_before",
    )
