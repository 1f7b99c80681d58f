"""Column-level DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from gazeloom.operators.reshape import explode_variants
from gazeloom.schemas import Columns


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Spark inlines a regular column's expression into the filters and array functions that use it,
    which can decode an entire file once per cell. Generator output is never inlined, so the
    columns are produced by a single-row generator.
    """
    return df.select("*", explode_variants(columns))


def conform_to_schema(df: DataFrame, schema: Columns, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, then the schema's columns cast to their types (null if missing)."""
    existing_cols = set(df.columns)
    casts = [
        f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    ]
    return df.selectExpr(*(name for name in keep_cols if name not in schema), *casts)


def with_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name so that the same table can be joined twice without ambiguity."""
    return df.toDF(*(prefix + name for name in df.columns))
