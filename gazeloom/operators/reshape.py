"""Reshaping helpers for unioning DataFrames and unpivoting columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def explode_variants(*variants: Mapping[str, Column | str]) -> Column:
    """Return a generator column that emits one row per variant, e.g. the left and right image.

    Unlike a union of selects, this reads the input only once.
    """

    def to_struct(variant: Mapping[str, Column | str]) -> Column:
        columns = (
            col(value) if isinstance(value, str) else value
            for value in variant.values()
        )
        return struct(*(column.alias(name) for name, column in zip(variant, columns)))

    return inline(array(*map(to_struct, variants)))
