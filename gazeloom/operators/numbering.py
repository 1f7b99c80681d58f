"""Dense, deterministic IDs for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    to_json,
    when,
)

from gazeloom.operators.aggregates import first_per_key
from gazeloom.operators.joins import with_join_hint, join_null_safe
from gazeloom.operators.reshape import explode_variants
from gazeloom.workspace import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits,
# and the partition ID in the upper bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str] = (),
    group_cols: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers within each group. Nulls sort last and are valid group keys.

    ``order_by`` must be unique within a group. Rows are sorted across range partitions, so a large
    group is spread over many tasks; only per-partition row counts are collected. With no ordering
    or grouping, rows are numbered in their existing partitions without a shuffle.
    """
    sort_order = [asc_nulls_last(column) for column in (*group_cols, *order_by)]
    if sort_order:
        df = df.repartitionByRange(*sort_order).sortWithinPartitions(*sort_order)
    # Range bounds are sampled, so materialize to fix the partitioning before relying on it.
    indexed_df = materialize(df.withColumn("_place", monotonically_increasing_id()))
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset = get(expr(f"array({', '.join(f'{n}L' for n in offsets)})"), partition_id)
    numbered_df = indexed_df.withColumn(
        output_col, offset + pmod("_place", 1 << _ROW_BITS)
    ).drop("_place")
    return (
        restart_numbers(numbered_df, output_col, output_col, group_cols, start)
        if group_cols
        else numbered_df
    )


def restart_numbers(
    df: DataFrame,
    output_col: str,
    number_col: str,
    group_cols: Sequence[str],
    start: int = 0,
) -> DataFrame:
    """Convert global sequence numbers to per-group numbers beginning at ``start``."""
    group_min_df = materialize(
        df.groupBy(*group_cols).agg(F.min(number_col).alias("_first"))
    )
    joined_df = join_null_safe(df, with_join_hint(group_min_df), group_cols)
    return joined_df.withColumn(
        output_col, col(number_col) - col("_first") + start
    ).drop("_first")


def assign_ids(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    *sequences: Mapping[str, Column],
    mark_new: bool = False,
) -> DataFrame:
    """Assign zero-based IDs to the distinct values in each group, in order of first occurrence.

    Each sequence maps new ID column names to value expressions. Columns in the same sequence share
    an ID space, e.g. a trial's target and distractor. Null values get no ID unless wrapped in a
    struct. All sequences are numbered in a single sort. ``order_by`` must uniquely identify a row.
    ``df`` is read three times, so materialize it first if it is expensive to compute. With
    ``mark_new``, a ``new_<id>`` column flags the first occurrence of each ID.
    """
    id_cols = [name for sequence in sequences for name in sequence]
    variants = [
        {
            "_sequence": lit(sequence_index),
            "_role": lit(id_cols.index(name)),
            "_key": when(value.isNotNull(), to_json(struct(value.alias("value")))),
        }
        for sequence_index, sequence in enumerate(sequences)
        for name, value in sequence.items()
    ]
    occurrences_df = df.select(group_col, *order_by, explode_variants(*variants)).where(
        "_key IS NOT NULL"
    )
    sequence_keys = ["_sequence", group_col]
    first_seen_df = first_per_key(
        occurrences_df, [*sequence_keys, "_key"], [*order_by, "_role"]
    )
    position_expr = f"struct({', '.join(order_by)}, _role)"
    ids_df = number_rows(first_seen_df, "_id", [*order_by, "_role"], sequence_keys)
    ids_df = ids_df.selectExpr(
        *sequence_keys, "_key", "_id", f"{position_expr} AS _first"
    )
    agg_exprs = [
        f"max(IF(_role = {n}, _id, NULL)) AS {name}" for n, name in enumerate(id_cols)
    ]
    if mark_new:
        flags = (
            f"any(_role = {n} AND _first = {position_expr})"
            for n in range(len(id_cols))
        )
        agg_exprs += [f"{flag} AS new_{name}" for flag, name in zip(flags, id_cols)]
    # Both lookups have about as many rows as ``df``, so force sort-merge joins to avoid broadcasts.
    joined_df = occurrences_df.join(
        ids_df.hint("merge"), [*sequence_keys, "_key"], "left"
    )
    row_ids_df = joined_df.groupBy(*order_by).agg(*map(expr, agg_exprs))
    return df.join(row_ids_df.hint("merge"), list(order_by), "left")
