"""Join and lookup helpers.

None of these joins uses a broadcast hint. Session logs and trial lists grow with the data, so Spark
broadcasts them only while they are small enough, and otherwise shuffles and splits the hot keys.

Lookups use left joins even when every row has a match. With an inner join Spark may broadcast the
other side instead, and it badly underestimates the size of exploded or highly compressible data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    spark_partition_id,
    struct,
)

_NUM_KEY_RANGES = 16

MAX_BROADCAST_ROWS = 50_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table has few enough rows to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def with_join_hint(
    df: DataFrame, source_df: DataFrame | None = None, hashed: bool = False
) -> DataFrame:
    """Add a shuffle join hint unless the table is small enough to broadcast.

    ``df`` should be materialized, or derived from a materialized ``source_df``, whose row count is
    then checked instead.

    Spark chooses broadcast joins by compressed size. IDs compress so well that it would collect
    millions of rows, and repeat that for every join. ``hashed`` selects a shuffle hash join, which
    holds the lookup in task memory and avoids sorting the much larger side.
    """
    if is_broadcastable(df if source_df is None else source_df):
        return df
    return df.hint("shuffle_hash" if hashed else "merge")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Perform a left, inner, semi or anti join using null-safe equality.

    ``keys`` defaults to all columns common to both sides.
    """
    keys = keys or [name for name in left.columns if name in right.columns]
    if not keys:
        raise ValueError("The two sides share no column to join on.")
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``.

    Spark can split skewed partitions only on the left side of a semi join, so the right side's
    keys are deduplicated first.
    """
    return left.join(right.select(*keys).distinct(), list(keys), "left_semi")


def key_range_filter(batch_df: DataFrame, *keys: str) -> Column:
    """Build a predicate from a few key ranges that together cover every key in ``batch_df``.

    Unlike a join, the predicate is pushed down to the table scan, which can then skip files and
    pages outside those ranges. Keys must not be null.
    """
    keys_df = (
        batch_df.select(*keys).distinct().repartitionByRange(_NUM_KEY_RANGES, *keys)
    )
    min_max_exprs = (struct(F.min(key), F.max(key)).alias(key) for key in keys)
    key_ranges = keys_df.groupBy(spark_partition_id()).agg(*min_max_exprs).collect()
    predicates = (
        reduce(and_, (col(key).between(*bounds[key]) for key in keys))
        for bounds in key_ranges
    )
    return reduce(or_, predicates, lit(False))


def fill_from_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls from the same-named columns of ``lookup_df``, which must be unique on ``keys``."""
    aliases = {name: f"_spare_{name}" for name in lookup_df.columns if name not in keys}
    joined_df = join_null_safe(df, lookup_df.withColumnsRenamed(aliases), keys)
    fill_exprs = {name: coalesce(name, alias) for name, alias in aliases.items()}
    return joined_df.withColumns(fill_exprs).drop(*aliases.values())
