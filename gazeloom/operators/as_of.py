"""As-of join between a large table and a smaller event table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, shiftleft, shiftright, struct

from gazeloom.operators.joins import with_join_hint
from gazeloom.operators.series import Series
from gazeloom.workspace import materialize

# A bucket spans about one second for microsecond timestamps.
BUCKET_BITS = 20

# Log2 of the number of buckets per block when forward-filling events.
_BUCKETS_PER_BLOCK_BITS = 8


def join_as_of(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add the payload columns of the latest strictly earlier event to each row, or nulls if none.

    ``time_col`` must be an integer column, and events must be unique on ``keys`` and ``time_col``.
    Time is bucketed, and the latest event is forward-filled to the start of each bucket that has
    rows. Each row then joins only to the events in its bucket, so ``df`` is never sorted.
    """
    payload = struct(*events_df.drop(*keys, time_col).columns).alias("_event")
    bucket = shiftright(time_col, bucket_bits)
    bucket_keys = [*keys, "_bucket"]
    bucket_starts_df = df.select(
        *keys, shiftleft(bucket, bucket_bits).alias("_since")
    ).distinct()
    changes_df = events_df.select(*keys, (col(time_col) + 1).alias("_since"), payload)
    timeline_df = materialize(
        bucket_starts_df.join(changes_df, [*keys, "_since"], "full")
    )
    series = Series.of(
        timeline_df, keys, "_since", block_bits=bucket_bits + _BUCKETS_PER_BLOCK_BITS
    )
    intervals_df = materialize(
        series.fill_down("_event")
        .rows.withColumn("_bucket", shiftright("_since", bucket_bits))
        .withColumn(
            "_until",
            lead("_since").over(Window.partitionBy(*bucket_keys).orderBy("_since")),
        )
    )
    return (
        df.withColumn("_bucket", bucket)
        .join(with_join_hint(intervals_df, hashed=True), bucket_keys)
        .where(f"{time_col} >= _since AND (_until IS NULL OR {time_col} < _until)")
        .select(*df.columns, "_event.*")
    )
