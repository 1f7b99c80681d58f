"""Operations on closed integer intervals (both bounds inclusive).

Intervals are matched on their covered positions or endpoints rather than compared pairwise within
a recording, so the cost stays linear in the length of the recording.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from gazeloom.functions import bitmaps
from gazeloom.operators.aggregates import first_per_key
from gazeloom.operators.series import Series
from gazeloom.session import get_target_partition_count

# Maximum length of each position array built while exploding a range.
_RANGE_CHUNK_SIZE = 4096


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column, short: bool = False
) -> DataFrame:
    """Emit one row per integer in ``[start, end]``, or none if a bound is null or start > end.

    Ranges are split into chunks and repartitioned across all tasks, so they can be of any length.
    Set ``short`` to skip the shuffle when the ranges are known to be short.
    """
    ranges_df = df.withColumns(
        {"_first": start.cast("bigint"), "_last": end.cast("bigint")}
    )
    chunk_starts = expr(
        f"IF(_first <= _last, sequence(_first, _last, {_RANGE_CHUNK_SIZE}), NULL)"
    )
    positions = expr(
        f"sequence(_start, least(_start + {_RANGE_CHUNK_SIZE - 1}, _last))"
    )
    chunks_df = ranges_df.withColumn("_start", explode(chunk_starts))
    if not short:
        chunks_df = chunks_df.repartition(get_target_partition_count(df.sparkSession))
    return chunks_df.withColumn(output_col, explode(positions)).drop(
        "_first", "_last", "_start"
    )


def explode_intervals_by_priority(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    start: Column,
    end: Column,
    value_cols: Sequence[str],
    priority_col: str = "line_no",
) -> DataFrame:
    """Emit one row per key and covered position, resolving overlaps by smallest ``priority_col``.

    Overlaps are resolved on bitmap words: each interval keeps the bits not set by any interval
    ranked before it. Positions are exploded afterwards, so they are never shuffled. Identical spans
    are deduplicated first, which leaves at most 2,080 intervals per word.
    """
    bounds_df = df.select(
        *keys, priority_col, *value_cols, start.alias("_from"), end.alias("_to")
    )
    word_keys = [*keys, "_word"]
    word_start = col("_word") * bitmaps.WORD_SIZE
    clipped_bounds = {
        "_from": greatest("_from", word_start),
        "_to": least("_to", word_start + bitmaps.WORD_SIZE - 1),
    }
    spans_df = explode_range(
        bounds_df, "_word", bitmaps.word_index("_from"), bitmaps.word_index("_to")
    )
    spans_df = spans_df.where("_from <= _to").withColumns(clipped_bounds)
    mask = bitmaps.range_mask("_from", "_to")
    preceding_window = (
        Window.partitionBy(*word_keys)
        .orderBy(priority_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resolved_df = (
        first_per_key(spans_df, [*word_keys, "_from", "_to"], [priority_col])
        .repartition(get_target_partition_count(df.sparkSession), *word_keys)
        .withColumn(
            "_visible",
            bitmaps.clear_bits(mask, zeroifnull(bit_or(mask).over(preceding_window))),
        )
        .where("_visible != 0")
    )
    positions_df = explode_range(
        resolved_df, output_col, col("_from"), col("_to"), short=True
    )
    return positions_df.where(bitmaps.has(col("_visible"), output_col)).select(
        *keys, output_col, *value_cols
    )


def join_overlapping(
    left: DataFrame,
    left_bounds: tuple[Column, Column],
    right: DataFrame,
    right_bounds: tuple[Column, Column],
    keys: Sequence[str],
    bucket_bits: int = 12,
) -> DataFrame:
    """Join left and right intervals that have equal keys and overlap.

    Both sides are split into buckets of ``2 ** bucket_bits`` positions and joined on the bucket. To
    avoid duplicates, each pair is kept only in the bucket where its overlap starts.
    """

    def explode_buckets(df: DataFrame, bounds: tuple[Column, Column]) -> DataFrame:
        return explode_range(
            df, "_bucket", *(shiftright(bound, bucket_bits) for bound in bounds)
        )

    overlap_start = greatest(left_bounds[0], right_bounds[0])
    overlap_end = least(left_bounds[1], right_bounds[1])
    pairs_df = explode_buckets(left, left_bounds).join(
        explode_buckets(right, right_bounds), [*keys, "_bucket"]
    )
    is_first_bucket = shiftright(overlap_start, bucket_bits) == col("_bucket")
    return pairs_df.where((overlap_start <= overlap_end) & is_first_bucket).drop(
        "_bucket"
    )


def compute_interval_coverage(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    layers: Mapping[str, Column],
) -> DataFrame:
    """Split each key's range into segments at interval boundaries, without exploding positions.

    Returns the ``length`` of each segment and, for each layer, the number of covering intervals
    that satisfy the layer's condition.
    """
    endpoints = array(
        struct(start.alias("position"), lit(1).alias("_change")),
        struct((end + 1).alias("position"), lit(-1).alias("_change")),
    )
    deltas = [
        F.sum(when(condition, col("_change")).otherwise(0)).alias(layer)
        for layer, condition in layers.items()
    ]
    boundaries_df = (
        df.select("*", inline(endpoints)).groupBy(*keys, "position").agg(*deltas)
    )
    coverage = Series.of(boundaries_df, keys, "position").running_sum(
        **{name: col(name) for name in layers}
    )
    segments_df = coverage.following("_until", "position").where(
        col("_until").isNotNull()
    )
    return segments_df.select(
        *keys, (col("_until") - col("position")).alias("length"), *layers
    )
