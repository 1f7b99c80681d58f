"""Find segments of consecutive lines with equal values, without sorting the lines.

Lines are grouped into 64-bit words, and a *segment* is a bitmap of consecutive lines with equal
values within one word. Segments are aggregated map-side, which deduplicates lines and reduces the
row count about fiftyfold. Runs and trials are computed on the segments, and the results are
attached to the lines with a single join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, struct

from gazeloom.functions import bitmaps
from gazeloom.operators.aggregates import first_per_key
from gazeloom.operators.joins import is_broadcastable
from gazeloom.operators.partitions import repartition_by_row_count
from gazeloom.workspace import materialize


def _join_bitmap_words(
    lines_df: DataFrame,
    words_df: DataFrame,
    join_keys: list[str],
    sorts_next: bool = False,
) -> DataFrame:
    """Join lines to materialized bitmap words, limiting rows per task if a shuffle is needed."""
    can_broadcast = is_broadcastable(words_df)
    if sorts_next or not can_broadcast:
        lines_df = repartition_by_row_count(lines_df, join_keys, lines_df.count())
    return lines_df.join(
        words_df if can_broadcast else words_df.hint("shuffle_hash"), join_keys
    )


def build_line_segments(
    lines_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Build segments per key, with ``value_cols``, ``first_line``, ``last_line`` and ``n_lines``.

    ``extra_aggs`` must be aggregates that are unaffected by duplicate lines, such as ``min``. Lines
    with the same value in a word usually form one segment. The lines are read a second time only
    for words in which different values are interleaved.
    """
    word_keys = [*keys, "word"]
    indexed_df = lines_df.withColumns(
        {"word": bitmaps.word_index("line_no"), "_value": struct(*value_cols)}
    )
    agg_exprs = [
        bit_or(bitmaps.bit_mask("line_no")).alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        *extra_aggs,
    ]
    word_mask = bit_or("lines").over(Window.partitionBy(*word_keys))
    groups_df = materialize(
        indexed_df.groupBy(*word_keys, "_value")
        .agg(*agg_exprs)
        .withColumn("_others", word_mask.bitwiseXOR(col("lines")))
    )
    other_bits = col("_others")
    is_interleaved = bitmaps.bits_below(other_bits, "first_line") != bitmaps.bits_below(
        other_bits, "last_line"
    )
    segments_df = groups_df.where(~is_interleaved)
    if not groups_df.where(is_interleaved).isEmpty():
        interleaved_df = groups_df.where(is_interleaved).select(
            *word_keys, "_value", "_others"
        )
        split_df = (
            _join_bitmap_words(indexed_df, interleaved_df, [*word_keys, "_value"])
            .groupBy(
                *word_keys,
                "_value",
                bitmaps.bits_below(other_bits, "line_no").alias("_others"),
            )
            .agg(*agg_exprs)
        )
        segments_df = segments_df.unionByName(materialize(split_df))
    n_lines = bit_count("lines").alias("n_lines")
    return segments_df.select("*", "_value.*", n_lines).drop("_value", "_others")


def join_segments(
    lines_df: DataFrame,
    segments_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    once: bool = False,
) -> DataFrame:
    """Add each line's segment ``columns`` and ``piece_index``, its zero-based index in the segment.

    Lines with no matching segment are dropped. With ``once``, lines are also deduplicated, reusing
    the same shuffle as the join.
    """
    lookup_df = materialize(segments_df.select(*keys, "word", "lines", *columns))
    index_in_segment = bit_count(bitmaps.bits_below(col("lines"), "line_no"))
    indexed_df = lines_df.withColumn("word", bitmaps.word_index("line_no"))
    joined_df = _join_bitmap_words(
        indexed_df, lookup_df, [*keys, "word"], sorts_next=once
    )
    joined_df = joined_df.where(bitmaps.has(col("lines"), "line_no"))
    if once:
        joined_df = first_per_key(joined_df, [*keys, "word", "line_no"], ["line_no"])
    return joined_df.select(
        *lines_df.columns, *columns, index_in_segment.alias("piece_index")
    )
