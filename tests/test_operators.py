"""Compare operators with pure-Python references, using tiny blocks to cover every boundary case."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate, groupby
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql.functions import col, lit, struct

from gazeloom.functions.arithmetic import ceil_div, floor_div, nearest_div
from gazeloom.operators.aggregates import count_distinct_integers, trim_outliers
from gazeloom.operators.as_of import join_as_of
from gazeloom.operators.intervals import (
    compute_interval_coverage,
    join_overlapping,
    explode_range,
)
from gazeloom.operators.joins import fill_from_lookup, join_null_safe
from gazeloom.operators.numbering import assign_ids, number_rows
from gazeloom.operators.pieces import join_segments, build_line_segments
from gazeloom.operators.resample import resample_linear, resample_previous
from gazeloom.operators.series import Series
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def recordings() -> dict[int, list[tuple[int, str | None]]]:
    """Return sorted (position, value) pairs for a long, a short and a single-row recording."""
    rng = Random(4)
    return {
        key: [
            (position, rng.choice(["a", "a", "b", None, None, None]))
            for position in sorted(rng.sample(range(-150, 300), length))
        ]
        for key, length in enumerate((260, 12, 1))
    }


@pytest.fixture
def lines(spark, recordings):
    rows = [(key, *row) for key, rows in recordings.items() for row in rows]
    return spark.createDataFrame(
        Random(0).sample(rows, len(rows)), "k int, line_no long, v string"
    )


def compute_expected_rows(recordings, reference_fn) -> list[tuple]:
    return [
        (key, *row, result)
        for key, rows in recordings.items()
        for row, result in zip(rows, reference_fn(*zip(*rows)), strict=True)
    ]


def run_numbers(_, values) -> list[int]:
    return [
        run_number for run_number, (_, run) in enumerate(groupby(values)) for _ in run
    ]


@pytest.mark.parametrize("block_bits", [0, 3])
class TestSeries:
    @pytest.fixture
    def series(self, lines, block_bits):
        return Series.of(lines, ["k"], "line_no", block_bits)

    def test_running_sum(self, series, recordings):
        expected = compute_expected_rows(
            recordings, lambda positions, _: accumulate(positions)
        )
        assert_rows(series.running_sum(total=col("line_no")).rows, expected)

    def test_fill_down(self, series, recordings):
        filled = compute_expected_rows(
            recordings, lambda _, values: accumulate(values, lambda acc, x: x or acc)
        )
        assert_rows(
            series.fill_down("v").rows, [(k, n, value) for k, n, _, value in filled]
        )

    def test_lag_and_lead(self, series, recordings):
        lag_rows = compute_expected_rows(
            recordings, lambda positions, _: [None, *positions[:-1]]
        )
        lead_rows = compute_expected_rows(
            recordings, lambda positions, _: [*positions[1:], None]
        )
        assert_rows(series.previous("other", "line_no"), lag_rows)
        assert_rows(series.following("other", "line_no"), lead_rows)

    def test_number_runs(self, series, recordings):
        assert_rows(
            series.number_runs("run", "v").rows,
            compute_expected_rows(recordings, run_numbers),
        )


def test_segment_level_runs_match_line_level_runs(lines, recordings):
    segments_df = build_line_segments(lines.union(lines), ["k"], ["v"])
    numbered_series = Series.of(segments_df, ["k"], "first_line", 5).number_runs(
        "run", "v"
    )
    cumulative_df = numbered_series.running_sum(so_far=col("n_lines")).rows
    joined_df = join_segments(lines, cumulative_df, ["k"], ["run", "so_far", "n_lines"])
    assert_rows(
        joined_df.select(*lines.columns, "run"),
        compute_expected_rows(recordings, run_numbers),
    )
    assert_rows(
        joined_df.selectExpr(*lines.columns, "so_far - n_lines + piece_index"),
        compute_expected_rows(recordings, lambda positions, _: range(len(positions))),
    )


@pytest.mark.parametrize("bucket_bits", [0, 4])
def test_as_of_join_matches_latest_strictly_earlier_event(
    spark, lines, recordings, bucket_bits
):
    timepoints = [(key, time) for key in (0, 1, 2, 3) for time in range(-160, 320, 3)]
    df = spark.createDataFrame(timepoints, "k int, line_no long")
    expected = [
        (
            key,
            time,
            [None, *(v for event_ts, v in recordings.get(key, []) if event_ts < time)][
                -1
            ],
        )
        for key, time in timepoints
    ]
    assert_rows(join_as_of(df, lines, ["k"], "line_no", bucket_bits), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_contiguous_regardless_of_partitioning(lines, partitions):
    rows = sorted(
        map(tuple, lines.collect()), key=lambda row: (row[2] is None, row[2], row[:2])
    )
    df = lines.repartition(partitions)
    expected_global = [(*row, n) for n, row in enumerate(rows)]
    assert_rows(number_rows(df, "n", ["v", "k", "line_no"]), expected_global)
    groups = (group for _, group in groupby(rows, lambda row: row[2]))
    expected_per_group = [
        (*row, n) for group in groups for n, row in enumerate(group, 1)
    ]
    assert_rows(
        number_rows(df, "n", ["k", "line_no"], ["v"], start=1), expected_per_group
    )


def test_ids_follow_first_occurrence_and_are_shared_across_columns(spark):
    rows = [
        ("s", 2, "cat", "dog"),
        ("s", 1, "dog", None),
        ("s", 3, "", "ox"),
        ("t", 4, None, None),
    ]
    df = spark.createDataFrame(rows, "study string, n int, a string, b string")
    role_keys = {"a_id": col("a"), "b_id": col("b")}
    struct_key = {"kind_id": struct("b")}
    assert_rows(
        assign_ids(df, "study", ["n"], role_keys, struct_key).select(
            "n", "a_id", "b_id", "kind_id"
        ),
        [(1, 0, None, 0), (2, 1, 0, 1), (3, 2, 3, 2), (4, None, None, 0)],
    )


def test_distinct_integers_are_counted_exactly(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 0, 63, 63, 64, 2**63 - 1]
    df = spark.createDataFrame([("k", n) for n in numbers], "k string, n long")
    assert_rows(count_distinct_integers(df, ["k"], "n", "count"), [("k", 8)])


def test_integer_division_is_exact_beyond_double_precision(spark):
    pairs = [
        (a + offset, b)
        for a in range(-13, 14)
        for b in (1, 2, 4, 5)
        for offset in (0, 2**60)
    ]
    df = spark.createDataFrame(pairs, "a long, b long")
    quotients = (divide(df.a, df.b) for divide in (floor_div, ceil_div, nearest_div))
    expected = [
        (a, b, *(round_fn(Fraction(a, b)) for round_fn in (floor, ceil, round)))
        for a, b in pairs
    ]
    assert_rows(df.select("*", *quotients), expected)


def test_explode_range_skips_null_or_reversed_bounds_and_expands_long_ranges(spark):
    ranges = [(5, 4), (None, 3), (3, None), (-9, -9), (0, 9000)]
    df = spark.createDataFrame(ranges, "a long, b long")
    expected = [(n,) for n in (-9, *range(9001))]
    assert_rows(explode_range(df, "n", df.a, df.b).select("n"), expected)


def test_overlap_join_returns_each_pair_once(spark):
    rng = Random(6)
    starts = rng.sample(range(-50, 50), 40)
    intervals = [(0, start, start + rng.randrange(-2, 20)) for start in starts]
    left_df = spark.createDataFrame(intervals[:20], "k int, a long, b long")
    right_df = spark.createDataFrame(intervals[20:], "k int, c long, d long")
    joined_df = join_overlapping(
        left_df, (left_df.a, left_df.b), right_df, (right_df.c, right_df.d), ["k"], 2
    )
    all_pairs = [
        (0, a, b, c, d) for _, a, b in intervals[:20] for _, c, d in intervals[20:]
    ]
    assert_rows(
        joined_df, [pair for pair in all_pairs if max(pair[1::2]) <= min(pair[2::2])]
    )


def test_coverage_handles_intervals_too_long_to_explode(spark):
    df = spark.createDataFrame([(0, 0, 10**12), (0, 5, 9)], "k int, a long, b long")
    coverage_df = compute_interval_coverage(df, ["k"], df.a, df.b, {"depth": lit(True)})
    assert_rows(coverage_df, [(0, 5, 1), (0, 5, 2), (0, 10**12 - 9, 1)])


@pytest.fixture
def samples(spark):
    rows = [
        (1, -30, 1.0),
        (3, 0, 9.0),
        (2, 0, 2.0),
        (4, 20, None),
        (5, 50, 4.0),
        (6, 110, 10.0),
    ]
    return spark.createDataFrame(rows, "line_no int, t long, x double").withColumn(
        "k", lit(0)
    )


def test_resampling_propagates_nulls_and_breaks_ties_by_line_number(samples):
    result_df = resample_previous(samples, ["k"], samples.t, ["x"]).drop("k")
    assert_rows(
        result_df, [(-25, 1.0), (0, 2.0), (25, None), (50, 4.0), (75, 4.0), (100, 4.0)]
    )


def test_linear_resampling_does_not_interpolate_across_nulls(samples):
    result_df = resample_linear(samples, ["k"], samples.t, ["x"]).drop("k")
    assert_rows(
        result_df,
        [(-25, 7 / 6), (0, 2.0), (25, None), (50, 4.0), (75, 6.5), (100, 9.0)],
    )


def test_resampling_forward_fills_across_one_hour_gap(spark):
    rows = [(0, 1, 0, "before"), (0, 2, 3_600_010, "lost"), (0, 3, 3_600_025, "after")]
    df = spark.createDataFrame(rows, "k int, line_no int, t long, v string")
    result_df = resample_previous(df, ["k"], df.t, ["v"])
    assert_rows(result_df.groupBy("v").count(), [("before", 144_001), ("after", 1)])


def test_null_keys_match_in_lookups(spark):
    left_df = spark.createDataFrame(
        [(None, None), ("a", 1), ("b", None)], "k string, v int"
    )
    right_df = spark.createDataFrame([(None, 7), ("a", 8)], "k string, w int")
    assert_rows(
        join_null_safe(left_df, right_df),
        [(None, None, 7), ("a", 1, 8), ("b", None, None)],
    )
    filled_df = fill_from_lookup(left_df, right_df.toDF("k", "v"), ["k"])
    assert_rows(filled_df, [(None, 7), ("a", 1), ("b", None)])


def test_trimming_drops_outliers_and_single_row_groups(spark):
    rows = [(None, 10)] * 9 + [(None, 110), ("lone", 5)]
    trimmed_df = trim_outliers(
        spark.createDataFrame(rows, "k string, v int"), ["k"], "v"
    )
    assert_rows(trimmed_df, [(None, 10, -43.246, 83.246)] * 9)
