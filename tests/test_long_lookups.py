"""Test that unbounded lookups are not collected for broadcast, even when they compress well."""

from __future__ import annotations

from gazeloom.operators.as_of import join_as_of
from gazeloom.operators.numbering import restart_numbers
from gazeloom.sources.logs import build_order_lookup
from gazeloom.workspace import materialize

N_ROWS = 200_000
MAX_BYTES = 1_000_000


def test_large_trial_order_lookup_is_not_collected(spark, activity):
    lines_df = spark.range(N_ROWS).selectExpr(
        "id >> 3 AS order_id", "id AS trial_num", "id line_no"
    )
    orders_df = materialize(lines_df)
    with activity() as metrics:
        lookup_df = build_order_lookup(orders_df, "trial_num")
        result_df = materialize(
            lines_df.join(lookup_df, ["order_id", "trial_num"], "left")
        )
    assert result_df.where("order_line = line_no").count() == N_ROWS
    assert metrics.bytes_collected < MAX_BYTES


def test_large_group_offset_lookup_is_not_collected(spark, activity):
    df = spark.range(2 * N_ROWS).selectExpr("id", "id >> 1 AS visit")
    with activity() as metrics:
        result_df = materialize(restart_numbers(df, "number", "id", ["visit"]))
    assert result_df.where("number = id % 2").count() == 2 * N_ROWS
    assert metrics.bytes_collected < MAX_BYTES


def test_large_as_of_join_lookup_is_not_collected(spark, activity):
    events_df = spark.range(N_ROWS).selectExpr(
        "0 AS key", "id << 16 AS time", "id AS message"
    )
    df = spark.range(N_ROWS).selectExpr("0 AS key", "(id << 16) + 1 AS time", "id")
    events_df = materialize(events_df)
    df = materialize(df)
    with activity() as metrics:
        result_df = materialize(join_as_of(df, events_df, ["key"], "time"))
    assert result_df.where("message = id").count() == N_ROWS
    assert metrics.bytes_collected < MAX_BYTES
