"""Tests for the query plan and partitioning properties required to run at scale."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from gazeloom import jobs
from gazeloom.operators.intervals import explode_intervals_by_priority
from gazeloom.operators.numbering import assign_ids, number_rows
from gazeloom.operators.resample import resample_linear, resample_previous
from gazeloom.operators.series import Series
from gazeloom.workspace import materialize
from tests.support import assert_rows, write_tables

N_ROWS = 2_000_000


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    tagged_df = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("digest")
    )
    sizes = [
        row[1]
        for row in tagged_df.groupBy("task").agg(count("*"), F.max("digest")).collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "operator",
    [
        lambda df: Series.of(df, ["key"], "line_no").number_runs("run", "value").rows,
        lambda df: Series.of(df, ["key"], "line_no").previous("before", "value"),
        lambda df: number_rows(df, "number", ["key", "line_no"]),
        lambda df: resample_previous(df, ["key"], df.line_no * 30, ["value"]),
        lambda df: explode_intervals_by_priority(
            df, ["key"], "frame", df.line_no, df.line_no + 1, ["value"]
        ),
    ],
    ids=["runs", "previous", "numbering", "resampling", "painting"],
)
def test_single_recording_is_distributed_across_partitions(operator, spark):
    df = spark.range(N_ROWS).selectExpr(
        "id >> 40 AS key", "id AS line_no", "id >> 8 AS value"
    )
    assert max_partition_fraction(operator(df)) < 1 / 3


def test_timestamp_gap_fill_is_distributed_across_partitions(spark):
    df = spark.range(2).selectExpr("0 AS key", "id AS line_no", "id AS value")
    assert (
        max_partition_fraction(
            resample_previous(df, ["key"], df.value * 25 * N_ROWS, [])
        )
        < 1 / 3
    )


@pytest.mark.parametrize("resample", [resample_previous, resample_linear])
def test_resampling_shuffles_samples_once(resample, spark, activity):
    df = spark.range(50_000).selectExpr(
        "id % 7 AS key", "id AS line_no", "id / 2 AS value"
    )
    with activity() as metrics:
        materialize(resample(df, ["key"], df.line_no, ["value"]))
    assert 50_000 <= metrics.rows_shuffled < 51_000


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(
    spark, tmp_path
):
    content = "\n".join(["RecordingTimestamp", *map(str, range(2, 200_001))])
    upload = {"file_id": 1, "kind": "hit_export", "modified_at": datetime(2024, 1, 1)}
    data_dir = write_tables(
        tmp_path, lab_files=[{**upload, "content": content.encode()}]
    )
    df = jobs.read_hit_exports(spark, data_dir)
    assert max_partition_fraction(df) < 1 / 3
    assert_rows(df.groupBy(df.line_no == df.time_ms).count(), [(True, 199_999)])


def test_timepoint_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys
):
    plan = get_query_plan(jobs.administration_timecourse(spark, data_dir), capsys)
    assert "ReadSchema: struct<aoi:string,t_norm:int,administration_id:bigint>" in plan
    assert "In(aoi, [distractor,target])" in plan


def test_assign_ids_does_not_broadcast_input_rows(spark, capsys):
    df = materialize(
        spark.range(50).selectExpr("'s' AS study", "id", "id DIV 9 AS value")
    )
    assign_ids(df, "study", ["id"], {"value_id": df.value}).explain()
    assert "BuildLeft" not in capsys.readouterr().out


@pytest.mark.parametrize("name", jobs.__all__)
def test_plan_avoids_cross_joins_single_partitions_and_row_udfs(name, run, capsys):
    plan = get_query_plan(run(getattr(jobs, name)).result, capsys)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)
