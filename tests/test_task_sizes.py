"""Tests that highly compressible rows do not produce oversized sort or aggregation tasks."""

from __future__ import annotations

import pytest

from gazeloom import jobs
from gazeloom.operators import partitions
from gazeloom.workspace import materialize
from tests.support import assert_matches_sql, write_tables

N_ROWS = 20_000
ROWS_PER_TASK = 2_000


@pytest.fixture(autouse=True)
def tasks_sized_by_bytes(spark, monkeypatch):
    """Make AQE coalesce by byte size, as it does when large tables already occupy all cores."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    conf_key = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def make_recording_samples() -> list[dict]:
    """Generate synthetic samples where the stimulus changes between rows with equal timestamps."""
    sample = {"session_id": 1, "row_type": "SMP"}
    return [
        {
            **sample,
            "line_no": n,
            "time_us": n // 100,
            "stimulus": f"dog_{-(n // 20) % 7}.jpg",
        }
        for n in range(N_ROWS)
    ]


def test_partition_count_scales_with_row_count(spark, capsys):
    partitions.repartition_by_row_count(
        spark.range(9), ["id"], 999 * ROWS_PER_TASK + 1
    ).explain()
    assert ", 1000), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_message_forward_fill_is_distributed(spark, tmp_path, activity):
    data_dir = write_tables(tmp_path, tracker_samples=make_recording_samples())
    with activity() as metrics:
        result_df = materialize(jobs.fill_messages_down(spark, data_dir))
    assert assert_matches_sql(result_df, jobs.fill_messages_down, data_dir) == N_ROWS
    assert metrics.most_rows_to_a_task < N_ROWS / 3


def test_sample_binning_is_distributed_and_breaks_ties_by_line_number(
    spark, tmp_path, activity
):
    session = {"session_id": 1, "family": "tracker", "sample_rate": 30}
    data_dir = write_tables(
        tmp_path, tracker_samples=make_recording_samples(), lab_sessions=[session]
    )
    with activity() as metrics:
        result_df = materialize(jobs.bin_stimulus_samples(spark, data_dir))
    assert assert_matches_sql(result_df, jobs.bin_stimulus_samples, data_dir) == N_ROWS
    assert metrics.most_rows_to_a_task < N_ROWS / 3


def test_administration_timecourse_aggregation_is_distributed(
    spark, tmp_path, activity
):
    timepoints = [
        {
            "aoi_timepoint_id": n,
            "administration_id": n // 50,
            "t_norm": n % 50,
            "aoi": aoi,
        }
        for n, aoi in enumerate(["target", "distractor", "target"] * (N_ROWS // 3))
    ]
    administrations = [
        {"administration_id": n, "dataset_id": 0} for n in range(N_ROWS // 50)
    ]
    data_dir = write_tables(
        tmp_path, aoi_timepoints=timepoints, administrations=administrations
    )
    with activity() as metrics:
        result_df = jobs.timecourse_report(spark, data_dir)
    assert assert_matches_sql(result_df, jobs.timecourse_report, data_dir) == 100
    assert metrics.most_rows_to_a_task < N_ROWS / 3
