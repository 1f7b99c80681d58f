"""What a small batch costs must not depend on how much is stored. All rows are made up."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gazeloom import jobs
from gazeloom.store import Store
from tests.support import make_arrow_table, assert_rows, to_tuples

NOON = datetime(2024, 1, 1, 12)


def uploads(n: int) -> list[dict]:
    content = b"Time\tType\n" + b"1\tSMP\n" * 5
    file = {
        "study": "s",
        "kind": "tracker_text",
        "modified_at": NOON,
        "content": content,
    }
    return [{**file, "file_id": n, "file_path": f"s/{n:05d}.txt"}]


def samples(n: int) -> list[dict]:
    sample = {
        "session_id": n,
        "row_type": "SMP",
        "stimulus": "a_b",
        "recorded_at": NOON,
    }
    return [{**sample, "line_no": line, "time_us": line} for line in range(5)]


def timepoints(n: int) -> list[dict]:
    return [{"administration_id": n, "t_norm": t, "aoi": "target"} for t in range(5)]


@pytest.mark.parametrize(
    "job, table, rows_of, kept",
    [
        (jobs.upsert_tracker_files, "lab_files", uploads, "samples"),
        (jobs.stream_file_catalog, "lab_files", uploads, "catalog"),
        (jobs.stream_track_loss, "tracker_samples", samples, "windows"),
        (jobs.stream_trial_segments, "tracker_samples", samples, "trials"),
        (jobs.stream_timecourse, "aoi_timepoints", timepoints, "curves"),
    ],
    ids=lambda value: value.__name__ if value in vars(jobs).values() else "",
)
def test_a_small_batch_neither_reads_nor_rewrites_the_history(
    job, table, rows_of, kept, spark, activity, tmp_path
):
    history = range(2000)
    out_dir = str(tmp_path / "out")
    arrivals = tmp_path / f"{table}.parquet"
    arrivals.mkdir()

    def deliver(folder: Path, numbers: range):
        rows = [row for n in numbers for row in rows_of(n)]
        pq.write_table(
            make_arrow_table(table, rows), folder / f"from-{numbers[0]}.parquet"
        )
        known = {"study": "s", "screen_w": 9, "screen_h": 9, "dataset_id": 0}
        entries = [{**known, "session_id": n, "administration_id": n} for n in numbers]
        for name in ("lab_sessions", "administrations"):
            pq.write_table(
                make_arrow_table(name, entries), folder.parent / f"{name}.parquet"
            )
        return job(spark, str(folder.parent), out_dir, batches=1)

    deliver(arrivals, history)
    if job is jobs.upsert_tracker_files:
        arrivals = tmp_path / "later" / arrivals.name
        arrivals.mkdir(parents=True)
    with activity() as batch:
        result = deliver(arrivals, range(2000, 2001))
    assert 0 < batch.rows_read < len(history) / 10
    assert 0 < batch.rows_written < len(history) / 10
    compacted = Store(spark, out_dir).compact().read(kept)
    assert_rows(compacted.select(*result.columns), to_tuples(result))
