"""Test that reruns, replayed batches and restarts give the same result as an uninterrupted run."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from gazeloom import jobs
from gazeloom.plans.publishing.datasets import upsert_datasets
from gazeloom.store import Layout, Store
from tests import plain_readers
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    write_tables,
)


@contextmanager
def stopped_at(commit: int, out_dir: str):
    """Inject a failure at the given commit (1-based), after its data files are written."""
    original_enter = Store.enter
    commit_counter = count(1)

    def failing_enter(store: Store, entry) -> None:
        if store.root == out_dir and next(commit_counter) == commit:
            raise OSError("stopped by the test")
        original_enter(store, entry)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "enter", failing_enter)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@pytest.mark.parametrize(
    "job",
    [
        jobs.merge_subject_registry,
        jobs.stream_clean_samples,
        jobs.stream_file_catalog,
        jobs.stream_timecourse,
        jobs.stream_track_loss,
        jobs.stream_trial_segments,
    ],
)
def test_failed_job_resumes_without_data_loss_or_duplicates(
    job, spark, data_dir, tmp_path
):
    out_dir = str(tmp_path)
    with stopped_at(2, out_dir):
        job(spark, data_dir, out_dir)
    assert_matches_sql(job(spark, data_dir, out_dir), job, data_dir)
    snapshot = Store(spark, out_dir).current()
    job(spark, data_dir, out_dir)
    assert Store(spark, out_dir).current() == snapshot


def test_late_session_merges_into_registry_without_changing_existing_ids(
    spark, tmp_path
):
    def run_registry_job(name: str, **sessions: int):
        base_row = {"study": "s", "tested_at": datetime(2024, 1, 1)}
        rows = [
            {**base_row, "session_id": n, "lab_subject_id": subject}
            for subject, n in sessions.items()
        ]
        data_dir = write_tables(tmp_path / name, lab_sessions=rows)
        registry_df = jobs.merge_subject_registry(
            spark, data_dir, str(tmp_path / "out")
        )
        return registry_df.select("lab_subject_id", "subject_id", "n_sessions")

    assert_rows(run_registry_job("first", b=2), [("B", 0, 1)])
    assert_rows(run_registry_job("second", a=1, b=2, B=3), [("B", 0, 2), ("A", 1, 1)])


def test_upsert_result_is_unaffected_by_restarts_and_batching(
    spark, data_dir, tables, tmp_path
):
    out_dir = str(tmp_path)
    with stopped_at(2, out_dir):
        jobs.upsert_tracker_files(spark, data_dir, out_dir)
    result_df = jobs.upsert_tracker_files(spark, data_dir, out_dir, batches=1)
    assert_rows(result_df, plain_readers.upsert_tracker_files(tables))


def test_newer_upload_replaces_previously_loaded_rows(spark, tables, tmp_path):
    file_names = ("again.txt", "emptied.txt")
    files = [
        file for file in tables["lab_files"] if file["file_path"].endswith(file_names)
    ]
    result_df = jobs.upsert_tracker_files(
        spark, write_tables(tmp_path, lab_files=files), batches=len(files), buckets=1
    )
    assert_rows(
        result_df.select("file_path", "stimulus"), [("odd sheets/again.txt", "e_f")]
    )


def test_row_arriving_months_late_splits_existing_trial(spark, tmp_path):
    samples_dir = tmp_path / "tracker_samples.parquet"
    samples_dir.mkdir()

    def ingest_sample_file(name: str, stimulus: str, month_by_line: dict[int, int]):
        base_row = {"session_id": 1, "row_type": "SMP", "stimulus": stimulus}
        rows = [
            {
                **base_row,
                "line_no": line,
                "time_us": line,
                "recorded_at": datetime(2024, month, 1),
            }
            for line, month in month_by_line.items()
        ]
        pq.write_table(
            make_arrow_table("tracker_samples", rows), samples_dir / f"{name}.parquet"
        )
        trials_df = jobs.stream_trial_segments(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return trials_df.select(
            "trial_order", "stimulus", "first_line", "last_line", "n_samples"
        )

    assert_rows(
        ingest_sample_file("first", "a_b", {1: 1, 3: 2, 900_000: 6}),
        [(0, "a_b", 1, 900_000, 3)],
    )
    expected_trials = [
        (0, "a_b", 1, 1, 1),
        (1, "c_d", 2, 2, 1),
        (2, "a_b", 3, 900_000, 2),
    ]
    assert_rows(ingest_sample_file("late", "c_d", {2: 1}), expected_trials)


def write_small_studies(folder, n_samples: int, **families: str) -> str:
    """Write input tables with one single-trial session per study."""
    sessions = [
        {"session_id": session_id, "study": study, "family": family, "sample_rate": 40}
        for session_id, (study, family) in enumerate(families.items())
    ]
    samples = [
        {"session_id": session_id, "line_no": line, "trial_no": 1, "clock": line}
        for session_id in range(len(sessions))
        for line in range(1, n_samples + 1)
    ]
    return write_tables(folder, lab_sessions=sessions, gaze_exports=samples)


def test_rerun_overwrites_one_study_and_preserves_others(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    jobs.import_step_codes(
        spark, write_small_studies(tmp_path / "1", 5, a="steps", b="steps"), out_dir
    )
    jobs.import_step_codes(
        spark, write_small_studies(tmp_path / "2", 0, b="steps"), out_dir
    )
    store = Store(spark, out_dir)
    assert_rows(store.read("aoi_timepoints").groupBy("study").count(), [("a", 5)])
    assert_rows(store.read("datasets").select("study"), [("a",), ("b",)])


def test_import_all_studies_resumes_without_exposing_partial_datasets(spark, tmp_path):
    data_dir = write_small_studies(
        tmp_path / "in", 5, a="steps", b="steps", c="unheard of"
    )
    out_dir = str(tmp_path / "out")
    study_b_df = jobs.import_all_studies(spark, data_dir, out_dir, study="b")
    assert_rows(study_b_df, [("b", "steps", 1, 1, 1, 5)])
    snapshot = Store(spark, out_dir).current()
    with stopped_at(1, out_dir):
        jobs.import_all_studies(spark, data_dir, out_dir)
    assert Store(spark, out_dir).current() == snapshot
    assert_rows(
        jobs.import_all_studies(spark, data_dir, out_dir),
        [
            ("a", "steps", 0, 1, 1, 5),
            ("b", "steps", 1, 1, 1, 5),
            ("c", "unheard of", 2, 1, 0, 0),
        ],
    )
    assert set(snapshot) < set(Store(spark, out_dir).current())


def test_new_study_or_late_rows_do_not_rewrite_other_studies(spark, tmp_path):
    out_dir = str(tmp_path / "out")

    def import_and_summarize(data_dir: str, **options):
        result_df = jobs.import_all_studies(spark, data_dir, out_dir, **options)
        return result_df.select("study", "dataset_id", "n_timepoints")

    assert_rows(
        import_and_summarize(write_small_studies(tmp_path / "1", 5, m="steps")),
        [("m", 0, 5)],
    )
    initial_snapshot = set(Store(spark, out_dir).current())
    two_studies_dir = write_small_studies(tmp_path / "2", 5, m="steps", a="steps")
    assert_rows(import_and_summarize(two_studies_dir, study="a"), [("a", 0, 5)])

    path = f"{two_studies_dir}/gaze_exports.parquet"
    late_rows = [
        {"session_id": 1, "line_no": n, "trial_no": 1, "clock": n} for n in range(6, 10)
    ]
    pq.write_table(
        make_arrow_table("gaze_exports", pq.read_table(path).to_pylist() + late_rows),
        path,
    )
    assert_rows(import_and_summarize(two_studies_dir), [("a", 0, 9), ("m", 1, 5)])
    assert initial_snapshot < set(Store(spark, out_dir).current())
    assert_rows(
        import_and_summarize(two_studies_dir, study="m", force=True), [("m", 1, 5)]
    )
    assert initial_snapshot.isdisjoint(Store(spark, out_dir).current())


def test_truncating_uploaded_file_deletes_its_samples(spark, tmp_path):
    path = tmp_path / "lab_files" / "tracker_text" / "study" / "a.txt"
    path.parent.mkdir(parents=True)
    for content, n_samples in (("Time\tType\n1\tSMP", 1), ("", 0)):
        path.write_text(content)
        samples_df = jobs.upsert_tracker_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert samples_df.count() == n_samples


def test_republishing_atomically_replaces_only_changed_datasets(spark, tmp_path):
    def make_batch_df(*rows):
        schema = "dataset_id long, aoi_timepoint_id long, aoi string"
        df = spark.createDataFrame(list(rows), schema)
        return df.selectExpr(
            "*", "0L AS trial_id", "0 AS t_norm", "0L AS administration_id"
        )

    def open_test_store() -> Store:
        return Store(spark, tmp_path, Layout("dataset_id"))

    def read_published_rows():
        return (
            open_test_store()
            .read("aoi_timepoints")
            .select("dataset_id", "aoi", "revision")
        )

    initial_df = make_batch_df((0, 0, "target"), (1, 1, "TARGET"), (2, 2, "other"))
    assert upsert_datasets(open_test_store(), initial_df) == [0, 1, 2]
    unchanged_files = open_test_store().read("aoi_timepoints", [0]).inputFiles()
    updated_df = make_batch_df((0, 0, "target"), (1, 1, "target"))
    with stopped_at(1, str(tmp_path)):
        upsert_datasets(open_test_store(), updated_df, [0, 1, 2])
    assert_rows(
        read_published_rows(), [(0, "target", 1), (1, "TARGET", 1), (2, "other", 1)]
    )
    assert upsert_datasets(open_test_store(), updated_df, [0, 1, 2]) == [1, 2]
    assert upsert_datasets(open_test_store(), updated_df, [0, 1, 2]) == []
    assert_rows(read_published_rows(), [(0, "target", 1), (1, "target", 2)])
    assert open_test_store().read("aoi_timepoints", [0]).inputFiles() == unchanged_files
