"""Tests for the tables that jobs write in addition to the DataFrame they return."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, count

from gazeloom import jobs
from gazeloom.plans.uploads import workbooks
from gazeloom.schemas import COMMON_TABLES, get_primary_key
from gazeloom.store import Store
from tests import plain_readers
from tests.support import assert_rows, to_tuples, write_tables

POSITION_TABLES = {"aoi_region_sets", "xy_timepoints"}
IMPORT_CASES = {
    jobs.import_coding_sheets: False,
    jobs.import_sheet_uploads: False,
    jobs.import_look_logs: False,
    jobs.import_annotation_tiers: False,
    jobs.import_gaze_hits: False,
    jobs.import_step_codes: False,
    jobs.import_flagged_gaze: True,
    jobs.import_labelled_gaze: True,
    jobs.import_message_samples: True,
    jobs.import_tracker_samples: True,
}


@pytest.fixture
def written(spark, run):
    return lambda job: Store(spark, run(job).out_dir)


@pytest.mark.parametrize("job", IMPORT_CASES, ids=lambda job: job.__name__)
class TestImports:
    def test_ids_are_contiguous_from_zero_per_study(self, job, written):
        table_names = set(COMMON_TABLES) - (
            set() if IMPORT_CASES[job] else POSITION_TABLES
        )
        for table_name in table_names:
            by_study = written(job).read(table_name).groupBy("study")
            rows = by_study.agg(
                collect_list(get_primary_key(table_name)), count("*")
            ).collect()
            assert rows and all(
                sorted(ids) == list(range(n)) for _, ids, n in rows
            ), table_name

    def test_written_timepoints_match_job_result(self, job, written, run):
        store, result_df = written(job), run(job).result
        timepoints_df = store.read("aoi_timepoints").join(
            store.read("trial_sources"), ["study", "administration_id", "trial_id"]
        )
        trials_df = store.read("trials").join(
            store.read("trial_types"), ["study", "trial_type_id"]
        )
        common_columns = [
            name
            for name in ("t_norm", "aoi", "target_side")
            if name in result_df.columns
        ]
        assert_rows(
            timepoints_df.join(trials_df, ["study", "trial_id"]).select(
                "source_id", *common_columns
            ),
            to_tuples(result_df.select(result_df.columns[0], *common_columns)),
        )

    def test_validation_reports_only_source_data_issues(self, job, written):
        store = written(job)
        violations = store.read("violations").collect()
        known_invalid_columns = {
            "lab_age_units",
            "target_side",
            "target_id",
            "distractor_id",
            "aoi",
        }
        assert {row.column_name for row in violations} <= known_invalid_columns
        results = store.read("validation").collect()
        assert len(results) == store.read("datasets").count()
        for result in results:
            assert result.n_violations == sum(
                row.study == result.study for row in violations
            )
            assert result.passed == (result.n_violations == 0)


def test_all_tables_are_written_under_study_partition(run):
    (study_dir,) = Path(run(jobs.import_tracker_samples).out_dir).glob(
        "*/study=odd tracker"
    )
    assert {f"table={name}" for name in COMMON_TABLES} <= {
        path.name for path in study_dir.iterdir()
    }


def test_unknown_labels_are_reported_as_domain_violations(written, run):
    violations_df = written(jobs.import_labelled_gaze).read("violations")
    reported_df = violations_df.where(
        "column_name = 'aoi' AND rule = 'domain' AND row LIKE '%none_of%'"
    )
    unknown_df = run(jobs.import_labelled_gaze).result.where("aoi = 'none_of'")
    assert reported_df.count() == unknown_df.count() > 0


def test_logs_with_mismatched_trial_counts_are_quarantined(written, run):
    mismatched_df = run(jobs.check_trial_counts).result.where(
        "NOT n_begun <=> n_expected"
    )
    quarantined_df = written(jobs.import_look_logs).read("set_aside")
    assert_rows(quarantined_df.select(*mismatched_df.columns), to_tuples(mismatched_df))


def test_workbook_rows_are_written_as_csv_by_sheet_name(spark, run):
    store = Store(spark, run(jobs.unroll_workbooks).out_dir)
    df = store.read("rows", ["second", "A & B/1"])
    path = "odd sheets/a.xlsx"
    assert_rows(
        df.select("file_path", "row_no", "col_1", "col_28"),
        [(path, 1, ' a, "b"\nc ', None), (path, 3, None, "rich <text>")],
    )
    unreadable_df = (
        store.beside("unreadable").read("set_aside").where("study = 'odd sheets'")
    )
    assert {Path(row.file_path).stem for row in unreadable_df.collect()} == {
        "half",
        "cut",
        "empty",
    }


def test_cells_beyond_column_limit_go_to_overflow_table(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbooks, "MAX_CSV_COLUMNS", 20)
    overflow_df = jobs.unroll_workbooks(spark, data_dir, str(tmp_path)).where(
        "col_no > 20"
    )
    store = Store(spark, tmp_path)
    assert "col_21" not in store.read("rows").columns and overflow_df.count() > 0
    assert_rows(
        store.read("far_cells").select(*overflow_df.columns), to_tuples(overflow_df)
    )


def test_latest_manifest_covers_each_exported_row_once(spark, tmp_path):
    for label in ("old", "new"):
        stimuli = [{"stimulus_id": 0, "dataset_id": 0, "english_stimulus_label": label}]
        data_dir = write_tables(tmp_path / label, stimuli=stimuli)
        jobs.export_dataset_folders(spark, data_dir, str(tmp_path))
    folders = max(tmp_path.glob("manifests/*.txt")).read_text().splitlines()
    files = [file for folder in folders for file in (tmp_path / folder).glob("*.csv")]
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [row["english_stimulus_label"] for row in rows] == ["new"]


def test_quoted_headers_and_fields_are_parsed_when_enabled(spark, tmp_path):
    # This export is synthetic test data.
    header = '"ParticipantName","MediaName","AOI[T,1]Hit",RecordingTimestamp\r\n'
    content = f'{header}"Doe, ""K""","a\nb",1,7\n5" tall,"{"x," * 50_000}","0",""\n'
    upload = {"file_id": 1, "kind": "hit_export", "content": content.encode()}
    df = jobs.read_hit_exports(
        spark, write_tables(tmp_path, lab_files=[upload]), quoted=True
    )
    assert_rows(
        df.select("lab_subject_id", "stimulus", "target_hit", "time_ms"),
        [('Doe, "K"', "a\nb", True, 7), ('5" tall', "x," * 50_000, False, None)],
    )


def test_pooling_quarantines_records_with_null_or_duplicate_keys(written):
    store = written(jobs.pool_studies)
    quarantined_df = (
        store.read("set_aside").where("folder = 'Écarté'").select("line_no", "reason")
    )
    assert_rows(quarantined_df, [(3, "repeated"), (4, "no key"), (7, "no key")])
    assert store.read("violations").where("rule = 'key'").isEmpty()


def test_assigned_trial_ids_match_written_tables(written, run):
    store = written(jobs.assign_trial_ids)
    result_df = run(jobs.assign_trial_ids).result
    trials_df = store.read("trials").join(
        store.read("trial_types"), ["study", "trial_type_id"]
    )
    assert_rows(
        trials_df.select(*result_df.columns[2:]),
        set(to_tuples(result_df.drop("sheet_id", "line_no"))),
    )
    targets_df = result_df.select("study", "target_id").dropna()
    assert_rows(
        store.read("stimuli").select("study", "stimulus_id"), set(to_tuples(targets_df))
    )


def test_every_timepoint_is_accepted_or_quarantined(written, tables):
    store = written(jobs.quarantine_orphan_timepoints)
    combined_df = store.read("accepted").union(store.read("quarantine").drop("reason"))
    columns = COMMON_TABLES["aoi_timepoints"]
    assert_rows(
        combined_df, [tuple(map(row.get, columns)) for row in tables["aoi_timepoints"]]
    )


@pytest.mark.parametrize(
    "name",
    [
        "import_tracker_files",
        "import_sheet_files",
        "read_look_workbooks",
        "read_tracker_headers",
    ],
)
def test_uploads_can_be_read_from_nested_folders(name, spark, tables, tmp_path):
    job = getattr(jobs, name)
    files = {(file["kind"], file["file_path"]): file for file in tables["lab_files"]}
    template = next(file for file in files.values() if file["kind"] == "tracker_text")
    hidden_files = dict.fromkeys(
        ["_a.txt", ".b.txt", "_é 50%/c.txt"], template["content"]
    )
    for relative_path, content in {**hidden_files, "empty.txt": b""}.items():
        path = f"{template['study']}/{relative_path}"
        files["tracker_text", path] = {
            **template,
            "file_path": path,
            "content": content,
        }
    for (kind, file_path), file in files.items():
        path = tmp_path / "lab_files" / kind / file_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    expected = getattr(plain_readers, job.__name__)({"lab_files": list(files.values())})
    assert_rows(
        job(spark, str(tmp_path)).drop("file_id"), [row[1:] for row in expected]
    )


def test_invalid_data_dir_raises_instead_of_returning_no_uploads(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.read_order_lists(spark, str(tmp_path))


def test_streamed_samples_from_unknown_sessions_are_quarantined_once(written, tables):
    known_session_ids = {session["session_id"] for session in tables["lab_sessions"]}
    orphan_keys = {
        (row["session_id"], row["line_no"])
        for row in tables["tracker_samples"]
        if row["row_type"] == "SMP" and row["session_id"] not in known_session_ids
    }
    quarantined_df = written(jobs.stream_clean_samples).read("set_aside")
    assert orphan_keys
    assert_rows(quarantined_df.select("session_id", "line_no"), orphan_keys)


class TestValidation:
    @pytest.fixture
    def validate(self, spark, tmp_path):
        def run_validation(data_dir: str) -> Store:
            jobs.validate_processed_tables(spark, data_dir, str(tmp_path / "out"))
            return Store(spark, tmp_path / "out")

        return run_validation

    def test_violations_are_written_and_fail_validation(self, written):
        store = written(jobs.validate_processed_tables)
        total_violations = sum(
            row.n_violations for row in store.read("summary").collect()
        )
        assert store.read("violations").count() == total_violations
        assert_rows(store.read("verdict"), [(False, total_violations, 0)])

    def test_missing_position_tables_only_warn(self, validate, tmp_path):
        stimuli = [{"stimulus_id": 0, "dataset_id": 0, "stimulus_novelty": "novel"}]
        store = validate(write_tables(tmp_path, stimuli=stimuli))
        findings = dict(
            store.read("findings").select("table_name", "severity").collect()
        )
        assert (
            {findings[name] for name in POSITION_TABLES}
            == set(findings.values())
            == {"warning"}
        )
        assert_rows(store.read("verdict"), [(True, 0, 0)])

    def test_detects_duplicate_and_null_keys(self, validate, tmp_path):
        stimuli = [
            {"stimulus_id": n, "stimulus_novelty": "novel"}
            for n in (4, 5, 5, 5, 6, None)
        ]
        summary_df = (
            validate(write_tables(tmp_path, stimuli=stimuli))
            .read("summary")
            .drop("scope")
        )
        assert_rows(
            summary_df.where("n_violations > 0"),
            [("stimuli", "stimulus_id", "key", 4, 5)],
        )

    def test_schema_mismatch_fails_validation(self, validate, tmp_path):
        data_dir = write_tables(tmp_path)
        trials = pa.table({"trial_id": ["0"], "trial_type_id": [0]})
        pq.write_table(trials, tmp_path / "trials.parquet")
        store = validate(data_dir)
        assert_rows(
            store.read("findings").where("severity = 'error'").select("finding"),
            [("trial_id is string, not bigint",), ("trial_order is absent, not int",)],
        )
        assert_rows(store.read("verdict"), [(False, 2, 1)])

    def test_type_mismatch_does_not_skip_rules_or_mask_violations(
        self, spark, tmp_path
    ):
        data_dir = write_tables(tmp_path)
        out_dir = tmp_path / "out"
        numeric_columns = dict.fromkeys(COMMON_TABLES["aoi_timepoints"], [3, 3])
        timepoints = pa.table({**numeric_columns, "aoi": ["target"] * 2})
        pq.write_table(timepoints, tmp_path / "aoi_timepoints.parquet")
        summary_df = jobs.validate_processed_tables(spark, data_dir, str(out_dir))
        assert summary_df.count() == 18
        assert_rows(
            summary_df.where("n_violations > 0").select("column_name", "n_violations"),
            [("aoi_timepoint_id", 2), ("trial_id", 2), ("administration_id", 2)],
        )
        id_gaps_df = (
            Store(spark, out_dir).read("findings").where("finding LIKE '%dense%'")
        )
        assert_rows(id_gaps_df.select("table_name"), [("aoi_timepoints",)])
