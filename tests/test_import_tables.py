"""Check each import job's output tables for one synthetic trial against hand-computed values."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gazeloom import jobs
from tests.support import write_tables

# Job name -> (study, coding method, word onset, target side).
IMPORT_CASES = {
    "import_tracker_samples": ("tracker", "eyetracking", 100, "left"),
    "import_message_samples": ("messages", "eyetracking", 100, "left"),
    "import_look_logs": ("frames", "manual gaze coding", 6800 / 3, "left"),
    "import_annotation_tiers": ("tiers", "manual gaze coding", 3155, "left"),
    "import_flagged_gaze": ("flags", "eyetracking", 5400, "left"),
    "import_gaze_hits": ("hits", "preprocessed eyetracking", 100, "left"),
    "import_labelled_gaze": ("labels", "eyetracking", 1015.93, "left"),
    "import_step_codes": ("steps", "preprocessed eyetracking", 0, "left"),
    "import_coding_sheets": ("sheets", "manual gaze coding", 100, "right"),
    "import_sheet_uploads": ("uploads", "manual gaze coding", 100, "right"),
}
SLIDE = "dog_left_itemR.jpg"
SHEET_CELLS = {
    ("sub_num", "Sub Num"): "KIM",
    ("months", "Months"): "24",
    ("sex", "Sex"): "F",
    ("order_name", "Order"): "A",
    ("tr_num", "Tr Num"): "1",
    ("l_image", "L-image"): "Dog1",
    ("r_image", "R-image"): "dax",
    ("target_side", "Target Side"): "l",
    ("target_image", "Target Image"): "perro",
    ("condition_name", "Condition"): "familiar-novel",
    ("crit_onset", "CritOnSet"): "100",
    ("crit_offset", "CritOffSet"): "900",
}


def write_raw_tables(data_dir: Path) -> str:
    families = [study for study, *_ in IMPORT_CASES.values()][:8]
    studies = [*zip(families, families), ("later flags", "flags")]
    subject = {
        "lab_subject_id": " kim",
        "sex": "F",
        "lab_age": "2",
        "lab_age_units": "years",
    }
    session = {
        "order_id": 1,
        "exclude_flag": 0,
        "screen_w": 800,
        "screen_h": 600,
        "sample_rate": 30,
    }
    stimuli = {"left_image": "Dog1", "right_image": "dax", "target_word": "Perro"}
    trial = {"trial_num": 1, "stimulus": SLIDE, "target_side": "left", "onset_ms": 100}
    sample = {"row_type": "SMP", "stimulus": SLIDE}
    export = {"block_no": 1, "trial_no": 1, "media_name": SLIDE}

    def replicate_per_session(*rows: dict) -> list[dict]:
        numbered_rows = [
            {**row, "line_no": line_no} for line_no, row in enumerate(rows)
        ]
        return [
            {**row, "session_id": n}
            for n in range(len(studies))
            for row in numbered_rows
        ]

    headers = [header for _, header in SHEET_CELLS] + [
        f"F{frame}" for frame in range(180)
    ]
    sheet = "\t".join(headers) + "\n" + "\t".join([*SHEET_CELLS.values(), *"1" * 180])
    upload = {"file_id": 1, "kind": "coding_sheet", "modified_at": datetime(2024, 1, 1)}
    image_lookup = [{"image": "dax", "english_label": "widget", "novelty": "novel"}]
    settings = {"cite": "Long", "shortcite": "Short", "onset_ms": 700, "screen_w": 1000}
    return write_tables(
        data_dir,
        lab_sessions=[
            {
                **subject,
                **session,
                "session_id": n,
                "study": s,
                "family": f,
                "primary_coder": "c",
            }
            for n, (s, f) in enumerate(studies)
        ],
        trial_orders=[
            {
                **stimuli,
                **trial,
                "order_id": 1,
                "line_no": 1,
                "condition_name": "familiar-novel",
            }
        ],
        tracker_samples=replicate_per_session(
            {"row_type": "MSG", "time_us": 0, "l_por_x": f"# Message: {SLIDE}"},
            {**sample, "time_us": 1000},
            {**sample, "time_us": 51_000},
        ),
        gaze_exports=replicate_per_session(
            {**export, "clock": 1}, {**export, "clock": 51}
        ),
        look_intervals=replicate_per_session(
            {"code": "B", "start_pos": 0},
            {"code": "L", "tier": "c", "start_pos": 5, "end_pos": 9},
            {"code": SLIDE, "tier": "trials", "start_pos": 0, "end_pos": 99},
        ),
        coding_sheets=[
            {"sheet_id": 1, "line_no": 1, "study": "sheets", "f0": "1", "f4300": "0"}
            | {column: value for (column, _), value in SHEET_CELLS.items()}
        ],
        lab_files=[
            {**upload, "study": "uploads", "file_path": "a", "content": sheet.encode()}
        ],
        study_settings=[
            {
                **settings,
                "setting_id": 1,
                "study": "later flags",
                "pictures": image_lookup,
            }
        ],
    )


@pytest.fixture(scope="module")
def read(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("imports")
    names = [*IMPORT_CASES, "import_with_settings"]
    data_dir = write_raw_tables(base_dir / "in")
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda name: getattr(jobs, name)(spark, data_dir, f"{base_dir}/{name}"),
                names,
            )
        )

    def read_rows(job_name: str, study: str, table: str, *columns: str) -> list[tuple]:
        files = (base_dir / job_name).glob(f"*/study={study}/table={table}/*.parquet")
        records = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        return sorted(tuple(row[column] for column in columns) for row in records)

    return read_rows


@pytest.mark.parametrize("name", IMPORT_CASES)
def test_import_populates_subject_and_trial_dimensions(name, read):
    study, coding_method, onset, target_side = IMPORT_CASES[name]
    expected = {
        "datasets dataset_id dataset_name cite": [(0, study, None)],
        "subjects subject_id sex native_language lab_subject_id": [
            (0, "female", "eng", "KIM")
        ],
        "administrations administration_id dataset_id subject_id": [(0, 0, 0)],
        "administrations age sample_rate coding_method": [(24, 30, coding_method)],
        "stimuli stimulus_id lab_stimulus_id original_stimulus_label english_stimulus_label": [
            (0, "dog1", "perro", "dog"),
            (1, "dax", "dax", "dax"),
        ],
        "stimuli stimulus_novelty inferred": [("familiar", True)] * 2,
        "trial_types target_id distractor_id target_side": [(0, 1, target_side)],
        "trial_types condition_name point_of_disambiguation": [
            ("familiar-novel", onset)
        ],
        "trials trial_id trial_type_id": [(0, 0)],
        "validation passed": [(True,)],
    }
    assert {
        selector: read(name, study, *selector.split()) for selector in expected
    } == expected


def test_uploads_keep_all_frames_while_coding_sheets_are_truncated(read):
    assert read("import_sheet_uploads", "uploads", "aoi_timepoints", "t_norm")[-1] == (
        5950,
    )
    assert read("import_coding_sheets", "sheets", "aoi_timepoints", "t_norm") == [(0,)]


def test_studies_with_same_format_use_separate_settings(read):
    def read_both(selector: str) -> list:
        return [
            read("import_with_settings", s, *selector.split())
            for s in ("flags", "later flags")
        ]

    assert read_both("datasets cite shortcite") == [[(None, None)], [("Long", "Short")]]
    assert read_both("trial_types point_of_disambiguation") == [[(5400,)], [(700,)]]
    assert [times[0] for times in read_both("xy_timepoints t_norm")] == [
        (-5400,),
        (-700,),
    ]
    assert read_both("administrations monitor_size_x monitor_size_y") == [
        [(1920, 1200)],
        [(1000, 1200)],
    ]
    assert read_both("stimuli english_stimulus_label stimulus_novelty inferred") == [
        [("dax", "familiar", True), ("dog", "familiar", True)],
        [("dog", "familiar", True), ("widget", "novel", False)],
    ]
    assert read("import_with_settings", "tiers", "xy_timepoints", "t_norm") == []
