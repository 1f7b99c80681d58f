"""Small synthetic tables that overrepresent the edge cases found in real data.

Values are drawn from short lists to produce many ties, duplicates and boundary values. Line numbers
and timestamps have gaps so that recordings span several of the blocks that operators partition
them into. All IDs are greater than those in the supplied tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

from gazeloom.schemas import AOI_BOUND_COLUMNS, FRAME_TIMES

BASE_ID = 5_000_000_000
NAN = float("nan")
FAMILIES = (
    "tracker",
    "messages",
    "frames",
    "tiers",
    "flags",
    "hits",
    "labels",
    "steps",
)
IMAGE_PAIRS = (
    "cat1_dog2.jpg",
    "dog2_cat1.jpg",
    "cup_left.png",
    "bright_left.png",
    "x_itemL.jpg",
)
SLIDES = (
    "x_itemL.jpg",
    "y_itemR.jpg",
    "y_itemR.jpg",
    "pos_item.jpg",
    "film.avi",
    "no dot",
    "",
)
STIMULI = (*IMAGE_PAIRS, "y_itemR.jpg", "LWL1", "LWL2")
IMAGES = ("cat1", "Cat1 ", "dog2", "cat3", "écu", "", None)
N_ORDERS = 4
N_LISTED_TRIALS = 3


class RandomDataGenerator(Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, value, probability=0.9):
        return value if self.random() < probability else None

    def line_numbers(self, count: int) -> Iterator[int]:
        line_no = self.pick(0, 60, 65_500)
        for _ in range(count):
            line_no += self.choices((1, 2, 40, 70_000), (85, 8, 4, 3))[0]
            yield line_no

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with 10% of them duplicated."""
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def _session_rows(rng: RandomDataGenerator) -> Iterator[dict]:
    for index, family in enumerate([*FAMILIES * 6, "unheard of"]):
        yield {
            "session_id": BASE_ID + index,
            "study": rng.pick(f"odd {family}", f"odd {family}", "mixed/ü=1%"),
            "family": family,
            "file_path": rng.pick(
                "plain",
                "s/7 month olds/a-1_x_ORDER 12b3.tar.gz",
                "s/18months/ b_reordered_Order4.txt",
                "s//_a_b_c_order9.txt",
                "/.hidden",
            ),
            "lab_subject_id": rng.pick(
                "a_1", " A_01", "a-1", "b", "1_2_3", "é", " ", None
            ),
            "sex": rng.pick("M", " female ", "f", "NaN", "?", None),
            "lab_age": rng.pick(
                "18", " 2.125", "2.375", ".5", "1e2", "NaN", "about 2", None
            ),
            "lab_age_units": rng.pick(
                "months", "days", "years", "years", "whole years", "weeks"
            ),
            "native_language": rng.pick("spa", None),
            "exclude_flag": rng.pick(0, 0, 0, 0, 0, 0, 1, None),
            "order_id": rng.mostly(BASE_ID + rng.choice([*range(N_ORDERS)] * 3 + [99])),
            "screen_w": rng.mostly(100),
            "screen_h": rng.mostly(80),
            "sample_rate": rng.pick(30, 30, 80, 400, 500, 0, None),
            "primary_coder": rng.mostly("coder_a"),
            "tested_at": rng.mostly(datetime(rng.pick(2023, 2024), 12, 31, 23, 59, 59)),
        }


def _order_rows(rng: RandomDataGenerator) -> Iterator[dict]:
    boxes = [
        {"name": "screen", "x": -1, "y": -1, "w": 200, "h": 200},
        {"name": "left", "x": 0, "y": 10, "w": 40, "h": 60},
        {"name": None, "x": 60, "y": 10, "w": 40, "h": 60},
        {"name": "open", "x": 0, "y": 0, "w": None, "h": 80},
    ]
    for order in range(N_ORDERS):
        stimuli = [*rng.sample(STIMULI, len(STIMULI)), *rng.sample(STIMULI, 4), None]
        for index, line_no in enumerate(rng.line_numbers(len(stimuli))):
            bounds = map(rng.mostly, (0, rng.pick(40, 70), 10, 70, 60, 100, 10, 70))
            yield {
                "order_id": BASE_ID + order,
                "line_no": line_no,
                "study": ("odd tracker", "odd sheets")[order % 2],
                "order_name": "A",
                "trial_num": index % N_LISTED_TRIALS + 1 if index < 9 else None,
                "stimulus": stimuli[index],
                "sound_stimulus": rng.pick("Whe_hi_the_cat", "See__The_D", "", None),
                "left_image": rng.choice(IMAGES),
                "right_image": rng.choice(IMAGES),
                "target_side": rng.mostly(rng.pick(*("left", "right") * 4, "both")),
                "target_word": rng.pick("Cat", "gato", "Gáto", None, None),
                "distractor_word": rng.pick("dog", "perro", None, None),
                "word_language": rng.pick("eng", "spa", "spa", None),
                "condition_name": rng.pick("positive", "negative", "novel-word", None),
                "onset_ms": rng.mostly(rng.pick(0, 25, 37, 210)),
                **dict(zip(AOI_BOUND_COLUMNS, bounds)),
                "boxes": rng.mostly(rng.sample(boxes, rng.randrange(5))),
            }


def _tracker_rows(
    rng: RandomDataGenerator, session_id: int, names_stimuli: bool
) -> Iterator[dict]:
    time_us = rng.pick(-2_000_000, 268_000_000)
    stimulus = None
    started_at = datetime(rng.pick(1969, 2024), 12, 31, 23, 59, 45)
    for index, line_no in enumerate(rng.line_numbers(160)):
        time_us += rng.pick(
            0, 400, 500, 12_500, 25_000, 25_000, 33_333, 90_000, -30_000
        )
        if rng.random() < 0.15:
            stimulus = rng.pick(*IMAGE_PAIRS, "-", "spin_star.avi", "on_no.list", None)
        x_values = (
            (0, 0.5, 1, 20, 40, 65, 99, 100) if names_stimuli else (0, 640, 1040, 1680)
        )
        row = {
            "session_id": session_id,
            "line_no": line_no,
            "time_us": rng.mostly(time_us, 0.95),
            "row_type": rng.mostly("SMP", 0.97),
            "l_por_x": rng.pick(*map(str, x_values * 2), "NaN", "n/a", None),
            "l_por_y": rng.pick(0.0, 10.0, 40.0, 40.0, 80.0, NAN, None),
            "r_por_x": rng.pick(*x_values * 2, -5.0, NAN, None),
            "r_por_y": rng.pick(0.0, 10.0, 40.0, 79.5, None),
            "stimulus": stimulus if names_stimuli else None,
            "recorded_at": started_at + timedelta(seconds=index // 5),
        }
        if rng.random() < 0.1:
            row |= {
                "row_type": "MSG",
                "l_por_x": rng.mostly(f"# Message: {rng.choice(SLIDES)}"),
            }
        yield row


def _export_rows(rng: RandomDataGenerator, session_id: int) -> Iterator[dict]:
    for line_no in rng.line_numbers(120):
        yield {
            "session_id": session_id,
            "line_no": line_no,
            "block_no": rng.pick(2, 1, 1, None),
            "trial_no": rng.pick(1, 2, 3, 9, None),
            "media_name": rng.pick(*IMAGE_PAIRS, "filler", None),
            "clock": rng.mostly(
                rng.pick(rng.randrange(-40, 160), rng.randrange(6) * 25)
            ),
            "gaze_x": rng.pick(0.0, 0.25, 1920.0, 1920.5, -1.0, NAN, None),
            "gaze_y": rng.pick(0.0, 0.75, 1200.0, 1201.0, NAN, None),
            "target_hit": rng.pick("0", "0", "1", "True", "False", "true", None),
            "distractor_hit": rng.pick("0", "0", "1", "True", "False", None),
            "gaze_type": rng.pick("Fixation", "Saccade", "Unclassified", None),
            "look_label": rng.pick(
                "Target", "Distractor", "tracked", "A", "T", "L", "", None
            ),
        }


def _interval_rows(
    rng: RandomDataGenerator, session_id: int, has_tiers: bool
) -> Iterator[dict]:
    if has_tiers:
        codes = rng.choices(
            ("L", "R", "L ", " R", "other", "missing", "LWL1", "LWL2", None), k=40
        )
    else:
        codes = ["L", "S"]
        for _ in range(rng.pick(*[N_LISTED_TRIALS] * 5, 2)):
            codes += [
                "B",
                *rng.choices(("L", "L", "R", "R", "S", "l", None), k=rng.randrange(9)),
            ]
    origin = rng.pick(-300, 4000, 65_500)
    scale = rng.pick(20, 37) if has_tiers else 1
    for line_no, code in zip(rng.line_numbers(len(codes)), codes):
        start = origin + rng.randrange(100) * scale
        yield {
            "session_id": session_id,
            "line_no": line_no,
            "tier": rng.pick(
                "coder_a", "coder_a", "coder_b", "coder_c", "trials", None
            ),
            "code": code,
            "start_pos": rng.mostly(start, 0.95),
            "end_pos": rng.mostly(
                start + rng.pick(-3, 0, 1, 2, 8, 20, 40) * scale, 0.95
            ),
        }


def _sheet_rows(rng: RandomDataGenerator) -> Iterator[dict]:
    codes = ("1", "0", "0.5", ".5", ".", ".", ".", "-", "1 ")
    for sheet_index, study in enumerate(("odd sheets", "odd sheets", "mixed/ü=1%")):
        columns = list(FRAME_TIMES)[3 * sheet_index : 148 - 50 * sheet_index]
        columns = [name for name in columns if name not in ("x9", "f500")]
        for line_no in rng.line_numbers(25):
            yield {
                "sheet_id": BASE_ID + sheet_index,
                "line_no": line_no,
                "study": study,
                "sub_num": rng.pick("1", "1", "1", "01", "", "Sub Num", None),
                "months": rng.pick("18", "18", None),
                "sex": rng.pick("F", "F", "F", "M", None),
                "order_name": rng.pick("A", "A", None),
                "tr_num": rng.pick("1", "01", "2", "3", "10", "2a", "2\n", None),
                "prescreen_notes": rng.pick(*[None] * 7, ""),
                "l_image": rng.choice(IMAGES),
                "r_image": rng.pick(*IMAGES, "never named"),
                "target_side": rng.pick("l", "l", "r", "R", None),
                "target_image": rng.pick("cat", "dog", None),
                "condition_name": rng.pick("plain", None),
                "response": rng.pick("D", "D", "D", "T", None),
                "crit_onset": rng.pick("100", "250", "-5", None),
                **{name: rng.mostly(rng.choice(codes), 0.93) for name in columns},
            }


def _processed_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def pick_foreign_key(count: int) -> int | None:
        return rng.mostly(BASE_ID + rng.randrange(count + 1), 0.95)

    def pick_dataset_id() -> int:
        return rng.pick(BASE_ID, BASE_ID, BASE_ID, BASE_ID + 1)

    ages = (12.0, 18.0, 21.0, 24.0, 24.0, 24.5, 48.0, 60.0, NAN, None)
    times = (-1700, -25, -7, 0, 0, 100, 125, 300, 301, 325, 1000, 2000, None)
    aois = (*("target", "distractor") * 3, "other", "missing", "TARGET", "ambig", None)
    descriptions = (
        "",
        " padded ",
        'say "cat", then\r\nwait',
        "\\",
        "NaN",
        "\\N",
        "é😀",
        "a\rb",
        None,
    )
    return {
        "administrations": [
            {
                "administration_id": BASE_ID + index,
                "dataset_id": pick_dataset_id(),
                "subject_id": pick_foreign_key(3),
                "age": age,
                "monitor_size_x": (100.0, 80.0, NAN, None)[index % 4],
                "monitor_size_y": 80.0,
                "lab_age_units": rng.pick("months", "Months", None),
                "coding_method": rng.pick("eyetracking", None),
            }
            for index, age in enumerate(ages)
        ],
        "stimuli": [
            {
                "stimulus_id": BASE_ID + index,
                "dataset_id": pick_dataset_id(),
                "english_stimulus_label": rng.pick("cat", "dog", "", None),
                "stimulus_novelty": rng.pick(
                    "familiar", "familiar", "novel", "new", None
                ),
                "image_description": description,
            }
            for index, description in enumerate(descriptions)
        ],
        "trial_types": [
            {
                "trial_type_id": BASE_ID + index,
                "aoi_region_set_id": BASE_ID + index % 4 if index else None,
                "dataset_id": pick_dataset_id(),
                "condition_name": rng.pick("plain", "plain", "", None),
                "target_side": rng.pick("left", "right", "L", None),
                "target_id": pick_foreign_key(len(descriptions)),
                "distractor_id": pick_foreign_key(len(descriptions)),
            }
            for index in range(8)
        ],
        "trials": [
            {
                "trial_id": BASE_ID + n,
                "trial_order": rng.mostly(n),
                "trial_type_id": pick_foreign_key(8),
            }
            for n in range(30)
        ],
        "aoi_timepoints": [
            {
                "aoi_timepoint_id": BASE_ID + index,
                "administration_id": pick_foreign_key(len(ages)),
                "trial_id": pick_foreign_key(30),
                "t_norm": rng.choice(times),
                "aoi": rng.choice(aois),
            }
            for index in rng.sample(range(9000), 5000)
        ],
    }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for the raw and processed tables, except ``lab_files``."""
    rng = RandomDataGenerator(seed)
    sessions = list(_session_rows(rng))
    samples, exports, intervals = [], [], []
    for session in sessions[1:]:
        session_id = session["session_id"]
        family = session["family"]
        if family in ("tracker", "messages"):
            samples += _tracker_rows(rng, session_id, family == "tracker")
        elif family in ("frames", "tiers"):
            intervals += _interval_rows(rng, session_id, family == "tiers")
        else:
            exports += _export_rows(rng, session_id)
    samples += _tracker_rows(rng, BASE_ID + len(sessions), names_stimuli=True)
    return {
        "lab_sessions": sessions,
        "trial_orders": rng.delivered(list(_order_rows(rng))),
        "tracker_samples": rng.delivered(samples),
        "gaze_exports": rng.delivered(exports),
        "look_intervals": rng.delivered(intervals),
        "coding_sheets": rng.delivered(list(_sheet_rows(rng))),
        **_processed_tables(rng),
    }
