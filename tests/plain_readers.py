"""Pure-Python reference implementations of the upload jobs, used to compute expected results.

Each function is named after its job, takes the tables as lists of rows and yields result rows.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import groupby
from xml.etree import ElementTree

from gazeloom.schemas import COMMON_TABLES, get_primary_key

AOIS = {"1": "target", "0": "distractor", ".5": "other", "0.5": "other"}


def _get_files(tables, *kinds):
    files = [file for file in tables["lab_files"] if file["kind"] in kinds]
    return sorted(files, key=lambda file: file["file_id"])


def _sort_oldest_first(files):
    return sorted(files, key=lambda file: (file["modified_at"], file["file_id"]))


def _file_name(file):
    return posixpath.basename(file["file_path"])


def _read_lines(file):
    content = file["content"]
    text = content.decode(
        "utf-16" if content.startswith(b"\xff\xfe") else "utf-8-sig", "ignore"
    )
    return re.split("\r\n|\r|\n", text)


def _parse_records(file, delimiter=None, header_no=1):
    """Yield (line number, cells by column name, all cells) for each non-empty data line."""
    lines = _read_lines(file)
    if len(lines) < header_no:
        return
    delimiter = delimiter or ("\t" if "\t" in lines[header_no - 1] else ",")
    header = lines[header_no - 1].split(delimiter)
    for line_no, line in enumerate(lines, 1):
        if line and line_no > header_no:
            cells = [cell or None for cell in line.split(delimiter)]
            cells += [None] * (len(header) - len(cells))
            yield line_no, dict(reversed(list(zip(header, cells)))), cells


def _parse_int(text):
    return int(text) if text and re.fullmatch("[+-]?[0-9]+", text) else None


def _parse_float(text):
    try:
        return float(text) if re.search("[0-9]", text or "") else None
    except ValueError:
        return None


def _first(values):
    return next((value for value in values if value is not None), None)


def _first_match(pattern, text):
    match = re.search(pattern, text or "")
    return match and match.group()


def _parse_setting(lines, key):
    values = (
        line.split(":", 1)[1] for line in lines[:40] if line.startswith(f"## {key}:")
    )
    return next(values, "").strip() or None


def _tracker_records(file):
    lines = _read_lines(file)
    content_line_nos = [
        n for n, line in enumerate(lines, 1) if line and not line.startswith("##")
    ]
    for line_no, row, _ in (
        _parse_records(file, header_no=content_line_nos[0]) if content_line_nos else []
    ):
        if not lines[line_no - 1].startswith("##") and row.get("Type") == "SMP":
            yield line_no, _parse_int(row.get("Time")), row.get("Stimulus"), row


def read_tracker_headers(tables):
    for file in _get_files(tables, "tracker_text"):
        lines = _read_lines(file)
        area = _parse_setting(lines, "Calibration Area")
        content_lines = [line for line in lines if line and not line.startswith("##")]
        yield (
            file["file_id"],
            _parse_setting(lines, "Subject"),
            _parse_int(_parse_setting(lines, "Sample Rate")),
            area and area.replace("\t", "x", 1),
            *(map(_parse_int, area.split("\t")) if area else (None, None)),
            lines.index("## ") + 1 if "## " in lines else None,
            ("tab" if "\t" in content_lines[0] else "comma") if content_lines else None,
            len(content_lines[1:]),
        )


def import_tracker_files(tables):
    def average_eye_positions(row, axis, screen_size):
        positions = [_parse_float(row.get(f"{eye} POR {axis} [px]")) for eye in "LR"]
        positions = [
            value
            for value in positions
            if value is not None and 0 < value < screen_size
        ]
        return sum(positions) / len(positions) if positions else None

    for file in _get_files(tables, "tracker_text"):
        area, subject = (
            _parse_setting(_read_lines(file), key)
            for key in ("Calibration Area", "Subject")
        )
        if not area:
            continue
        width, height = map(int, area.split("\t"))
        valid_samples = [
            (line_no, time, stimulus, row)
            for line_no, time, stimulus, row in _tracker_records(file)
            if time is not None and "_" in (stimulus or "") and ".avi" not in stimulus
        ]
        for trial_order, (_, trial_samples) in enumerate(
            groupby(valid_samples, lambda sample: sample[2])
        ):
            trial_samples = list(trial_samples)
            trial_start = min(sample[1] for sample in trial_samples)
            for line_no, time, stimulus, row in trial_samples:
                elapsed_ms = (time - valid_samples[0][1]) / 1000
                t = round(Fraction(time - trial_start, 1000))
                x = average_eye_positions(row, "X", width)
                y = average_eye_positions(row, "Y", height)
                y = None if y is None else height - y
                yield file[
                    "file_id"
                ], line_no, subject, stimulus, trial_order, elapsed_ms, t, x, y


def upsert_tracker_files(tables):
    latest_by_path = {
        file["file_path"]: file
        for file in _sort_oldest_first(_get_files(tables, "tracker_text"))
    }
    for path, file in latest_by_path.items():
        for line_no, time, stimulus, _ in _tracker_records(file):
            yield path, line_no, file["file_id"], time, stimulus


def _sheet_trials(files):
    """Yield (file, line number, fields, codes by frame time) for each non-excluded trial."""
    for file in files:
        header = _read_lines(file)[0].split("\t")
        onset_index = _first(
            n for n, name in enumerate(header) if name in ("F0", "Word Onset Frame")
        )
        if onset_index is None or not {"Sub Num", "CritOffSet"} <= set(header):
            continue
        records = _parse_records(file, "\t")
        valid_records = [
            record
            for record in records
            if record[1]["Sub Num"] not in (None, "Sub Num")
        ]
        frames = range(header.index("CritOffSet") + 1, len(header))
        frames = [
            index
            for index in frames
            if any(cells[index] for _, _, cells in valid_records)
        ]
        frames = list(enumerate(frames, -sum(index < onset_index for index in frames)))
        for line_no, row, cells in valid_records:
            if row.get("Prescreen Notes") is None:
                yield file, line_no, row, {
                    round(k * 100 / 3): cells[index] for k, index in frames
                }


def import_sheet_files(tables):
    for file, line_no, row, codes in _sheet_trials(_get_files(tables, "coding_sheet")):
        trial_key = row["Sub Num"], row.get("Tr Num")
        for t, code in codes.items():
            yield file["file_id"], line_no, t, *trial_key, AOIS.get(code, "missing")


def import_sheet_uploads(tables):
    latest_by_path = {
        file["file_path"]: file
        for file in _sort_oldest_first(_get_files(tables, "coding_sheet"))
    }
    trials = []
    times_by_study = {}
    attempt_counts = Counter()
    trial_nums_by_attempt = {}
    files = sorted(latest_by_path.values(), key=lambda file: file["file_id"])
    for file, line_no, row, codes in _sheet_trials(files):
        if (row.get("Tr Num") or "").isdigit():
            visit_key = file["study"], row["Sub Num"], row["Months"], row["Order"]
            trial_num = int(row["Tr Num"])
            attempt_counts[visit_key, trial_num] += 1
            attempt_key = *visit_key, attempt_counts[visit_key, trial_num]
            trial_nums_by_attempt.setdefault(attempt_key, []).append(trial_num)
            times_by_study.setdefault(visit_key[0], set()).update(
                t for t in codes if codes[t]
            )
            trials.append(
                (file["file_id"], line_no, attempt_key, trial_num, row, codes)
            )
    for *row_key, attempt_key, trial_num, row, codes in trials:
        side, images, coded_times = (
            row["Target Side"],
            (row["L-image"], row["R-image"]),
            times_by_study[attempt_key[0]],
        )
        design = {"l": "right", "r": "left"}.get(side), *images[
            :: 1 if side == "l" else -1
        ]
        for t_norm in range(-(-min(coded_times) // 25) * 25, max(coded_times) + 1, 25):
            aoi = AOIS.get(
                codes.get(max(t for t in coded_times if t <= t_norm)), "missing"
            )
            yield *row_key, t_norm, *attempt_key, sorted(
                trial_nums_by_attempt[attempt_key]
            ).index(trial_num) + 1, *design, aoi


def read_seconds_sheets(tables):
    for file in _get_files(tables, "seconds_sheet"):
        column_by_time = {}
        for index, name in enumerate(_read_lines(file)[0].split("\t")):
            if match := re.fullmatch(r"t(m?)(\d+)[._](\d{0,3})(sec)?", name):
                ms = int(Decimal(f"{match[2]}.{match[3]}0") * 1000)
                column_by_time.setdefault(-ms if match[1] else ms, index)
        for line_no, row, cells in _parse_records(file, "\t"):
            days = _parse_float(row.get("days"))
            trial = (
                row.get("subj"),
                _parse_int(row.get("trial")),
                days and days / 30.4375,
            )
            for t, index in column_by_time.items() if row.get("subj") else []:
                yield file["file_id"], line_no, t, *trial, AOIS.get(
                    cells[index], "missing"
                )


def read_order_lists(tables):
    for file in _get_files(tables, "order_list"):
        seen = set()
        for line_no, row, cells in _parse_records(file, "\t"):
            row = {
                re.sub("[^a-z]", "", name.lower()): (text or "").strip(" ") or None
                for name, text in row.items()
            }
            trial_num = row.get("trialnum") or row.get("trialnumber") or ""
            trimmed = tuple((cell or "").strip(" ") for cell in cells)
            if not trial_num.isdigit() or trimmed in seen:
                continue
            seen.add(trimmed)
            sides = {"l": "left", "left": "left", "r": "right", "right": "right"}
            side = sides.get((row.get("targetside") or "").lower())
            yield (
                *(file["file_id"], line_no, row.get("name"), int(trial_num)),
                *map(row.get, ("soundstimulus", "leftimage", "rightimage")),
                *(side, row.get(f"{side}image"), row.get("condition"), row.get("used")),
                _parse_int(row.get("critonset")),
            )


def _iter_xml_elements(tables, kind, tag):
    for file in _get_files(tables, kind):
        try:
            yield file, list(ElementTree.fromstring(file["content"]).iter(tag))
        except ElementTree.ParseError:
            continue


def _parse_region_bounds(region):
    points = [
        [_parse_int(point.findtext(axis)) for axis in "XY"]
        for point in region.iter("Point")
    ]
    (x1, y1), (x2, y2) = [*points, [None, None], [None, None]][:2]
    return [x1, x2, *(None if y is None else 1080 - y for y in (y2, y1))]


def read_region_pairs(tables):
    set_ids_by_study = {}
    for file, regions in _iter_xml_elements(tables, "region_xml", "Region"):
        boxes = [_parse_region_bounds(region) for region in regions[:2]]
        if len(boxes) < 2 or None in boxes[0] + boxes[1]:
            continue
        left, right = sorted(boxes, key=lambda box: box[0])
        bounds = (max(left[0], 0), *left[1:], *right)
        set_ids = set_ids_by_study.setdefault(file["study"], {})
        name = re.sub(r" \(.*\)", "", _file_name(file).removesuffix(".xml"))
        yield file["file_id"], file["study"], name, set_ids.setdefault(
            bounds, len(set_ids)
        ), *bounds


def read_region_roles(tables):
    for file, regions in _iter_xml_elements(tables, "region_xml", "Region"):
        for region_no, region in enumerate(regions, 1):
            tag = region.findtext("Tag")
            role = region.findtext("Group")
            box = _parse_region_bounds(region)
            media_type = (
                None
                if tag is None
                else "image" if ".jpg" in tag or ".png" in tag else "movie"
            )
            position_checks = {
                "left": box[0] == 0,
                "center_face": box[3] == 1080,
                "right": box[1] == 1920,
            }
            position = _first(
                name for name, matches in position_checks.items() if matches
            )
            yield file[
                "file_id"
            ], region_no, tag, role and role.lower(), *box, media_type, position


def build_region_sets(tables):
    set_ids_by_study = {}
    for file in _get_files(tables, "region_table"):
        for _, row, _ in _parse_records(file, ","):
            side, bounds = row.get("target_side"), []
            for role in ("target", "distractor")[:: 1 if side == "left" else -1]:
                names = ("x_topleft", "y_topleft", "x_length", "y_length")
                x, y, width, height = box = [
                    _parse_int(row.get(f"{role}_{name}")) for name in names
                ]
                bounds += (
                    [] if None in box else [x, x + width, 1200 - y - height, 1200 - y]
                )
            if (
                row.get("target_object")
                and side in ("left", "right")
                and len(bounds) == 8
            ):
                set_ids = set_ids_by_study.setdefault(file["study"], {})
                set_ids.setdefault(
                    (row["target_object"].lower(), side, *bounds), len(set_ids)
                )
    return [
        (study, set_id, *key)
        for study, set_ids in set_ids_by_study.items()
        for key, set_id in set_ids.items()
    ]


def read_stimulus_logs(tables):
    def strip_extension(text):
        return text and re.sub(r"\.(mov|jpg|png|avi)", "", text, count=1)

    for file, entries in _iter_xml_elements(tables, "stimulus_log", "Stimulus"):
        _, _, age, order = [
            *_file_name(file).removesuffix(".xml").split("-"),
            None,
            None,
            None,
        ][:4]
        for entry_no, entry in enumerate(entries, 1):
            name = strip_extension(entry.findtext("Name"))
            yield (
                *(file["file_id"], entry_no, entry.findtext("GUID")),
                name and re.sub(r"_*\d+", "", name).replace(".", "", 1).strip(),
                *(
                    strip_extension(entry.findtext("StimulusFile")),
                    entry.findtext("Type"),
                ),
                *(
                    _parse_int(_first_match(r"\d+", name)),
                    order and re.sub(r"_\d+", "", order, count=1),
                    age,
                ),
            )


def _read_sheets(file):
    """Return (name, cells by row and column) per sheet, or an empty list for an unreadable file."""

    def parse_xml_part(name):
        return ElementTree.fromstring(
            re.sub(rb' xmlns="[^"]*"', b"", archive.read(name))
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        strings_path = "xl/sharedStrings.xml"
        shared_strings = (
            parse_xml_part(strings_path) if strings_path in archive.namelist() else []
        )
        relationships = {
            rel.get("Id"): rel.get("Target")
            for rel in parse_xml_part("xl/_rels/workbook.xml.rels")
        }
        sheets = []
        for sheet in parse_xml_part("xl/workbook.xml").iter("sheet"):
            target = _first(
                relationships[value]
                for key, value in sheet.items()
                if key.endswith("}id")
            )
            rows = {}
            for cell in parse_xml_part(
                target[1:] if target[0] == "/" else f"xl/{target}"
            ).iter("c"):
                text = "".join(cell.itertext())
                text = (
                    "".join(shared_strings[int(text)].itertext())
                    if cell.get("t") == "s"
                    else text
                )
                letters, row_no = re.fullmatch(r"(\D+)(\d+)", cell.get("r")).groups()
                col_no = sum(
                    (ord(letter) - 64) * 26**n for n, letter in enumerate(letters[::-1])
                )
                if text:
                    rows.setdefault(int(row_no), {})[col_no] = text
            sheets.append((sheet.get("name"), rows))
        return sheets
    except (zipfile.BadZipFile, ElementTree.ParseError):
        return []


def unroll_workbooks(tables):
    for file in _get_files(tables, "order_workbook", "grouped_workbook"):
        for sheet_no, (name, rows) in enumerate(_read_sheets(file), 1):
            for row_no, row in rows.items():
                for col_no, text in row.items():
                    yield file["file_id"], sheet_no, row_no, col_no, name, text


def read_workbook_orders(tables):
    sides = {"l": "left", "left": "left", "r": "right", "right": "right"}
    for file in _get_files(tables, "order_workbook"):
        for name, rows in _read_sheets(file):
            for row_no, cells in rows.items():
                row = {
                    rows.get(1, {}).get(col_no): text for col_no, text in cells.items()
                }
                if row.get("Trial", "").isdigit():
                    phrase = row.get("Target Audio")
                    onset = _parse_float(row.get("Onset"))
                    yield (
                        *(file["file_id"], name, row_no, int(row["Trial"])),
                        *(
                            row.get("Image Left"),
                            row.get("Image Right"),
                            phrase and phrase.strip(),
                        ),
                        sides.get(row.get("Correct Answer", "").lower()),
                        onset and round(onset * 1000),
                    )


def read_grouped_orders(tables):
    for file in _get_files(tables, "grouped_workbook"):
        for _, rows in _read_sheets(file)[:1]:
            columns = {name: col_no for col_no, name in rows.get(2, {}).items()}
            title, counts = None, Counter()
            for row_no, row in sorted(rows.items()):
                if row.get(1) and _parse_int(row[1]) not in range(1, 19):
                    title = row[1]
                names = ("WORD", "LEFT", "RIGHT", "CORRECT SIDE")
                *texts, side = cells = [row.get(columns.get(name)) for name in names]
                if row_no > 2 and title and all(cells) and texts[0] != "WORD":
                    side = {"LEFT": "L", "RIGHT": "R"}.get(side, side)
                    yield file["file_id"], row_no, title, counts[title], *texts, side
                    counts[title] += 1


def read_look_workbooks(tables):
    for file in _get_files(tables, "look_workbook"):
        path_fields = file["file_path"].split("/")[-2], _file_name(file).split("_")[0]
        for _, rows in _read_sheets(file)[:1]:
            for row_no, row in rows.items():
                if row.get(1) in ("B", "S", "L", "R"):
                    numeric_fields = (
                        _parse_int(row.get(col_no)) for col_no in (2, 3, 4)
                    )
                    yield file["file_id"], row_no, *path_fields, row[1], *numeric_fields


def read_sample_reports(tables):
    for file in _get_files(tables, "sample_report"):
        records = list(_parse_records(file, "\t"))
        constant_columns = ("EYE_TRACKED", "Session_Name_", "TRIAL_INDEX")
        if len({tuple(map(row.get, constant_columns)) for _, row, _ in records}) != 1:
            continue
        for line_no, row, _ in records:
            row = {name: text for name, text in row.items() if text != "."}
            eye = (row.get("EYE_TRACKED") or "").upper()
            if eye in ("LEFT", "RIGHT"):
                yield (
                    *(file["file_id"], line_no, row.get("Session_Name_")),
                    *(
                        _parse_int(row.get("TRIAL_INDEX")),
                        eye,
                        _parse_int(row.get("TIMESTAMP")),
                    ),
                    *(_parse_float(row.get(f"{eye}_GAZE_{axis}")) for axis in "XY"),
                    row.get(f"{eye}_INTEREST_AREA_LABEL"),
                )


def _parse_participant_id(file):
    return "-".join(re.split("[-.]", _file_name(file))[:2])


def read_presentation_logs(tables):
    for file in _get_files(tables, "presentation_log"):
        presentations = []
        for line_no, row, _ in _parse_records(file, "\t", header_no=4):
            code = (row.get("Code") or "").split(".")[0]
            event_no = _parse_int(row.get("Trial"))
            if re.fullmatch(r"lwl\d+", code):
                presentations.append(
                    (
                        event_no is None,
                        event_no,
                        line_no,
                        int(code[3:]),
                        _parse_int(row.get("Time")),
                    )
                )
        for trial_order, (*_, stimulus_no, time) in enumerate(sorted(presentations)):
            yield file["file_id"], trial_order, _parse_participant_id(
                file
            ), f"LWL{stimulus_no}", time


def read_annotation_files(tables):
    for file in _get_files(tables, "annotation_text"):
        for line_no, line in enumerate(_read_lines(file), 1):
            tier, _, *numeric_fields, code = [
                cell or None for cell in (line + "\t" * 5).split("\t")[:6]
            ]
            if line:
                yield file["file_id"], line_no, _parse_participant_id(file), tier, *map(
                    _parse_int, numeric_fields
                ), code


def read_hit_exports(tables):
    flags = {"1": True, "True": True, "0": False, "False": False}
    for file in _get_files(tables, "hit_export"):
        hit_columns = [
            name
            for name in re.split("[\t,]", _read_lines(file)[0])
            if name.endswith("]Hit")
        ]
        hit_columns.sort(key=lambda name: not _first_match(r"\d", name))
        for line_no, row, _ in _parse_records(file):
            yield (
                *(
                    file["file_id"],
                    line_no,
                    row.get("ParticipantName"),
                    row.get("MediaName"),
                ),
                *(_parse_int(row.get("RecordingTimestamp")), row.get("GazeEventType")),
                _first(
                    flags.get(row[name])
                    for name in hit_columns
                    if "d" not in name.lower()
                ),
                _first(
                    flags.get(row[name]) for name in hit_columns if "d" in name.lower()
                ),
            )


def map_export_columns(tables):
    column_maps = _sort_oldest_first(_get_files(tables, "column_map"))
    column_maps = {posixpath.dirname(file["file_path"]): file for file in column_maps}
    for file in _get_files(tables, "hit_export"):
        if not (column_map := column_maps.get(posixpath.dirname(file["file_path"]))):
            continue
        source_columns = {}
        for _, row, _ in _parse_records(column_map, ","):
            if (row["table"], row["format"]) == ("xy_data", "studio") and row[
                "raw_column"
            ]:
                source_columns.setdefault(row["mapped_column"], row["raw_column"])
        for line_no, row, _ in _parse_records(file):
            *ids, t, x, y = (
                row.get(source_columns.get(name))
                for name in ("sub_id", "trial_id", *"txy")
            )
            yield file["file_id"], line_no, *ids, _parse_int(t), _parse_float(
                x
            ), _parse_float(y)


def read_parameter_traces(tables):
    for file in _get_files(tables, "param_trace"):
        patterns = ("plain|hum|whisper", "drift|separation|bias|nondecision")
        tags = [_first_match(pattern, _file_name(file)) for pattern in patterns]
        for draw_no, draw in enumerate(
            _read_lines(file)[0].split(",") if file["content"] else [], 1
        ):
            yield file["file_id"], draw_no, *tags, _parse_float(draw)


def clean_column_names(tables):
    kinds = ("coding_sheet", "order_list", "sample_report", "hit_export")
    columns = []
    file_ids_by_column = {}
    file_counts = Counter()
    for file in (file for file in _get_files(tables, *kinds) if file["content"]):
        header = _read_lines(file)[0]
        group_key = (file["study"], file["kind"])
        name_counts = Counter()
        file_counts[group_key] += 1
        for col_no, raw_name in enumerate(
            header.split("\t" if "\t" in header else ","), 1
        ):
            words = re.findall(
                "[a-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", raw_name).lower()
            )
            name = "_".join(words) or f"x{col_no}"
            name = f"x{name}" if name[0].isdigit() else name
            name_counts[name] += 1
            name = f"{name}_{name_counts[name]}" if name_counts[name] > 1 else name
            file_ids_by_column.setdefault((group_key, name), set()).add(file["file_id"])
            columns.append((group_key, file["file_id"], col_no, raw_name, name))
    for group_key, *column in columns:
        n_files = len(file_ids_by_column[group_key, column[-1]])
        yield *column, n_files, n_files == file_counts[group_key]


def apply_corrections(tables):
    subject_columns = ("sub_num", "sex")
    trial_columns = ("order_name", "condition_name", "target_image")
    excluded_subjects, label_overrides = set(), {}
    for file in _sort_oldest_first(_get_files(tables, "corrections")):
        for _, rule, _ in _parse_records(file, ","):
            if rule["action"] == "drop" and all(map(rule.get, subject_columns)):
                excluded_subjects.add((file["study"], *map(rule.get, subject_columns)))
            if rule["action"] == "relabel" and all(
                map(rule.get, (*trial_columns, "new_label"))
            ):
                label_overrides[(file["study"], *map(rule.get, trial_columns))] = rule[
                    "new_label"
                ]
    deduplicated_rows = {
        (row["sheet_id"], row["line_no"]): row for row in tables["coding_sheets"]
    }
    for row_key, row in deduplicated_rows.items():
        is_trial = row["sub_num"] is not None and (row["tr_num"] or "").isdigit()
        if (
            is_trial
            and (row["study"], *map(row.get, subject_columns)) not in excluded_subjects
        ):
            label = label_overrides.get((row["study"], *map(row.get, trial_columns)))
            yield *row_key, row["study"], row["sub_num"], label or row[
                "target_image"
            ], bool(label)


def repair_sheet_labels(tables):
    settings = sorted(tables["study_settings"], key=lambda row: row["setting_id"])
    rules_by_study = {row["study"]: row["replacements"] or [] for row in settings}
    columns = ("l_image", "c_image", "r_image", "target_image", "condition_name")
    for row_key, row in {
        (r["sheet_id"], r["line_no"]): r for r in tables["coding_sheets"]
    }.items():
        if row.get("sub_num") is not None and re.fullmatch(
            "[0-9]+", row.get("tr_num") or ""
        ):
            original_values = values = [row.get(name) for name in columns]
            for rule in rules_by_study.get(row["study"], []):
                if rule and rule["old_text"] and rule["new_text"] is not None:
                    values = [
                        v and v.replace(rule["old_text"], rule["new_text"])
                        for v in values
                    ]
            label = values[3] and re.sub("[0-9]", "", values[3])
            yield *row_key, row["study"], *values, label, sum(
                a != b for a, b in zip(original_values, values)
            )


FOREIGN_KEYS = {
    "dataset_id": ("datasets", {"administrations", "stimuli", "trial_types"}),
    "subject_id": ("subjects", {"administrations"}),
    "administration_id": ("administrations", {"aoi_timepoints", "xy_timepoints"}),
    "trial_id": ("trials", {"aoi_timepoints", "xy_timepoints"}),
    "trial_type_id": ("trial_types", {"trials"}),
    "aoi_region_set_id": ("aoi_region_sets", {"trial_types"}),
    "target_id": ("stimuli", {"trial_types"}),
    "distractor_id": ("stimuli", {"trial_types"}),
}


def _study_files(tables):
    """Parse the latest CSV for each folder and common table, skipping it if empty.

    Yields ``((folder, table name), (header, [(primary key, record), ...]))``.
    """
    uploads = sorted(tables["study_folders"], key=lambda file: file["file_id"])
    latest_contents = {
        (file["folder"], file["table_name"]): file["content"] for file in uploads
    }
    for (folder, name), content in sorted(latest_contents.items()):
        if content and name in COMMON_TABLES:
            header, *lines = csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline="")
            )
            cleaned_lines = [
                [None if c in ("", "NA") else c for c in line] for line in lines if line
            ]
            records = [dict(zip(header, line)) for line in cleaned_lines]
            yield (folder, name), (
                header,
                [(_parse_int(row.get(get_primary_key(name))), row) for row in records],
            )


def check_study_folders(tables):
    files = dict(_study_files(tables))
    primary_keys = {
        file_key: {key for key, _ in rows} - {None}
        for file_key, (_, rows) in files.items()
    }

    def is_orphan(folder, name, row):
        return any(
            _parse_int(row.get(column)) not in primary_keys.get((folder, parent), ())
            and (
                column != "aoi_region_set_id" or _parse_int(row.get(column)) is not None
            )
            for column, (parent, children) in FOREIGN_KEYS.items()
            if name in children
        )

    def validate_table(folder, name):
        header, rows = files.get((folder, name), (None, []))
        n_missing_ids = len(
            set(range(len(rows))).difference(primary_keys.get((folder, name), ()))
        )
        n_orphans = sum(is_orphan(folder, name, row) for _, row in rows)
        status_checks = {
            "absent": header is None,
            "bad_columns": set(COMMON_TABLES[name]).difference(header or ()),
            "bad_ids": n_missing_ids,
            "bad_references": n_orphans,
            "ok": True,
        }
        return (
            folder,
            name,
            len(rows),
            n_missing_ids,
            n_orphans,
            next(filter(status_checks.get, status_checks)),
        )

    allowed_failures = {("xy_timepoints", "absent"), ("aoi_region_sets", "absent")}
    for folder in {file["folder"] for file in tables["study_folders"]}:
        rows = [validate_table(folder, name) for name in COMMON_TABLES]
        loadable = all(
            row[-1] == "ok" or (row[1], row[-1]) in allowed_failures for row in rows
        )
        yield from ((*row, loadable) for row in rows)


def pool_studies(tables):
    deduplicated_rows = []
    pooled_ids = {name: {} for name in COMMON_TABLES}
    for (folder, name), (_, rows) in _study_files(tables):
        for key, row in sorted(
            {k: row for k, row in reversed(rows) if k is not None}.items()
        ):
            pooled_ids[name][folder, key] = pooled_id = len(pooled_ids[name])
            deduplicated_rows.append((name, pooled_id, folder, key, row))
    label_columns = {
        "datasets": "cite",
        "subjects": "lab_subject_id",
        "stimuli": "image_description",
        "trial_types": "full_phrase",
        "aoi_timepoints": "aoi",
    }
    for name, pooled_id, folder, key, row in deduplicated_rows:
        foreign_keys = [
            (
                pooled_ids[parent].get((folder, _parse_int(row.get(column))))
                if name in children
                else None
            )
            for column, (parent, children) in FOREIGN_KEYS.items()
        ]
        numeric_fields = (
            _parse_int(row.get("t_norm")),
            _parse_float(row.get("x")),
            _parse_float(row.get("y")),
        )
        yield name, pooled_id, folder, key, *foreign_keys, row.get(
            label_columns.get(name)
        ), *numeric_fields
