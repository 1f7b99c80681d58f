"""Synthetic edge-case uploads for the tests, including intentionally malformed files."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

BASE_ID = 5_000_000_000


def encode_utf16(text: str) -> bytes:
    return b"\xff\xfe" + text.encode("utf-16-le")


def make_workbook(sheets: dict[str, str], shared: str = "") -> bytes:
    """Build an xlsx file from each sheet's row XML, numbering the sheet parts in reverse order."""
    sheets_xml = relationships_xml = ""
    parts = {"xl/sharedStrings.xml": f"<sst>{shared}</sst>"} if shared else {}
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"xl/worksheets/sheet{len(sheets) - index}.xml"
        sheets_xml += f'<sheet name="{name}" sheetId="{9 - index}" r:id="link{index}"/>'
        relationships_xml += f'<Relationship Id="link{index}" Target="/{part}"/>'
        parts[part] = (
            f'<worksheet xmlns="urn:test"><sheetData>{rows}</sheetData></worksheet>'
        )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns:r="urn:links"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_rows_xml(*rows: str) -> str:
    """Convert pipe-delimited rows to worksheet row XML with inline strings."""
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{text}</t></is></c>'
            for letter, text in zip("ABCDEF", row.split("|"))
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
    )


def make_region_xml(*points: tuple, extra: str = "") -> str:
    points_xml = "".join(f"<Point><X>{x}</X><Y>{y}</Y></Point>" for x, y in points)
    return f"<Region>\n <Points>{points_xml}</Points>{extra}</Region>"


def make_tracker_file(*stimuli: str) -> str:
    lines = "".join(
        f"{1000 * n}\tSMP\t{stimulus}\n" for n, stimulus in enumerate(stimuli)
    )
    return f"## Calibration Area:\t100\t80\n## \nTime\tType\tStimulus\n{lines}"


LEFT = make_region_xml(
    (-4, 0), (640, 810), extra="<Group>TARGET</Group><Tag> a &amp; b.png</Tag>"
)
RIGHT = make_region_xml((1280, 270), (1920, 810), extra="<Tag>film.JPG</Tag>")
TRACKER_SAMPLES_TEXT = (
    "## Subject:\t s 1\t\r## Calibration Area:\t100\t80\r\r"
    "Stimulus,Type,Time,R POR X [px],L POR X [px],L POR Y [px]\r"
    "a_b,SMP,9000,10,30,20\r"
    "a_b,SMP,7500,0,100,NaN\r\r"
    "## a remark,SMP,1\r"
    "c_d,SMP,8000,n/a,1e1\r"
    "a_b,MSG,8100\r"
    "a_b,SMP,1.5\r"
    "x_y.avi,SMP,8200\r"
    "a_b,SMP,8300\r"
    "a_b,SMP,10800,99.5,,79\r"
    ",SMP"
)
REPORT_HEADER = "EYE_TRACKED\tSession_Name_\tTRIAL_INDEX\tTIMESTAMP\tRIGHT_GAZE_X\tRIGHT_INTEREST_AREA_LABEL"
BOXES_HEADER = "target_side,target_object," + ",".join(
    f"{role}_{measure}"
    for role in ("distractor", "target")
    for measure in ("x_topleft", "y_topleft", "x_length", "y_length")
)
CORRECTIONS_HEADER = (
    "new_label,action,sub_num,sex,order_name,condition_name,target_image\n"
)
COLUMN_MAP_HEADER = "mapped_column,raw_column,table,format\n"

# Each entry is (kind, path relative to the study directory, upload day, content).
UPLOADS = [
    ("tracker_text", "a.txt", 1, TRACKER_SAMPLES_TEXT),
    ("tracker_text", "late.txt", 1, "##\n" * 40 + make_tracker_file("a_b")),
    (
        "tracker_text",
        "bare.txt",
        1,
        "## Subject:\n## Subject:\tb\n## Sample Rate:\t59.9\n## ",
    ),
    ("tracker_text", "again.txt", 2, make_tracker_file("a_b", "c_d", "a_b")),
    ("tracker_text", "emptied.txt", 1, encode_utf16(make_tracker_file("a_b"))),
    ("tracker_text", "again.txt", 2, make_tracker_file("e_f")),
    ("tracker_text", "again.txt", 1, make_tracker_file("too_old", "too_old")),
    ("tracker_text", "emptied.txt", 2, ""),
    (
        "coding_sheet",
        "a.txt",
        1,
        encode_utf16(
            "Prescreen Notes\tSub Num\tCritOffSet\t\t \t\tWord Onset Frame\tF0\t\t\r"
            "\t7\t9\t1\t\t.5\t0\t\t-\r"
            "fussy\t8\t9\t\t\t\t1\t\t\t1\r"
            "\tSub Num\t\t\tF0\r"
            "\t\t\t\t1\r"
            "\t😀"
        ),
    ),
    ("coding_sheet", "no onset.txt", 1, "Sub Num\tCritOffSet\tF33\n7\t9\t1\n"),
    ("coding_sheet", "no trials.txt", 1, "Sub Num\tCritOffSet\tF0\n"),
    (
        "seconds_sheet",
        "a.txt",
        1,
        "t1.005\tsubj\ttm0.00\tt0_\tt0.1234\ttm12_3sec\tdays\ttrial\n"
        "1\ta\t0\t1\t1\t.5\t487\t1.0\n0\t\t1\n\tb\n1\tc\t1\t0\t1\t1\tNaN\t-2",
    ),
    (
        "order_list",
        "a.txt",
        1,
        b"\xef\xbb\xbfTrial #Num\tTARGET side \tleftImage\tnotes\tcrit_onset\tnotes\t2nd\n"
        b"1\tL\tca\xfft\ta\t 15\n 1 \tL \tcat\ta\t15\n1\tL\tcat\tb\t15\n"
        b"007\tboth\t \t\t1.5\nx\tr\n2\tRight",
    ),
    (
        "region_xml",
        "r/a (v 2).xml",
        1,
        f"<Regions>{RIGHT}{LEFT}{make_region_xml((0, 5))}</Regions>",
    ),
    (
        "region_xml",
        "b.xml",
        1,
        f'<?xml version="1.0"?>\n<Regions>{LEFT}{RIGHT}</Regions>\n',
    ),
    (
        "region_xml",
        "tie.xml",
        1,
        f"<Regions>{RIGHT}{make_region_xml((1280, 1), (2, 3))}</Regions>",
    ),
    (
        "region_xml",
        "half.xml",
        1,
        f"<Regions>{LEFT}{make_region_xml((1, 2), (3, '4.5'))}</Regions>",
    ),
    ("region_xml", "cut.xml", 1, f"<Regions>{LEFT}{RIGHT}"),
    ("region_xml", "tail.xml", 1, f"<Regions>{LEFT}{RIGHT}</Regions><Reg"),
    (
        "region_xml",
        "padded.xml",
        1,
        f"<Regions>{LEFT}{RIGHT}</Regions>" + "\n" * 20_000,
    ),
    (
        "region_xml",
        "noted.xml",
        1,
        f"<Regions>{LEFT}{RIGHT}</Regions><!-- a --><?b c?> ",
    ),
    (
        "region_xml",
        "nested.xml",
        1,
        f"<Export><Regions>{RIGHT}{LEFT}</Regions></Export>",
    ),
    ("region_xml", "none.xml", 1, "<Regions/>"),
    (
        "region_table",
        "a.csv",
        1,
        f"{BOXES_HEADER}\nright,Cat,1,2,3,4,-5,6,7,8\nright,cat,1,2,3,4,-5,6,7,8\n"
        "Left,cat,1,2,3,4,5,6,7,8\nleft,,1,2,3,4,5,6,7,8\nleft,a,1,2,3,4,5,6,7,8.5\n"
        "left,a,1,2,3,4,5,6,7,8",
    ),
    (
        "stimulus_log",
        "log-1-kids-a_b_12_3.xml",
        1,
        "<Log><Stimulus><Name>07. cat__1_2.x.png.jpg</Name>"
        "<StimulusFile>a.MOV.avi.jpg</StimulusFile></Stimulus><Stimulus/></Log>",
    ),
    (
        "stimulus_log",
        "short.xml",
        1,
        "<Log><Stimulus><Name>plain</Name></Stimulus></Log>",
    ),
    ("stimulus_log", "cut.xml", 1, "<Log><Stimulus><Name>a</Name></Stimulus><Stim"),
    (
        "order_workbook",
        "a.xlsx",
        1,
        make_workbook(
            {
                "A &amp; B/1": '<row r="3"><c r="AB3" t="s"><v>0</v></c><c r="AC3"><v>1.50</v></c>'
                '<c r="AD3" t="s"><v>1</v></c><c r="AE3"/></row>',
                "blank": "",
                "second": make_rows_xml(' a, "b"\nc ||é'),
            },
            shared="<si><r><t>rich </t></r><r><t>&lt;text&gt;</t></r></si><si><t/></si>",
        ),
    ),
    (
        "order_workbook",
        "half.xlsx",
        1,
        make_workbook({"good": make_rows_xml("a"), "bad": "<row"}),
    ),
    ("order_workbook", "cut.xlsx", 1, make_workbook({"a": make_rows_xml("a")})[:-30]),
    ("order_workbook", "blank.xlsx", 1, make_workbook({"a": ""})),
    (
        "grouped_workbook",
        "a.xlsx",
        1,
        make_workbook(
            {
                "lists": make_rows_xml(
                    "|a|b|c|d",
                    "|CORRECT SIDE|WORD|LEFT|RIGHT",
                    "1|L|untitled|a|b",
                    "List 1|LEFT|cat|a|b",
                    "18|left|dog|a|b",
                    "2|R|cup||b",
                    "19|CORRECT SIDE|WORD|LEFT|RIGHT",
                    "|RIGHT|hat|a|b",
                    "List 1|R|pig|a|b",
                ),
                "notes": make_rows_xml(
                    "x|a|b|c|d", "|CORRECT SIDE|WORD|LEFT|RIGHT", "|a|b|c|d"
                ),
            }
        ),
    ),
    ("grouped_workbook", "empty.xlsx", 1, ""),
    (
        "look_workbook",
        "12 month olds, café/7AB_x_y.xlsx",
        1,
        make_workbook(
            {
                "looks": make_rows_xml("B|5", "l|6|7", "L|-6|7.5|?", "R |1"),
                "key": make_rows_xml("S"),
            }
        ),
    ),
    ("look_workbook", "text.xlsx", 1, "not a workbook"),
    (
        "annotation_text",
        "P1.x-y.txt",
        1,
        'a\t\t1\t2.5\t-3\t "b \r\n\r\n \n\t\t\t\t\t\textra',
    ),
    (
        "presentation_log",
        "P1-AB-2.log",
        1,
        "\n\nCode\nTime\tCode\tTrial\n1\tlwl007.a.png\tx\n2\tlwl0\t10\nx\tlwl7.png\t9\n"
        "4\tLWL1\t1\n5\tlwl\t1\n6\tlwl1x\t1\n7\tlwl20.\t9",
    ),
    (
        "sample_report",
        "a.txt",
        1,
        f"{REPORT_HEADER}\nright\t.\t3\t10\t1e2\tT\n\nright\t.\t3\t.\tNaN\t.",
    ),
    ("sample_report", "eyes.txt", 1, f"{REPORT_HEADER}\nRight\ts\t3\nRIGHT\ts\t3"),
    ("sample_report", "trials.txt", 1, f"{REPORT_HEADER}\nRight\ts\t3\nRight\ts"),
    ("sample_report", "both.txt", 1, f"{REPORT_HEADER}\nBinocular\ts\t3"),
    (
        "hit_export",
        "mapped/a.txt",
        1,
        "AOI[T]Hit,AOI[d]Hit,AOI[M2T]Hit,AOI[M1T]Hit,AOI[M1D]Hits,RecordingTimestamp,MediaName\n"
        "True,False,0,1,1,5,a\nTrue,true,-1,,1,5.5\n,\n",
    ),
    ("hit_export", "mapped/deeper/a.txt", 1, "MediaName\tnote, free\na,b\tc"),
    ("hit_export", "blank/a.txt", 1, "MediaName\na"),
    ("column_map", "blank/map.csv", 1, ""),
    (
        "column_map",
        "mapped/new.csv",
        2,
        f"{COLUMN_MAP_HEADER}t,MediaName,xy_data,text\nt,,xy_data,studio\nt,RecordingTimestamp,xy_data,studio\n"
        "x,RecordingTimestamp,xy_data,studio\ny,Absent,xy_data,studio\n"
        "y,RecordingTimestamp,xy_data,studio\ntrial_id,MediaName,xy_data,studio",
    ),
    (
        "column_map",
        "mapped/old.csv",
        1,
        f"{COLUMN_MAP_HEADER}sub_id,MediaName,xy_data,studio",
    ),
    (
        "corrections",
        "a.csv",
        2,
        f"{CORRECTIONS_HEADER}x,relabel,,,A,plain,cat\ndog,relabel,,,A,plain,cat",
    ),
    (
        "corrections",
        "a.csv",
        1,
        f"{CORRECTIONS_HEADER}old,relabel,,,A,plain,cat\npig,relabel,,,A,plain,dog\n,relabel,,,A,plain,dog\n"
        "none,relabel,,,A,,cat\n,drop,1,M\n,drop,,F\n,drop,1",
    ),
    (
        "param_trace",
        "hum/Plain_whisper_bias_drift_hum.csv",
        1,
        "1.5,,NaN,-2E-3,inf,1d,.5,\n7",
    ),
    ("param_trace", "x.csv", 1, "\n1"),
]


def make_edge_case_files() -> list[dict]:
    """Build a ``lab_files`` row for each entry in ``UPLOADS``."""
    return [
        {
            "file_id": BASE_ID + index,
            "study": "odd sheets",
            "kind": kind,
            "file_path": f"odd sheets/{path}",
            "modified_at": datetime(2024, 1, day),
            "content": content.encode() if isinstance(content, str) else content,
        }
        for index, (kind, path, day, content) in enumerate(UPLOADS)
    ]
