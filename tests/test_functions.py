"""Edge-case tests for column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from gazeloom.functions import ages, bitmaps, gaze, parsing, text
from gazeloom.sources.files import decoded, text_lines
from tests.odd_files import encode_utf16


@pytest.fixture
def apply(spark):
    def assert_cases(column_fn, data_type: str, cases: dict) -> None:
        df = spark.createDataFrame(
            [(value,) for value in cases], f"content {data_type}"
        )
        results = [row[0] for row in df.select(column_fn(df.content)).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_decoding_drops_only_malformed_bytes(apply):
    # These file contents are synthetic and deliberately corrupted.
    cases = {
        b"": "",
        b"\xef\xbb\xbfcaf\xc3\xa9": "café",
        b"a\xff\xfeb\xc3": "ab",
        b"a\xef\xbf\xbd": "a\ufffd",
        b"\xef\xef\xbf\xbda\xff\xef\xbf\xbd": "\ufffda\ufffd",
        encode_utf16("a😀\n" * 50_000): "a😀\n" * 50_000,
        encode_utf16("a😀")[:-2]: "a",
        encode_utf16("ab")[:-1]: "a",
        encode_utf16("a") + b"\x00\xdcb\x00": "ab",
    }
    apply(decoded, "binary", cases)


def test_text_lines_splits_on_all_line_endings(apply):
    apply(
        lambda _: text_lines(), "binary", {b"a\r\nb\rc\n\nd": ["a", "b", "c", "", "d"]}
    )


def test_numeric_parsers_return_null_for_invalid_input(apply):
    invalid = dict.fromkeys(
        ["", ".", "NaN", "Infinity", "12d", "0x1p3", "1,5", "٣", "1\n", None]
    )
    apply(
        parsing.parse_number,
        "string",
        {" -1.5e2 ": -150.0, ".5": 0.5, "5.": 5.0, **invalid},
    )
    apply(
        parsing.parse_integer,
        "string",
        {"-07": -7, "1.0": None, "9" * 20: None, **invalid},
    )


def test_screen_edge_coordinates_become_null(apply):
    invalid = dict.fromkeys([0.0, 100.0, float("inf")])
    size = lit(100)
    apply(
        lambda x: gaze.on_screen(x, size), "double", {0.5: 0.5, 99.5: 99.5, **invalid}
    )
    apply(
        lambda x: gaze.off_the_border(x, size),
        "double",
        {0.5: None, 99.0: 99.0, **invalid},
    )


def test_age_conversion_and_banding(apply):
    apply(
        lambda age: ages.age_in_months(age, lit("years")),
        "double",
        {2.125: 26, 2.375: 28},
    )
    bands = {12.0: None, 24.0: "(12,24]", 24.1: "(24,36]", 59.9: "(48,60]", 60.0: None}
    apply(ages.age_band, "double", bands)


def test_text_normalisation(apply):
    apply(
        text.subject_code, "string", {" a_1_2b_3 ": "A_01_2B_03", "7": "07", "12": "12"}
    )
    apply(
        text.spoken_phrase, "string", {"Whe_hi_the_cat": "Wheres the cat", None: None}
    )
    apply(
        lambda name: text.replace_first(name, "[0-9]", "#"),
        "string",
        {"a\n1b2": "a\n#b2"},
    )


def test_bitmaps_handle_word_boundaries(apply):
    def get_max_below(value):
        word_start = bitmaps.word_index(value) * bitmaps.WORD_SIZE
        full_mask = bitmaps.range_mask(word_start, word_start + bitmaps.WORD_SIZE - 1)
        return bitmaps.max_in_word(
            bitmaps.word_index(value), bitmaps.bits_below(full_mask, value)
        )

    apply(get_max_below, "bigint", {-64: None, -1: -2, 0: None, 1: 0, 63: 62, 65: 64})
