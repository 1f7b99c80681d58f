"""Test importing a study in a custom format using the library's functions and operators."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gazeloom.functions.recode import frame_code_to_aoi
from gazeloom.functions.text import replace_all
from gazeloom.operators import wide
from gazeloom.operators.alignment import zero_timestamps
from gazeloom.operators.resample import resample_previous
from gazeloom.sources.sheets import explode_frames, frame_ms
from tests.support import assert_rows


def test_unpivots_wide_sheet_with_arbitrary_headers(spark):
    rows = [("cat.png", "0", "1"), ("dog.png", "-", "0")]
    sheet_df = spark.createDataFrame(rows, ["target_image", "1 before", "Word Onset"])
    replacements = expr("array(struct('.png' AS old_text, '' AS new_text))")
    sheet_df = wide.transform_string_columns(
        sheet_df, lambda col: replace_all(col, replacements)
    )
    long_df = explode_frames(
        wide.pack_frames(sheet_df, sheet_df.columns[1:], "Word Onset"), "target_image"
    )
    assert_rows(
        long_df.select(
            "target_image", frame_ms(F.col("frame")), frame_code_to_aoi("code")
        ),
        [
            ("cat", -33, "distractor"),
            ("cat", 0, "target"),
            ("dog", -33, "missing"),
            ("dog", 0, "distractor"),
        ],
    )


def test_aligns_trials_with_different_clocks_to_word_onset(spark):
    rows = [
        (1, 1, 1000, 30, "a"),
        (1, 2, 1030, 30, "b"),
        (2, 3, 77, 0, "c"),
        (2, 4, 107, 0, "d"),
    ]
    df = spark.createDataFrame(
        rows, "trial int, line_no int, t long, onset int, aoi string"
    )
    zeroed_df = zero_timestamps(df, ["trial"], "t")
    looks_df = resample_previous(
        zeroed_df, ["trial"], expr("t_zeroed - onset"), ["aoi"]
    )
    assert_rows(looks_df, [(1, -25, "a"), (1, 0, "b"), (2, 0, "c"), (2, 25, "c")])
