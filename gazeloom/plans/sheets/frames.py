"""Summaries of the frame columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    right,
    split,
    substring_index,
    transform,
    when,
)

from gazeloom.functions.recode import frame_code_to_aoi, look_score, recode
from gazeloom.functions.text import empty_to_null
from gazeloom.operators.aggregates import mean_of_means
from gazeloom.operators.columns import compute_once
from gazeloom.operators.resample import forward_fill_to_grid
from gazeloom.schemas import FRAME_TIMES, FRAMES_BEFORE_WORD, FRAMES_FROM_WORD
from gazeloom.sources.sheets import (
    ADMINISTRATION_KEYS,
    LAST_FRAME_MS,
    SHEET_ROW_KEYS,
    SUBJECT_HEADER,
    deduplicate_sheet_rows,
    explode_frames,
    frame_ms,
    read_sheets,
    repartition_sheet_rows,
    filter_usable_trials,
)

# One letter for each frame code: target, distractor, centre and shifting.
FRAME_LETTERS = {"1": "T", "0": "D", "0.5": "C", ".5": "C", ".": "S"}

# The response code for a trial that starts on the centre.
CENTRE_RESPONSE = "D"


def sheet_timecourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's accuracy over time from its sheets, weighting administrations equally.

    Averages are computed per video frame; only the final curve is resampled to the 25 ms grid.
    """
    rows = deduplicate_sheet_rows(filter_usable_trials(read_sheets(spark, data_dir)))
    cells = explode_frames(repartition_sheet_rows(rows), *ADMINISTRATION_KEYS)
    scores = cells.withColumn("score", look_score(frame_code_to_aoi("code")))
    curves = mean_of_means(
        scores, ["study", "frame"], ADMINISTRATION_KEYS[1:], "score", "accuracy"
    )
    resampled = forward_fill_to_grid(
        curves, frame_ms(col("frame")), frame_ms(col("frame") + 1), short=True
    )
    return resampled.where(col("t_norm") <= LAST_FRAME_MS).select(
        "study", "t_norm", "n", "accuracy", "se_accuracy"
    )


def profile_sheet_frames(
    spark: SparkSession, data_dir: str, sparse_threshold: int = 5
) -> DataFrame:
    """Profile frame column completeness per study, flagging sparse and trailing empty columns."""
    rows = read_sheets(spark, data_dir).where(col("sub_num") != SUBJECT_HEADER)
    frame_counts = (
        explode_frames(deduplicate_sheet_rows(rows), "study")
        .groupBy("study", "frame")
        .agg(count("code").alias("n_values"), count("*").alias("n_rows"))
    )
    column_names = split(lit(" ".join(FRAME_TIMES)), " ")
    # Window partitions are bounded: one row per frame column, regardless of study size.
    reverse_frame_window = Window.partitionBy("study").orderBy(desc("frame"))
    return frame_counts.select(
        "study",
        get(column_names, col("frame") + FRAMES_BEFORE_WORD).alias("column_name"),
        frame_ms(col("frame")).alias("t"),
        "n_values",
        ((col("n_rows") - col("n_values")) / col("n_rows")).alias("null_ratio"),
        (col("n_values") <= sparse_threshold).alias("sparse"),
        (F.sum("n_values").over(reverse_frame_window) == 0).alias("truncated"),
    )


def score_coded_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trial's first shift from the centre by destination and compute reaction time.

    Reaction time is when the child last left the centre. Frames from word onset to the first null
    are encoded as one string, such as ``CCCSSTT``, so that regular expressions can find the shift
    without unpivoting the sheet.
    """

    def encode_frame(code: Column) -> Column:
        return when(code.isNull(), "|").otherwise(recode(code, FRAME_LETTERS, "x"))

    frames = F.slice("frames", FRAMES_BEFORE_WORD + 1, FRAMES_FROM_WORD)
    encoded_frames = substring_index(
        array_join(transform(frames, encode_frame), ""), "|", 1
    )
    trials = (
        filter_usable_trials(read_sheets(spark, data_dir))
        .select(
            *SHEET_ROW_KEYS,
            when(col("response") == CENTRE_RESPONSE, encoded_frames).alias("looks"),
        )
        .distinct()
    )
    frames_to_shift_end = empty_to_null(
        regexp_extract("looks", r"\A[^C]*C.*?S[TDC]", 0)
    )
    trials = compute_once(trials, {"shift": frames_to_shift_end})
    frames_before_shift = regexp_substr(coalesce("shift", "looks"), lit(r"\A.*C(?=S)"))
    shift_type = (
        when(col("looks").isNull(), "off_center")
        .when(col("shift").isNull(), "no_shift")
        .otherwise(concat(lit("C_"), right("shift", lit(1))))
    )
    rt = frame_ms(length(frames_before_shift))
    return trials.select(
        *SHEET_ROW_KEYS, shift_type.alias("shift_type"), rt.alias("rt")
    )
