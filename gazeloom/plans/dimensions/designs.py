"""Derive stimuli, words and phrases from the trial lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, lower, when

from gazeloom.functions.recode import select_by_side
from gazeloom.functions.text import (
    normalize_image_name,
    image_path,
    object_name,
    spoken_phrase,
)
from gazeloom.operators.numbering import number_rows
from gazeloom.operators.reshape import explode_variants
from gazeloom.schemas import SIDES
from gazeloom.sources.logs import DEFAULT_LANGUAGE
from gazeloom.sources.tables import read_table

ROLES = ("target", "distractor")


def _read_trial_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the line keys and ``columns`` from ``trial_orders``, dropping duplicate rows."""
    orders = read_table(spark, data_dir, "trial_orders")
    return orders.select("order_id", "line_no", *columns).distinct()


def _read_two_picture_lines(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read trial lines with a left or right target, adding target and distractor object names."""
    lines = _read_trial_lines(
        spark, data_dir, "study", "target_side", "left_image", "right_image", *columns
    )
    return lines.where(col("target_side").isin(*SIDES)).withColumns(
        {
            "target_object": object_name(
                select_by_side("target_side", "left_image", "right_image")
            ),
            "distractor_object": object_name(
                select_by_side("target_side", "right_image", "left_image")
            ),
        }
    )


def build_stimuli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per study and image, with ids in name order and display counts per side."""
    sides = explode_variants(
        *(
            {
                "side": lit(side),
                "lab_stimulus_id": normalize_image_name(f"{side}_image"),
            }
            for side in SIDES
        )
    )
    images = (
        _read_trial_lines(spark, data_dir, "study", "left_image", "right_image")
        .select("study", sides)
        .where(col("lab_stimulus_id").isNotNull())
        .groupBy("study", "lab_stimulus_id")
        .agg(*(count_if(col("side") == side).alias(f"n_{side}") for side in SIDES))
    )
    return number_rows(images, "stimulus_id", ["lab_stimulus_id"], ["study"]).select(
        "study",
        "lab_stimulus_id",
        "stimulus_id",
        object_name("lab_stimulus_id").alias("stimulus_label"),
        image_path("lab_stimulus_id").alias("stimulus_image_path"),
        "n_left",
        "n_right",
    )


def fill_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing spoken words in bilingual trial lists from other lines of the same study.

    English words default to the object name. Any word that differs from its object name is treated
    as the study's translation; if there are several spellings, the one that sorts first is used.
    """
    word_columns = [f"{role}_word" for role in ROLES]
    lines = _read_two_picture_lines(spark, data_dir, "word_language", *word_columns)
    lines = lines.withColumns({column: lower(column) for column in word_columns})
    pairs = explode_variants(
        *({"object": f"{role}_object", "word": f"{role}_word"} for role in ROLES)
    )
    candidates = lines.select("study", pairs).where("object != word")
    translations = candidates.groupBy("study", "object").agg(F.min("word"))
    for role in ROLES:
        lookup = translations.toDF("study", f"{role}_object", f"{role}_translation")
        lines = lines.join(lookup, ["study", f"{role}_object"], "left")
    is_english = col("word_language") == DEFAULT_LANGUAGE

    def impute_word(role: str) -> Column:
        word = when(is_english, col(f"{role}_object")).when(
            ~is_english, col(f"{role}_translation")
        )
        return when(col(f"{role}_word").isNull(), word)

    return lines.select(
        "order_id",
        "line_no",
        "target_object",
        "distractor_object",
        *(
            coalesce(f"{role}_word", impute_word(role)).alias(f"{role}_word")
            for role in ROLES
        ),
        sum(impute_word(role).isNotNull().cast("int") for role in ROLES).alias(
            "n_filled"
        ),
    )


def assemble_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each listed trial's spoken phrase from its audio file name."""
    lines = _read_trial_lines(
        spark, data_dir, "order_name", "trial_num", "sound_stimulus"
    )
    return lines.where(col("trial_num").isNotNull()).select(
        "order_id",
        "line_no",
        concat("order_name", lit("-"), "trial_num").alias("lab_trial_id"),
        spoken_phrase("sound_stimulus").alias("full_phrase"),
    )


def mirror_image_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each image pair in both role orders to check target and side counterbalancing."""
    mirrored_pairs = explode_variants(
        {
            "target": "target_object",
            "distractor": "distractor_object",
            "shown": "target_side",
        },
        {
            "target": "distractor_object",
            "distractor": "target_object",
            "shown": lit("swapped"),
        },
    )
    counts = [
        count_if(col("shown") == placement).alias(f"n_{placement}")
        for placement in (*SIDES, "swapped")
    ]
    lines = _read_two_picture_lines(spark, data_dir).dropna(
        subset=["left_image", "right_image"]
    )
    return lines.select("study", mirrored_pairs).groupBy("study", *ROLES).agg(*counts)
