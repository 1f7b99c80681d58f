"""Correct data entry errors in coding sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, struct

from gazeloom.functions.text import replace_all
from gazeloom.operators.wide import transform_string_columns
from gazeloom.sources.settings import read_settings
from gazeloom.sources.sheets import SHEET_ROW_KEYS, filter_trial_rows
from gazeloom.sources.tables import read_table

HAND_ENTERED_COLUMNS = (
    "l_image",
    "c_image",
    "r_image",
    "target_image",
    "condition_name",
)


def repair_sheet_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each study's text replacement rules to the image names and conditions in its sheets.

    Rules are applied in order and matched literally. ``target_label`` is the repaired target with
    digits removed, and ``n_changed`` counts the modified cells.
    """
    trials = filter_trial_rows(read_table(spark, data_dir, "coding_sheets"))
    rows = trials.select(*SHEET_ROW_KEYS, "study", *HAND_ENTERED_COLUMNS).distinct()
    rules = read_settings(spark, data_dir).select("study", "replacements")
    rows_with_rules = rows.withColumn("typed", struct(*HAND_ENTERED_COLUMNS)).join(
        rules, "study", "left"
    )
    repaired = transform_string_columns(
        rows_with_rules, lambda text: replace_all(text, "replacements"), spare=["study"]
    )
    change_count_sql = " + ".join(
        f"int({name} IS DISTINCT FROM typed.{name})" for name in HAND_ENTERED_COLUMNS
    )
    label = regexp_replace("target_image", "[0-9]", "").alias("target_label")
    return repaired.select(
        *rows.columns, label, expr(f"{change_count_sql} AS n_changed")
    )
