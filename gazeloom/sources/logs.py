"""Filters and lookups for lab session logs and trial orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from gazeloom.functions.ages import age_in_months
from gazeloom.functions.parsing import parse_decimal
from gazeloom.functions.recode import (
    CODING_METHOD_BY_FAMILY,
    recode,
    sex_or_unspecified,
)
from gazeloom.functions.text import empty_to_null, subject_code
from gazeloom.operators.aggregates import first_per_key
from gazeloom.operators.joins import with_join_hint

DEFAULT_LANGUAGE = "eng"


def filter_by_family(sessions_df: DataFrame, *families: str) -> DataFrame:
    """Return the sessions whose raw format is one of ``families``."""
    return sessions_df.where(col("family").isin(*families))


def filter_by_sessions(sessions_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``session_id`` appears in ``sessions_df``."""
    return df.join(sessions_df, "session_id", "left_semi")


def build_order_lookup(
    orders_df: DataFrame, key_col: str, *columns: Column | str
) -> DataFrame:
    """Build a lookup table of ``columns`` keyed by ``order_id`` and ``key_col``.

    ``order_line`` holds the source line number. A trial may be listed twice, so the lookup is
    deduplicated to the first line per key to prevent join fan-out.
    """
    lines_df = orders_df.where(col(key_col).isNotNull())
    lines_df = lines_df.select(
        "order_id", key_col, col("line_no").alias("order_line"), *columns
    )
    return with_join_hint(
        first_per_key(lines_df, ["order_id", key_col], ["order_line"]), orders_df
    )


def count_expected_trials(orders_df: DataFrame) -> DataFrame:
    """Count the distinct trials in each order as ``n_expected``."""
    return orders_df.groupBy("order_id").agg(
        count_distinct("trial_num").alias("n_expected")
    )


def subject_columns() -> dict[str, Column]:
    """Return expressions that derive the subject columns from a session row."""
    return {
        "lab_subject_id": empty_to_null(subject_code("lab_subject_id")),
        "sex": sex_or_unspecified("sex"),
        "native_language": coalesce("native_language", lit(DEFAULT_LANGUAGE)),
    }


def administration_columns() -> dict[str, Column]:
    """Return a session row's derived administration columns, excluding pass-through columns."""
    lab_age = parse_decimal("lab_age")
    return {
        "age": age_in_months(lab_age, "lab_age_units"),
        "lab_age": lab_age,
        "monitor_size_x": col("screen_w"),
        "monitor_size_y": col("screen_h"),
        "coding_method": recode("family", CODING_METHOD_BY_FAMILY),
    }
