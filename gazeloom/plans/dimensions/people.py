"""Derive subjects and administrations from the session logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    min_by,
    split,
    translate,
)

from gazeloom.functions.ages import age_year
from gazeloom.functions.parsing import DIGITS
from gazeloom.functions.recode import normalize_sex
from gazeloom.functions.text import file_stem, first_match, folder_name, subject_code
from gazeloom.operators.numbering import number_rows
from gazeloom.sources.logs import administration_columns, subject_columns
from gazeloom.sources.tables import read_recorded_lines, read_table


def _read_included_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_sessions").where(col("exclude_flag") == 0)


def build_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per included subject with data, using attributes from their first session."""
    recorded_sessions = (
        read_recorded_lines(spark, data_dir).select("session_id").distinct()
    )
    subjects = (
        _read_included_sessions(spark, data_dir)
        .join(recorded_sessions, "session_id")
        .withColumns(subject_columns())
        .where(col("lab_subject_id").isNotNull())
        .groupBy("study", "lab_subject_id")
        .agg(
            F.min("session_id").alias("first_session"),
            min_by("sex", "session_id").alias("sex"),
            min_by("native_language", "session_id").alias("native_language"),
            count("*").alias("n_sessions"),
        )
    )
    return number_rows(subjects, "subject_id", ["first_session"], ["study"]).select(
        "study", "lab_subject_id", "subject_id", "sex", "native_language", "n_sessions"
    )


def build_administrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per included session, with age normalized to months."""
    attribute_columns = (
        "age",
        "lab_age",
        "lab_age_units",
        "monitor_size_x",
        "monitor_size_y",
        "sample_rate",
        "tracker",
        "coding_method",
    )
    sessions = _read_included_sessions(spark, data_dir).withColumns(
        administration_columns()
    )
    sessions = sessions.select("session_id", "study", *attribute_columns)
    administrations = number_rows(
        sessions, "administration_id", ["session_id"], ["study"]
    )
    return administrations.select(
        "session_id", "study", "administration_id", *attribute_columns
    )


def _age_from_folder_name() -> Column:
    """Estimate age from the folder name as the month's midpoint: "18 month olds" gives 18.5."""
    return (
        first_match(folder_name("file_path"), rf"\A{DIGITS}(?= month)").cast("double")
        + 0.5
    )


def count_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count included sessions by study and year of age, to compare with published sample sizes.

    Falls back to the age in the session's folder name when the log has no valid age.
    """
    logged_age = administration_columns()["age"]
    age = coalesce(logged_age, _age_from_folder_name())
    sex = normalize_sex("sex")
    grouped = _read_included_sessions(spark, data_dir).groupBy(
        "study", age_year(age).alias("age_year")
    )
    return grouped.agg(
        count("*").alias("n_sessions"),
        count_if(sex == "female").alias("n_female"),
        count_if(sex == "male").alias("n_male"),
        (count(age) - count(logged_age)).alias("n_estimated_ages"),
        avg(age).alias("mean_age"),
    )


def parse_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse group, subject and order number from file paths, to validate or backfill the log."""

    def normalize_subject_id(subject_id: Column | str) -> Column:
        return subject_code(translate(subject_id, "-", "_"))

    tokens = split(file_stem("file_path"), "_")
    order_tokens = F.filter(
        F.slice(tokens, 2, 3), lambda token: token.rlike("(?i)order")
    )
    return read_table(spark, data_dir, "lab_sessions").select(
        "session_id",
        folder_name("file_path").alias("group_name"),
        _age_from_folder_name().alias("group_age"),
        normalize_subject_id(tokens[0]).alias("file_subject"),
        first_match(get(order_tokens, 0), DIGITS).try_cast("int").alias("order_no"),
        (
            normalize_subject_id(tokens[0]) == normalize_subject_id("lab_subject_id")
        ).alias("same_subject"),
    )
