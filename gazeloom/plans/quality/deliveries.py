"""Pre-import checks for rows that an import would drop or duplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gazeloom.functions.recode import CHILD_VIEW_SIDES, normalize_sex
from gazeloom.functions.text import subject_code
from gazeloom.operators.aggregates import count_distinct_integers
from gazeloom.operators.reshape import explode_variants
from gazeloom.sources.logs import filter_by_family
from gazeloom.sources.look_logs import count_session_trials
from gazeloom.sources.sheets import (
    ADMINISTRATION_KEYS,
    SHEET_ROW_KEYS,
    child_perspective_columns,
    read_sheets,
    filter_trial_rows,
)
from gazeloom.sources.tables import read_recorded_lines, read_table, read_tables


def match_session_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the session log with the delivered rows and report each session's import status."""
    sessions, orders = read_tables(spark, data_dir, "lab_sessions", "trial_orders")
    lines = read_recorded_lines(spark, data_dir)
    source_counts = count_distinct_integers(
        lines, ["session_id", "source"], "line_no", "n_rows"
    )
    row_counts = source_counts.groupBy("session_id").agg(
        F.sum("n_rows").alias("n_rows")
    )
    known_orders = orders.select("order_id", lit(True).alias("has_order")).distinct()
    status = (
        when(col("family").isNull(), "unlisted")
        .when(col("n_rows").isNull(), "no_data")
        .when(~col("exclude_flag").eqNullSafe(0), "excluded")
        .when(col("has_order").isNull(), "no_order")
        .when((col("family") == "tiers") & col("primary_coder").isNull(), "no_coder")
        .otherwise("ready")
    )
    joined = sessions.join(known_orders, "order_id", "left").join(
        row_counts, "session_id", "full"
    )
    return joined.select(
        "session_id",
        "study",
        zeroifnull("n_rows").alias("n_rows"),
        status.alias("status"),
    )


def check_repeat_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects with multiple logged sessions, flagging likely data entry errors."""

    def has_multiple_values(column: Column | str) -> Column:
        return ~F.min(column).eqNullSafe(F.max(column))

    sessions = read_table(spark, data_dir, "lab_sessions")
    subjects = sessions.groupBy(
        "study", subject_code("lab_subject_id").alias("code")
    ).agg(
        count("*").alias("n_sessions"),
        has_multiple_values("lab_subject_id").alias("spelling_differs"),
        has_multiple_values(normalize_sex("sex")).alias("sex_differs"),
        (count("order_id") > count_distinct("order_id")).alias("list_repeated"),
    )
    repeat_subjects = subjects.where("code != '' AND n_sessions > 1")
    return repeat_subjects.withColumnRenamed("code", "lab_subject_id")


def check_trial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frame logs whose trial start or stop counts do not match their trial list."""
    intervals, sessions, orders = read_tables(
        spark, data_dir, "look_intervals", "lab_sessions", "trial_orders"
    )
    counts = count_session_trials(
        intervals, filter_by_family(sessions, "frames"), orders
    )
    return counts.where("NOT (n_expected <=> n_begun AND n_expected <=> n_stopped)")


def check_lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and fan-out per study for the join of sheet trials to trial lists.

    Both sides are pre-aggregated by join key, so the fanned-out rows are never materialized.
    """
    join_keys = ["study", "order_name", "trial_num"]
    trial_rows = (
        filter_trial_rows(read_sheets(spark, data_dir))
        .select(*SHEET_ROW_KEYS, *join_keys)
        .distinct()
    )
    order_lines = read_table(spark, data_dir, "trial_orders").select(
        "order_id", "line_no", *join_keys
    )
    match_counts = (
        order_lines.distinct().groupBy(*join_keys).agg(count("*").alias("matches"))
    )
    key_counts = (
        trial_rows.groupBy(*join_keys)
        .agg(count("*").alias("n"))
        .join(match_counts, join_keys, "left")
    )
    totals = key_counts.groupBy("study").agg(
        expr("sum(n) AS n_before"),
        expr("sum(n * coalesce(matches, 1)) AS n_after"),
        expr("sum(IF(matches IS NULL, n, 0)) AS n_unmatched"),
        expr("sum(IF(matches > 1, n, 0)) AS n_multiplied"),
    )
    return totals.withColumn("safe", col("n_after") == col("n_before"))


def check_stimulus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images in hand-coded studies missing from the targets, distractors or trial lists.

    Names are compared exactly, so case and whitespace mismatches are reported too.
    """
    trial_rows = filter_trial_rows(read_sheets(spark, data_dir)).where(
        col("target_side").isin(*CHILD_VIEW_SIDES)
    )
    images_by_role = explode_variants(
        {"image": "target_image", "use": lit("as_target")},
        {"image": "distractor_image", "use": lit("as_distractor")},
    )
    images_by_side = explode_variants(
        {"image": "left_image", "use": lit("listed")},
        {"image": "right_image", "use": lit("listed")},
    )
    coded_images = trial_rows.withColumns(child_perspective_columns()).select(
        "study", images_by_role
    )
    listed_images = read_table(spark, data_dir, "trial_orders").select(
        "study", images_by_side
    )
    usages = ("as_target", "as_distractor", "listed")
    return (
        coded_images.union(listed_images)
        .where(col("image").isNotNull())
        .groupBy("study", "image")
        .agg(*(bool_or(col("use") == usage).alias(usage) for usage in usages))
        .where("NOT (as_target AND as_distractor AND listed)")
        .join(trial_rows.select("study").distinct(), "study")
    )


def check_subject_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hand-coded subjects with conflicting sex values or repeated trials of the same list."""
    subject_keys = ["study", "sub_num"]
    trial_keys = [*ADMINISTRATION_KEYS, "trial_num"]
    trial_rows = filter_trial_rows(read_sheets(spark, data_dir))
    sexes = trial_rows.groupBy(*subject_keys).agg(
        sort_array(collect_set("sex")).alias("sexes")
    )
    row_key = struct(*SHEET_ROW_KEYS)
    repeat_counts = (
        trial_rows.groupBy(*trial_keys)
        .agg((F.min(row_key) != F.max(row_key)).alias("repeated"))
        .groupBy(*subject_keys)
        .agg(
            count_distinct(struct("months", "order_name")).alias("n_administrations"),
            count_if("repeated").alias("n_repeated_trials"),
        )
    )
    return (
        sexes.join(repeat_counts, subject_keys)
        .where("size(sexes) > 1 OR n_repeated_trials > 0")
        .withColumn("sexes", array_join("sexes", ","))
    )
