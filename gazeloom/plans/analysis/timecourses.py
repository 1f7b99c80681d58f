"""Accuracy timecourses: target looks as a share of target and distractor looks over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from gazeloom.functions.ages import age_band
from gazeloom.operators.aggregates import mean_of_means, mean_with_spread
from gazeloom.operators.joins import join_null_safe
from gazeloom.operators.reshape import explode_variants
from gazeloom.plans.analysis.star import StarSchema, count_looks, target_share
from gazeloom.schemas import AOIS, NOVELTIES
from gazeloom.store import Layout, Store

# Looks within this interval after word onset are too early to be a response to the word.
RESPONSE_LAG_MS = 300

# Longitudinal studies test at about 18 and 24 months; this cutoff separates the two visits.
SECOND_VISIT_AGE_MONTHS = 21


def timecourse_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the standard timecourse report, overall and by condition, partitioned by dataset.

    Administrations are weighted equally. Timepoints covered by at most a third of a dataset's
    administrations are dropped, as they would cause jumps in the curve.
    """
    star = StarSchema.read(spark, data_dir)
    administration_keys = ["dataset_id", "administration_id"]
    group_keys = ["dataset_id", "scope", "condition_name", "t_norm"]
    scopes = explode_variants(
        {"scope": lit("all"), "condition_name": lit(None)},
        {"scope": lit("condition"), "condition_name": "condition_name"},
    )
    looks = star.by_visit_and_time(star.with_condition(star.scored))
    timecourses = (
        count_looks(looks, *administration_keys, "condition_name", "t_norm")
        .select(*administration_keys, "t_norm", "n_looks", "n_target", scopes)
        .groupBy(*group_keys, "administration_id")
        .agg(target_share())
        .groupBy(*group_keys)
        .agg(*mean_with_spread("share", "accuracy"))
    )
    administrations = star.with_administration(
        star.timed.select("administration_id").distinct()
    )
    administration_counts = (
        administrations.select(*administration_keys)
        .distinct()
        .groupBy("dataset_id")
        .count()
    )
    report = (
        join_null_safe(timecourses, administration_counts, ["dataset_id"])
        .where("3 * n > count")
        .drop("count")
    )
    report = report.hint("rebalance", "dataset_id")
    store = Store.for_job(spark, out_dir, "timecourse-report", Layout("dataset_id"))
    return store.publish({"timecourse": report}).read("timecourse")


def administration_timecourse(
    spark: SparkSession, data_dir: str, more_than: int = 10
) -> DataFrame:
    """Compute accuracy per administration and time where scored looks exceed ``more_than``."""
    star = StarSchema.read(spark, data_dir)
    looks = star.by_visit_and_time(star.scored)
    timecourses = looks.groupBy("administration_id", "t_norm").agg(
        count("*").alias("n"), avg("score").alias("mean_accuracy")
    )
    return star.with_administration(timecourses.where(col("n") > more_than)).select(
        "administration_id", "t_norm", "dataset_id", "n", "mean_accuracy"
    )


def pooled_timecourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a pooled timecourse per condition; subjects with more trials carry more weight."""
    star = StarSchema.read(spark, data_dir)
    grouped = star.with_condition(star.scored).groupBy(
        "dataset_id", "condition_name", "t_norm"
    )
    return grouped.agg(count("*").alias("n"), avg("score").alias("correct"))


def _with_age_group(df: DataFrame) -> DataFrame:
    return df.withColumn("age_group", age_band(col("age"))).where(
        "age_group IS NOT NULL"
    )


def timecourse_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a pooled timecourse per condition and one-year age group."""
    star = StarSchema.read(spark, data_dir)
    return (
        _with_age_group(star.with_condition(star.timed))
        .groupBy("dataset_id", "condition_name", "age_group", "t_norm")
        .agg(count("score").alias("n_looks"), avg("score").alias("target_pct"))
    )


def timecourse_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a timecourse per target word and one-year age group, pooled across datasets."""
    star = StarSchema.read(spark, data_dir)
    group_keys = ["target_label", "age_group", "t_norm"]
    labelled_looks = _with_age_group(star.with_design(star.timed)).where(
        "target_label IS NOT NULL"
    )
    return (
        count_looks(labelled_looks, *group_keys, "dataset_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_datasets"),
            F.sum("n_looks").alias("n_looks"),
            target_share().alias("target_pct"),
        )
        .withColumnRenamed("target_label", "english_stimulus_label")
    )


def timecourse_by_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timecourses by target and distractor novelty, weighting administrations equally."""
    star = StarSchema.read(spark, data_dir)
    novelty_columns = ("target_novelty", "distractor_novelty")
    looks = star.with_design(star.scored)
    for column in novelty_columns:
        looks = looks.where(col(column).isin(*NOVELTIES))
    group_keys = ["dataset_id", *novelty_columns, "t_norm"]
    looks = star.by_visit_and_time(looks)
    return mean_of_means(looks, group_keys, ["administration_id"], "score", "accuracy")


def subject_timecourse_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute longitudinal timecourses, counting subjects once per age group even if retested."""
    star = StarSchema.read(spark, data_dir)
    group_keys = ["dataset_id", "age_group", "t_norm"]
    age_group = when(col("age") < SECOND_VISIT_AGE_MONTHS, "18-month-olds").otherwise(
        "24-month-olds"
    )
    looks = star.by_visit_and_time(star.scored)
    return (
        star.with_administration(count_looks(looks, "administration_id", "t_norm"))
        .where("subject_id IS NOT NULL")
        .withColumn("age_group", age_group)
        .groupBy(*group_keys, "subject_id")
        .agg(target_share())
        .groupBy(*group_keys)
        .agg(*mean_with_spread("share", "accuracy"))
        .drop("se_accuracy")
    )


def window_accuracy(
    spark: SparkSession, data_dir: str, after_ms: int = RESPONSE_LAG_MS
) -> DataFrame:
    """Average per-administration accuracy after ``after_ms`` by condition and year of age."""
    star = StarSchema.read(spark, data_dir)
    group_keys = ["dataset_id", "condition_name", "age_group"]
    look_counts = count_looks(
        star.scored.where(col("t_norm") > after_ms), "administration_id", "trial_id"
    )
    return (
        _with_age_group(star.with_condition(look_counts))
        .groupBy(*group_keys, "administration_id")
        .agg(target_share())
        .groupBy(*group_keys)
        .agg(count("*").alias("n"), avg("share").alias("mean_accuracy"))
    )


def compute_subject_shares(star: StarSchema) -> DataFrame:
    """Compute each AOI's share of looks per subject and time, with one column per AOI."""
    looks = star.by_visit_and_time(star.timed.where(col("aoi").isin(*AOIS)))
    counts = looks.groupBy("administration_id", "t_norm").agg(
        count("*").alias("n"), *(count_if(col("aoi") == aoi).alias(aoi) for aoi in AOIS)
    )
    return (
        star.with_administration(counts)
        .where("subject_id IS NOT NULL")
        .groupBy("dataset_id", "subject_id", "t_norm")
        .agg(*((F.sum(aoi) / F.sum("n")).alias(aoi) for aoi in AOIS))
    )


def aoi_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each AOI's share of looks across subjects per time; unvisited AOIs count as 0."""
    mean_shares = (
        compute_subject_shares(StarSchema.read(spark, data_dir))
        .groupBy("dataset_id", "t_norm")
        .agg(count("*").alias("n"), *(avg(aoi).alias(aoi) for aoi in AOIS))
    )
    unpivoted = mean_shares.unpivot(
        ["dataset_id", "t_norm", "n"], list(AOIS), "aoi", "mean_share"
    )
    return unpivoted.select("dataset_id", "t_norm", "aoi", "n", "mean_share")
