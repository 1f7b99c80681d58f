"""Sample composition and data coverage for the time-course analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from gazeloom.functions.ages import age_year
from gazeloom.plans.analysis.star import StarSchema

# HyperLogLog sketches with 2 ** 14 registers have a standard error below 1%.
SKETCH_BITS = 14


def sample_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects, visits (distinct subject-age pairs) and trials by dataset and year of age."""
    star = StarSchema.read(spark, data_dir)
    trials_df = star.aoi_timepoints.select("administration_id", "trial_id").distinct()
    visits_df = (
        star.with_administration(trials_df)
        .where("subject_id IS NOT NULL")
        .groupBy("dataset_id", "subject_id", "age")
        .agg(count_distinct("trial_id").alias("trials"))
    )
    return visits_df.groupBy("dataset_id", age_year(col("age")).alias("age_year")).agg(
        count_distinct("subject_id").alias("n_subjects"),
        count("*").alias("n_visits"),
        F.sum("trials").alias("n_trials"),
        F.min("trials").alias("min_trials"),
        F.max("trials").alias("max_trials"),
    )


def approx_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct administrations with a scored look per timepoint, to pick analysis windows.

    Rows with a null ``dataset_id`` are totals across all datasets, computed by merging sketches.
    """
    star = StarSchema.read(spark, data_dir)
    group_cols = ["dataset_id", "t_norm"]
    sketches_df = (
        star.with_administration(star.scored)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_looks"),
            hll_sketch_agg("administration_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches_df.groupingSets([group_cols, ["t_norm"]], *group_cols).agg(
        F.sum("n_looks").alias("n_looks"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_administrations"),
    )
