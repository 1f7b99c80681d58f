"""Star schema over the timepoint fact table and its dimension tables.

The tables may not have been validated yet, so trial type and target attributes are set to null
unless they belong to the same dataset as the administration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from gazeloom.functions.arithmetic import nan_to_null
from gazeloom.functions.recode import look_score
from gazeloom.operators.columns import with_prefix
from gazeloom.operators.partitions import repartition_by_row_count
from gazeloom.schemas import CORE_TABLES
from gazeloom.sources.tables import read_table


@dataclass(frozen=True)
class StarSchema:
    """The five core analysis tables, with helpers for joining them."""

    administrations: DataFrame
    stimuli: DataFrame
    trial_types: DataFrame
    trials: DataFrame
    aoi_timepoints: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Read the core tables from ``data_dir``."""
        return cls(**{name: read_table(spark, data_dir, name) for name in CORE_TABLES})

    @property
    def timed(self) -> DataFrame:
        """Timepoints with a non-null ``t_norm``, with a ``score`` column added."""
        timepoints = self.aoi_timepoints.where(col("t_norm").isNotNull())
        return timepoints.withColumn("score", look_score("aoi"))

    @property
    def scored(self) -> DataFrame:
        """The rows of ``timed`` whose AOI is the target or the distractor."""
        return self.timed.where(col("aoi").isin("target", "distractor"))

    def by_visit_and_time(self, timepoints: DataFrame) -> DataFrame:
        """Repartition timepoints by administration and time to bound task size when grouping.

        There are nearly as many groups as rows, and each task holds all of its groups in memory.
        """
        partition_keys = ["administration_id", "t_norm"]
        return repartition_by_row_count(
            timepoints, partition_keys, self.aoi_timepoints.count()
        )

    def with_administration(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the dataset, subject and age of each row's administration."""
        age = nan_to_null("age").alias("age")
        administrations = self.administrations.select(
            "administration_id", "dataset_id", "subject_id", age
        )
        return df.join(administrations, "administration_id", how)

    def with_condition(self, df: DataFrame) -> DataFrame:
        """Add administration and condition columns; drop rows with no matching administration."""
        conditions = self._typed_trials().select(
            "trial_id", "type_dataset_id", "condition_name"
        )
        joined = self.with_administration(df.join(conditions, "trial_id", "left"))
        return joined.withColumn(
            "condition_name", _if_same_dataset("condition_name", "type")
        )

    def with_design(self, df: DataFrame) -> DataFrame:
        """Left join the administration, trial, trial type, target and distractor attributes."""
        stimuli = self.stimuli.select(
            col("stimulus_id").alias("id"),
            "dataset_id",
            col("english_stimulus_label").alias("label"),
            col("stimulus_novelty").alias("novelty"),
        )
        designs = (
            self._typed_trials()
            .join(with_prefix(stimuli, "target_"), "target_id", "left")
            .join(with_prefix(stimuli, "distractor_"), "distractor_id", "left")
        )
        type_columns = (
            "condition_name",
            "target_side",
            "distractor_label",
            "distractor_novelty",
        )
        target_columns = ("target_label", "target_novelty")
        return self.with_administration(
            df.join(designs, "trial_id", "left"), "left"
        ).withColumns(
            {
                **{name: _if_same_dataset(name, "type") for name in type_columns},
                **{
                    name: _if_same_dataset(name, "type", "target")
                    for name in target_columns
                },
            }
        )

    def _typed_trials(self) -> DataFrame:
        trial_types = self.trial_types.withColumnRenamed(
            "dataset_id", "type_dataset_id"
        )
        return self.trials.join(trial_types, "trial_type_id", "left")


def _if_same_dataset(column: str, *prefixes: str) -> Column:
    same_dataset = " AND ".join(
        f"{prefix}_dataset_id = dataset_id" for prefix in prefixes
    )
    return when(expr(same_dataset), col(column))


def count_looks(timepoints: DataFrame, *keys: str) -> DataFrame:
    """Count scored looks (``n_looks``) and target looks (``n_target``) per key."""
    return timepoints.groupBy(*keys).agg(
        count("score").alias("n_looks"), F.sum("score").alias("n_target")
    )


def target_share() -> Column:
    """Return an aggregate expression for the target ``share`` of ``count_looks`` output."""
    return try_divide(F.sum("n_target"), F.sum("n_looks")).alias("share")


def denormalize_timepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every timepoint to its administration, trial and stimulus attributes."""
    star = StarSchema.read(spark, data_dir)
    return star.with_design(star.aoi_timepoints).select(
        "aoi_timepoint_id",
        "administration_id",
        "trial_id",
        "t_norm",
        "aoi",
        look_score("aoi").alias("score"),
        "dataset_id",
        "subject_id",
        "age",
        "trial_order",
        "condition_name",
        "target_side",
        "target_label",
        "target_novelty",
        "distractor_label",
        "distractor_novelty",
    )
