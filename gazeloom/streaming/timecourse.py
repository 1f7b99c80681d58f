"""Accuracy curves that are updated incrementally from a stream of timepoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, zeroifnull

from gazeloom.functions.recode import look_score
from gazeloom.operators.joins import key_range_filter, semi_join
from gazeloom.plans.analysis.star import count_looks
from gazeloom.sources.tables import read_table
from gazeloom.store import Layout, Store
from gazeloom.streaming.runner import DEFAULT_NUM_BATCHES, process_new_files
from gazeloom.workspace import materialize

CURVES_SCHEMA = {
    "dataset_id": "bigint",
    "t_norm": "int",
    "n": "bigint",
    "n_looks": "bigint",
    "accuracy": "double",
}
POINT_KEYS = ("dataset_id", "t_norm")
ADMINISTRATION_POINT_KEYS = (*POINT_KEYS, "administration_id")


def _target_proportion(n_target: Column, n_looks: Column) -> Column:
    """Return the proportion of target looks as a decimal, so it can be retracted exactly from a sum."""
    return zeroifnull(try_divide(n_target, n_looks).cast("decimal(16, 15)"))


def _compute_curve_deltas(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the deltas to each curve point from the incoming and stored look counts."""
    existing = (
        semi_join(stored, incoming, ["administration_id"])
        .groupBy(*ADMINISTRATION_POINT_KEYS)
        .agg(F.sum("n_looks").alias("had_looks"), F.sum("n_target").alias("had_target"))
    )
    prev_looks = zeroifnull("had_looks")
    prev_target = zeroifnull("had_target")
    proportion = _target_proportion(
        prev_target + col("n_target"), prev_looks + col("n_looks")
    )
    return incoming.join(existing, list(ADMINISTRATION_POINT_KEYS), "left").select(
        *POINT_KEYS,
        (prev_looks == 0).cast("bigint").alias("n"),
        "n_looks",
        (proportion - _target_proportion(prev_target, prev_looks))
        .cast("decimal(38, 15)")
        .alias("share_sum"),
    )


def stream_timecourse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain the ``curves`` table: each dataset's mean accuracy across administrations.

    A batch appends its look counts and applies the change in target proportions to each curve point.
    Stored counts are never rewritten, and only those for the batch's administrations are looked up.
    """
    layout = Layout("dataset_id", sort_by="administration_id")
    store = Store.for_job(spark, out_dir, "live-timecourse", layout)
    administrations = read_table(spark, data_dir, "administrations")
    dataset_lookup = administrations.select("administration_id", "dataset_id")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        scored = batch_df.withColumn("score", look_score("aoi")).dropna(
            subset=["t_norm", "score"]
        )
        incoming = count_looks(scored, "administration_id", "t_norm").join(
            dataset_lookup, "administration_id"
        )
        incoming = materialize(incoming)
        partitions = store.parts_of(incoming)
        stored = store.read("tallies", partitions, like=incoming)
        deltas = _compute_curve_deltas(
            incoming, stored.where(key_range_filter(incoming, "administration_id"))
        )
        curves = (
            deltas.unionByName(
                store.read("curves", partitions, like=deltas).drop("accuracy")
            )
            .groupBy(*POINT_KEYS)
            .agg(*(F.sum(name).alias(name) for name in ("n", "n_looks", "share_sum")))
            .withColumn("accuracy", col("share_sum").cast("double") / col("n"))
        )
        store.publish(
            {"tallies": incoming, "curves": curves},
            label,
            partitions,
            append_to=["tallies"],
        )

    process_new_files(store, data_dir, "aoi_timepoints", process_batch, batches)
    return store.read("curves", like=CURVES_SCHEMA).drop("share_sum")
