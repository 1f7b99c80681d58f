"""Incremental trial segmentation for in-progress recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from gazeloom.functions import bitmaps, gaze
from gazeloom.operators.joins import key_range_filter, semi_join
from gazeloom.operators.pieces import build_line_segments
from gazeloom.operators.reshape import union_by_name
from gazeloom.operators.series import Series
from gazeloom.store import NUM_BUCKETS, Layout, UpsertSpec, Store
from gazeloom.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    process_new_files,
    recorded_month,
)
from gazeloom.workspace import materialize

WORD = ["session_id", "word"]
TRIALS_SCHEMA = {
    "session_id": "bigint",
    "trial_order": "int",
    "stimulus": "string",
    "first_line": "bigint",
    "last_line": "bigint",
    "n_samples": "bigint",
    "duration_us": "bigint",
}
# The subset of segment columns needed to locate a segment's lines in the archive.
SEGMENT_MONTHS_SCHEMA = {
    "session_id": "bigint",
    "word": "bigint",
    "first_month": "date",
    "last_month": "date",
}


def _build_segments(lines: DataFrame) -> DataFrame:
    return build_line_segments(
        lines,
        ["bucket", "session_id"],
        ["stimulus"],
        F.min("time_us").alias("start_us"),
        F.max("time_us").alias("end_us"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def _merge_segments_into_trials(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments with the same stimulus into trials."""
    runs = (
        Series.of(segments, ["session_id"], "first_line")
        .number_runs("run", "stimulus")
        .rows
    )
    trial_order = col("run").cast("int").alias("trial_order")
    return runs.groupBy("bucket", "session_id", trial_order, "stimulus").agg(
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.sum("n_lines").alias("n_samples"),
        (F.max("end_us") - F.min("start_us")).alias("duration_us"),
    )


def stream_trial_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain the ``trials`` table: one row per consecutive run of a stimulus in a recording.

    A late-arriving row can split a trial in two, so lines are archived by month. A batch recomputes
    only the 64-line bitmap words it affects and reuses stored segments for the rest of the
    recording. Other recordings are neither read nor written.
    """
    store = Store.for_job(
        spark, out_dir, "trial-segments", Layout.hashed(buckets, "session_id")
    )
    archive = store.beside("lines", Layout("month", sort_by="session_id"))
    upsert_specs = {
        "pieces": UpsertSpec(WORD, "pieces"),
        "trials": UpsertSpec(["session_id"], "trials"),
    }

    def process_batch(batch_df: DataFrame, label: str) -> None:
        incoming = batch_df.where(
            gaze.is_trial_sample() & col("time_us").isNotNull()
        ).select(
            store.bucket_of("session_id"),
            recorded_month(),
            "session_id",
            bitmaps.word_index("line_no").alias("word"),
            "line_no",
            "time_us",
            "stimulus",
        )
        if not archive.has(label):
            archive.publish({"lines": incoming}, label, replace=[])
        batch_keys = materialize(incoming.select("bucket", "month", *WORD).distinct())
        stored = store.read(
            "pieces", store.parts_of(batch_keys), like=SEGMENT_MONTHS_SCHEMA
        )
        candidates = stored.where(key_range_filter(batch_keys, "session_id"))
        existing = materialize(semi_join(candidates, batch_keys, ["session_id"]))
        segment_months = explode(
            expr("sequence(first_month, last_month, INTERVAL 1 MONTH)")
        )
        stale_segments = semi_join(existing, batch_keys, WORD)
        months = batch_keys.select("month").union(stale_segments.select(segment_months))
        lines = archive.read("lines", archive.parts_of(months)).where(
            key_range_filter(batch_keys, *WORD)
        )
        recomputed = _build_segments(semi_join(lines, batch_keys, WORD))
        segments = materialize(
            union_by_name([recomputed, existing.join(batch_keys, WORD, "left_anti")])
        )
        store.upsert(
            {"pieces": recomputed, "trials": _merge_segments_into_trials(segments)},
            upsert_specs,
            label,
        )

    process_new_files(store, data_dir, "tracker_samples", process_batch, batches)
    return store.read("trials", like=TRIALS_SCHEMA).drop("bucket")
