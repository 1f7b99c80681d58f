"""Streaming jobs that clean eye-tracker samples and monitor track loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    hour,
    lit,
    minute,
    second,
    unix_date,
    when,
    zeroifnull,
)

from gazeloom.functions import bitmaps, gaze
from gazeloom.functions.arithmetic import floor_div
from gazeloom.operators.joins import key_range_filter, semi_join
from gazeloom.sources.tables import read_table
from gazeloom.store import Layout, UpsertSpec, Store
from gazeloom.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    process_new_files,
    recorded_month,
)
from gazeloom.workspace import materialize

SECONDS_PER_DAY = 86_400

CLEAN_SAMPLES_SCHEMA = {
    "session_id": "bigint",
    "line_no": "bigint",
    "study": "string",
    "time_us": "bigint",
    "stimulus": "string",
    "x": "double",
    "y": "double",
}
LOSS_WINDOWS_SCHEMA = {
    "session_id": "bigint",
    "window_start": "bigint",
    "n_samples": "bigint",
    "n_lost": "bigint",
    "loss_share": "double",
}


def _with_screen_size(
    samples: DataFrame, batch_df: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Add the study and screen size columns, which are null for unknown sessions.

    The session log is first filtered to the batch's sessions, a set that stays small as the log grows.
    """
    screens = sessions.select("session_id", "study", "screen_w", "screen_h")
    batch_sessions = materialize(
        batch_df.select("session_id").distinct().join(screens, "session_id", "left")
    )
    return samples.join(batch_sessions, "session_id")


def _recorded_epoch_seconds() -> Column:
    """Convert ``recorded_at`` to epoch seconds, treating it as UTC regardless of session time zone."""
    epoch_days = unix_date(col("recorded_at").cast("date")).cast("bigint")
    epoch_minutes = (epoch_days * 24 + hour("recorded_at")) * 60 + minute("recorded_at")
    return epoch_minutes * 60 + second("recorded_at")


def deduplicate_across_batches(
    index: Store, samples: DataFrame, label: str
) -> DataFrame:
    """Drop the samples that already appeared in an earlier batch.

    ``index`` holds bitmaps of the lines seen, partitioned by month. Its rows are tagged with their
    batch label, so a replayed batch ignores its own entries and returns the same result.
    """
    index_keys = ["month", "session_id", "word"]
    lines = samples.select(
        "*", recorded_month(), bitmaps.word_index("line_no").alias("word")
    )
    batch_bitmaps = lines.groupBy(*index_keys).agg(
        bit_or(bitmaps.bit_mask("line_no")).alias("bits")
    )
    batch_bitmaps = materialize(batch_bitmaps.withColumn("batch", lit(label)))
    seen_bitmaps = materialize(
        index.read("lines", index.parts_of(batch_bitmaps), like=batch_bitmaps)
        .where(
            key_range_filter(batch_bitmaps, "session_id", "word")
            & (col("batch") != label)
        )
        .join(batch_bitmaps, index_keys, "left_semi")
        .groupBy(*index_keys)
        .agg(bit_or("bits").alias("seen"))
    )
    if not index.has(label):
        index.publish({"lines": batch_bitmaps}, label, replace=[])
    is_new = ~bitmaps.has(zeroifnull("seen"), "line_no")
    return (
        lines.join(seen_bitmaps, index_keys, "left")
        .where(is_new)
        .select(*samples.columns)
    )


def stream_clean_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Combine both eyes into one gaze position and append new rows to ``samples``, by study.

    Samples whose session is missing from the session log are quarantined unchanged in ``set_aside``.
    """
    store = Store.for_job(spark, out_dir, "clean-samples", Layout("study"))
    dedup_index = store.beside("seen", Layout("month", sort_by="session_id"))
    sessions = read_table(spark, data_dir, "lab_sessions")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        samples = deduplicate_across_batches(
            dedup_index, batch_df.where(gaze.is_sample()), label
        )
        samples = _with_screen_size(samples, batch_df, sessions)
        clean_samples = samples.where("study IS NOT NULL").withColumns(
            gaze.gaze_position()
        )
        tables = {
            "samples": clean_samples.select(*CLEAN_SAMPLES_SCHEMA).distinct(),
            "set_aside": samples.where("study IS NULL")
            .select(*batch_df.columns, "study")
            .distinct(),
        }
        store.publish(tables, label, replace=[])

    process_new_files(store, data_dir, "tracker_samples", process_batch, batches)
    # Empty partition values are read back as null. No known session has a null study, so restore "".
    return store.read("samples", like=CLEAN_SAMPLES_SCHEMA).fillna("", ["study"])


def stream_track_loss(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    window_seconds: int = 10,
) -> DataFrame:
    """Maintain the ``windows`` table: the track loss rate per session and tumbling window.

    Each window's lines are tracked in bitmaps, so duplicate rows don't affect the counts. Windows
    are partitioned by month, so ``window_seconds`` must divide a day evenly. A batch looks up and
    upserts only the windows it affects.
    """
    if SECONDS_PER_DAY % window_seconds:
        raise ValueError(
            f"A day is not a whole number of windows of {window_seconds} s."
        )
    store = Store.for_job(
        spark, out_dir, "track-loss", Layout("month", sort_by="session_id")
    )
    sessions = read_table(spark, data_dir, "lab_sessions")
    window_keys = ["month", "session_id", "window_start"]
    window_start = floor_div(_recorded_epoch_seconds(), window_seconds) * window_seconds
    position = gaze.gaze_position()
    line_mask = bitmaps.bit_mask("line_no")

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*window_keys, "word")
        return grouped.agg(bit_or("seen").alias("seen"), bit_or("lost").alias("lost"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        samples = _with_screen_size(
            batch_df.where(gaze.is_sample()), batch_df, sessions
        )
        incoming = samples.dropna(subset=["screen_w", "screen_h"]).select(
            recorded_month(),
            "session_id",
            window_start.alias("window_start"),
            bitmaps.word_index("line_no").alias("word"),
            line_mask.alias("seen"),
            when((position["x"] + position["y"]).isNull(), line_mask)
            .otherwise(0)
            .alias("lost"),
        )
        incoming = materialize(merge_bitmaps(incoming))
        stored = store.read("marks", store.parts_of(incoming), like=incoming)
        candidates = stored.where(
            key_range_filter(incoming, "session_id", "window_start")
        )
        existing = semi_join(candidates, incoming, window_keys)
        updated_windows = (
            merge_bitmaps(existing.unionByName(incoming))
            .groupBy(*window_keys)
            .agg(
                F.sum(bit_count("seen")).alias("n_samples"),
                F.sum(bit_count("lost")).alias("n_lost"),
            )
            .withColumn("loss_share", col("n_lost") / col("n_samples"))
        )
        upsert_specs = {"windows": UpsertSpec(window_keys, "windows")}
        store.upsert(
            {"marks": incoming, "windows": updated_windows}, upsert_specs, label
        )

    process_new_files(store, data_dir, "tracker_samples", process_batch, batches)
    return store.read("windows", like=LOSS_WINDOWS_SCHEMA).drop("month")
