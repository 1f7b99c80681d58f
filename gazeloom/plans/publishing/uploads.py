"""Incremental upserts into the samples table as labs re-upload their tracker files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from gazeloom.functions.gaze import is_sample
from gazeloom.operators.aggregates import last_per_key
from gazeloom.operators.joins import key_range_filter
from gazeloom.plans.uploads.tracker_text import parse_tracker_rows
from gazeloom.sources.files import read_uploads
from gazeloom.store import NUM_BUCKETS, Layout, UpsertSpec, Store
from gazeloom.workspace import materialize, releases_intermediates

SAMPLES_SCHEMA = {
    "file_path": "string",
    "line_no": "bigint",
    "file_id": "bigint",
    "time_us": "bigint",
    "stimulus": "string",
}
VERSION_COLUMNS = ("modified_at", "file_id")


def merge_tracker_files(store: Store, files: DataFrame) -> None:
    """Upsert files that are newer than the stored version of their path into ``samples``.

    The ``versions`` table tracks loaded files, so stale or duplicate files are skipped without
    being parsed. A new version replaces all rows for its path, even if it contains no samples.
    Existing data is not rewritten; ``Store.compact`` drops the superseded rows.
    """
    incoming = files.select("file_path", store.bucket_of("file_path"), *VERSION_COLUMNS)
    incoming = materialize(last_per_key(incoming, ["file_path"], VERSION_COLUMNS))
    existing = store.read("versions", store.parts_of(incoming), like=incoming)
    existing = existing.where(key_range_filter(incoming, "file_path"))
    existing = existing.select("file_path", struct(*VERSION_COLUMNS).alias("loaded"))
    is_newer = col("loaded").isNull() | (struct(*VERSION_COLUMNS) > col("loaded"))
    new_versions = materialize(
        incoming.join(existing, "file_path", "left").where(is_newer)
    )
    files_to_load = files.join(new_versions.select("file_id", "bucket"), "file_id")
    samples = parse_tracker_rows(files_to_load, "file_path", "bucket").where(
        is_sample()
    )
    tables = {
        "samples": samples.select(*SAMPLES_SCHEMA, "bucket"),
        "versions": new_versions.drop("loaded"),
    }
    store.upsert(tables, dict.fromkeys(tables, UpsertSpec(["file_path"], "versions")))


@releases_intermediates
def upsert_tracker_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 2,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert tracker files into the samples table in batches, in arrival order."""
    store = Store.for_job(
        spark, out_dir, "current-samples", Layout.hashed(buckets, "file_path")
    )
    files = read_uploads(spark, data_dir, "tracker_text")
    min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    if min_id is not None:
        batch_size = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, batch_size):
            batch = files.where(
                col("file_id").between(start, min(start + batch_size - 1, max_id))
            )
            merge_tracker_files(store, batch)
    return store.read("samples", like=SAMPLES_SCHEMA).drop("bucket")
