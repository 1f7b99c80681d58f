"""An incrementally updated catalog of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, max_by, sha2, struct

from gazeloom.operators.joins import key_range_filter, semi_join
from gazeloom.store import NUM_BUCKETS, Layout, UpsertSpec, Store
from gazeloom.streaming.runner import DEFAULT_NUM_BATCHES, process_new_files
from gazeloom.workspace import materialize

CATALOG_SCHEMA = {
    "file_path": "string",
    "file_id": "bigint",
    "study": "string",
    "kind": "string",
    "n_bytes": "bigint",
    "sha256": "string",
    "n_uploads": "bigint",
    "n_contents": "bigint",
}


def _aggregate_by_content_hash(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy("bucket", "file_path", "sha256").agg(
        F.sum("n_uploads").alias("n_uploads"), F.max("version").alias("version")
    )


def stream_file_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain the ``catalog`` table: the latest version of each path, with upload counts.

    Files are hashed map-side, so their contents are never shuffled or stored again. A batch
    looks up and upserts only the paths it contains.
    """
    store = Store.for_job(
        spark, out_dir, "file-catalog", Layout.hashed(buckets, "file_path")
    )
    n_bytes = length("content").cast("bigint").alias("n_bytes")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        uploads = batch_df.select(
            store.bucket_of("file_path"),
            "file_path",
            sha2("content", 256).alias("sha256"),
            lit(1).alias("n_uploads"),
            struct("modified_at", "file_id", "study", "kind", n_bytes).alias("version"),
        )
        incoming = materialize(_aggregate_by_content_hash(uploads))
        stored = store.read("contents", store.parts_of(incoming), like=incoming)
        existing = semi_join(
            stored.where(key_range_filter(incoming, "file_path")),
            incoming,
            ["file_path"],
        )
        contents = _aggregate_by_content_hash(existing.unionByName(incoming))
        path_stats = contents.groupBy("bucket", "file_path").agg(
            F.max("version").alias("current"),
            max_by("sha256", "version").alias("sha256"),
            F.sum("n_uploads").alias("n_uploads"),
            count("*").alias("n_contents"),
        )
        catalog = path_stats.select("*", "current.*").select("bucket", *CATALOG_SCHEMA)
        upsert_specs = {"catalog": UpsertSpec(["file_path"], "catalog")}
        store.upsert({"contents": incoming, "catalog": catalog}, upsert_specs, label)

    process_new_files(store, data_dir, "lab_files", process_batch, batches)
    return store.read("catalog", like=CATALOG_SCHEMA).drop("bucket")
