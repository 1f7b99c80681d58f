"""Read a table as a file stream and process each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc

from gazeloom import filesystem
from gazeloom.sources.tables import read_table, table_path
from gazeloom.store import Store
from gazeloom.workspace import releases_intermediates

# Target number of micro-batches per table. Large tables use more, to limit the work lost on failure.
DEFAULT_NUM_BATCHES = 3
_MAX_FILES_PER_BATCH = 2000

# A single-file table is split into this many files per batch.
_SPLITS_PER_BATCH = 2


def recorded_month() -> Column:
    """Truncate ``recorded_at`` to the start of the month. Duplicates of a sample share this value."""
    return trunc(col("recorded_at").cast("date"), "month").alias("month")


def process_new_files(
    store: Store,
    data_dir: str,
    table: str,
    process_batch: Callable[[DataFrame, str], None],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Call ``process_batch(batch_df, label)`` for the table's files not yet ingested into ``store``.

    ``process_batch`` must commit to the store under that label as its last step; labels sort in
    batch order. The streaming checkpoint is kept under the store's root, so a later call resumes
    with the files that have arrived since.
    """
    spark = store.spark
    schema = read_table(spark, data_dir, table).schema
    source_dir = _prepare_source_dir(
        store, data_dir, table, num_batches * _SPLITS_PER_BATCH
    )
    num_files = filesystem.count_files(spark, source_dir)
    files_per_batch = min(num_files // num_batches or 1, _MAX_FILES_PER_BATCH)
    # Spark would otherwise ignore a file that is over a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    @releases_intermediates
    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id:010d}"
        if not store.has(label):
            process_batch(batch_df, label)

    writer = stream.writeStream.foreachBatch(process_batch_once).trigger(
        availableNow=True
    )
    writer.option(
        "checkpointLocation", f"{store.root}/_progress"
    ).start().awaitTermination()


def _prepare_source_dir(
    store: Store, data_dir: str, table: str, num_splits: int
) -> str:
    """Return the source directory. A single file can't be streamed, so split it once, in row order."""
    path = table_path(data_dir, table)
    if filesystem.is_folder(store.spark, path):
        return path
    landing = store.beside("arrivals")
    if not landing.has(table):
        df = read_table(store.spark, data_dir, table)
        landing.publish(
            {table: df.repartitionByRange(num_splits, "_metadata.row_index")}, table
        )
    paths = [folder.path for folder in landing.current()]
    return f"{landing.root}/{paths[0]}" if paths else landing.root
