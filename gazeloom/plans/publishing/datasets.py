"""Export, renumber and upsert whole datasets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from gazeloom import filesystem
from gazeloom.operators.numbering import number_rows, restart_numbers
from gazeloom.operators.reshape import union_by_name
from gazeloom.schemas import COMMON_TABLES, CORE_TABLES, get_primary_key
from gazeloom.sources.tables import read_table, read_tables
from gazeloom.store import Layout, Store
from gazeloom.workspace import materialize

TIMEPOINT_COLUMNS = tuple(COMMON_TABLES["aoi_timepoints"])

# Maps each table without a dataset column to the parent table used to look it up.
DATASET_LOOKUP_TABLES = {"trials": "trial_types", "aoi_timepoints": "administrations"}


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Compute per-dataset metrics for detecting rows, nulls or characters lost in the export."""
    schema = COMMON_TABLES[table_name]
    primary_key = get_primary_key(table_name)
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in schema)
    length_exprs = [
        f"zeroifnull(length({column}))"
        for column in schema
        if schema[column] == "string"
    ]
    return df.groupBy(
        col("dataset").alias("dataset_id"), lit(table_name).alias("table_name")
    ).agg(
        count("*").alias("n_rows"),
        expr(f"sum({null_count_expr}) AS n_nulls"),
        expr(f"sum({' + '.join(length_exprs) or 0}) AS n_chars"),
        F.min(primary_key).alias("min_id"),
        F.max(primary_key).alias("max_id"),
    )


def export_dataset_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the tables as CSV, one folder per dataset, then read them back and profile them.

    Rows without a dataset are written to a separate folder. For consumers without this library, the
    last file in ``manifests`` lists the folders of the latest run, one per line.
    """
    tables = {}
    for name in CORE_TABLES:
        df = read_table(spark, data_dir, name)
        if parent := DATASET_LOOKUP_TABLES.get(name):
            dataset_lookup = read_table(spark, data_dir, parent).select(
                get_primary_key(parent), "dataset_id"
            )
            df = df.join(dataset_lookup, get_primary_key(parent), "left")
        tables[name] = df.select(
            *COMMON_TABLES[name], col("dataset_id").alias("dataset")
        )
    store = Store.for_job(spark, out_dir, "export", Layout("dataset", "csv")).publish(
        tables
    )
    manifest = "".join(f"{folder.path}\n" for folder in store.current())
    filesystem.create_text_file(
        spark, f"{store.root}/manifests/{store.n_commits:010d}.txt", manifest
    )
    return union_by_name(_profile_table(name, store.read(name)) for name in tables)


def number_timepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense zero-based global and per-dataset timepoint ids, independent of partitioning."""
    timepoints, administrations = read_tables(
        spark, data_dir, "aoi_timepoints", "administrations"
    )
    sort_keys = [
        "dataset_id",
        "administration_id",
        "trial_id",
        "t_norm",
        "aoi_timepoint_id",
    ]
    df = timepoints.join(administrations, "administration_id", "left").select(
        *sort_keys
    )
    numbered = number_rows(df, "global_id", sort_keys)
    return restart_numbers(numbered, "local_id", "global_id", ["dataset_id"]).select(
        "aoi_timepoint_id", "dataset_id", "global_id", "local_id"
    )


def _compute_dataset_checksums(
    timepoints: DataFrame, output_column: str, *extra_keys: str
) -> DataFrame:
    """Compute an order-independent checksum per dataset: row count and sum of 64-bit row hashes."""
    null_flags = (isnull(column) for column in TIMEPOINT_COLUMNS)
    row_hash = xxhash64(*TIMEPOINT_COLUMNS, *null_flags).cast("decimal(20, 0)")
    checksum = struct(count("*").alias("n"), F.sum(row_hash).alias("total"))
    return timepoints.groupBy("dataset_id", *extra_keys).agg(
        checksum.alias(output_column)
    )


def upsert_datasets(
    store: Store, batch: DataFrame, dataset_ids: Collection[int] | None = None
) -> list[int]:
    """Upsert a batch of complete datasets into a timepoint store partitioned by dataset.

    New datasets are stored as revision 1 and changed ones are overwritten with their next revision,
    all in one commit. Files of unchanged datasets aren't rewritten, so the upsert is idempotent.
    ``dataset_ids`` lists the datasets that the batch covers, in case some of them have no rows.
    Returns the ids of the datasets that were written.
    """
    dataset_ids = store.parts_of(batch) if dataset_ids is None else dataset_ids
    incoming = batch.select("dataset_id", *TIMEPOINT_COLUMNS)
    existing = store.read(
        "aoi_timepoints", dataset_ids, like=incoming.withColumn("revision", lit(0))
    )
    changed_datasets = materialize(
        _compute_dataset_checksums(incoming, "delivered")
        .join(
            _compute_dataset_checksums(existing, "stored", "revision"),
            "dataset_id",
            "full",
        )
        .where("delivered IS DISTINCT FROM stored")
        .select("dataset_id", (zeroifnull("revision") + 1).alias("revision"))
    )
    changed_ids = store.parts_of(changed_datasets)
    store.publish(
        {"aoi_timepoints": incoming.join(changed_datasets, "dataset_id")},
        replace=changed_ids,
    )
    return sorted(changed_ids)
