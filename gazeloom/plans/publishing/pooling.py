"""Pool studies with their own zero-based ids into one set of tables with globally unique ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from gazeloom.operators.aggregates import first_per_key
from gazeloom.operators.columns import conform_to_schema
from gazeloom.operators.numbering import number_rows
from gazeloom.operators.reshape import union_by_name
from gazeloom.plans.quality.rules import (
    publish_validated,
    references_of,
    get_applicable_rules,
)
from gazeloom.schemas import COMMON_TABLES, get_primary_key
from gazeloom.session import run_concurrently
from gazeloom.sources.study_folders import (
    STUDY_FILE_KEYS,
    read_study_files,
    parse_study_records,
    typed_values,
)
from gazeloom.sources.tables import table_path
from gazeloom.store import Store
from gazeloom.workspace import materialize, releases_intermediates

# The column used as the human-readable row label for each table.
LABEL_COLUMNS = {
    "datasets": "cite",
    "subjects": "lab_subject_id",
    "stimuli": "image_description",
    "trial_types": "full_phrase",
    "aoi_timepoints": "aoi",
}
# Schema of the overview of pooled rows.
POOLED_ROW_SCHEMA = {
    "table_name": "string",
    "pooled_id": "bigint",
    "folder": "string",
    "local_id": "bigint",
    "dataset_id": "bigint",
    "subject_id": "bigint",
    "administration_id": "bigint",
    "trial_id": "bigint",
    "trial_type_id": "bigint",
    "aoi_region_set_id": "bigint",
    "target_id": "bigint",
    "distractor_id": "bigint",
    "label": "string",
    "t_norm": "bigint",
    "x": "double",
    "y": "double",
}


def build_pooled_tables(store: Store) -> dict[str, DataFrame]:
    """Build the common tables for all datasets in a store, with ids unique across the store.

    Each dataset's primary and foreign keys are offset by the row counts of the preceding datasets,
    which avoids a sort. If the store has a catalog, it supplies the dataset names and ids.
    """
    partition_column = store.layout.divide_by
    catalog_store = store.beside("catalog")
    tables = {
        name: store.read(name, like={**schema, partition_column: "string"})
        for name, schema in COMMON_TABLES.items()
    }
    dataset_metadata = tables.pop("datasets").drop("dataset_id")
    if catalog_store.tables:
        dataset_ids = catalog_store.read("catalog").select(
            partition_column, "dataset_id"
        )
        datasets = dataset_ids.join(dataset_metadata, partition_column, "left")
    else:
        datasets = number_rows(dataset_metadata, "dataset_id", [partition_column])
    row_counts = union_by_name(
        df.select(partition_column, lit(name).alias("name"))
        for name, df in tables.items()
    )
    row_counts = (
        row_counts.groupBy(partition_column, "name")
        .count()
        .join(datasets, partition_column)
    )
    # Each window partition holds only one row per dataset.
    table_window = Window.partitionBy("name").orderBy("dataset_id")
    n_preceding_rows = F.sum("count").over(table_window) - col("count")
    offsets = row_counts.withColumn("shift", n_preceding_rows).groupBy(
        partition_column, expr("dataset_id AS datasets")
    )
    offsets = materialize(offsets.pivot("name", list(tables)).max("shift"))

    def apply_id_offsets(name: str) -> DataFrame:
        id_columns = {
            rule.column: col(rule.column) + col(rule.parent or name)
            for rule in get_applicable_rules(COMMON_TABLES)
            if rule.table == name and rule.holds_ids
        }
        return tables[name].join(offsets, partition_column).withColumns(id_columns)

    pooled_tables = {
        "datasets": datasets,
        **{name: apply_id_offsets(name) for name in tables},
    }
    return {
        name: conform_to_schema(df, COMMON_TABLES[name])
        for name, df in pooled_tables.items()
    }


@releases_intermediates
def write_pooled_tables(spark: SparkSession, store_dir: str, data_dir: str) -> None:
    """Pool the studies imported into ``store_dir`` and write the tables to a new ``data_dir``."""
    tables = build_pooled_tables(Store(spark, store_dir))
    run_concurrently(
        spark,
        lambda name: tables[name].write.parquet(table_path(data_dir, name)),
        tables,
    )


def _remap_ids(records: DataFrame, id_mapping: DataFrame, table_name: str) -> DataFrame:
    """Select one table's numbered records and remap its primary and foreign keys to pooled ids."""
    columns = {
        **typed_values(table_name),
        get_primary_key(table_name): col("pooled_id"),
    }
    df = records.where(col("table_name") == table_name).withColumns(columns)
    for rule in references_of(table_name):
        parent_ids = id_mapping.where(col("table_name") == rule.parent)
        lookup = parent_ids.selectExpr(
            "folder", f"local_id AS {rule.column}", "pooled_id AS found"
        )
        df = df.join(lookup, ["folder", rule.column], "left")
        df = df.drop(rule.column).withColumnRenamed("found", rule.column)
    return df.select(*COMMON_TABLES[table_name], "folder", "local_id")


def _build_overview(table_name: str, df: DataFrame) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {
            get_primary_key(table_name): "pooled_id",
            LABEL_COLUMNS.get(table_name, ""): "label",
        }
    )
    return conform_to_schema(
        renamed.withColumn("table_name", lit(table_name)), POOLED_ROW_SCHEMA
    )


@releases_intermediates
def pool_studies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the study folders into common tables and return each row's local and pooled id.

    Rows are numbered by folder and local id, with no deduplication across folders. A foreign key
    with no match in its folder becomes null and is therefore reported in ``violations``. Records
    whose key is missing or duplicates an earlier record's are quarantined in ``set_aside``.
    """
    records = materialize(parse_study_records(read_study_files(spark, data_dir)))
    record_keys = [*STUDY_FILE_KEYS, "local_id"]
    deduplicated = first_per_key(
        records.dropna(subset="local_id"), record_keys, ["line_no"]
    )
    numbered = number_rows(
        deduplicated, "pooled_id", ["folder", "local_id"], ["table_name"]
    )
    parent_tables = {
        rule.parent for table in COMMON_TABLES for rule in references_of(table)
    }
    id_mapping = materialize(
        numbered.where(col("table_name").isin(*parent_tables)).select(
            *record_keys, "pooled_id"
        )
    )
    tables = {name: _remap_ids(numbered, id_mapping, name) for name in COMMON_TABLES}

    key_counts = records.groupBy(*record_keys).agg(
        F.min("line_no").alias("first_line"), count("*").alias("n")
    )
    duplicate_keys = materialize(key_counts.where("n > 1").drop("n"))
    rejection_reason = when(isnull("local_id"), "no key").when(
        expr("line_no > first_line"), "repeated"
    )
    flagged_records = records.join(duplicate_keys, record_keys, "left").withColumn(
        "reason", rejection_reason
    )
    tables["set_aside"] = flagged_records.dropna(subset="reason").drop("first_line")
    store = publish_validated(Store.for_job(spark, out_dir, "pooled-studies"), tables)
    return union_by_name(
        _build_overview(name, store.read(name)) for name in COMMON_TABLES
    )
