"""Entry points for importing and reporting on all studies across all raw formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
    xxhash64,
)

from gazeloom.functions.recode import look_score
from gazeloom.operators.aggregates import mean_with_spread
from gazeloom.operators.joins import join_null_safe
from gazeloom.operators.numbering import number_rows
from gazeloom.plans.imports.common_tables import dataset_name, publish_delivery
from gazeloom.plans.imports.delivery import Delivery
from gazeloom.plans.imports.families import SESSION_FAMILIES, build_families_delivery
from gazeloom.plans.imports.sheets import SHEET_FAMILY, build_sheet_delivery
from gazeloom.plans.publishing.pooling import build_pooled_tables
from gazeloom.plans.quality.rules import publish_validated
from gazeloom.session import run_concurrently
from gazeloom.sources.logs import filter_by_family
from gazeloom.sources.sheets import LAST_FRAME_MS, read_sheets
from gazeloom.sources.tables import read_table, read_tables
from gazeloom.store import Layout, Store
from gazeloom.workspace import materialize, new_checkpoint_path, releases_intermediates

# Maps each format family to its raw source table.
RAW_TABLE_BY_FAMILY = {
    **{family: table for family, (table, _) in SESSION_FAMILIES.items()},
    SHEET_FAMILY: "coding_sheets",
}


@releases_intermediates
def import_all_studies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Import all studies, or only ``study``, and return the stored counts for each dataset.

    A dataset is one study in one format and is stored by name. Its id can change when studies are
    added, so it is kept in a separate ``catalog`` next to the store. Datasets from the same raw
    table are published together after validation. Reruns with the same ``out_dir`` are incremental:
    only datasets whose input has changed are imported, unless ``force`` is set.
    """
    store = Store.for_job(spark, out_dir, "datasets", Layout("dataset"))
    catalog_store = store.beside("catalog").publish(
        {"catalog": build_dataset_catalog(spark, data_dir)}
    )
    catalog = catalog_store.read("catalog")
    if study is not None:
        catalog = catalog.where(col("study") == study)
    completed = store.read("validation", like=catalog).where(lit(not force))
    pending = materialize(
        catalog.join(completed, ["dataset", "fingerprint"], "left_anti")
    )
    pending_families = (
        filter_by_family(pending, *RAW_TABLE_BY_FAMILY)
        .select("family")
        .distinct()
        .collect()
    )

    @releases_intermediates
    def import_table(table: str) -> None:
        families = [
            row.family
            for row in pending_families
            if RAW_TABLE_BY_FAMILY[row.family] == table
        ]
        datasets = filter_by_family(pending, *families).drop("dataset_id")
        publish_delivery(store, _build_delivery(data_dir, families, datasets), datasets)

    run_concurrently(
        spark,
        import_table,
        {RAW_TABLE_BY_FAMILY[row.family] for row in pending_families},
    )
    return _with_stored_counts(store, catalog)


def _compute_content_digest(df: DataFrame, output_column: str, *keys: str) -> DataFrame:
    """Compute a content hash per key to detect inserted, deleted or updated rows."""
    digest = xxhash64(count("*"), F.sum(F.hash(*df.columns)))
    return df.groupBy(*keys).agg(digest.alias(output_column))


def build_dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog, with one row and ``dataset_id`` per study and raw format.

    ``n_sources`` counts the dataset's sessions or sheets. The ``fingerprint`` covers every input
    to an import: log entries, recorded rows and trial lists.
    """
    sessions, orders, sheets = read_tables(
        spark, data_dir, "lab_sessions", "trial_orders", "coding_sheets"
    )
    session_sources = sessions.drop("notes").join(
        _compute_content_digest(orders, "listed", "order_id"), "order_id", "left"
    )
    for table in sorted({table for table, _ in SESSION_FAMILIES.values()}):
        recording_digests = _compute_content_digest(
            read_table(spark, data_dir, table), table, "session_id"
        )
        session_sources = session_sources.join(recording_digests, "session_id", "left")
    sheet_sources = _compute_content_digest(
        sheets, "coded", "study", "sheet_id"
    ).withColumn("family", lit(SHEET_FAMILY))

    def hash_sources(sources: DataFrame) -> DataFrame:
        return sources.select(
            "study", "family", xxhash64(*sources.columns).alias("digest")
        )

    datasets = (
        hash_sources(session_sources)
        .unionByName(hash_sources(sheet_sources))
        .groupBy("study", "family", dataset_name().alias("dataset"))
        .agg(count("*").alias("n_sources"), bit_xor("digest").alias("fingerprint"))
    )
    return number_rows(datasets, "dataset_id", ["study", "family"])


def _build_delivery(
    data_dir: str, families: Sequence[str], datasets: DataFrame
) -> Delivery:
    spark = datasets.sparkSession
    if SHEET_FAMILY in families:
        sheets = read_sheets(spark, data_dir).join(datasets, "study", "left_semi")
        return build_sheet_delivery(sheets, last_frame_ms=LAST_FRAME_MS)
    all_sessions = read_table(spark, data_dir, "lab_sessions").drop("notes")
    sessions = materialize(
        all_sessions.join(datasets, ["study", "family"], "left_semi")
    )
    return build_families_delivery(data_dir, sessions, families)


def _with_stored_counts(store: Store, catalog: DataFrame) -> DataFrame:
    """Add each dataset's stored source and timepoint counts to the catalog."""
    fallback_schema = {"dataset": "string", "source_id": "bigint"}
    sources = store.read("trial_sources", like=fallback_schema).groupBy("dataset")
    timepoints = store.read("aoi_timepoints", like=fallback_schema).groupBy("dataset")
    source_counts = sources.agg(count_distinct("source_id").alias("n_imported"))
    return (
        catalog.join(source_counts, "dataset", "left")
        .join(timepoints.agg(count("*").alias("n_timepoints")), "dataset", "left")
        .fillna(0, ["n_imported", "n_timepoints"])
        .select(
            "study", "family", "dataset_id", "n_sources", "n_imported", "n_timepoints"
        )
    )


def _look_score_by_family() -> Column:
    """Score looks, counting central gaze as 0 in message studies, which score by screen half."""
    is_central_gaze = (col("family") == "messages") & (col("aoi") == "other")
    return when(is_central_gaze, 0).otherwise(look_score("aoi"))


@releases_intermediates
def report_all_studies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import and pool all studies, then return per-dataset and overall accuracy timecourses.

    Imports are written to the store at ``out_dir`` and validated pooled tables to the sibling
    ``pooled`` store. Administrations are weighted equally, and timepoints covered by at most a
    third of them are dropped. The overall timecourse has a null ``dataset_id``.
    """
    out_dir = out_dir or new_checkpoint_path(spark, "datasets")
    import_all_studies(spark, data_dir, out_dir)
    import_store = Store(spark, out_dir, Layout("dataset"))
    pooled_store = publish_validated(
        import_store.beside("pooled"), build_pooled_tables(import_store)
    )
    datasets = (
        import_store.beside("catalog")
        .read("catalog")
        .select("dataset_id", "study", "family")
    )
    administrations = pooled_store.read("administrations").join(datasets, "dataset_id")
    administrations = materialize(
        administrations.select("administration_id", "dataset_id", "family")
    )
    rollup_dataset_id = explode(array("dataset_id", lit(None))).alias("dataset_id")
    timecourses = (
        pooled_store.read("aoi_timepoints")
        .join(administrations, "administration_id", "left")
        .groupBy("dataset_id", "administration_id", "t_norm")
        .agg(avg(_look_score_by_family()).alias("share"))
        .select(rollup_dataset_id, "t_norm", "share")
        .groupBy("dataset_id", "t_norm")
        .agg(*mean_with_spread("share", "accuracy"))
    )
    administration_counts = (
        administrations.select(rollup_dataset_id).groupBy("dataset_id").count()
    )
    dataset_metadata = administration_counts.join(datasets, "dataset_id", "left")
    return (
        join_null_safe(timecourses, dataset_metadata, ["dataset_id"])
        .where("3 * n > count")
        .selectExpr(
            "dataset_id",
            "bigint(t_norm) AS t_norm",
            "study",
            "family",
            "n",
            "count AS n_administrations",
            "accuracy",
            "se_accuracy",
        )
    )
