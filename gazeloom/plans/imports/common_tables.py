"""Build, write and validate the common tables for a delivery."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from gazeloom.functions.text import image_path
from gazeloom.operators.columns import conform_to_schema
from gazeloom.operators.joins import with_join_hint
from gazeloom.operators.numbering import assign_ids
from gazeloom.operators.reshape import explode_variants
from gazeloom.operators.series import Series
from gazeloom.plans.imports.delivery import (
    SOURCE_TRIAL_KEYS,
    TRIAL_COLUMNS,
    Delivery,
    build_session_delivery,
)
from gazeloom.plans.quality.rules import find_violations
from gazeloom.schemas import COMMON_TABLES, AOI_BOUND_COLUMNS, STEP_MS, get_primary_key
from gazeloom.sources.settings import with_object_metadata, image_lookup_key
from gazeloom.store import Layout, Store
from gazeloom.workspace import materialize

# Natural key of a trial type: trials that match on all of these share a trial_type_id.
TRIAL_TYPE_COLUMNS = (
    "target_image",
    "distractor_image",
    "target_side",
    "condition_name",
    "full_phrase",
    "full_phrase_language",
    "point_of_disambiguation",
    "lab_trial_id",
    *AOI_BOUND_COLUMNS,
)


def dataset_name() -> Column:
    """Return the ``<study>/<family>`` name used by stores partitioned by ``dataset``."""
    return concat_ws("/", "study", "family")


def build_common_tables(
    delivery: Delivery, datasets: DataFrame, dataset_keys: Sequence[str] = ("study",)
) -> dict[str, DataFrame]:
    """Build the common tables for ``datasets``, each identified by the ``dataset_keys`` columns.

    IDs start at 0 within each dataset, in order of first appearance, and ``dataset_id`` is always 0.
    Every table includes ``dataset_keys``. ``trial_sources`` maps IDs to the source session or sheet.
    """
    source_trials = materialize(
        conform_to_schema(delivery.trials, TRIAL_COLUMNS, *dataset_keys)
    )
    # Rebalance so each task holds whole datasets or large chunks of one, reducing the file count.
    trials = materialize(
        _with_ids(source_trials, dataset_keys[0]).hint("rebalance", dataset_keys[0])
    )
    timepoints = _build_timepoints(delivery, trials, dataset_keys)
    if delivery.settings is not None:
        citations = delivery.settings.select("study", "cite", "shortcite")
        datasets = datasets.join(citations, "study", "left")
    tables = {
        "datasets": datasets.selectExpr(
            "*", "study AS lab_dataset_id", "study AS dataset_name"
        ),
        "subjects": _build_first_seen_dimension(trials, "subjects"),
        "administrations": _build_first_seen_dimension(trials, "administrations"),
        "trial_types": _build_first_seen_dimension(trials, "trial_types"),
        "trials": _build_first_seen_dimension(trials, "trials"),
    }
    if delivery.has_positions:
        timepoints = materialize(timepoints)
        tables["aoi_region_sets"] = _build_first_seen_dimension(
            trials, "aoi_region_sets"
        )
        tables["xy_timepoints"] = timepoints.dropna(subset="xy_timepoint_id")

    def conform_table(name: str, df: DataFrame, *extra_columns: str) -> DataFrame:
        return conform_to_schema(
            df.withColumn("dataset_id", lit(0)),
            COMMON_TABLES[name],
            *dataset_keys,
            *extra_columns,
        )

    return {
        **{name: conform_table(name, df) for name, df in tables.items()},
        "stimuli": conform_table(
            "stimuli",
            _build_stimuli(trials, dataset_keys, delivery.settings),
            "inferred",
        ),
        "aoi_timepoints": conform_table("aoi_timepoints", timepoints),
        "trial_sources": trials.select(
            *dataset_keys, "administration_id", "trial_id", *SOURCE_TRIAL_KEYS
        ),
    }


def publish_delivery(store: Store, delivery: Delivery, datasets: DataFrame) -> None:
    """Stage the common tables, validate the staged data, then commit it.

    Lab data always has some quality issues, so violations don't fail the import. Invalid rows are
    written to ``violations``, and each row of ``datasets`` is written with its result to
    ``validation``. These datasets are overwritten; other datasets in the store are unchanged.
    """
    partitioned_by_dataset = store.layout.divide_by == "dataset"
    dataset_columns = {"dataset": dataset_name()} if partitioned_by_dataset else {}
    dataset_keys = [*dataset_columns, "study"]
    keyed_delivery = replace(
        delivery, trials=delivery.trials.withColumns(dataset_columns)
    )
    tables = build_common_tables(keyed_delivery, datasets, dataset_keys)
    if delivery.set_aside is not None:
        tables["set_aside"] = delivery.set_aside.withColumns(dataset_columns)
    draft = store.draft(tables)
    staged_tables = {name: draft.read(name) for name in tables if name in COMMON_TABLES}
    draft.add({"violations": find_violations(staged_tables, dataset_keys)})
    violation_counts = draft.read("violations").groupBy(*dataset_keys).count()
    validation_results = datasets.join(violation_counts, dataset_keys, "left").select(
        *datasets.columns,
        zeroifnull("count").alias("n_violations"),
        col("count").isNull().alias("passed"),
    )
    draft.add({"validation": validation_results}).commit(replace=draft.parts)


def publish_studies(
    delivery: Delivery, sources: DataFrame, out_dir: str | None
) -> None:
    """Publish each study in ``sources`` to its own directory."""
    store = Store.for_job(sources.sparkSession, out_dir, "studies", Layout("study"))
    publish_delivery(store, delivery, sources.select("study").distinct())


def publish_sessions(
    looks: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    out_dir: str | None,
    set_aside: DataFrame | None = None,
) -> DataFrame:
    """Publish the studies in ``sessions`` and return the looks, materialized to avoid recomputation."""
    looks = materialize(looks)
    delivery = build_session_delivery(looks, sessions, orders, set_aside)
    publish_studies(delivery, sessions, out_dir)
    return looks


def _with_ids(source_trials: DataFrame, partition_column: str) -> DataFrame:
    # Subjects without a lab ID can't be matched across visits, so each visit gets a new subject_id.
    anonymous_visit = when(col("lab_subject_id").isNull(), col("visit"))
    has_aoi_bounds = coalesce(*AOI_BOUND_COLUMNS).isNotNull()
    return assign_ids(
        source_trials,
        partition_column,
        SOURCE_TRIAL_KEYS,
        {"position": struct(*SOURCE_TRIAL_KEYS)},
        {"subject_id": struct("lab_subject_id", anonymous_visit)},
        {"administration_id": col("visit")},
        {"target_id": col("target_image"), "distractor_id": col("distractor_image")},
        {"aoi_region_set_id": when(has_aoi_bounds, struct(*AOI_BOUND_COLUMNS))},
        {"trial_type_id": struct(*TRIAL_TYPE_COLUMNS)},
        {"trial_id": struct("trial_order", *TRIAL_TYPE_COLUMNS)},
        mark_new=True,
    )


def _build_first_seen_dimension(trials: DataFrame, table_name: str) -> DataFrame:
    """Build a dimension table from the first trial in which each ID appears."""
    return trials.where(f"new_{get_primary_key(table_name)}")


def _build_stimuli(
    trials: DataFrame, dataset_keys: Sequence[str], settings: DataFrame | None
) -> DataFrame:
    """Build the stimuli table, taking labels and novelty from the study's image metadata.

    Falls back to the image name. ``inferred`` flags novelty values not specified in the metadata.
    """
    role_mappings = (
        {
            "stimulus_id": f"{role}_id",
            "lab_stimulus_id": f"{role}_image",
            "label": f"{role}_label",
        }
        for role in ("target", "distractor")
    )
    label_position = when(col("label").isNotNull(), col("position"))
    images = (
        trials.select(*dataset_keys, "position", explode_variants(*role_mappings))
        .where(col("stimulus_id").isNotNull())
        .groupBy(*dataset_keys, "stimulus_id", "lab_stimulus_id")
        .agg(min_by("label", label_position).alias("label"))
        .withColumn("object", image_lookup_key("lab_stimulus_id"))
    )
    stimulus_columns = {
        "original_stimulus_label": coalesce("label", "object"),
        "english_stimulus_label": coalesce("english_label", "object"),
        "stimulus_novelty": col("novelty"),
        "stimulus_image_path": image_path("lab_stimulus_id"),
        "image_description": col("object"),
        "image_description_source": lit("image path"),
    }
    return (
        with_object_metadata(images, settings)
        .withColumns(stimulus_columns)
        .hint("rebalance", dataset_keys[0])
    )


def _build_timepoints(
    delivery: Delivery, trials: DataFrame, dataset_keys: Sequence[str]
) -> DataFrame:
    """Assign timepoint IDs to the looks; ``xy_timepoint_id`` is null for formats without coordinates.

    Timepoints within a trial are contiguous, so each ID is derived from its time offset and the
    cumulative length of the preceding trials. This avoids sorting the largest table.
    """
    keys = [*dataset_keys, "administration_id", "trial_id"]
    count_exprs = ("n_timepoints", "zeroifnull(n_positions) AS n_positions")
    trial_lengths = trials.selectExpr(
        *keys, *SOURCE_TRIAL_KEYS, "position", "first_t", *count_exprs
    )
    cumulative_lengths = Series.of(trial_lengths, dataset_keys, "position").running_sum(
        aoi_end=col("n_timepoints"), xy_end=col("n_positions")
    )
    value_columns = ["t_norm", "aoi", *(("x", "y") if delivery.has_positions else ())]
    looks = delivery.looks.select(*SOURCE_TRIAL_KEYS, *value_columns)
    step_index = f"(t_norm - first_t) DIV {STEP_MS}"
    trial_offsets = with_join_hint(materialize(cumulative_lengths.rows), hashed=True)
    return looks.join(trial_offsets, list(SOURCE_TRIAL_KEYS), "left").selectExpr(
        *keys,
        *value_columns,
        f"aoi_end - n_timepoints + {step_index} AS aoi_timepoint_id",
        f"xy_end - nullif(n_positions, 0) + {step_index} AS xy_timepoint_id",
    )
