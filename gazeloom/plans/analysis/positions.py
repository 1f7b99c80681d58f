"""Gaze position heat maps, and AOI relabelling after bounding boxes change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor

from gazeloom.functions.arithmetic import floor_div, nan_to_null
from gazeloom.functions.gaze import classify_region_aoi
from gazeloom.operators.joins import join_null_safe
from gazeloom.operators.numbering import number_rows
from gazeloom.plans.quality.rules import publish_validated
from gazeloom.schemas import AOI_BOUND_COLUMNS
from gazeloom.sources.tables import read_tables
from gazeloom.store import Store
from gazeloom.workspace import materialize, releases_intermediates


def map_gaze_positions(
    spark: SparkSession, data_dir: str, cell_pixels: int = 40
) -> DataFrame:
    """Build an on-screen gaze heat map per dataset and region set, for checking AOI bounds.

    Each square grid cell has a position count, a distinct administration count and its share of
    the heat map's positions.
    """
    positions, administrations, trials, trial_types = read_tables(
        spark, data_dir, "xy_timepoints", "administrations", "trials", "trial_types"
    )

    def is_on_screen(axis: str) -> Column:
        return (col(axis) >= 0) & (col(axis) < nan_to_null(f"monitor_size_{axis}"))

    def bin_coordinate(axis: str) -> Column:
        return (floor_div(floor(axis), cell_pixels) * cell_pixels).alias(f"cell_{axis}")

    monitor_sizes = administrations.select(
        "administration_id", "dataset_id", "monitor_size_x", "monitor_size_y"
    )
    region_sets = trials.join(trial_types, "trial_type_id").select(
        "trial_id", "aoi_region_set_id"
    )
    heatmap_keys = ["dataset_id", "aoi_region_set_id"]
    cell_counts = (
        positions.join(monitor_sizes, "administration_id")
        .where(is_on_screen("x") & is_on_screen("y"))
        .join(materialize(region_sets), "trial_id", "left")
        .groupBy(*heatmap_keys, bin_coordinate("x"), bin_coordinate("y"))
        .agg(
            count("*").alias("n_positions"),
            count_distinct("administration_id").alias("n_administrations"),
        )
    )
    total_positions = F.sum("n_positions").over(Window.partitionBy(*heatmap_keys))
    return cell_counts.withColumn("share", col("n_positions") / total_positions)


@releases_intermediates
def relabel_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``aoi_timepoints`` from gaze positions and the current region sets.

    An (administration, trial) pair with no positions keeps its existing labels. ``source_id``
    references the position or label that each row was derived from. The output table is validated
    against ``trials`` and ``administrations``.
    """
    positions, labels, region_sets = read_tables(
        spark, data_dir, "xy_timepoints", "aoi_timepoints", "aoi_region_sets"
    )
    trials, trial_types, administrations = read_tables(
        spark, data_dir, "trials", "trial_types", "administrations"
    )
    trial_regions = trials.join(trial_types, "trial_type_id").join(
        region_sets, "aoi_region_set_id"
    )
    trial_regions = materialize(
        trial_regions.select("trial_id", "target_side", *AOI_BOUND_COLUMNS)
    )
    aoi = classify_region_aoi(nan_to_null("x"), nan_to_null("y"), col("target_side"))
    relabelled = positions.join(trial_regions, "trial_id", "left").withColumn(
        "aoi", aoi
    )
    trial_keys = ["administration_id", "trial_id"]
    trials_with_positions = materialize(positions.select(*trial_keys).distinct())
    unchanged_labels = join_null_safe(
        labels, trials_with_positions, trial_keys, "left_anti"
    )

    look_columns = (*trial_keys, "t_norm", "aoi")
    timepoints = relabelled.selectExpr(
        "true AS relabelled", "xy_timepoint_id AS source_id", *look_columns
    ).union(unchanged_labels.selectExpr("false", "aoi_timepoint_id", *look_columns))
    store = publish_validated(
        Store.for_job(spark, out_dir, "relabelled"),
        {"aoi_timepoints": number_rows(timepoints, "aoi_timepoint_id")},
        referred_to={"trials": trials, "administrations": administrations},
    )
    return store.read("aoi_timepoints").select(
        "relabelled", "source_id", "aoi_timepoint_id", *look_columns
    )
