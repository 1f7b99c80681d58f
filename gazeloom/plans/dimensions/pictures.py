"""Enrich trial list stimuli with lab-provided metadata, where available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from gazeloom.functions.recode import select_by_side
from gazeloom.schemas import SIDES
from gazeloom.sources.settings import (
    with_object_metadata,
    read_settings,
    image_lookup_key,
)
from gazeloom.sources.tables import read_table
from gazeloom.store import Store
from gazeloom.workspace import materialize, releases_intermediates

ROLES = ("target", "distractor")


@releases_intermediates
def label_trial_stimuli(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the lab's English label and novelty to each listed trial's target and distractor.

    Objects are looked up once per study, so results are consistent across roles and conditions.
    Writes all objects to ``stimuli``, and those with no label or stated novelty to ``unconfirmed``.
    """
    orders = read_table(spark, data_dir, "trial_orders").where(
        col("target_side").isin(*SIDES)
    )
    image_columns = ("left_image", "right_image")
    lines = orders.select(
        "order_id",
        "line_no",
        "study",
        image_lookup_key(select_by_side("target_side", *image_columns)).alias(
            "target_object"
        ),
        image_lookup_key(select_by_side("target_side", *reversed(image_columns))).alias(
            "distractor_object"
        ),
    )
    exploded_objects = explode(array("target_object", "distractor_object")).alias(
        "object"
    )
    objects = lines.select("study", exploded_objects).dropna().distinct()
    stimuli = materialize(with_object_metadata(objects, read_settings(spark, data_dir)))
    tables = {
        "stimuli": stimuli,
        "unconfirmed": stimuli.where("inferred OR english_label IS NULL"),
    }
    Store.for_job(spark, out_dir, "labelled-stimuli").publish(tables)

    labelled = lines.distinct()
    for role in ROLES:
        alias_exprs = (
            f"{name} AS {role}_{name}" for name in ("object", "novelty", "inferred")
        )
        lookup = stimuli.selectExpr(
            "study", f"english_label AS {role}_label", *alias_exprs
        )
        labelled = labelled.join(lookup, ["study", f"{role}_object"], "left")
    return labelled.selectExpr(
        "order_id",
        "line_no",
        "study",
        *(
            f"{role}_{name}"
            for role in ROLES
            for name in ("object", "label", "novelty")
        ),
        "int(target_inferred IS TRUE) + int(distractor_inferred IS TRUE) AS n_inferred",
    )
