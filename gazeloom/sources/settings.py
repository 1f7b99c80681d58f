"""Lab-provided study settings: citation, word onset, screen size, text replacements and images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    trim,
    when,
)

from gazeloom.functions.text import empty_to_null, object_name
from gazeloom.operators.aggregates import last_per_key
from gazeloom.schemas import NOVELTIES
from gazeloom.sources.tables import read_table
from gazeloom.workspace import materialize


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest settings record for each study, which fully replaces earlier records."""
    settings_df = read_table(spark, data_dir, "study_settings")
    return materialize(last_per_key(settings_df, ["study"], ["setting_id"]))


def with_settings(sessions_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Add a ``settings`` struct to each session to override its import format's defaults."""
    overrides = struct("onset_ms", "screen_w", "screen_h").alias("settings")
    return sessions_df.join(settings_df.select("study", overrides), "study", "left")


def setting_or_default(
    sessions_df: DataFrame, name: str, default: int, multiplier: int = 1
) -> Column:
    """Return a setting times ``multiplier``, or ``default`` if null or ``settings`` is missing."""
    fallback = lit(default).cast("bigint")
    if "settings" not in sessions_df.columns:
        return fallback
    return coalesce(col("settings")[name].cast("bigint") * multiplier, fallback)


def image_lookup_key(image: Column | str) -> Column:
    """Return the join key that matches an image to a study's ``pictures``, or null if blank."""
    return empty_to_null(object_name(image))


def with_object_metadata(
    objects_df: DataFrame, settings_df: DataFrame | None
) -> DataFrame:
    """Add ``english_label``, ``novelty`` and ``inferred`` to rows with ``study`` and ``object``.

    Uses the object's last entry in the study's ``pictures``. Missing or invalid novelty is inferred
    from the object name: novel if it contains "novel", otherwise familiar.
    """
    if settings_df is None:
        enriched_df = objects_df.selectExpr(
            "*", "string(NULL) AS english_label", "string(NULL) AS novelty"
        )
    else:
        pictures_df = settings_df.select(
            "study", posexplode("pictures").alias("entry_no", "picture")
        )
        novelty = lower(trim("picture.novelty"))
        entries_df = pictures_df.select(
            "study",
            "entry_no",
            image_lookup_key("picture.image").alias("object"),
            "picture.english_label",
            when(novelty.isin(*NOVELTIES), novelty).alias("novelty"),
        )
        lookup_df = last_per_key(entries_df, ["study", "object"], ["entry_no"]).drop(
            "entry_no"
        )
        enriched_df = objects_df.join(lookup_df, ["study", "object"], "left")
    name_contains_novel = col("object").contains("novel")
    inferred_novelty = when(name_contains_novel, "novel").when(
        ~name_contains_novel, "familiar"
    )
    is_inferred = isnull("novelty") & isnotnull("object")
    return enriched_df.withColumns(
        {"inferred": is_inferred, "novelty": coalesce("novelty", inferred_novelty)}
    )
