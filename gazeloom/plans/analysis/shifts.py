"""First gaze shifts after word onset and their reaction times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from gazeloom.functions.recode import recode
from gazeloom.operators.aggregates import first_per_key, trim_outliers
from gazeloom.operators.time_words import (
    WORD,
    last_time_before,
    aggregate_time_bitmaps,
    with_word_columns,
)
from gazeloom.plans.analysis.star import StarSchema
from gazeloom.schemas import AOIS
from gazeloom.workspace import materialize

TRIAL_KEYS = ("administration_id", "trial_id")

# AOI codes used in shift_type: target, distractor, centre and away.
AOI_LETTERS = {"target": "T", "distractor": "D", "other": "C", "missing": "A"}


def build_visit_bitmaps(timepoints: DataFrame) -> DataFrame:
    """Encode each trial's timestamps from onset as bitmaps, with each AOI's first time per bitmap.

    Duplicate timestamps are resolved by keeping the row with the lowest id. Only rows from bitmaps
    that contain duplicates are re-read for deduplication.
    """
    looks = timepoints.dropna(subset=[*TRIAL_KEYS, "aoi"]).where("t_norm >= 0")
    first_time_aggs = [
        expr(f"min(IF(aoi = '{aoi}', t_norm, NULL)) AS {aoi}") for aoi in AOIS
    ]
    first_time_aggs.append(F.min("t_norm").alias("start"))
    bitmaps = materialize(aggregate_time_bitmaps(looks, TRIAL_KEYS, *first_time_aggs))
    looks_to_dedupe = with_word_columns(looks).join(
        bitmaps.where("n_rows > n_times"), [*TRIAL_KEYS, *WORD], "semi"
    )
    deduplicated = first_per_key(
        looks_to_dedupe, [*TRIAL_KEYS, *WORD, "t_norm"], ["aoi_timepoint_id"]
    )
    rebuilt_bitmaps = materialize(
        aggregate_time_bitmaps(deduplicated, TRIAL_KEYS, *first_time_aggs)
    )
    return bitmaps.where("n_rows = n_times").unionByName(rebuilt_bitmaps)


def find_first_visits(bitmaps: DataFrame) -> DataFrame:
    """Return each trial's ``start`` time and one column per AOI with the time of its first look."""
    return bitmaps.groupBy(*TRIAL_KEYS).agg(
        *(F.min(name).alias(name) for name in ("start", *AOIS))
    )


def find_first_shifts(timepoints: DataFrame) -> DataFrame:
    """Return each trial's first two AOIs and ``rt``, the last timestamp before the gaze shift."""
    bitmaps = build_visit_bitmaps(timepoints.where(col("aoi").isin(*AOIS)))
    visits = [struct(col(aoi).alias("t"), lit(aoi).alias("aoi")) for aoi in AOIS]
    sorted_visits = sort_array(
        F.filter(array(*visits), lambda visit: visit["t"].isNotNull())
    )
    first_visit = get("visits", 0)
    second_visit = get("visits", 1)
    trials = find_first_visits(bitmaps).withColumn("visits", sorted_visits)
    trials = trials.select(
        *TRIAL_KEYS,
        first_visit["aoi"].alias("first_aoi"),
        second_visit["aoi"].alias("second_aoi"),
        second_visit["t"].alias("arrival"),
    )
    joined = bitmaps.join(trials, list(TRIAL_KEYS), "left")
    shifts = joined.groupBy(*TRIAL_KEYS, "first_aoi", "second_aoi")
    return shifts.agg(F.max(last_time_before(col("arrival"))).alias("rt"))


def score_first_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, reaction time and accuracy of each trial's first shift after word onset."""
    aoi_codes = [recode(column, AOI_LETTERS) for column in ("first_aoi", "second_aoi")]
    shift_type = (
        when(col("second_aoi").isNull(), "no_shift")
        .when(col("first_aoi") == "missing", "shift_not_categorized")
        .otherwise(concat_ws("_", *aoi_codes))
    )
    accuracy = when(shift_type.endswith("_T"), "correct").otherwise("incorrect")
    return find_first_shifts(StarSchema.read(spark, data_dir).aoi_timepoints).select(
        *TRIAL_KEYS,
        "first_aoi",
        "second_aoi",
        shift_type.alias("shift_type"),
        "rt",
        when(col("second_aoi").isNotNull(), accuracy).alias("shift_accuracy"),
    )


def trim_reaction_times(
    spark: SparkSession, data_dir: str, deviations: float = 2.0
) -> DataFrame:
    """Keep reaction times within ``deviations`` standard deviations of their condition's mean."""
    star = StarSchema.read(spark, data_dir)
    condition_keys = ["dataset_id", "condition_name"]
    shifts = star.with_condition(
        find_first_shifts(star.aoi_timepoints).where("rt IS NOT NULL")
    )
    reaction_times = materialize(shifts.select(*TRIAL_KEYS, *condition_keys, "rt"))
    return trim_outliers(reaction_times, condition_keys, "rt", deviations)
