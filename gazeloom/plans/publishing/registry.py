"""A registry of tested subjects with stable ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, trim, upper, when, zeroifnull

from gazeloom.functions.recode import normalize_sex
from gazeloom.operators.numbering import number_rows
from gazeloom.sources.tables import read_table
from gazeloom.store import Layout, Store
from gazeloom.workspace import materialize, releases_intermediates

REGISTRY_SCHEMA = {
    "study": "string",
    "lab_subject_id": "string",
    "subject_id": "bigint",
    "sex": "string",
    "n_sessions": "bigint",
    "last_session_id": "bigint",
}


def _filter_unmerged_sessions(store: Store, sessions: DataFrame) -> DataFrame:
    return sessions.join(
        store.read("merged_sessions", like=sessions), "session_id", "left_anti"
    )


def merge_sessions(store: Store, sessions: DataFrame) -> None:
    """Upsert the subjects from a batch of sessions into the ``subjects`` table.

    New subjects get their study's next ids, ordered by first session. Only the studies in the batch
    are rewritten. The session ids are recorded in the same commit, making the merge idempotent.
    """
    sessions = _filter_unmerged_sessions(store, sessions)
    sex = normalize_sex("sex")
    incoming_subjects = materialize(
        sessions.groupBy("study", upper(trim("lab_subject_id")).alias("lab_subject_id"))
        .agg(
            F.min("session_id").alias("first_arrival"),
            F.max("session_id").alias("last_arrival"),
            count("*").alias("n_arrivals"),
            max_by(sex, when(sex.isNotNull(), col("session_id"))).alias("stated_sex"),
        )
        .where("lab_subject_id != ''")
    )
    subject_keys = ["study", "lab_subject_id"]
    studies = store.parts_of(incoming_subjects)
    existing_subjects = store.read("subjects", studies, like=REGISTRY_SCHEMA)
    unmatched_subjects = incoming_subjects.join(
        existing_subjects, subject_keys, "left_anti"
    )
    new_subjects = (
        number_rows(unmatched_subjects, "rank", ["first_arrival"], ["study"])
        .join(existing_subjects.groupBy("study").count(), "study", "left")
        .withColumn("subject_id", zeroifnull("count") + col("rank"))
    )
    merged_subjects = existing_subjects.join(
        incoming_subjects, subject_keys, "left"
    ).unionByName(new_subjects, allowMissingColumns=True)
    subjects = merged_subjects.selectExpr(
        *subject_keys,
        "subject_id",
        "coalesce(stated_sex, sex, 'unspecified') AS sex",
        "zeroifnull(n_sessions) + zeroifnull(n_arrivals) AS n_sessions",
        "coalesce(last_arrival, last_session_id) AS last_session_id",
    )
    tables = {
        "subjects": subjects,
        "merged_sessions": sessions.select("study", "session_id"),
    }
    store.publish(tables, replace=studies, append_to=["merged_sessions"])


@releases_intermediates
def merge_subject_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the session log into the registry in yearly batches, with undated sessions last.

    When rerun with the same ``out_dir``, the job resumes at the first year with unmerged sessions.
    """
    store = Store.for_job(spark, out_dir, "subject-registry", Layout("study"))
    sessions = read_table(spark, data_dir, "lab_sessions").withColumn(
        "year", F.year("tested_at")
    )
    pending_years = [
        row.year
        for row in _filter_unmerged_sessions(store, sessions)
        .select("year")
        .distinct()
        .collect()
    ]
    for year in sorted(pending_years, key=lambda year: (year is None, year)):
        merge_sessions(store, sessions.where(col("year").eqNullSafe(year)))
    return store.read("subjects", like=REGISTRY_SCHEMA)
