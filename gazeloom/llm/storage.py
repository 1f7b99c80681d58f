"""Materialization of intermediate tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gazeloom.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory with shuffle file cleanup enabled.

    Without cleanup, full-text shuffle files would accumulate on executor disks across steps.
    Aggregates are also materialized before joins, because Spark only splits a skewed key when both
    sides of the join come directly from a shuffle.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
