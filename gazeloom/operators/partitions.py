"""Repartitioning that limits the number of rows per task.

Spark sizes tasks by compressed bytes. Samples and timepoints compress to a few bytes each, so a
task that sorts or groups them would otherwise hold many millions of rows in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from gazeloom.session import get_target_partition_count

ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by high-cardinality keys, targeting ``ROWS_PER_TASK`` rows per partition.

    ``n_rows`` is an upper bound on the row count. The shuffle is skipped if all rows fit in one task.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows
    n_partitions = max(
        ceil(n_rows / ROWS_PER_TASK), get_target_partition_count(rows.sparkSession)
    )
    return rows.repartition(n_partitions, *keys)
