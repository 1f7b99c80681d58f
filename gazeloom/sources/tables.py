"""Read tables stored at ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gazeloom.operators.reshape import union_by_name
from gazeloom.schemas import TABLES, to_ddl
from gazeloom.session import enable_skew_join_optimization


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw or common table with its declared schema."""
    enable_skew_join_optimization(spark)
    return spark.read.schema(to_ddl(TABLES[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables with their declared schemas."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def create_literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Create a small DataFrame of string columns from in-memory rows, such as a list of rules."""
    schema = pa.schema([(name, pa.string()) for name in columns])
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def read_recorded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source table, session ID and line number of every row in the recording tables."""
    return union_by_name(
        read_table(spark, data_dir, table_name).selectExpr(
            f"'{table_name}' AS source", "session_id", "line_no"
        )
        for table_name in ("tracker_samples", "gaze_exports", "look_intervals")
    )
