"""Read externally imported studies, each stored as a folder with one CSV file per common table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, transform

from gazeloom.functions.parsing import parse_integer, parse_number
from gazeloom.functions.recode import recode
from gazeloom.operators.columns import compute_once
from gazeloom.schemas import COMMON_TABLES
from gazeloom.sources.delimited import (
    COMMA,
    get_cell,
    column_index,
    parse_data_rows,
    with_header,
)
from gazeloom.sources.files import get_latest_versions
from gazeloom.sources.tables import read_table

STUDY_FILE_KEYS = ["folder", "table_name"]
NULL_MARKER = "NA"


def read_study_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest file for each folder and common table, dropping it if it is empty.

    ``indexes`` holds the header position of each of the table's columns, or null if it is missing.
    """
    files_df = read_table(spark, data_dir, "study_folders")
    common_files_df = files_df.where(col("table_name").isin(*COMMON_TABLES))
    latest_df = get_latest_versions(common_files_df, STUDY_FILE_KEYS, age=()).where(
        "length(content) > 0"
    )
    column_names = recode(
        "table_name",
        {name: lit(list(schema)) for name, schema in COMMON_TABLES.items()},
    )
    indexes = transform(column_names, lambda name: column_index(name))
    return compute_once(
        with_header(latest_df, COMMA, quoted=True), {"indexes": indexes}
    )


def parse_study_records(files_df: DataFrame) -> DataFrame:
    """Parse the records of all tables into a ``values`` array in schema order and ``local_id``."""
    values = transform(
        "indexes", lambda index: nullif(get_cell("cells", index), lit(NULL_MARKER))
    )
    rows_df = parse_data_rows(files_df, {}, *STUDY_FILE_KEYS, "indexes", quoted=True)
    records_df = rows_df.select(*STUDY_FILE_KEYS, "line_no", values.alias("values"))
    return records_df.withColumn("local_id", parse_integer(get("values", 0)))


def typed_values(table_name: str) -> dict[str, Column]:
    """Return a table's typed columns, parsed from ``values``; unparseable numbers become null."""

    def parse_value(index: int, data_type: str) -> Column:
        raw_value = get("values", index)
        if data_type == "string":
            return raw_value
        return (
            parse_number(raw_value)
            if data_type == "double"
            else parse_integer(raw_value, data_type)
        )

    columns = enumerate(COMMON_TABLES[table_name].items())
    return {name: parse_value(index, data_type) for index, (name, data_type) in columns}
