"""Pre-load validation of each study's folder of CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_and,
    col,
    count,
    exists,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from gazeloom.functions import bitmaps
from gazeloom.functions.recode import recode
from gazeloom.plans.quality.rules import references_of
from gazeloom.schemas import COMMON_TABLES, POSITION_TABLES
from gazeloom.sources.study_folders import (
    STUDY_FILE_KEYS,
    read_study_files,
    parse_study_records,
    typed_values,
)
from gazeloom.sources.tables import read_table
from gazeloom.workspace import materialize


def _required_foreign_keys() -> Column:
    """Build an array of the ``parent`` table and ``id`` of each foreign key that must resolve."""

    def build_foreign_keys(table: str) -> Column:
        foreign_keys = []
        for rule in references_of(table):
            value = typed_values(table)[rule.column]
            foreign_key = struct(lit(rule.parent).alias("parent"), value.alias("id"))
            foreign_keys.append(
                when(value.isNotNull(), foreign_key) if rule.optional else foreign_key
            )
        return array_compact(array(*foreign_keys))

    child_tables = filter(references_of, COMMON_TABLES)
    return recode(
        "table_name", {table: build_foreign_keys(table) for table in child_tables}
    )


def _count_rows_and_missing_ids(id_bitmaps: DataFrame) -> DataFrame:
    """Count each file's rows and the ids missing from the range ``[0, n_rows)``."""
    row_counts = id_bitmaps.groupBy(*STUDY_FILE_KEYS).agg(
        F.sum("n_records").alias("n_rows")
    )
    word = col("word")
    bits = col("bits")
    last_word = bitmaps.word_index("n_rows")
    bits_in_range = when(word.between(0, last_word - 1), bits).when(
        word == last_word, bitmaps.bits_below(bits, "n_rows")
    )
    n_missing = col("n_rows") - zeroifnull(F.sum(bit_count(bits_in_range)))
    by_file = id_bitmaps.join(row_counts, STUDY_FILE_KEYS).groupBy(
        *STUDY_FILE_KEYS, "n_rows"
    )
    return by_file.agg(n_missing.alias("n_absent_ids"))


def _count_orphans(records: DataFrame, id_bitmaps: DataFrame) -> DataFrame:
    """Count orphan records per file, looking up each distinct set of foreign keys only once."""
    dedup_cols = [*STUDY_FILE_KEYS, "links", "count"]
    foreign_keys = (
        records.groupBy(*STUDY_FILE_KEYS, "links")
        .count()
        .select(*dedup_cols, inline("links"))
    )
    parent_bitmaps = id_bitmaps.selectExpr(
        "folder", "table_name AS parent", "word", "bits"
    )
    return (
        foreign_keys.withColumn("word", bitmaps.word_index("id"))
        .join(parent_bitmaps, ["folder", "parent", "word"], "left")
        .where(~bitmaps.has(col("bits"), "id").eqNullSafe(True))
        .select(*dedup_cols)
        .distinct()
        .groupBy(*STUDY_FILE_KEYS)
        .agg(F.sum("count").alias("n_orphans"))
    )


def check_study_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each study folder is loadable, with a status for each common table.

    Each table must have a file with all expected columns, unique ids contiguous from 0, and
    foreign keys that resolve within the same folder. The position tables are optional, since
    hand-coded studies may not have them.
    """
    files = read_study_files(spark, data_dir)
    records = parse_study_records(files).select(
        *STUDY_FILE_KEYS, "local_id", _required_foreign_keys().alias("links")
    )
    records = materialize(records)
    by_word = records.groupBy(
        *STUDY_FILE_KEYS, bitmaps.word_index("local_id").alias("word")
    )
    id_bitmaps = materialize(
        by_word.agg(
            bit_or(bitmaps.bit_mask("local_id")).alias("bits"),
            count("*").alias("n_records"),
        )
    )
    header_checks = files.select(
        *STUDY_FILE_KEYS, exists("indexes", isnull).alias("lacks_columns")
    )
    folders = read_table(spark, data_dir, "study_folders").select("folder").distinct()
    status = (
        when(isnull("lacks_columns"), "absent")
        .when(col("lacks_columns"), "bad_columns")
        .when(col("n_absent_ids") > 0, "bad_ids")
        .when(col("n_orphans") > 0, "bad_references")
        .otherwise("ok")
    )
    is_valid = (status == "ok") | (status == "absent") & col("table_name").isin(
        *POSITION_TABLES
    )
    is_loadable = bool_and(is_valid).over(Window.partitionBy("folder"))
    count_cols = ["n_rows", "n_absent_ids", "n_orphans"]
    return (
        folders.withColumn("table_name", explode(lit(list(COMMON_TABLES))))
        .join(header_checks, STUDY_FILE_KEYS, "left")
        .join(_count_rows_and_missing_ids(id_bitmaps), STUDY_FILE_KEYS, "left")
        .join(_count_orphans(records, id_bitmaps), STUDY_FILE_KEYS, "left")
        .fillna(0, count_cols)
        .select(
            *STUDY_FILE_KEYS,
            *count_cols,
            status.alias("status"),
            is_loadable.alias("loadable"),
        )
    )
