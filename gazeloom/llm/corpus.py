"""Corpus table schemas and helpers for joining operator results back to their source rows.

Operators read only ``doc_id`` and ``text``, so other columns may have any names. Documents are
identified by a composite key of ``doc_id`` and ``text_hash``, so rows with duplicate or null ids
remain distinct unless their texts are also identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    row_number,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    xxhash64,
)

from gazeloom.session import enable_skew_join_optimization
from gazeloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
DOCUMENT_KEY_FIELD = f"document {_DOCUMENT_KEY_TYPE}"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _document_key() -> Column:
    """Build the document key with the exact stored type, so joins need no cast or extra shuffle."""
    return struct("doc_id", xxhash64("text")).cast(_DOCUMENT_KEY_TYPE).alias("document")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the non-null join key ``document`` and ``text``, with null text as an empty string."""
    enable_skew_join_optimization(docs.sparkSession)
    return docs.select(_document_key(), coalesce("text", lit("")).alias("text"))


def semi_join_documents(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return the ``docs`` rows, unchanged, whose ``doc_id`` and ``text_hash`` are selected.

    Rows are deduplicated by id and text, keeping the one whose other columns sort first as JSON.
    """
    keys_df = selected_docs.select(struct("doc_id", "text_hash").alias("document"))
    matched_df = docs.select(_document_key(), struct("*").alias("row")).join(
        keys_df, "document", "semi"
    )
    dedup_window = Window.partitionBy("document").orderBy(
        to_json(col("row").dropFields("text"))
    )
    return (
        matched_df.withColumn("copy", row_number().over(dedup_window))
        .where("copy = 1")
        .select("row.*")
    )


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``key_col`` hashes, for model training.

    A hash threshold filters rows map-side, so the input to the final sort doesn't grow with the
    number of tasks.
    """
    normalized_hash = shiftrightunsigned(xxhash64(key_col), 11) / 2.0**53
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash < fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(max_rows)
    )


def extract_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return array_remove(split(lower(text), r"[^\p{IsAlphabetic}\p{Nd}]+"), "")
