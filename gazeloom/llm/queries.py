"""Queries that run the corpus operators on stored tables, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, format_string

from gazeloom.llm.attention import Weights
from gazeloom.llm.contamination import find_contamination
from gazeloom.llm.corpus import read_corpus_table
from gazeloom.llm.exact_dedup import find_exact_duplicates
from gazeloom.llm.licences import fit_licence_model, scan_licences
from gazeloom.llm.packing import pack_documents
from gazeloom.llm.quality import ACCEPT_THRESHOLD, fit_quality_model, quality_score
from gazeloom.llm.simhash import find_near_duplicates
from gazeloom.llm.substrings import remove_repeated_passages
from gazeloom.llm.urls import judge_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = """VALUES
    ('block', 'net', '/'),
    ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'),
    ('allow', 'org', '/fr/')
    AS rules (action, host, path)"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Return a predicate for the 25% holdout set used to evaluate the quality classifier."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def train_quality_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Weights | None:
    """Train the quality classifier on the stored labels for ``docs``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = _read_documents(spark, data_dir)
    score = quality_score(train_quality_from_labels(spark, docs, data_dir), col("text"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalization."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component (Hamming distance <= 4)."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, max_bits=4
    )
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def strip_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a text digest."""
    stripped = remove_repeated_passages(
        _read_documents(spark, data_dir), window_words=13
    )
    return stripped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def measure_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap and summarize the matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def find_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document and the matching paragraphs."""
    docs = _read_documents(spark, data_dir)
    return scan_licences(docs, fit_licence_model(docs)).select(
        "doc_id", "licences", "findings"
    )


def judge_page_urls(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by applying ``URL_RULES`` to its URL and aliases."""
    return judge_urls(
        read_corpus_table(spark, data_dir, "pages"), spark.sql(URL_RULES), redirects
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences; return each segment's position and token checksum.

    The tokenizer is read from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, path, END_OF_DOCUMENT_ID, capacity=2048).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_layout`` on all documents."""
    return build_packing_layout(_read_documents(spark, data_dir), tokenizer_dir)
