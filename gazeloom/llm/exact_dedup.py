"""Exact deduplication using a 128-bit content hash with byte-for-byte verification."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, regexp_replace, sha2, unhex

from gazeloom.llm.corpus import select_keyed_texts, semi_join_documents
from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.workspace import releases_intermediates


def squeeze_white_space(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, without rewriting single spaces."""
    return regexp_replace(text, r"\s(?:\s++|(?<! ))", " ")


def md5_bytes(content: Column) -> Column:
    """Return the 16-byte MD5 digest of ``content``."""
    return unhex(md5(content))


@releases_intermediates
def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = squeeze_white_space,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Group rows with identical normalised text.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Rows with a unique hash
    skip the text comparison. The rest are grouped by hash and content, so a hash collision never
    merges different texts. Duplicates are aggregated map-side, so there is no limit on group size.

    Null text is treated as empty, and texts of any length are compared in full. Identical rows each
    count towards the group size and get the same result. Non-null ids take precedence over nulls.
    """
    texts_df = select_keyed_texts(docs)

    def normalise_and_hash(df: DataFrame) -> DataFrame:
        normalised_df = df.select("document", normalise(col("text")).alias("content"))
        return normalised_df.withColumn("hash", content_hash(col("content")))

    sha256 = sha2("content", 256).alias("text_sha256")
    digests_df = materialize_and_cleanup(
        normalise_and_hash(texts_df).select("document", "hash", sha256)
    )
    duplicate_hashes_df = materialize_and_cleanup(
        digests_df.groupBy("hash").count().where("count > 1").select("hash")
    )
    unique_df = digests_df.join(duplicate_hashes_df, "hash", "anti").selectExpr(
        "document", "document.doc_id AS keep_id", "1L AS group_size", "text_sha256"
    )

    candidate_keys_df = (
        digests_df.join(duplicate_hashes_df, "hash", "semi")
        .select("document")
        .distinct()
    )
    candidates_df = materialize_and_cleanup(
        normalise_and_hash(texts_df.join(candidate_keys_df, "document", "semi"))
    )
    groups_df = candidates_df.groupBy("hash", "content").agg(
        F.min("document.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified_df = candidates_df.join(
        materialize_and_cleanup(groups_df), ["hash", "content"], "left"
    )
    result_df = unique_df.unionByName(
        verified_df.select("document", "keep_id", "group_size", sha256)
    )
    return result_df.selectExpr(
        "document.*",
        "keep_id",
        "group_size",
        "document.doc_id <=> keep_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns."""
    return semi_join_documents(docs, find_exact_duplicates(docs).where("kept"))
