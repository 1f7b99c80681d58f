"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. The filter stages read only ``doc_id`` and ``text``
and preserve the input schema, regardless of column names. Null text is treated as empty, long text
is never truncated, duplicate rows are deduplicated from the second stage on, and empty input gives
empty output. See each operator for its tie-breaking and null id handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazeloom.llm.contamination import drop_contaminated
from gazeloom.llm.corpus import read_corpus_table
from gazeloom.llm.exact_dedup import drop_exact_duplicates
from gazeloom.llm.quality import drop_low_quality
from gazeloom.llm.queries import train_quality_from_labels, build_packing_layout
from gazeloom.llm.simhash import drop_near_duplicates
from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.workspace import release_materialized, releases_intermediates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the stored labels."""
    return drop_low_quality(docs, train_quality_from_labels(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the stored benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document chunk."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


@releases_intermediates
def _run_and_materialize(
    stage, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize_and_cleanup(stage(spark, docs, sf_dir))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = source_df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = _run_and_materialize(stage, spark, docs, sf_dir)
        if docs is not source_df:
            release_materialized(docs)
        docs = output_df
    return docs
