"""Attention-based multiple-instance quality classifier trained on document-level labels.

Each document is a bag of passages. Passages are encoded and pooled with gated attention, and the
resulting weighted mean is scored. Scores depend only on the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from gazeloom.llm.attention import Weights, fit, forward
from gazeloom.llm.batches import iter_text_slices
from gazeloom.llm.corpus import bounded_sample, select_keyed_texts
from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.llm.words import Words, counts_to_offsets, expand_run_lengths
from gazeloom.session import register_module_by_value
from gazeloom.workspace import releases_intermediates

register_module_by_value(__name__)

ACCEPT_THRESHOLD = 0.7

_PASSAGE_WORDS = 64
_WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 20


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split into equal-length passages; a text with no words yields one empty passage.
    The features are the relative frequencies of each byte, word length and word hash bucket, the
    fractions of distinct words and of consecutive repeats, and the passage fill ratio. A square
    root transform gives rare features more weight.
    """
    words = Words(texts)
    bag_sizes = np.maximum(-(-words.counts // _PASSAGE_WORDS), 1)
    text_idx, word_pos = expand_run_lengths(words.counts)
    passage_idx = (
        counts_to_offsets(bag_sizes)[text_idx]
        + word_pos * bag_sizes[text_idx] // words.counts[text_idx]
    )
    hashes = words.hashes().view(np.int64)
    lengths = np.diff(words.starts)

    def histogram(
        passages: np.ndarray, bins: np.ndarray | int = 0, n_bins: int = 1
    ) -> np.ndarray:
        counts = np.bincount(
            passages * n_bins + bins, minlength=bag_sizes.sum() * n_bins
        )
        return counts.reshape(-1, n_bins).astype(np.float32)

    n_words = histogram(passage_idx)
    byte_counts = histogram(
        np.repeat(passage_idx, lengths), np.frombuffer(words.data, np.uint8), 256
    )
    passage_word_keys = np.sort(passage_idx << 32 | hashes & 0xFFFFFFFF)
    word_histograms = [
        histogram(
            passage_idx, np.minimum(lengths - 1, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH
        ),
        histogram(passage_idx, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        histogram(passage_word_keys[np.diff(passage_word_keys, prepend=-1) != 0] >> 32),
        histogram(passage_idx[(hashes == np.roll(hashes, 1)) & (word_pos > 0)]),
    ]
    ratios = [
        byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
        np.hstack(word_histograms) / np.maximum(n_words, 1),
        n_words / _PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(ratios)), bag_sizes


@releases_intermediates
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 24 << 20,
    steps: int = 600,
) -> Weights | None:
    """Train the quality classifier on ``labels`` (``doc_id``, ``label``: 1 for good, 0 for bad).

    Training runs on the driver with untruncated texts, sampled by id hash and limited to
    ``max_documents`` documents and ``max_bytes`` in total. Labels that are neither 0 nor 1, or have
    no matching document, are ignored. Multiple labels for one document are averaged. Returns None
    if there are no training examples.
    """
    texts = select_keyed_texts(docs).withColumn("doc_id", col("document.doc_id"))
    valid_labels = labels.selectExpr("doc_id", "double(label) AS label").where(
        "label IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    doc_labels = materialize_and_cleanup(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast(bounded_sample(doc_labels, "doc_id", max_documents))
    examples = materialize_and_cleanup(
        texts.join(sampled_labels, "doc_id").drop("doc_id").distinct()
    )

    sizes = examples.select("document", octet_length("text").alias("bytes"))
    sizes = bounded_sample(
        sizes.where(col("bytes") <= max_bytes), "document", max_documents
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(xxhash64("document")))
    within_budget = sizes.withColumn("so_far", cumulative_bytes).where(
        col("so_far") <= max_bytes
    )
    sample = examples.join(broadcast(within_budget), "document", "semi")
    table = sample.select("document.*", "text", "label").toArrow()
    if table.num_rows == 0:
        return None

    table = table.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    text_bytes = table["text"].combine_chunks().cast(pa.binary())
    batches = (
        extract_passage_features(text_bytes[rows])
        for rows in iter_text_slices(text_bytes)
    )
    features, bag_sizes = zip(
        *((features.astype(np.float16), bag_sizes) for features, bag_sizes in batches)
    )
    return fit(
        np.vstack(features), np.concatenate(bag_sizes), table["label"].to_numpy(), steps
    )


def quality_score(model: Weights | None, text: Column) -> Column:
    """Return the probability that a text is high quality, using all passages without truncation.

    Null text is treated as empty, and identical texts get the same score. If ``model`` is None,
    there is no basis for rejecting a text, so every text scores 1.
    """
    if model is None:
        return lit(1.0)
    float64_weights = Weights(*(weight.astype(float) for weight in model))

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows in iter_text_slices(texts):
            scores[rows] = forward(
                float64_weights, *extract_passage_features(texts[rows])
            ).scores
        # Round because floating-point error in a matrix product depends on how rows are batched.
        return pa.array(scores.round(9))

    score_udf = arrow_udf(score_batch, "double")
    return score_udf(coalesce(text, lit("")).cast("binary"))


def drop_low_quality(
    docs: DataFrame, model: Weights | None, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged. Rows are scored independently."""
    return docs.where(quality_score(model, col("text")) >= threshold)
