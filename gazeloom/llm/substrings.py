"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences produce every residue modulo the
period. Whatever the offset between two copies of a passage, both reach a cover position at the same
word within one period. Hashing a short window (the anchor) only at those positions therefore finds
every duplicate of at least ``anchor_words + period - 1`` words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from gazeloom.llm.batches import map_texts
from gazeloom.llm.corpus import DOCUMENT_KEY_FIELD, select_keyed_texts
from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.llm.words import Words, counts_to_offsets, expand_run_lengths
from gazeloom.session import register_module_by_value
from gazeloom.workspace import releases_intermediates

register_module_by_value(__name__)


def build_difference_cover(period: int) -> list[int]:
    """Greedily build a small difference cover, e.g. (0, 1, 3) for a period of 7."""

    def count_differences(cover: list[int]) -> int:
        return len({(a - b) % period for a in cover for b in cover})

    cover = [0]
    while count_differences(cover) < period:
        cover.append(
            max(range(period), key=lambda residue: count_differences([*cover, residue]))
        )
    return sorted(cover)


def _build_word_mask(
    words: Words, positions: pa.Array, before: int, after: int
) -> np.ndarray:
    """Flag the words in ``[p - before, p + after]`` for each position p, clipped to its text."""
    text_idx = positions.value_parent_indices().to_numpy()
    word_pos = positions.flatten().to_numpy()
    starts, stops = (
        np.bincount(
            words.bounds[text_idx]
            + np.clip(word_pos + shift, 0, words.counts[text_idx]),
            minlength=len(words) + 1,
        )
        for shift in (-before, after + 1)
    )
    return np.cumsum(starts - stops)[:-1] > 0


@releases_intermediates
def _with_shared_anchors(texts: DataFrame, anchor_words: int, period: int) -> DataFrame:
    """Return the texts that share anchors with other documents, with the anchor positions.

    ``borrowed`` lists anchors shared with a smaller id, and ``lent`` those shared with a larger id.
    """
    in_cover = np.isin(np.arange(period), build_difference_cover(period))

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        text_idx, word_pos = expand_run_lengths(words.counts)
        starts = np.flatnonzero(
            in_cover[word_pos % period]
            & (word_pos + anchor_words <= words.counts[text_idx])
        )
        hashes = map(xxhash.xxh3_64_intdigest, words.phrases(starts, anchor_words))
        return {
            "anchor": np.fromiter(hashes, np.uint64, len(starts)).view(np.int64),
            "doc_id": batch["doc_id"].take(text_idx[starts]),
            "place": word_pos[starts],
        }

    anchors = map_texts(
        texts.select("doc_id", "text"),
        extract_anchors,
        "anchor bigint, doc_id bigint, place int",
    )
    id_ranges = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_anchors = anchors.join(
        materialize_and_cleanup(id_ranges.where("first_id < last_id")).hint("merge"),
        "anchor",
    )
    positions = shared_anchors.groupBy("doc_id").agg(
        expr("collect_set(place) FILTER (WHERE doc_id > first_id) AS borrowed"),
        expr("collect_set(place) FILTER (WHERE doc_id < last_id) AS lent"),
    )
    return materialize_and_cleanup(
        texts.join(materialize_and_cleanup(positions), "doc_id")
    )


@releases_intermediates
def _find_duplicate_windows(
    anchored: DataFrame, window_words: int, period: int
) -> DataFrame:
    """Return ``document`` and the positions (``places``) of windows also found under a smaller id.

    Each shared anchor is expanded to its surrounding windows. Windows are grouped by a 128-bit hash
    instead of compared pairwise, so this scales to passages repeated in any number of documents.
    """

    def hash_windows(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        text_idx, word_pos = expand_run_lengths(words.counts)
        in_bounds = word_pos + window_words <= words.counts[text_idx]
        starts = np.flatnonzero(
            _build_word_mask(words, batch["places"], period - 1, 0) & in_bounds
        )
        digests = map(xxhash.xxh3_128_digest, words.phrases(starts, window_words))
        high, low = (
            np.fromiter(digests, "V16", len(starts)).view(np.int64).reshape(-1, 2).T
        )
        doc_id, text_hash = batch["document"].take(text_idx[starts]).flatten()
        return dict(
            high=high,
            low=low,
            doc_id=doc_id,
            text_hash=text_hash,
            place=word_pos[starts],
        )

    def extract_windows(anchor_col: str) -> DataFrame:
        schema = "high bigint, low bigint, doc_id bigint, text_hash bigint, place int"
        texts = anchored.selectExpr("document", "text", f"{anchor_col} AS places")
        return map_texts(texts.where("size(places) > 0"), hash_windows, schema)

    min_ids = materialize_and_cleanup(
        extract_windows("lent")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("first_id"))
    )
    matched = extract_windows("borrowed").join(min_ids.hint("merge"), ["high", "low"])
    duplicates = matched.where("doc_id > first_id")
    positions = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set("place").alias("places")
    )
    return materialize_and_cleanup(
        positions.selectExpr("struct(doc_id, text_hash) AS document", "places")
    )


@releases_intermediates
def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, period: int = 7
) -> DataFrame:
    """Remove each window of ``window_words`` words also found in a document with a smaller id.

    Text is split on ASCII whitespace and words are compared without normalization. Windows are
    matched against the original input, and repeats within a single document are kept. The result is
    independent of ``period``: a longer period hashes fewer positions, but its shorter anchors
    produce more false-positive candidates.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``text`` (the remaining words, joined
    by single spaces), ``n_words``, ``n_removed`` and the ``removed`` spans (zero-based word
    indices, ``stop`` exclusive).

    Null and empty texts have no words, and long texts are not truncated. Rows with the same id are
    not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if not 1 <= period <= window_words:
        raise ValueError("The period must lie between 1 and the length of a window.")

    def remove_spans(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        _, word_pos = expand_run_lengths(words.counts)
        is_removed = _build_word_mask(words, batch["places"], 0, window_words - 1)
        first_idx = np.flatnonzero(
            is_removed & ((word_pos == 0) | ~np.roll(is_removed, 1))
        )
        last_idx = np.flatnonzero(
            is_removed & np.roll((word_pos == 0) | ~is_removed, -1)
        )
        spans = pa.StructArray.from_arrays(
            [word_pos[first_idx], word_pos[last_idx] + 1], ["start", "stop"]
        )
        lengths = np.diff(words.starts)
        retained_bytes = np.frombuffer(words.data, np.uint8)[
            np.repeat(~is_removed, lengths)
        ].tobytes()
        offsets = counts_to_offsets(lengths * ~is_removed)[words.bounds].tolist()
        return {
            "document": batch["document"],
            "text": [
                retained_bytes[start:end][:-1]
                for start, end in zip(offsets, offsets[1:])
            ],
            "n_words": words.counts,
            "n_removed": np.diff(counts_to_offsets(is_removed)[words.bounds]),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(first_idx, words.bounds), spans
            ),
        }

    texts = select_keyed_texts(docs)
    texts_with_id = texts.withColumn("doc_id", col("document.doc_id")).where(
        "doc_id IS NOT NULL"
    )
    anchored = _with_shared_anchors(texts_with_id, window_words - period + 1, period)
    duplicates = _find_duplicate_windows(anchored, window_words, period)
    spans_type = "array<struct<start: bigint, stop: bigint>>"
    schema = f"{DOCUMENT_KEY_FIELD}, text binary, n_words bigint, n_removed bigint, removed {spans_type}"
    return map_texts(
        texts.join(duplicates, "document", "left"), remove_spans, schema
    ).selectExpr(
        "document.*", "string(text) AS text", "n_words", "n_removed", "removed"
    )
