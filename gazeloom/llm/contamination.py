"""Detect benchmark contamination using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its k-grams. It depends only on the window's words,
so a window shared by a document and a benchmark item has the same fingerprint in both. Adjacent
windows usually share a fingerprint, so there are far fewer fingerprints than windows to join.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, split

from gazeloom.llm.batches import map_texts
from gazeloom.llm.corpus import (
    DOCUMENT_KEY_FIELD,
    select_keyed_texts,
    semi_join_documents,
)
from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.llm.words import (
    Words,
    hash_ngrams,
    expand_run_lengths,
    build_translation_table,
)
from gazeloom.session import register_module_by_value
from gazeloom.workspace import releases_intermediates

register_module_by_value(__name__)

_ASCII_NON_ALPHANUMERIC = bytes(range(128)).translate(
    None, (string.ascii_letters + string.digits).encode()
)
_TRANSLATION_TABLE = build_translation_table(_ASCII_NON_ALPHANUMERIC, lower=True)

# Each fingerprint is stored with the passage spanning the consecutive windows that share it.
_FINGERPRINTS_SCHEMA = "prints array<struct<fingerprint: bigint, width: bigint, start: bigint, passage: string>>"

# The Bloom filter is capped at 32 MB. Each fingerprint sets three bits in a single cell.
_MAX_BLOOM_CELLS = 1 << 22
_BLOOM_HASH_SHIFTS = (0, 6, 12)
_BLOOM_CELL_SHIFT = 18


def _winnow(
    words: Words,
    width_masks: Iterable[tuple[int, np.ndarray]],
    gram_words: int,
    fingerprint_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.Array:
    """Compute fingerprints per text. ``width_masks`` pairs each window width with a text mask."""
    hashes = words.hashes()
    text_idx, word_pos = expand_run_lengths(words.counts)
    remaining_words = words.counts[text_idx] - word_pos
    run_chunks = [np.empty((4, 0), np.int64)]
    for width, text_mask in width_masks:
        ngram_hashes = hash_ngrams(hashes, min(width, gram_words)).view(np.int64)
        min_hashes = ngram_hashes.copy()
        for offset in range(1, width - gram_words + 1):
            np.minimum(
                min_hashes[:-offset], ngram_hashes[offset:], out=min_hashes[:-offset]
            )
        is_valid_window = (remaining_words >= width) & text_mask[text_idx]
        is_run_start = (min_hashes != np.roll(min_hashes, 1)) | (word_pos == 0)
        first_idx = np.flatnonzero(is_valid_window & is_run_start)
        last_idx = np.flatnonzero(
            is_valid_window & (np.roll(is_run_start, -1) | (remaining_words == width))
        )
        if fingerprint_filter:
            keep_mask = fingerprint_filter(min_hashes[first_idx])
            first_idx = first_idx[keep_mask]
            last_idx = last_idx[keep_mask]
        run_chunks.append(
            np.stack(
                [
                    min_hashes[first_idx],
                    np.full_like(first_idx, width),
                    first_idx,
                    last_idx,
                ]
            )
        )
    runs = np.hstack(run_chunks)
    fingerprint, width, first_idx, last_idx = runs[:, np.argsort(runs[2])]
    passages = pa.array(
        words.phrases(first_idx, last_idx - first_idx + width), pa.binary()
    ).view(pa.string())
    fingerprint_structs = pa.StructArray.from_arrays(
        [fingerprint, width, word_pos[first_idx], passages],
        ["fingerprint", "width", "start", "passage"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_idx, words.bounds), fingerprint_structs
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return one row per item fingerprint. An item shorter than a window counts as one window."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"], _TRANSLATION_TABLE)
        item_widths = np.minimum(words.counts, window_words)
        width_masks = [
            (width, item_widths == width)
            for width in np.unique(item_widths[item_widths > 0])
        ]
        return {
            "item_id": batch["item_id"],
            "prints": _winnow(words, width_masks, gram_words),
        }

    items_df = benchmark.selectExpr(
        "nvl(string(item_id), '') AS item_id", "nvl(text, '') AS text"
    )
    fingerprints_df = map_texts(
        items_df, fingerprint_batch, f"item_id string, {_FINGERPRINTS_SCHEMA}"
    )
    return fingerprints_df.select("item_id", inline("prints"))


def _build_bloom_filter(
    item_fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    """Build a Bloom filter of item fingerprints. Saturation only increases false positives."""
    cells = np.zeros(min(4 * n_fingerprints + 1, _MAX_BLOOM_CELLS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    cell_idx = expr(f"pmod(fingerprint >> {_BLOOM_CELL_SHIFT}, {len(cells)}) AS cell")
    populated_cells = (
        item_fingerprints.groupBy(cell_idx)
        .agg(expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return cells


def _fingerprint_documents(
    docs: DataFrame, item_fingerprints: DataFrame, gram_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and its fingerprints that pass the Bloom filter."""
    counts_by_width = dict(item_fingerprints.groupBy("width").count().collect())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, sum(counts_by_width.values()))
    )

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        cells = bloom_filter.value[
            (fingerprints >> _BLOOM_CELL_SHIFT) % len(bloom_filter.value)
        ]
        return np.all(
            [cells >> (fingerprints >> shift & 63) & 1 for shift in _BLOOM_HASH_SHIFTS],
            axis=0,
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"], _TRANSLATION_TABLE)
        width_masks = [(width, words.counts >= width) for width in counts_by_width]
        fingerprints = _winnow(words, width_masks, gram_words, might_contain)
        return {
            "document": batch["document"],
            "n_words": words.counts,
            "prints": fingerprints,
        }

    return map_texts(
        select_keyed_texts(docs),
        fingerprint_batch,
        f"{DOCUMENT_KEY_FIELD}, n_words bigint, {_FINGERPRINTS_SCHEMA}",
    )


def _expand_to_windows(fingerprints: DataFrame, key_col: str) -> DataFrame:
    """Explode each fingerprint's passage into one row per window, including the window's text."""
    windows_sql = (
        "transform(sequence(1, size(words) - width + 1), at -> slice(words, at, width))"
    )
    tokenized_df = fingerprints.withColumn("words", split("passage", " "))
    exploded_df = tokenized_df.selectExpr(
        key_col, "start", "width", f"posexplode({windows_sql}) AS (step, words)"
    )
    return exploded_df.selectExpr(
        key_col, "start + step AS start", "width", "array_join(words, ' ') AS phrase"
    )


def _count_covered_words(spans_col: str) -> Column:
    """Count the words covered by at least one span. Spans must be sorted by start position."""
    return expr(f"""aggregate(
        {spans_col},
        struct(0L AS total, 0L AS reach),
        (seen, span) -> struct(
            seen.total + greatest(span.stop - greatest(span.start, seen.reach), 0) AS total,
            greatest(span.stop, seen.reach) AS reach),
        seen -> seen.total)""")


@releases_intermediates
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 8,
    one_word_in: int = 20,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words from a ``benchmark`` item.

    Text is tokenized on non-alphanumeric ASCII characters, with A-Z lowercased. An item
    (``item_id``, ``text``) shorter than a window must match in full. Candidates are found by
    joining on fingerprints, then verified by comparing the words in each window, so there are no
    false negatives and hash collisions can't cause false positives.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, the matching ``spans``
    (zero-based word offsets, ``stop`` exclusive), ``n_hit`` (words covered by the spans), the
    sorted ``item_ids`` as strings, and ``contaminated``, which is true if the fraction of matched
    words is at least ``1 / one_word_in``.

    Null and empty texts have no words and never match; long texts are not truncated. Duplicate
    documents get the same result, and duplicate items count once. Document ids may be null, and a
    null item id is reported as an empty string. An empty benchmark produces no matches.
    """
    item_fingerprints_df = materialize_and_cleanup(
        _fingerprint_benchmark_items(benchmark, window_words, gram_words)
    )
    scanned_df = materialize_and_cleanup(
        _fingerprint_documents(docs, item_fingerprints_df, gram_words)
    )
    doc_fingerprints_df = scanned_df.select("document", inline("prints"))
    join_keys_df = materialize_and_cleanup(
        item_fingerprints_df.select("fingerprint", "width").distinct()
    )
    candidates_df = _expand_to_windows(
        doc_fingerprints_df.join(join_keys_df, ["fingerprint", "width"], "semi"),
        "document",
    )

    item_windows_df = materialize_and_cleanup(
        _expand_to_windows(item_fingerprints_df, "item_id")
        .select("phrase", "item_id")
        .distinct()
    )
    matches_df = materialize_and_cleanup(
        candidates_df.join(
            materialize_and_cleanup(item_windows_df.select("phrase").distinct()),
            "phrase",
            "semi",
        )
    )
    spans_df = matches_df.groupBy("document").agg(
        expr("sort_array(collect_set(struct(start, start + width AS stop))) AS spans")
    )
    matched_items_df = (
        matches_df.select("document", "phrase")
        .distinct()
        .join(item_windows_df, "phrase")
    )
    item_ids_df = matched_items_df.groupBy("document").agg(
        expr("sort_array(collect_set(item_id)) AS item_ids")
    )

    joined_df = scanned_df.join(spans_df, "document", "left").join(
        item_ids_df, "document", "left"
    )
    array_exprs = (f"nvl({name}, array()) AS {name}" for name in ("spans", "item_ids"))
    joined_df = joined_df.selectExpr("document.*", "n_words", *array_exprs)
    coverage_df = joined_df.withColumn("n_hit", _count_covered_words("spans"))
    is_contaminated = expr(f"n_hit > 0 AND {one_word_in} * n_hit >= n_words")
    return coverage_df.withColumn("contaminated", is_contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated rows and deduplicate the rest by id and text, preserving all columns."""
    return semi_join_documents(
        docs, find_contamination(docs, benchmark).where("NOT contaminated")
    )
