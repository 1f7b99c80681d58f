"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gazeloom.llm.batches import map_texts
from gazeloom.llm.components import connected_components
from gazeloom.llm.corpus import (
    DOCUMENT_KEY_FIELD,
    select_keyed_texts,
    semi_join_documents,
)
from gazeloom.llm.gray_index import cluster_codes
from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.llm.words import Words, expand_run_lengths, build_translation_table
from gazeloom.session import get_target_partition_count, register_module_by_value
from gazeloom.workspace import releases_intermediates

register_module_by_value(__name__)

_HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each ``document`` key with its 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` forms a single
    shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"], build_translation_table(lower=True))
        width = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(width > 0, words.counts - width + 1, 0)
        text_idx, word_pos = expand_run_lengths(n_shingles)
        shingles = words.phrases(words.bounds[text_idx] + word_pos, width[text_idx])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        votes = [
            np.bincount(text_idx * 256 + byte, minlength=256 * len(batch)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(votes) > n_shingles[:, None], axis=1, bitorder="little"
        )
        return {"document": batch["document"], "fingerprint": bits.view("<i8").ravel()}

    return map_texts(
        select_keyed_texts(docs),
        fingerprint_batch,
        f"{DOCUMENT_KEY_FIELD}, fingerprint bigint",
    )


@releases_intermediates
def group_fingerprints(
    fingerprints: DataFrame, max_bits: int = 4, shard_size: int = 1 << 20
) -> DataFrame:
    """Cluster fingerprints that are within Hamming distance ``max_bits`` of another fingerprint.

    The fingerprints must be distinct. They are assigned to shards of at most ``shard_size`` so that
    every matching pair shares a shard. Spark sorts each shard by Gray rank, and the shard's index
    produces a spanning forest instead of all pairs.

    Returns ``fingerprint`` and ``component``, omitting fingerprints with no match. The result is
    exact and independent of ``shard_size``.
    """
    if shard_size < 2 << max_bits:
        raise ValueError(
            f"A radius of {max_bits} bits needs shards of at least {2 << max_bits}."
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, shard_starts in _regroup_by_shard(batches):
            roots = codes[cluster_codes(codes.view(np.uint64), shard_starts, max_bits)]
            yield pa.record_batch(
                {"code": codes[codes != roots], "root": roots[codes != roots]}
            )

    sharded = _assign_shards(fingerprints.select("fingerprint"), max_bits, shard_size)
    n_partitions = get_target_partition_count(fingerprints.sparkSession)
    ranked = _with_gray_rank(sharded.repartition(n_partitions, "mask", "pattern"))
    ordered = ranked.sortWithinPartitions("mask", "pattern", "rank").select(
        "mask", "fingerprint"
    )
    forest = ordered.mapInArrow(build_edges, "code bigint, root bigint")
    return connected_components(forest).withColumnRenamed("node", "fingerprint")


def _assign_shards(
    fingerprints: DataFrame, max_bits: int, shard_size: int
) -> DataFrame:
    """Assign fingerprints to shards (top-level index nodes) keyed by ``mask`` and ``pattern``.

    By the pigeonhole principle, matching fingerprints agree on at least one of ``max_bits + 1`` bit
    blocks. The same holds for a shard's unmasked bits, so oversized shards are split recursively.
    """
    pending, masks, shards = fingerprints.withColumn("mask", expr("0L")), [0], None
    while masks:
        mask_map_sql = ", ".join(
            f"{mask}L, array({_widen_mask(mask, max_bits + 1)})" for mask in masks
        )
        assigned = pending.selectExpr(
            f"explode(map({mask_map_sql})[mask]) AS mask", "fingerprint"
        )
        assigned = assigned.withColumn("pattern", expr("fingerprint & mask"))
        sizes = assigned.groupBy("mask", "pattern").count()
        oversized = materialize_and_cleanup(sizes.where(col("count") > shard_size))
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        pending = assigned.join(oversized, ["mask", "pattern"], "semi")
        within_limit = assigned.join(oversized, ["mask", "pattern"], "anti")
        shards = within_limit if shards is None else shards.unionByName(within_limit)
    return shards


def _widen_mask(mask: int, n_blocks: int) -> str:
    """Return comma-separated SQL literals, each extending ``mask`` by a block of unmasked bits."""
    unmasked = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = [
        sum(1 << int(bit) for bit in block)
        for block in np.array_split(unmasked, n_blocks)
    ]
    return ", ".join(f"{mask | block - (block >> 63 << 64)}L" for block in blocks)


def _with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add each fingerprint's Gray code ``rank``: the prefix XOR from the most significant bit."""
    ranked = fingerprints.withColumn("rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked


def _regroup_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align sorted batches to shard boundaries, yielding codes and their shards' start offsets."""
    masks = codes = shard_starts = np.empty(0, np.int64)
    for batch in filter(len, batches):
        masks = np.concatenate([masks, batch["mask"]])
        codes = np.concatenate([codes, batch["fingerprint"]])
        is_shard_start = (masks != np.roll(masks, 1)) | (
            (codes ^ np.roll(codes, 1)) & masks != 0
        )
        shard_starts = np.maximum.accumulate(
            np.where(is_shard_start, np.arange(len(codes)), 0)
        )
        if last_start := shard_starts[-1]:
            yield codes[:last_start], shard_starts[:last_start]
            masks = masks[last_start:]
            codes = codes[last_start:]
            shard_starts = shard_starts[last_start:] - last_start
    if len(codes):
        yield codes, shard_starts


@releases_intermediates
def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most ``max_bits`` apart.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``, and the component's
    minimum fingerprint and id as ``component`` and ``component_id``. Identical fingerprints share
    a single index entry.

    Null and empty texts have fingerprint zero and are matched normally; long texts are not
    truncated. Duplicate rows get the same result. A row with a null id can still connect other
    rows, and its ``component_id`` is null only if every id in its component is null.
    """
    fingerprints = materialize_and_cleanup(simhash_fingerprints(docs, shingle_words))
    distinct = materialize_and_cleanup(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("first_id")
        )
    )
    components = group_fingerprints(distinct, max_bits)
    members = components.join(distinct, "fingerprint")
    min_ids = materialize_and_cleanup(
        members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    )
    component_lookup = materialize_and_cleanup(
        distinct.join(components.join(min_ids, "component"), "fingerprint", "left")
    )
    return fingerprints.join(component_lookup, "fingerprint", "left").selectExpr(
        "document.*",
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
        "coalesce(group_id, first_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicates`` component, preserving all columns.

    Keeps the row with the smallest id, breaking ties by the smallest ``text_hash``.
    """
    components = find_near_duplicates(docs, shingle_words, max_bits)
    representatives = components.where("doc_id <=> component_id").groupBy(
        "component", "doc_id"
    )
    return semi_join_documents(
        docs, representatives.agg(F.min("text_hash").alias("text_hash"))
    )
