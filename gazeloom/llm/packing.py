"""Pack ordered documents into training sequences using optimal cut points."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from gazeloom.llm.batches import iter_text_slices
from gazeloom.llm.corpus import select_keyed_texts
from gazeloom.llm.tokens import ChunkTokenizer
from gazeloom.llm.words import counts_to_offsets, expand_run_lengths
from gazeloom.operators.numbering import number_rows
from gazeloom.session import register_module_by_value
from gazeloom.workspace import releases_intermediates

register_module_by_value(__name__)

_MAX_SHARDS = 1 << 18
_SEQUENCE_BITS = 40
_TOKENS_PER_BATCH = 1 << 21
_INNER_CUT_STRIDE = 16

_SEGMENTS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class CutPenalties(NamedTuple):
    """Penalties for splitting a document, in padding tokens. Cuts between documents are free."""

    between_sentences: int = 8
    inside_sentence: int = 48


class _TokenizedDocument(NamedTuple):
    shard: int
    doc_id: int | None
    ids: np.ndarray


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the cut positions, including both endpoints, that minimize padding plus penalties.

    A window from position i to j costs ``capacity - (j - i)`` plus the penalty at j. The best
    predecessor of j therefore minimizes ``cost[i] + i`` among positions within ``capacity``. A
    monotonic queue finds it in amortized constant time. Ties go to the latest position.
    """
    costs = [positions[0]]
    predecessors = [0]
    queue = deque([0])
    for index in range(1, len(positions)):
        min_position = positions[index] - capacity
        while positions[queue[0]] < min_position:
            queue.popleft()
        cost = costs[queue[0]] + capacity + penalties[index]
        costs.append(cost)
        predecessors.append(queue[0])
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _find_candidate_cuts(
    doc_offsets: np.ndarray,
    sentence_starts: np.ndarray,
    capacity: int,
    penalties: CutPenalties,
) -> tuple[list[int], list[int]]:
    """Return candidate cut positions and their penalties.

    Sentences longer than the mid-sentence penalty or ``capacity`` also get interior candidates.
    """
    stride = min(_INNER_CUT_STRIDE, capacity)
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_starts]))
    lengths = np.diff(boundaries)
    too_long = lengths > min(penalties.inside_sentence, capacity)
    sentence_idx, step = expand_run_lengths(
        np.where(too_long, (lengths - 1) // stride, 0)
    )
    costs = np.full(doc_offsets[-1] + 1, -1, np.int32)
    costs[boundaries[sentence_idx] + (step + 1) * stride] = penalties.inside_sentence
    costs[sentence_starts] = penalties.between_sentences
    costs[doc_offsets] = 0
    positions = np.flatnonzero(costs >= 0)
    return positions.tolist(), costs[positions].tolist()


def _batch_documents(
    docs: Iterable[_TokenizedDocument],
) -> Iterator[list[_TokenizedDocument]]:
    """Yield batches of about two million tokens without splitting documents."""
    batch, n_tokens = [], 0
    for doc in docs:
        batch.append(doc)
        n_tokens += len(doc.ids)
        if n_tokens >= _TOKENS_PER_BATCH:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _build_segments(
    doc_ids: list,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_seq_id: int,
) -> pa.RecordBatch:
    """Split the token stream into segments at document and sequence boundaries."""
    offsets = np.union1d(doc_offsets, cuts)
    starts = offsets[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
    seq_idx = np.searchsorted(cuts, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": first_seq_id + seq_idx,
            "offset": starts - cuts[seq_idx],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


@releases_intermediates
def _compute_shard_boundaries(docs: DataFrame, shard_documents: int) -> np.ndarray:
    """Return the starting document id of each shard except the first.

    Boundaries depend only on the ids, and the shard count is capped at ``_MAX_SHARDS``.
    """
    doc_ids = docs.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    ranked = number_rows(doc_ids, "rank", ["doc_id"])
    shard_size = max(shard_documents, -(-ranked.count() // _MAX_SHARDS))
    boundary_rows = ranked.where(f"rank > 0 AND rank % {shard_size} = 0").collect()
    return np.array(sorted(row.doc_id for row in boundary_rows), np.int64)


def _assign_shard(doc_id: Column, shard_boundaries: np.ndarray) -> Column:
    def find_shards(doc_ids: pa.Array) -> pa.Array:
        filled_ids = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(
            np.searchsorted(shard_boundaries, filled_ids, side="right"), pa.int32()
        )

    return arrow_udf(find_shards, "int")(doc_id)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 2048,
    penalties: CutPenalties = CutPenalties(),
    shard_documents: int = 8192,
) -> DataFrame:
    """Tokenize documents, concatenate them in id order and split the stream into sequences.

    ``eos_token_id`` is appended to each document. Dynamic programming chooses the cuts that
    minimize padding up to ``capacity`` plus ``penalties``. It runs on batches of about two million
    tokens within shards of ``shard_documents`` consecutive ids; batching can only leave the last
    sequence of each batch underfilled. The result is independent of the input partitioning.

    Returns one row per document segment: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id`` (increasing in stream order, with gaps between shards),
    ``offset`` within that sequence, and the token ``ids`` as little-endian 32-bit integers.

    Null or empty text yields only the EOS token, and long text spans as many sequences as needed.
    Every row is packed, including duplicates. Null ids sort first, and rows with the same id are
    ordered by text hash. ``tokenizer_file`` only needs to be readable on the driver.
    """
    if capacity < 1 or min(penalties) < 0:
        raise ValueError(
            "The capacity must be positive, and no penalty may be negative."
        )
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize(
        tokenizer: ChunkTokenizer, batches: Iterator
    ) -> Iterator[_TokenizedDocument]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], 2 << 20):
                shards, doc_ids, texts = batch[rows].to_pydict().values()
                for shard, doc_id, ids in zip(shards, doc_ids, tokenizer.encode(texts)):
                    yield _TokenizedDocument(
                        shard, doc_id, np.append(ids, np.uint32(eos_token_id))
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(tokenizer_broadcast.value)
        for shard, shard_docs in groupby(
            tokenize(tokenizer, batches), attrgetter("shard")
        ):
            sequence_id = shard << _SEQUENCE_BITS
            for doc_batch in _batch_documents(shard_docs):
                _, doc_ids, tokens = zip(*doc_batch)
                ids = np.concatenate(tokens)
                offsets = counts_to_offsets(list(map(len, tokens)))
                sentence_starts = tokenizer.sentence_starts(ids)
                positions, costs = _find_candidate_cuts(
                    offsets, sentence_starts, capacity, penalties
                )
                cuts = np.array(find_optimal_cuts(positions, costs, capacity))
                yield _build_segments(doc_ids, ids, offsets, cuts, sequence_id)
                sequence_id += len(cuts) - 1

    shard_boundaries = _compute_shard_boundaries(docs, shard_documents)
    texts = select_keyed_texts(docs).select("document.*", "text")
    sharded = texts.withColumn("shard", _assign_shard(col("doc_id"), shard_boundaries))
    partitioned = sharded.repartitionById(len(shard_boundaries) + 1, "shard")
    ordered = partitioned.sortWithinPartitions("doc_id", "text_hash")
    utf8_texts = ordered.selectExpr(
        "shard", "doc_id", "binary(make_valid_utf8(text)) AS text"
    )
    return utf8_texts.mapInArrow(pack_partition, _SEGMENTS_SCHEMA)
