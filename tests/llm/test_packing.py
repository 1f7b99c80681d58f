"""Test sequence packing with an exact round trip, and cut selection against exhaustive search."""

from __future__ import annotations

import os
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gazeloom.llm.packing import find_optimal_cuts, pack_documents
from gazeloom.llm.tokens import ChunkTokenizer
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows, to_tuples

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def chunked(path) -> ChunkTokenizer:
    return ChunkTokenizer(Path(path).read_text(encoding="utf-8"))


FRAGMENTS = [
    *" \n\t\r.,!?'\u00a0\u2003\u3000\x1c\x85é😀7",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_chunk_tokenizer_matches_reference_token_ids(chunked, encode, texts):
    actual = chunked.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == list(map(encode, texts))


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        ChunkTokenizer(
            Path(path).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_selected_cuts_minimize_cost(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_cost(cuts):
        return sum(
            8 - (b - a) + penalties[b] if b - a <= 8 else 1e9 for a, b in pairwise(cuts)
        )

    candidates = (
        inner_cuts
        for n in range(len(positions))
        for inner_cuts in combinations(positions[1:-1], n)
    )
    selected_cuts = find_optimal_cuts(positions, list(penalties.values()), 8)
    assert (selected_cuts[0], selected_cuts[-1]) == (0, positions[-1])
    assert compute_cost(selected_cuts) == min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )


def test_sequences_contain_every_token_once_in_order(docs, rows, path, encode):
    packed_df = pack_documents(docs, path, EOS_TOKEN_ID, shard_documents=16)
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    unpacked = []
    for segment in segments:
        if segment.start == 0:
            unpacked.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.start, 4 * segment.length) == (
            len(unpacked[-1][2]),
            len(segment.ids),
        )
        unpacked[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
    expected = [
        (doc_id, len(encode(text)) + 1, [*encode(text), EOS_TOKEN_ID])
        for doc_id, text in rows
    ]
    assert sorted(map(repr, unpacked)) == sorted(map(repr, expected))
    doc_order = [-np.inf if doc_id is None else doc_id for doc_id, *_ in unpacked]
    assert doc_order == sorted(doc_order)

    sequences = [
        list(group)
        for _, group in groupby(segments, lambda segment: segment.sequence_id)
    ]
    for sequence in sequences:
        *offsets, size = accumulate((segment.length for segment in sequence), initial=0)
        assert [segment.offset for segment in sequence] == offsets and size <= 2048
    assert sum(segment.length for segment in segments) > 0.96 * 2048 * len(sequences)
    assert_rows(
        pack_documents(docs.coalesce(1), path, EOS_TOKEN_ID, shard_documents=16),
        to_tuples(packed_df),
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark, path):
    rows = [(1, "a b c d e f"), (2, "a b. c d. e f g h"), (3, "a b c d e f g h i j k")]
    packed_df = pack_documents(
        make_documents_df(spark, rows), path, EOS_TOKEN_ID, capacity=8
    )
    expected = [(1, 0, 7), (2, 0, 6), (2, 6, 5), (3, 0, 8), (3, 8, 4)]
    assert_rows(packed_df.select("doc_id", "start", "length"), expected)


def test_empty_input_returns_no_rows(no_docs, path):
    assert_rows(pack_documents(no_docs, path, EOS_TOKEN_ID), [])
