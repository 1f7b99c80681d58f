"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gazeloom.llm.components import connected_components
from gazeloom.llm.gray_index import build_index_levels, cluster_codes
from gazeloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tests.llm.corpus import ascii_lower, components, min_id, make_full_row, split_words
from tests.support import assert_rows


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def group_by_hamming_distance(codes, radius: int = 4) -> dict:
    pairs = combinations(set(codes), 2)
    return components(
        codes, (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= radius)
    )


def generate_nearby_hashes(seed: int, n: int, bits: int) -> list[int]:
    """Generate hashes by flipping 1 to 7 bits of an earlier hash.

    This puts many pairs just inside or just outside the Hamming radius.
    """
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(3)]
    while len(codes) < n:
        bits_to_flip = rng.sample(range(64 - bits, 64), rng.randint(1, 7))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted(set(codes))


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    root_by_code = group_by_hamming_distance([code for _, code in fingerprints])
    assert len(set(root_by_code.values())) < len(root_by_code)
    return [
        (
            doc_id,
            code,
            root_by_code[code],
            min_id(
                i
                for i, other_code in fingerprints
                if root_by_code[other_code] == root_by_code[code]
            ),
        )
        for doc_id, code in fingerprints
    ]


def test_groups_match_pairwise_comparison(docs, expected):
    assert_rows(find_near_duplicates(docs).drop("text_hash"), expected)


def test_keeps_one_full_row_per_duplicate_group(docs, rows, expected):
    expected_rows = {
        make_full_row(*row) for row, group in zip(rows, expected) if row[0] == group[3]
    }
    assert_rows(drop_near_duplicates(docs), expected_rows)


def test_empty_input_returns_no_rows(no_docs):
    assert_rows(drop_near_duplicates(no_docs), [])


@pytest.mark.parametrize("bits", [12, 24, 64])
@pytest.mark.parametrize("radius", [0, 2, 4])
def test_index_clusters_all_pairs_within_radius(bits, radius):
    codes = generate_nearby_hashes(bits, 700, bits)
    roots = cluster_codes(np.array(codes, np.uint64), np.zeros(len(codes), int), radius)
    assert {
        code: codes[root] for code, root in zip(codes, roots)
    } == group_by_hamming_distance(codes, radius)


def test_index_stores_each_bit_once_per_path():
    codes = np.array(generate_nearby_hashes(1, 100, 20), np.uint64)
    paths = [
        (
            mask[np.arange(len(codes)) // 4**level],
            pattern[np.arange(len(codes)) // 4**level],
        )
        for level, (mask, pattern) in enumerate(build_index_levels(codes))
    ]
    assert (sum(np.bitwise_count(mask) for mask, _ in paths) == 64).all()
    assert (sum(pattern for _, pattern in paths) == codes).all()


def test_splitting_oversized_shards_preserves_groups(spark):
    codes = list(map(signed, generate_nearby_hashes(2, 900, 64)))
    result_df = group_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": codes})), 4, 32
    )
    root_by_code = group_by_hamming_distance(codes)
    non_singleton_roots = {root for code, root in root_by_code.items() if code != root}
    assert_rows(
        result_df,
        [item for item in root_by_code.items() if item[1] in non_singleton_roots],
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(500, n) for n in range(100, 900, 7)]
    degenerate_edges = [(3, 2), (3, 2), (60, 60), (None, 61), (62, None)]
    result_df = connected_components(
        spark.createDataFrame(chain + star + degenerate_edges, "a long, b long")
    )
    nodes = {node for edge in chain + star for node in edge}
    assert_rows(result_df, components(nodes, chain + star).items())
