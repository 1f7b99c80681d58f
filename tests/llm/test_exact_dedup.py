"""Test exact deduplication against a direct comparison of whitespace-normalized texts."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from gazeloom.llm.corpus import select_keyed_texts, semi_join_documents
from gazeloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from gazeloom.workspace import materialize
from tests.llm.corpus import min_id, make_full_row
from tests.support import assert_rows


def expected_groups(rows):
    normalized = [
        (doc_id, re.sub("[ \t-\r]+", " ", text or "")) for doc_id, text in rows
    ]
    for doc_id, text in normalized:
        ids = [other_id for other_id, other_text in normalized if other_text == text]
        digest = sha256(text.encode()).hexdigest()
        yield doc_id, min_id(ids), len(ids), doc_id == min_id(ids), digest


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda text: length(text) % 3], ids=["md5", "colliding"]
)
def test_groups_equal_texts_regardless_of_hash_collisions(docs, rows, content_hash):
    result_df = find_exact_duplicates(docs, content_hash=content_hash)
    assert_rows(result_df.drop("text_hash"), expected_groups(rows))


def test_keeps_one_full_row_per_duplicate_group(docs, rows):
    expected = {
        make_full_row(*row)
        for row, group in zip(rows, expected_groups(rows))
        if group[3]
    }
    assert_rows(drop_exact_duplicates(docs), expected)


@pytest.mark.usefixtures("many_partitions")
def test_semi_join_shuffles_texts_once(docs, rows, activity):
    keys_df = materialize(select_keyed_texts(docs).select("document.*"))
    with activity() as metrics:
        materialize(semi_join_documents(docs, keys_df))
    assert metrics.rows_shuffled == 2 * len(rows)


def test_empty_input_returns_no_rows(no_docs):
    assert_rows(drop_exact_duplicates(no_docs), [])
