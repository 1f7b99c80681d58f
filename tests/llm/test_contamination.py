"""Test benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import random

import pytest

from gazeloom.llm.contamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    generate_text,
    make_full_row,
    split_words,
)
from tests.support import assert_rows

# Synthetic items: exact match, mixed case, duplicate ID, null ID, short, blank and unmatched.
BENCHMARK_ITEMS = [
    (9, generate_text(2, 60)),
    (10, generate_text(2, 14).replace("a", "A").replace(" ", " -- ")),
    (10, generate_text(2, 14)),
    (None, generate_text(50, 13)),
    (11, generate_text(51, 5)),
    (12, "ONE"),
    (13, None),
    (14, "?!"),
    (15, generate_text(99, 40)),
    (16, "ha " * 20),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS width"
    )


def expected_contamination(rows, items):
    def tokenize(text):
        return split_words(ascii_lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def iter_ngrams(words, width):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    ids_by_ngram = {}
    for item_id, text in items:
        for _, ngram in iter_ngrams(tokenize(text), min(len(tokenize(text)), 13)):
            ids_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = tokenize(text)
        candidates = (
            entry
            for width in set(map(len, ids_by_ngram))
            for entry in iter_ngrams(words, width)
        )
        hits = sorted(
            (start, len(ngram), ngram)
            for start, ngram in candidates
            if ngram in ids_by_ngram
        )
        n_matched = len(
            {start + offset for start, width, _ in hits for offset in range(width)}
        )
        spans = [{"start": start, "stop": start + width} for start, width, _ in hits]
        matched_ids = sorted(
            {matched_id for *_, ngram in hits for matched_id in ids_by_ngram[ngram]}
        )
        yield doc_id, len(
            words
        ), spans, matched_ids, n_matched, n_matched > 0 and 20 * n_matched >= len(words)


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["items", "no items"])
def test_contamination_matches_brute_force_on_edge_cases(spark, docs, rows, items):
    result_df = find_contamination(docs, make_benchmark_df(spark, items))
    assert_rows(result_df.drop("text_hash"), expected_contamination(rows, items))


def test_finds_all_matches_despite_ties_in_two_word_vocabulary(spark):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("ab", k=n))) for n in range(90)]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(6, 40)]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows(result_df.drop("text_hash"), expected_contamination(rows, items))


def test_keeps_rows_below_contamination_threshold_unchanged(spark, docs, rows):
    expected = {
        make_full_row(*row)
        for row, result in zip(rows, expected_contamination(rows, BENCHMARK_ITEMS))
        if not result[-1]
    }
    assert make_full_row(*rows[-1]) in expected
    assert_rows(
        drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS)), expected
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    assert_rows(
        drop_contaminated(no_docs, make_benchmark_df(spark, BENCHMARK_ITEMS)), []
    )
