"""Test repeated passage removal against a brute-force index of all n-grams."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from gazeloom.llm.substrings import build_difference_cover, remove_repeated_passages
from tests.llm.corpus import make_documents_df, split_words
from tests.support import assert_rows


def expected_deduplicated_rows(rows, width: int):
    def iter_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_id_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, ngram in iter_ngrams(split_words(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, ngram in iter_ngrams(words):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_indices.update(range(start, start + width))
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, deduplicated_text, len(words), len(removed_indices), spans


def test_passage_removal_matches_brute_force_on_edge_cases(docs, rows):
    assert_rows(
        remove_repeated_passages(docs).drop("text_hash"),
        expected_deduplicated_rows(rows, 13),
    )


@pytest.mark.parametrize("width, period", [(13, 7), (11, 11)])
def test_removes_repeats_at_every_offset_with_two_word_vocabulary(spark, width, period):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(9, 70)))) for n in range(70)]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), width, period)
    assert_rows(result_df.drop("text_hash"), expected_deduplicated_rows(rows, width))


@pytest.mark.parametrize("period", range(1, 33))
def test_difference_cover_generates_all_residues(period):
    cover = build_difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5


def test_empty_input_returns_no_rows(no_docs):
    assert_rows(remove_repeated_passages(no_docs), [])
