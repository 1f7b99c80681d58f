"""Test the quality classifier's gradients, attention weights and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from gazeloom.llm import attention, quality
from gazeloom.llm.queries import score_document_quality
from tests.llm.corpus import make_documents_df, generate_text, make_full_row
from tests.support import assert_rows, get_test_data_dir

# Synthetic spam; a single passage of it makes a document low quality.
SPAM = "BUY $$$ NOW !!! " * 16


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (n, f"{generate_text(n, 256)} {SPAM if n % 2 else generate_text(-n, 64)}")
        for n in range(60)
    ]
    edge_case_labels = [(None, 1), (0, None), (1, 7), (0, 1), (999, 0)]
    labels = [(n, 1 - n % 2) for n in range(60)] + edge_case_labels
    return make_documents_df(spark, texts), spark.createDataFrame(
        labels, "doc_id long, label int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return quality.fit_quality_model(*examples, steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = attention.init_weights(4, rng)
    weights = attention.Weights(
        *(5 * weight.astype(float) for weight in initial_weights)
    )
    features = rng.normal(size=(6, 4))
    sizes = np.array([1, 3, 2])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        scores = attention.forward(weights, features, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weight, gradient in zip(
        weights, attention.compute_gradients(weights, features, sizes, labels)
    ):
        delta = rng.normal(size=weight.shape) * 1e-7
        base_loss = compute_loss()
        weight += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weight -= delta


def test_attention_detects_spam_passage_at_end_of_long_text(model):
    texts = pa.array(
        [
            f"{generate_text(777, 64 * 9)} {SPAM}".encode(),
            generate_text(777, 64 * 10).encode(),
        ]
    )
    output = attention.forward(model, *quality.extract_passage_features(texts))
    assert output.attention[9] > 0.5
    assert output.scores[0] < 0.3 and output.scores[1] > 0.9


def test_edge_case_scores_depend_only_on_text(docs, rows, model):
    scored_rows = docs.select(
        "text", quality.quality_score(model, col("text"))
    ).collect()
    score_by_text = dict(scored_rows)
    assert len(scored_rows) == len(rows) and len(set(scored_rows)) == len(score_by_text)
    assert (
        all(0 <= score <= 1 for score in score_by_text.values())
        and score_by_text[None] == score_by_text[""]
    )
    expected = [make_full_row(*row) for row in rows if score_by_text[row[1]] >= 0.7]
    assert_rows(quality.drop_low_quality(docs, model), expected)


def test_training_respects_document_and_byte_limits(examples, monkeypatch):
    monkeypatch.setattr(
        quality, "fit", lambda features, sizes, labels, steps: len(labels)
    )
    assert quality.fit_quality_model(*examples, max_documents=7) == 7
    assert 2 <= quality.fit_quality_model(*examples, max_bytes=7000) <= 3


def test_keeps_all_rows_when_training_set_is_empty(docs, rows, no_docs, examples):
    model = quality.fit_quality_model(no_docs, examples[1])
    assert quality.drop_low_quality(docs, model).count() == len(rows)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    scored_rows = score_document_quality(spark, data_dir).collect()
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    predictions = {row.doc_id: row.predicted for row in scored_rows if row.held_out}
    held_out = [row for row in labels.to_pylist() if row["doc_id"] in predictions]
    for label in (0, 1):
        correct = [
            predictions[row["doc_id"]] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert np.mean(correct) >= 0.9

    flipped_labels = [
        {**row, "quality": row["quality"] ^ (row["doc_id"] in predictions)}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_rows(score_document_quality(spark, str(tmp_path)), map(tuple, scored_rows))
