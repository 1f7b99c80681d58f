"""Test the queries against their reference SQL, and the pipeline with injected documents."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gazeloom.llm import queries
from gazeloom.workspace import materialize
from tests.support import assert_matches_sql, get_test_data_dir


@pytest.mark.parametrize(
    "name",
    ["group_exact_duplicates", "strip_repeated_passages", "measure_contamination"],
)
def test_query_matches_reference_sql(spark, name):
    query = getattr(queries, name)
    data_dir = get_test_data_dir("sf0.001")
    assert assert_matches_sql(query(spark, data_dir), query, data_dir) > 0


def test_pipeline_drops_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    data_dir = Path(get_test_data_dir("sf0.001"))
    source_table = pq.read_table(data_dir / "documents.parquet")
    text_by_id = dict(
        zip(source_table["doc_id"].to_pylist(), source_table["text"].to_pylist())
    )
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    high_quality_words = [
        word
        for row in labels
        if row["quality"]
        for word in text_by_id[row["doc_id"]].split()
    ]
    first, second, third = (" ".join(high_quality_words[n::7][:2000]) for n in range(3))
    benchmark_text = " ".join(
        pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    )
    # Inject two clean texts built from corpus words, plus spam, a duplicate, a near duplicate
    # and a text contaminated with benchmark data.
    clean_texts = [first, second]
    spam = "BUY!! NOW!! OR!! NEVER!! " * 99
    bad_texts = [
        spam,
        first.replace(" ", "  "),
        f"{second} end",
        third + benchmark_text,
    ]
    injected_rows = [
        {"doc_id": 9000 + n, "text": text}
        for n, text in enumerate(clean_texts + bad_texts)
    ]
    table = pa.concat_tables(
        [source_table, pa.Table.from_pylist(injected_rows, source_table.schema)]
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(data_dir / name)

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/intermediate-*"))
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids - set(text_by_id) == {9000, 9001}
    assert len(packed_ids) > len(text_by_id) / 2
    assert len(set(checkpoint_dir.glob("*/intermediate-*")) - existing_paths) == 1


@pytest.mark.parametrize("table", ["docs", "no_docs"])
def test_stages_preserve_schema_for_edge_case_and_empty_inputs(spark, request, table):
    docs = source_df = request.getfixturevalue(table)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, get_test_data_dir("sf0.001")))
        assert docs.dtypes == source_df.dtypes
    assert pack(spark, docs, "").where("start = 0").count() == docs.count()
    assert docs.isEmpty() == source_df.isEmpty()
