"""Tests for table publishing and intermediate table storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from gazeloom import filesystem
from gazeloom.session import run_concurrently
from gazeloom.store import Layout, UpsertSpec, Store
from gazeloom.workspace import materialize, releases_intermediates, get_checkpoint_dir
from tests.support import assert_rows


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "study string, value int")


def test_draft_is_invisible_until_committed(spark, tmp_path, table):
    Store(spark, tmp_path, Layout("study")).publish({"t": table(("a", 1))})
    draft = Store(spark, tmp_path, Layout("study")).draft({"t": table(("a", 2))})
    assert_rows(Store(spark, tmp_path, Layout("study")).read("t"), [("a", 1)])
    draft.commit()
    assert_rows(Store(spark, tmp_path, Layout("study")).read("t"), [("a", 2)])


def test_partition_overwrite_preserves_other_partitions_and_old_files(
    spark, tmp_path, table
):
    special_key = "b/ü=1% {x}*"
    store = Store(spark, tmp_path, Layout("study"))
    store.publish(
        {
            "t": table(("007", 1), (special_key, 2), (None, 3)),
            "gone": table((special_key, 4)),
        }
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    store.publish({"t": table((special_key, 5))}, replace=[special_key])
    assert_rows(store.read("t"), [("007", 1), (special_key, 5), (None, 3)])
    assert_rows(store.read("t", [None, "007"]), [("007", 1), (None, 3)])
    assert store.read("gone").isEmpty()
    superseded = {(folder.table, folder.part) for folder in store.superseded()}
    assert superseded == {("t", special_key), ("gone", special_key)}
    assert original_files < set(tmp_path.rglob("*.parquet"))


def test_appends_and_commit_labels_persist_after_reopening(spark, tmp_path, table):
    for value in (1, 2):
        tables = {"log": table(("a", value)), "latest": table(("a", value))}
        store = Store(spark, tmp_path, Layout("study"))
        store.publish(tables, f"batch {value}", ["a"], append_to=["log"])
    store = Store(spark, tmp_path, Layout("study"))
    assert store.has("batch 1") and not store.has("batch 3")
    assert_rows(store.read("log"), [("a", 1), ("a", 2)])
    assert_rows(store.read("latest"), [("a", 2)])


def test_compaction_merges_files_and_preserves_rows_and_labels(spark, tmp_path, table):
    store = Store(spark, tmp_path, Layout("study"))
    for value in range(3):
        store.publish(
            {"t": table(("a", value), ("b", value))}, f"batch {value}", replace=[]
        )
    store = Store(spark, tmp_path).compact()
    assert store.has("batch 0") and len(store.read("t").inputFiles()) == 2
    assert_rows(
        store.read("t"), [(study, value) for study in "ab" for value in range(3)]
    )


def test_upsert_replaces_or_deletes_rows_for_listed_keys(spark, tmp_path, table):
    specs = dict.fromkeys(["t", "keys"], UpsertSpec(["study"], "keys"))
    initial_df = table(("a", 1), ("b", 1), ("c", 1))
    Store(spark, tmp_path).upsert({"t": initial_df, "keys": initial_df}, specs)
    updates = {"t": table(("a", 2), ("a", 3)), "keys": table(("a", 0), ("b", 0))}
    store = Store(spark, tmp_path).upsert(updates, specs)
    assert_rows(store.read("t"), [("a", 2), ("a", 3), ("c", 1)])
    store.compact().upsert(dict.fromkeys(specs, table(("c", 4))), specs)
    assert_rows(Store(spark, tmp_path).read("t"), [("a", 2), ("a", 3), ("c", 4)])


def test_opening_store_reads_only_tail_of_commit_log(
    spark, tmp_path, table, monkeypatch
):
    store = Store(spark, tmp_path, Layout("study")).publish(
        {"t": table(("a", 1), ("b", 1))}
    )
    for batch_id in range(1, 70):
        store.publish({}, f"batch {batch_id}", replace=["b"] if batch_id == 64 else [])
        assert Store(spark, tmp_path).n_commits == batch_id + 1
    read_text, calls = filesystem.read_text, []
    monkeypatch.setattr(
        filesystem, "read_text", lambda *args: calls.append(args) or read_text(*args)
    )
    store = Store(spark, tmp_path)
    assert len(calls) == 6 and store.has("batch 1") and store.has("batch 69")
    assert_rows(store.read("t"), [("a", 1)])
    assert [folder.part for folder in store.superseded()] == ["b"]


def test_bucket_count_is_persisted_and_immutable(spark, tmp_path, table):
    store = Store(spark, tmp_path, Layout.hashed(2))
    store.publish({"t": table(("a", 1)).select("*", store.bucket_of("study"))})
    assert Store(spark, tmp_path).layout.buckets == 2
    with pytest.raises(ValueError, match="buckets=3"):
        Store(spark, tmp_path, Layout.hashed(3))


def test_conflicting_commit_from_stale_writer_is_rejected(spark, tmp_path, table):
    first_writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    first_writer.publish({"t": table(("a", 1))})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"t": table(("a", 2))})
    assert_rows(Store(spark, tmp_path).read("t"), [("a", 1)])


def test_unknown_tables_and_reserved_columns_raise_errors(spark, tmp_path, table):
    store = Store(spark, tmp_path)
    assert store.read("t", like={"n": "int"}).dtypes == [("n", "int")]
    with pytest.raises(KeyError):
        store.read("t")
    with pytest.raises(ValueError, match="name the store's folders"):
        store.publish({"t": table().withColumnRenamed("study", "table")})


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", " ", '"', '""', "a,b", "\\", '\\"', "a\r\nb", "\r", "\n"]
    texts += ["#", "\0", "\ufeffé😀"]
    numbers = [None, float("nan"), float("inf"), 1e-300, 0.1 + 0.2]
    rows = [(text, number) for text in texts for number in numbers]
    df = spark.createDataFrame(rows, "text string, number double")
    assert_rows(
        Store(spark, tmp_path, Layout(None, "csv")).publish({"t": df}).read("t"), rows
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_step_deletes_only_its_own_unreferenced_intermediates(spark):
    existing_df = materialize(spark.range(1))
    intermediates = []

    @releases_intermediates
    def run_step():
        intermediates.extend(
            run_concurrently(spark, materialize, [spark.range(2), spark.range(3)])
        )
        return intermediates[1].where("id > 0")

    assert run_step().count() == 2
    files_exist = [
        filesystem.exists(spark, df.inputFiles()[0])
        for df in (existing_df, *intermediates)
    ]
    assert files_exist == [True, False, True]


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
