"""A small synthetic corpus of edge-case rows, and helpers for brute-force reference results."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document row copy hash content count fingerprint component mask score label shard place "
    "places words lines n_words text_hash kept start family"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "an or ti ble en é ch ung os ra the st mi que ß".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["."] + [","] + [""] * 9) for word in words)


def replace_word(text: str, index: int, word: str = "changed") -> str:
    words = text.split(" ")
    return " ".join([*words[:index], word, *words[index + 1 :]])


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    base_text = generate_text(1, 600)
    passage = generate_text(2, 60)
    blank_or_short = [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "\v\f"),
        (5, "one"),
        (6, "One\u00a0two É\0"),
    ]
    duplicates = [
        (10, base_text),
        (11, base_text),
        (12, base_text.replace(" ", " \n", 9)),
        (13, f" {base_text}"),
    ]
    near_duplicates = [(20 + n, replace_word(base_text, 40 * n + 5)) for n in range(8)]
    shifted = [
        (40 - n, f"{generate_text(n + 3, n)} {passage} {generate_text(n + 30, 20)}")
        for n in range(9)
    ]
    duplicate_ids = [(50, generate_text(50, 30))] * 3 + [
        (51, generate_text(51, 30)),
        (51, generate_text(52, 30)),
    ]
    null_ids = [
        (None, base_text),
        (None, generate_text(53, 30)),
        (None, generate_text(54, 30)),
        (None, None),
    ]
    long_text = f"{generate_text(55, 60_000)}\n{passage} " + "ha " * 14
    extremes = [(-(2**63), "ha " * 500), (2**63 - 1, long_text)]
    return (
        blank_or_short
        + duplicates
        + near_duplicates
        + shifted
        + duplicate_ids
        + null_ids
        + extremes
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to expose name collisions."""
    extra_fields = [(name, pa.string()) for name in CONFLICTING_COLUMNS]
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), *extra_fields])
    records = [
        {"doc_id": doc_id, "text": text, "row": "extra"} for doc_id, text in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def make_full_row(doc_id: int | None, text: str | None) -> tuple:
    return (
        doc_id,
        text,
        *("extra" if name == "row" else None for name in CONFLICTING_COLUMNS),
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
