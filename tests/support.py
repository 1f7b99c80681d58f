"""Helpers for building small test tables and comparing a job's output with its equivalent SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gazeloom.equivalent_sql import get_equivalent_sql
from gazeloom.schemas import CORE_TABLES, RAW_TABLES, TABLES

BOX_TYPE = pa.struct([("name", pa.string()), *((name, pa.int32()) for name in "xywh")])
REPLACEMENT_RULE_TYPE = pa.struct(
    [(name, pa.string()) for name in ("old_text", "new_text")]
)
PICTURE_TYPE = pa.struct(
    [(name, pa.string()) for name in ("image", "english_label", "novelty")]
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLES["trial_orders"]["boxes"]: pa.list_(BOX_TYPE),
    TABLES["study_settings"]["replacements"]: pa.list_(REPLACEMENT_RULE_TYPE),
    TABLES["study_settings"]["pictures"]: pa.list_(PICTURE_TYPE),
}


def get_test_data_dir(size: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write tables as Parquet. Omitted raw and core tables are empty; omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*RAW_TABLES, *CORE_TABLES, *tables}:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: pa.Table | DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Callable, data_dir: str) -> int:
    """Assert that the job's schema and rows match its equivalent SQL, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(get_equivalent_sql(job), data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(actual, to_tuples(expected))
    return actual.num_rows
