"""DataFrame fixtures for the edge-case corpus and an empty corpus."""

from __future__ import annotations

import pytest

from gazeloom.workspace import materialize
from tests.llm.corpus import make_edge_case_rows, make_documents_df


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return materialize(make_documents_df(spark, rows))


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(make_documents_df(spark, []))
