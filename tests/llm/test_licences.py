"""Test the licence scanner on synthetic notices that are not in its training data."""

from __future__ import annotations

import textwrap

import pytest

from gazeloom.llm.licence_notices import NOTICES
from gazeloom.llm.licences import fit_licence_model, scan_licences
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows

UNSEEN_LICENCE_NOTICES = {
    "We offer these scripts under the MIT licence, as is.": "MIT",
    "This module falls under the Apache License 2.0.": "Apache",
    "The photos are CC BY-NC 3.0 unless marked.": "CC-BY-NC",
    "Map data by volunteers, CC-BY-SA.": "CC-BY-SA",
    "Reuse is allowed as per CC BY-ND.": "CC-BY-ND",
    "Figures may be reused under CC BY 4.0 with credit.": "CC-BY",
    "Covered by version 3 of the GNU General Public License.": "GPL",
    "Our parser comes with the GNU Lesser General Public License.": "LGPL",
    "The server is subject to the GNU Affero General Public License.": "AGPL",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "These files follow the Mozilla Public License.": "MPL",
    "We waive our claims by CC0.": "public-domain",
    "© 2031 Nobody Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "He lost his fishing license at MIT.": None,
    "The general spoke to the public about their rights.": None,
    "Licensed under the Imaginary License.": None,
}


@pytest.fixture(scope="module")
def model(docs):
    return fit_licence_model(docs)


def test_classifies_unseen_notices_and_ignores_other_text(spark, model):
    texts = [
        (n, f"{generate_text(n, 40)}\n{line}\n{generate_text(-n, 9)}")
        for n, line in enumerate(UNSEEN_LICENCE_NOTICES)
    ]
    scanned_rows = sorted(
        scan_licences(make_documents_df(spark, texts), model).collect()
    )
    assert [row.licences for row in scanned_rows] == [
        [name] if name else [] for name in UNSEEN_LICENCE_NOTICES.values()
    ]
    findings = [finding for row in scanned_rows for finding in row.findings]
    assert all(
        finding.paragraph_no == 1 and 0 < finding.probability < 1
        for finding in findings
    )


def test_prediction_without_template_match_is_reported_as_unconfirmed(spark, model):
    text = "Redistribution in binary forms, without modification, is permitted."
    [row] = scan_licences(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.licences == []
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("BSD", False)
    ]


def test_line_wrapped_notices_confirm_only_their_own_family(spark, model):
    def wrap_notice(family: str, width: int) -> str:
        return textwrap.indent(textwrap.fill(NOTICES[family][0], width), " * ")

    family_lists = [["MIT"], ["BSD"], ["GPL"], ["LGPL"], ["AGPL"], ["BSD", "MIT"]]
    cases = list(
        enumerate(
            (families, width) for families in family_lists for width in (40, 60, 78)
        )
    )
    texts = [
        (
            n,
            "\n".join(
                [
                    generate_text(n, 40),
                    *(wrap_notice(name, width) for name in families),
                    generate_text(-n, 9),
                ]
            ),
        )
        for n, (families, width) in cases
    ]
    scanned_df = scan_licences(make_documents_df(spark, texts), model).select(
        "doc_id", "licences"
    )
    assert_rows(scanned_df, [(n, families) for n, (families, _) in cases])


def test_scans_edge_case_rows_without_truncation(spark, rows, model):
    input_rows = [
        *rows,
        (99, f"{generate_text(0, 50_000)}\nReleased under the MIT License."),
    ]
    scanned_df = scan_licences(make_documents_df(spark, input_rows), model).select(
        "doc_id", "licences"
    )
    assert_rows(
        scanned_df,
        [(doc_id, ["MIT"] if doc_id == 99 else []) for doc_id, _ in set(input_rows)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert_rows(scan_licences(no_docs, fit_licence_model(no_docs)), [])
