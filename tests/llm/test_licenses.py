import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronage.llm import licenses, queries
from patronage.llm.license_expressions import TERMS, parse_expression
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    run_sql,
    add_conflicting_columns,
)

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


@pytest.mark.parametrize(
    "text, families, terms",
    [
        ("MIT", "mit", "permissive"),
        ("GPL-2.0+ or MIT", "gpl mit", "permissive"),
        ("MIT AND GPL-3.0-or-later", "gpl mit", "copyleft"),
        ("MIT OR Apache-2.0 AND CC-BY-NC-4.0", "apache cc-by-nc mit", "permissive"),
        ("(MIT OR Apache-2.0) AND CC-BY-NC-4.0", "apache cc-by-nc mit", "restricted"),
        (
            "0BSD AND GPL-2.0-only WITH Classpath-exception-2.0",
            "0bsd gpl",
            "weak-copyleft",
        ),
        ("GPL-2.0-only WITH Made-up-exception", "gpl", "copyleft"),
        ("LicenseRef-Own AND BSD-3-Clause", "bsd other", "unknown"),
        pytest.param(
            "(" * 5_000 + "CC0-1.0" + ")" * 5_000, "cc0", "public-domain", id="deep"
        ),
    ],
)
def test_parses_spdx_expressions(text, families, terms):
    parsed = parse_expression(text.encode())
    assert (sorted(parsed.families), TERMS[parsed.terms]) == (families.split(), terms)
    assert parsed.expression == text.replace(" or ", " OR ")


@pytest.mark.parametrize(
    "tail", [" */", "-->", ".", ")", " is the licence", "\nOR GPL-2.0"]
)
def test_parse_expression_ignores_trailing_text(tail):
    assert parse_expression(f"MIT{tail}".encode()).expression == "MIT"


@pytest.mark.parametrize(
    "text", ["", "AND", "MIT OR", "(MIT", "()", "(MIT OR ISC) WITH x"]
)
def test_malformed_expressions_return_none(text):
    assert parse_expression(text.encode()) is None


def test_scan_licenses_reports_findings_and_terms(spark):
    # These license notices are synthetic.
    cases = {
        "é /* SPDX-License-Identifier: MIT OR GPL-2.0 */ All rights reserved.": (
            [(1, "tag", "MIT OR GPL-2.0"), (9, "reservation", "all rights reserved")],
            ("gpl,mit,proprietary", "permissive", 1.0),
        ),
        "GNU Lesser\n * General Public License": (
            [
                (1, "name", "lesser general public license"),
                (2, "name", "general public license"),
            ],
            ("gpl,lgpl", "weak-copyleft", 0.6),
        ),
        "word " * 300_000
        + "Permission is hereby granted, free of charge": (
            [(300_000, "notice", "permission is hereby granted free of charge")],
            ("mit", "permissive", 0.9),
        ),
        "SPDX-License-Identifier:": (
            [(0, "broken-tag", licenses.SPDX_TAG)],
            ("", "unknown", 0.2),
        ),
        "submit license, MIT licensed": ([], ("", None, 0.0)),
    }
    rows = sorted(
        licenses.scan_licenses(create_documents_df(spark, list(cases)))
        .drop("text")
        .collect()
    )
    for row, (expected_findings, expected_summary) in zip(
        rows, cases.values(), strict=True
    ):
        assert [
            (finding.word, finding.kind, finding.matched) for finding in row.findings
        ] == expected_findings
        assert (",".join(row.labels), row.terms, row.score) == expected_summary


def test_license_report_matches_sql_on_sample_documents(spark, sample_dir):
    rows = queries.license_report(spark, sample_dir).collect()
    expected = run_sql(queries.COMMON_LICENSE_NAMES_SQL, sample_dir)
    assert_same_rows([row[: len(BASE_COLUMNS)] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )


def test_license_report_matches_sql_on_random_phrases(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "Apache",
        "general public",
        "LICENSE",
        " license ",
        " ",
        "_",
        "\n",
        "É",
        "\xa0",
    ]
    fragments += ["SPDX-License-Identifier: ", "licensed under the "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    for name in ("documents", "embeddings"):
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert_same_rows(
        queries.license_report(spark, str(tmp_path)).select(BASE_COLUMNS),
        run_sql(queries.COMMON_LICENSE_NAMES_SQL, str(tmp_path)),
    )


def test_handles_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)),
        "score labels word",
    )
    rows = licenses.scan_licenses(docs_df).collect()
    assert [row.n_words for row in rows] == [0, 0, 0, 1, 2, 2, 2, 4]
    assert all((row.labels, row.score, row.word) == ([], 0.0, "decoy") for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(create_documents_df(spark, [])).collect() == []
