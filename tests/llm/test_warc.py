"""Tests for WARC processing. All archives, URLs and pages, including corrupt ones, are synthetic."""

import gzip
import hashlib
import json
import time
import zlib
from base64 import b32encode

import pyarrow as pa
import pytest

from patronage.llm import derivatives, warc
from patronage.llm.web_pages import Response, parse_html
from tests.llm.corpora import add_conflicting_columns

SAMPLE_HTML = (
    '<!DOCTYPE html><html lang="fr"><title>Caf&eacute;</title><meta name=robots content="all">'
    '<script>let end = "</p>";</script></head><body><!-- <p>hidden</p> --><h1>Un <b>bon</b>\n café'
    '</h1><p>1 < 2<br><a title="a>b" href="/next?a=1&amp;b=2">suite</a>'
)
EXPECTED_TEXT = "Café\nUn bon café\n1 < 2\nsuite"


def build_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(
    block: bytes,
    name: str | None = "a",
    record_type: str = "response",
    *extra_headers: str,
) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    if name:
        lines += [
            f"WARC-Record-ID: <urn:test:{name}>",
            f"WARC-Target-URI: http://{name}.example/",
        ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def create_archives_df(spark, *contents: bytes | None):
    paths = pa.array(map(str, range(len(contents))), pa.string())
    return spark.createDataFrame(
        pa.table({"path": paths, "content": pa.array(contents, "binary")})
    )


def test_parse_html_extracts_visible_text_and_metadata():
    meta_tags = ({"name": "robots", "content": "all"},)
    assert parse_html(SAMPLE_HTML) == (
        EXPECTED_TEXT,
        "Café",
        "fr",
        meta_tags,
        ("/next?a=1&b=2",),
    )


@pytest.mark.parametrize(
    "opening", ["<", "<a ", '<a b="', "<!--", "<script>", "<a b= ", "&#1"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    parse_html(opening * 100_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "body, headers",
    [
        (gzip.compress("é€".encode()), ["Content-Encoding: gzip"]),
        (zlib.compress("é€".encode(), wbits=-15), ["content-encoding: deflate"]),
        (
            b"1\r\n\xc3\r\n4;x=y\r\n\xa9\xe2\x82\xac\r\n0\r\n\r\n",
            ["Transfer-Encoding: chunked"],
        ),
        ("é€".encode(), ["Transfer-Encoding: chunked"]),
        (b"\xe9\x80", ["Content-Type: text/plain;", "  charset=ISO-8859-1"]),
        (
            b"<meta charset='iso-8859-15'>\xe9\xa4",
            ["Content-Type: text/html; charset=none"],
        ),
        ("é€".encode("utf-16"), []),
    ],
    ids=[
        "gzip",
        "deflate",
        "chunks",
        "joined chunks",
        "header",
        "meta",
        "byte order mark",
    ],
)
def test_decompresses_and_decodes_response_bodies(body, headers):
    assert (
        Response.parse(build_http_response(body, *headers, "Content-Type: text/html"))
        .page()
        .text
        == "é€"
    )


def test_derivatives_preserve_record_references_headers_and_digests(spark, tmp_path):
    block = build_http_response(
        SAMPLE_HTML.encode(), "Content-Type: text/html", "Vary: a", "Vary: b"
    )
    declared_digests = {
        "block": "sha1:" + b32encode(hashlib.sha1(block).digest()).decode(),
        "payload": "sha256:" + hashlib.sha256(SAMPLE_HTML.encode()).hexdigest(),
    }
    digest_headers = [
        f"WARC-{part.title()}-Digest: {digest}"
        for part, digest in declared_digests.items()
    ]
    source_records = [
        record(b"GET / HTTP/1.1\r\n\r\n", "q", "request"),
        record(
            block, "a", "response", "WARC-Date: 2024-05-06T07:08:09Z", *digest_headers
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, source_records))
    )
    output_dir = tmp_path / "out"
    derivatives.write_derivatives(
        warc.read_archives(spark, f"{tmp_path}/crawl.warc.gz"), str(output_dir)
    )

    def read_and_validate_record(record_type: str) -> warc.WarcRecord:
        files = warc.read_archives(spark, str(output_dir / record_type)).collect()
        (derived_record,) = [
            warc_record
            for file in files
            for warc_record in warc.parse_records(file.content)
        ]
        assert derived_record.headers.get("WARC-Type") == record_type
        assert derived_record.headers.get("WARC-Refers-To") == "<urn:test:a>"
        assert derived_record.headers.get("WARC-Target-URI") == "http://a.example/"
        assert derived_record.headers.get("WARC-Date") == "2024-05-06T07:08:09Z"
        assert warc.digest_matches(
            derived_record.headers.get("WARC-Block-Digest"), derived_record.block
        )
        return derived_record

    conversion_record = read_and_validate_record("conversion")
    metadata = json.loads(read_and_validate_record("metadata").block)
    assert conversion_record.block.decode() == EXPECTED_TEXT
    assert metadata["conversion"]["record_id"] == conversion_record.headers.get(
        "WARC-Record-ID"
    )
    assert metadata["digests"] == declared_digests | {"match": True}
    assert metadata["http"]["headers"][1:] == [["Vary", "a"], ["Vary", "b"]]
    assert ["WARC-Record-ID", "<urn:test:a>"] in metadata["warc"]["headers"]
    index_rows = spark.read.parquet(str(output_dir / "index")).collect()
    assert [row.source_offset for row in index_rows] == [len(source_records[0])] * 2


def test_handles_corrupt_and_edge_case_archives(spark):
    valid_record = record(build_http_response(b"<p>hello"))
    empty_response = build_http_response(b"", "Content-Type: text/html")
    valid_outputs = [("metadata", None), ("conversion", None)]
    cases = [
        (None, []),
        (b"", []),
        (valid_record, valid_outputs),
        (valid_record, valid_outputs),
        (
            b"junk\r\nmore\r\n" + valid_record,
            [(None, "not a WARC record"), *valid_outputs],
        ),
        (
            b"WARC/1.0\r\n\r\nlost\r\n" + valid_record,
            [(None, "no content length"), *valid_outputs],
        ),
        (valid_record + valid_record[:-9], [*valid_outputs, (None, "cut off")]),
        (
            gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
            [*valid_outputs, (None, "broken compression")],
        ),
        (
            record(build_http_response(b"\x89PNG", "Content-Type: image/png"), None),
            valid_outputs[:1],
        ),
        (
            record(build_http_response(b"?", "Content-Encoding: x")),
            [("metadata", "unsupported content encoding x")],
        ),
        (
            record(empty_response, "a", "response", "WARC-Block-Digest: md5:0"),
            valid_outputs,
        ),
        (record(build_http_response(b"<p>word " * 200_000)), valid_outputs),
    ]
    archives_df = add_conflicting_columns(
        create_archives_df(spark, *(content for content, _ in cases)), "record problem"
    )
    rows = derivatives.derive_records(archives_df, keys=["path", "problem"]).collect()
    rows_by_case = [
        [row for row in rows if row.path == str(i)] for i in range(len(cases))
    ]
    for case_rows, (_, expected) in zip(rows_by_case, cases):
        assert [(row.record_type, row.problem) for row in case_rows] == expected
    assert [row.record for row in rows_by_case[2]] == [
        row.record for row in rows_by_case[3]
    ]
    assert (
        rows_by_case[8][0].refers_to
        == f"<urn:{rows_by_case[8][0].source_block_digest}>"
    )
    assert (rows_by_case[2][0].digests_match, rows_by_case[10][0].digests_match) == (
        None,
        False,
    )
    assert (rows_by_case[10][1].content_length, rows_by_case[11][1].content_length) == (
        0,
        5 * 200_000 - 1,
    )


def test_empty_input_returns_no_rows(spark):
    assert derivatives.derive_records(create_archives_df(spark)).collect() == []
