"""Build web crawl derivatives: a metadata record and a plain-text record per response.

Both are complete WARC records that reference the source response in ``WARC-Refers-To``. The JSON
metadata holds the response's WARC and HTTP headers, its digests and a reference to the text record.
Ids and dates are derived from the response, so task retries produce identical bytes. No shuffle is
needed.
"""

import json
from collections.abc import Iterator, Sequence
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm.warc import (
    WarcRecord,
    digest_matches,
    compute_digest,
    format_record,
    parse_records,
    write_archives,
)
from patronage.llm.web_pages import Page, Response
from patronage.sources.scratch import materialize, scratch_scope

OUTPUT_BATCH_BYTES = 4 * 2**20
# WARC records require a date, so use this fallback when the source response has none.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}

_DERIVED_SCHEMA = pa.schema(
    {
        "source_offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "http_status": pa.int32(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "digests_match": pa.bool_(),
        "block_digest": pa.string(),
        "content_length": pa.int64(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def derive_records(archives: DataFrame, keys: Sequence[str] = ("path",)) -> DataFrame:
    """Parse the WARC data in ``content`` into one row per derived ``record``, with index columns.

    Every response produces a ``metadata`` record. HTML and plain-text responses also produce a
    ``conversion`` record with the full text. ``digests_match`` reports whether the response's
    declared digests are correct, or is null if it declares none. Missing digests are computed.
    Other record types are skipped.

    Corrupt data never fails the job: a malformed or truncated record produces a row with
    ``problem`` set and a null ``record``, and an undecodable body produces a metadata row with
    ``problem`` set. Null or empty content produces no rows, and duplicate input is not
    deduplicated. A response without an id is identified by its digest. Only the ``keys`` columns
    are passed through, excluding any that collide with an output column. Empty input produces empty
    output.
    """
    keys = [key for key in keys if key.lower() not in _DERIVED_SCHEMA.names]
    content_df = archives.select(*keys, col("content").cast("binary"))

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_indices, rows in _iter_derived_rows(batch["content"]):
                derived = pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)
                key_cols = [
                    column.take(archive_indices) for column in batch.columns[:-1]
                ]
                yield pa.record_batch(
                    [*key_cols, *derived.columns], [*keys, *_DERIVED_SCHEMA.names]
                )

    fields = [*content_df.schema.fields[:-1], *from_arrow_schema(_DERIVED_SCHEMA)]
    return content_df.mapInArrow(derive_partition, StructType(fields))


def write_derivatives(
    archives: DataFrame, out_dir: str, keys: Sequence[str] = ("path",)
) -> None:
    """Write WARC files to ``metadata`` and ``conversion``, plus a Parquet ``index`` of both."""
    with scratch_scope():
        derived_df = materialize(
            derive_records(archives, keys), partition_by=["record_type"]
        )
        for record_type in CONTENT_TYPES:
            records_df = derived_df.where(col("record_type") == record_type)
            write_archives(records_df, f"{out_dir}/{record_type}")
        derived_df.drop("record").write.parquet(f"{out_dir}/index")


def _iter_derived_rows(archives: pa.Array) -> Iterator[tuple[list[int], list[dict]]]:
    """Yield source archive indices and derived rows in batches of a few megabytes."""
    archive_indices, rows, batch_bytes = [], [], 0
    for archive_index, archive in enumerate(archives):
        for record in parse_records(archive.as_py() or b""):
            for row in _derive_from_record(record):
                archive_indices.append(archive_index)
                rows.append(row)
                batch_bytes += len(row.get("record") or row["problem"])
            if batch_bytes >= OUTPUT_BATCH_BYTES:
                yield archive_indices, rows
                archive_indices, rows, batch_bytes = [], [], 0
    if rows:
        yield archive_indices, rows


def _derive_from_record(record: WarcRecord) -> Iterator[dict]:
    source = {
        "source_offset": record.offset,
        "refers_to": record.headers.get("WARC-Record-ID"),
        "target_uri": record.headers.get("WARC-Target-URI"),
        "date": record.headers.get("WARC-Date"),
        "problem": record.problem,
    }
    if record.problem:
        yield source
    if record.problem or record.headers.get("WARC-Type", "").lower() != "response":
        return

    response = Response.parse(record.block)
    page = None
    source |= _check_digests(record, response) | {"http_status": response.status}
    source["refers_to"] = source["refers_to"] or f"<urn:{compute_digest(record.block)}>"
    try:
        page = response.page()
    except ValueError as error:
        source["problem"] = str(error)

    conversion = page and _build_derived_row("conversion", page.text, source)
    metadata = _build_metadata(record, response, page, source, conversion)
    yield _build_derived_row(
        "metadata", json.dumps(metadata, ensure_ascii=False), source
    )
    if conversion:
        yield conversion


def _check_digests(record: WarcRecord, response: Response) -> dict:
    block, payload = (
        record.headers.get(f"WARC-{part}-Digest") for part in ("Block", "Payload")
    )
    # Crawlers disagree on whether the payload digest includes chunked transfer encoding framing.
    payload_matches = digest_matches(payload, response.payload) or digest_matches(
        payload, response.body
    )
    checks = {digest_matches(block, record.block), payload_matches} - {None}
    return {
        "source_block_digest": block or compute_digest(record.block),
        "source_payload_digest": payload or compute_digest(response.payload),
        "digests_match": all(checks) if checks else None,
    }


def _build_metadata(
    record: WarcRecord,
    response: Response,
    page: Page | None,
    source: dict,
    conversion: dict | None,
) -> dict:
    metadata = {
        "warc": {
            "offset": record.offset,
            "length": len(record.block),
            "headers": record.headers,
        },
        "http": {"status": response.status, "headers": response.headers},
        "digests": {
            "block": source["source_block_digest"],
            "payload": source["source_payload_digest"],
            "match": source["digests_match"],
        },
    }
    if page:
        metadata["page"] = {
            key: value for key, value in page._asdict().items() if key != "text"
        }
        metadata["conversion"] = {
            name: conversion[name] for name in ("record_id", "block_digest")
        }
    return metadata


def _build_derived_row(record_type: str, content: str, source: dict) -> dict:
    block = content.encode(errors="replace")
    record_id = f"<urn:uuid:{uuid5(NAMESPACE_URL, source['refers_to'] + record_type)}>"
    block_digest = compute_digest(block)
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source["date"] or UNKNOWN_DATE,
        "WARC-Target-URI": source["target_uri"],
        "WARC-Refers-To": source["refers_to"],
        "WARC-Block-Digest": block_digest,
        "Content-Type": CONTENT_TYPES[record_type],
    }
    return source | {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "content_length": len(block),
        "record": format_record(headers.items(), block),
    }
