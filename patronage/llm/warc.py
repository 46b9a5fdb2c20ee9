"""Read and write web archives in the WARC format (ISO 28500)."""

import gzip
import hashlib
import re
import zlib
from base64 import b32encode, b64encode
from collections.abc import Iterable, Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 2**22
_LINE_BREAKS = re.compile(r"[\r\n]+")


class Headers(list):
    """A list of (name, value) pairs that preserves order, case and duplicates."""

    @classmethod
    def read(cls, stream: BinaryIO) -> "Headers":
        """Read headers through the terminating blank line, unfolding continuation lines."""
        headers = cls()
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and headers:
                headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
            else:
                name, _, value = line.partition(":")
                headers.append((name.strip(), value.strip()))
        return headers

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value for ``name``, matched case-insensitively."""
        lowercase_name = name.lower()
        return next(
            (value for key, value in self if key.lower() == lowercase_name), default
        )


class WarcRecord(NamedTuple):
    """A record, or a parse error (``problem``), at ``offset`` in the uncompressed archive."""

    offset: int
    headers: Headers
    block: bytes
    problem: str | None = None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each plain or gzipped WARC file (up to 2 GB) as a row of ``path`` and ``content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "content")


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, one WARC file per partition."""
    without_terminator = expr(
        f"substring(record, 1, octet_length(record) - {len(RECORD_END)})"
    )
    lines = records.where(col("record").isNotNull()).select(
        without_terminator.cast("string")
    )
    lines.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def parse_records(archive: bytes) -> Iterator[WarcRecord]:
    """Yield the records in an archive, resuming at the next record after malformed data."""
    stream = BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    offset, resyncing = 0, False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield (record := _read_record(stream, offset))
                resyncing = record.problem is not None
            elif line.strip() and not resyncing:
                yield WarcRecord(offset, Headers(), b"", "not a WARC record")
                resyncing = True
            offset = stream.tell()
    except (EOFError, OSError, zlib.error):
        yield WarcRecord(offset, Headers(), b"", "broken compression")


def _read_record(stream: BinaryIO, offset: int) -> WarcRecord:
    headers = Headers.read(stream)
    if not re.fullmatch(
        "[0-9]{1,18}", content_length := headers.get("Content-Length", "")
    ):
        return WarcRecord(offset, headers, b"", "no content length")
    # Read in chunks so that a corrupt Content-Length cannot trigger an oversized allocation.
    chunks, remaining = [], int(content_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return WarcRecord(
        offset, headers, b"".join(chunks), "cut off" if remaining else None
    )


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers without a value and adding Content-Length."""
    lines = [
        f"{name}: {_LINE_BREAKS.sub(' ', value)}" for name, value in headers if value
    ]
    header_text = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + RECORD_END + block + RECORD_END


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(digest: str | None, data: bytes) -> bool | None:
    """Return whether an ``algorithm:value`` digest in hex, Base32 or Base64 matches ``data``.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    algorithm, _, expected = (digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    expected = expected.rstrip("=").encode()
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return (
        expected.lower() == actual.hex().encode()
        or expected.upper() == b32encode(actual).rstrip(b"=")
        or expected == b64encode(actual).rstrip(b"=")
    )
