"""Extract the text, title and links from a raw HTTP response."""

import codecs
import re
import zlib
from html import unescape
from io import BytesIO
from typing import NamedTuple

from patronage.llm.warc import Headers

# Bodies that decompress beyond this size are reported as errors to avoid exhausting task memory.
MAX_INFLATED_BYTES = 2**27

HTML_TYPES = ("text/html", "application/xhtml+xml")
# HTML elements that start a new line in the extracted text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)

_STATUS_LINE = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Unterminated markup matches to the end of the page, which avoids rescanning the input.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|template|title)(?=[\s/>])[^>]*+>?(?P<inner>.*?)(?:</(?P=raw)\s*>|\Z)
      | /?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.I | re.S | re.X,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Page(NamedTuple):
    """A page's visible text, one line per block, and the metadata extracted from its markup."""

    text: str
    title: str | None = None
    language: str | None = None
    metas: tuple[dict[str, str], ...] = ()
    links: tuple[str, ...] = ()


class Response(NamedTuple):
    """An HTTP response. ``payload`` is the ``body`` with chunked transfer encoding removed."""

    status: int | None
    headers: Headers
    body: bytes
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        """Parse an HTTP response. Non-HTTP input is returned as the body, with no status."""
        if not (status_match := _STATUS_LINE.match(block)):
            return cls(None, Headers(), block, block)
        stream = BytesIO(block)
        stream.readline()
        headers = Headers.read(stream)
        body = stream.read()
        is_chunked = "chunked" in headers.get("Transfer-Encoding", "").lower()
        return cls(
            int(status_match[1]),
            headers,
            body,
            _decode_chunked_body(body) if is_chunked else body,
        )

    def page(self) -> Page | None:
        """Parse HTML or plain text content, or return None for anything else.

        Raises ValueError if the payload cannot be decompressed.
        """
        content_type = self.headers.get("Content-Type", "")
        media_type = content_type.partition(";")[0].strip().lower()
        if self.status is None or media_type not in (*HTML_TYPES, "text/plain", ""):
            return None
        content = _inflate(
            self.payload, self.headers.get("Content-Encoding", "").lower()
        )
        text = _decode(content, content_type)
        if media_type == "text/plain":
            return Page(text)
        return parse_html(text) if media_type or text.lstrip().startswith("<") else None


def parse_html(html: str) -> Page:
    """Parse possibly malformed HTML in a single pass, skipping scripts, styles and comments."""
    blocks, title, language, metas, links, offset = [[]], None, None, [], [], 0
    for match in _MARKUP.finditer(html):
        blocks[-1].append(html[offset : match.start()])
        offset = match.end()
        tag = (match["tag"] or match["raw"] or "").lower()
        if tag in BLOCK_ELEMENTS:
            blocks.append([])
        elif tag == "title" and title is None and match["raw"]:
            title = _normalize_text(match["inner"])
            blocks += [[match["inner"]], []]
        elif tag in ("a", "meta", "html") and match["attributes"]:
            attributes = _parse_attributes(match["attributes"])
            if tag == "meta":
                metas.append(attributes)
            elif tag == "html":
                language = language or attributes.get("lang")
            elif attributes.get("href"):
                links.append(attributes["href"])
    blocks[-1].append(html[offset:])
    lines = (
        _normalize_text(block_text)
        for block in blocks
        if (block_text := "".join(block))
    )
    return Page(
        "\n".join(filter(None, lines)), title, language, tuple(metas), tuple(links)
    )


def _normalize_text(text: str) -> str:
    return " ".join(_resolve_entities(text).split())


def _resolve_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's int conversion limit.
        return text


def _parse_attributes(source: str) -> dict[str, str]:
    attributes = {}
    for name, *values in _ATTRIBUTE.findall(source):
        attributes.setdefault(name.lower(), _resolve_entities("".join(values)))
    return attributes


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it has no chunks.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, offset):
        offset = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _inflate(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(payload, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    raise ValueError("content is corrupt or inflates beyond the limit")


def _decode(content: bytes, content_type: str) -> str:
    """Decode by byte order mark, else HTTP header, else ``meta`` element, else as UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(
        f"{content_type} {content[:1024].decode('latin-1')}"
    )
    for charset in (*bom_charsets, *declared_charsets):
        try:
            # Browsers decode pages declared as ASCII or Latin-1 as Windows-1252.
            is_latin = codecs.lookup(charset).name in ("ascii", "iso8859-1")
            return content.decode("cp1252" if is_latin else charset, "replace")
        except (LookupError, ValueError):
            continue
    return content.decode(errors="replace")
