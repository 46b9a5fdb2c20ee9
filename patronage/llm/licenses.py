"""Detect licence names, notices and SPDX tags in documents.

Each text is normalised to a sequence of words, so matching ignores case, punctuation, comment
markers and line breaks. One Aho-Corasick automaton then finds all licence names, notice phrases and
SPDX tags in a single pass, and the expression after each tag is parsed and evaluated. No shuffle is
required.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from patronage.llm.columns import to_utf8, with_struct_fields
from patronage.llm.license_expressions import FAMILIES, TERMS, UNKNOWN, parse_expression

# The most common licence names, mapped to their families.
COMMON_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# All recognised licence names.
NAMES = COMMON_NAMES | {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
}
# Phrases from standard licence grant notices.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "free and unencumbered software released into the public domain": "unlicense",
}
RIGHTS_RESERVED_PHRASE = "all rights reserved"
SPDX_TAG = "spdx license identifier"

# Confidence that the detected terms apply to the text, by kind of finding.
CONFIDENCE = {
    "tag": 1.0,
    "notice": 0.9,
    "name": 0.6,
    "reservation": 0.4,
    "broken-tag": 0.2,
}

_WORD_BYTE = re.compile(rb"[0-9A-Za-z\x80-\xff]")
_NORMALIZATION_TABLE = bytes(
    bytes([b]).lower()[0] if _WORD_BYTE.match(bytes([b])) else 32 for b in range(256)
)
_TAG_SEPARATOR = re.compile(rb"""["']?[ \t]*[:=]?[ \t]*["']?""")

_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "words": pa.int32(),
        "kind": pa.string(),
        "matched": pa.string(),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
    }
)
_REPORT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)


class Finding(NamedTuple):
    """A match that starts at word index ``word`` and is ``words`` words long.

    ``matched`` is the matched phrase, or the licence expression for a valid SPDX tag.
    """

    word: int
    words: int
    kind: str
    matched: str
    labels: list[str]
    terms: str


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = NAMES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Scan the full text of each document and add licence detection columns.

    - ``n_words``: the word count. A word is a run of digits, ASCII letters of either case and
      non-ASCII characters.
    - ``findings``: every ``Finding`` ordered by position, including overlapping ones.
    - ``labels``: the licence families of all findings, distinct and sorted.
    - ``terms``: the strictest terms found, or null if there are no findings. SPDX tags take
      precedence over names and notices, a match contained in a longer one is ignored, and any
      licence takes precedence over "all rights reserved".
    - ``score``: the highest confidence of any finding, or 0 if there are none.

    ``names`` and ``notices`` map phrases to licence families. Null text is treated as empty, with
    no words or findings. Each result depends only on the row's text. Duplicate rows and null ids
    are preserved, empty input gives empty output, and existing columns with the same names as the
    output columns are replaced.
    """
    phrases = {
        **{_words(phrase.encode()): ("name", label) for phrase, label in names.items()},
        **{
            _words(phrase.encode()): ("notice", label)
            for phrase, label in notices.items()
        },
        _words(RIGHTS_RESERVED_PHRASE.encode()): ("reservation", "proprietary"),
        _words(SPDX_TAG.encode()): ("tag", None),
    }

    @arrow_udf(from_arrow_type(_REPORT_TYPE))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase, kind_and_label in phrases.items():
            automaton.add_word(phrase, (phrase, *kind_and_label))
        automaton.make_automaton()
        for texts in batches:
            yield pa.array(
                [_build_report(text.as_py(), automaton) for text in texts], _REPORT_TYPE
            )

    return with_struct_fields(docs, scan_batches(to_utf8()))


def _words(text: bytes) -> str:
    """Return lowercase words separated and surrounded by single spaces, one character per byte."""
    normalized = b" " + text.translate(_NORMALIZATION_TABLE) + b" "
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized.decode("latin-1")


def _build_report(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    words = _words(text)
    findings = sorted(
        _iter_findings(text, words, automaton), key=lambda f: (f.word, -f.words)
    )
    return {
        "n_words": words.count(" ") - 1,
        "findings": findings,
        "labels": sorted({label for finding in findings for label in finding.labels}),
        "terms": _strictest_terms(findings),
        "score": max((CONFIDENCE[finding.kind] for finding in findings), default=0.0),
    }


def _iter_findings(
    text: bytes, words: str, automaton: ahocorasick.Automaton
) -> Iterator[Finding]:
    previous_end, words_read, word_ends = 0, 0, None
    for end, (phrase, kind, label) in automaton.iter(words):
        words_read += words.count(" ", previous_end, end)
        previous_end = end
        length = phrase.count(" ") - 1
        span = (words_read - length, length)
        if kind != "tag":
            terms = TERMS[FAMILIES.get(label, UNKNOWN)]
            yield Finding(*span, kind, phrase.strip(), [label], terms)
            continue
        if word_ends is None:
            in_word = np.frombuffer(
                text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
            ) != ord(" ")
            word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        expression_start = _TAG_SEPARATOR.match(text, word_ends[words_read - 1]).end()
        if parsed := parse_expression(text, expression_start):
            families = sorted(parsed.families)
            yield Finding(*span, kind, parsed.expression, families, TERMS[parsed.terms])
        else:
            yield Finding(*span, "broken-tag", SPDX_TAG, [], TERMS[UNKNOWN])


def _strictest_terms(findings: list[Finding]) -> str | None:
    outermost, max_end = [], 0
    for finding in findings:
        if finding.word + finding.words > max_end:
            outermost.append(finding)
            max_end = finding.word + finding.words
    for kinds in (("tag",), ("notice", "name"), ("reservation", "broken-tag")):
        if terms := [finding.terms for finding in outermost if finding.kind in kinds]:
            return min(terms, key=TERMS.index)
    return None
