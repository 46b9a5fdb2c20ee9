import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def extract_shingles(text: bytes) -> list[bytes]:
    phrases, start = {}, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in phrases:
            phrases[text[start:end]], start = True, end
    return list(phrases)


def get_shingle_hashes(text: bytes) -> dict[bytes, int]:
    hashes = fingerprints.phrase_hashes(fingerprints.parse(text)).tolist()
    return dict(zip(extract_shingles(text), hashes, strict=True))


@settings(deadline=None)
@given(st.text("ab\0é", max_size=300).map(str.encode))
def test_parse_matches_lempel_ziv_reference(text):
    phrases = [b""]
    for entry in fingerprints.parse(text):
        phrases.append(phrases[entry // 256] + bytes([entry % 256]))
    assert phrases[1:] == extract_shingles(text)


def test_hash_depends_only_on_phrase():
    hashes_a, hashes_b = (
        get_shingle_hashes(generate_text(seed, 2_000).encode() + b"\0" * 500)
        for seed in (1, 2)
    )
    assert all(
        hashes_a[phrase] == hashes_b[phrase]
        for phrase in hashes_a.keys() & hashes_b.keys()
    )
    assert len(set((hashes_a | hashes_b).values())) == len(hashes_a | hashes_b)


def test_signature_keeps_smallest_hashes_across_dictionaries(monkeypatch):
    monkeypatch.setattr(fingerprints, "DICTIONARY_BYTES", 1_000)
    text = generate_text(0, 1_000).encode()
    dictionaries = [
        get_shingle_hashes(text[start : start + 1_000])
        for start in range(0, len(text), 1_000)
    ]
    hashes = {value for dictionary in dictionaries for value in dictionary.values()}
    assert fingerprints.signature(text, 50).tolist() == sorted(hashes)[:50]


def test_estimate_jaccard_approximates_exact_similarity(spark):
    text = generate_text(0, 3_000)
    other_texts = [
        text,
        text[:15_000],
        text[:9_000] + generate_text(1, 1_500),
        generate_text(2, 3_000, "cc"),
    ]
    docs_df = fingerprints.with_signature(
        create_documents_df(spark, [text] * 4, other=other_texts)
    )
    docs_df = fingerprints.with_signature(docs_df, "other", "theirs")
    estimates = docs_df.select(
        fingerprints.estimate_jaccard("signature", "theirs")
    ).collect()
    shingles = set(extract_shingles(text.encode()))
    other_shingle_sets = [
        set(extract_shingles(other_text.encode())) for other_text in other_texts
    ]
    expected = [
        len(shingles & other_shingles) / len(shingles | other_shingles)
        for other_shingles in other_shingle_sets
    ]
    assert [value for value, in estimates] == pytest.approx(expected, abs=0.12)
    assert estimates[0][0] == 1


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a" * 2_500_000]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "signature"
    )
    result_df = fingerprints.with_signature(docs_df).select(
        fingerprints.signature_to_hex("signature"),
        fingerprints.estimate_jaccard("signature", "signature"),
    )
    expected = [fingerprints.signature((text or "").encode()) for text in texts]
    assert result_df.collect() == [
        (signature.astype(">i4").tobytes().hex(), 1.0) for signature in expected
    ]


def test_empty_table(spark):
    assert fingerprints.with_signature(create_documents_df(spark, [])).collect() == []
