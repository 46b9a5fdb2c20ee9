import hashlib
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import bpe, queries
from patronage.llm.arrays import sizes_to_offsets, ragged_bytes
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"'stdm a1²!\n\t\0\x1c\x85\xa0　é日😀",
    *("re", "ve", "ll", "  ", "<|endoftext|>", "<|", "a" * 40, "-" * 30),
]


def to_arrow(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def assert_matches_reference_tokenizer(texts, vocabulary, tokenizer):
    token_ids, offsets = vocabulary.encode(to_arrow(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert (
            token_ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), text
    assert vocabulary.decode(token_ids, offsets).to_pylist() == texts


def test_edge_case_texts_match_reference(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "BATCH_BYTES", 2_000)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 9)))
        for _ in range(5_000)
    ]
    assert_matches_reference_tokenizer(texts, vocabulary, tokenizer)


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(), max_size=8))
def test_arbitrary_unicode_matches_reference(vocabulary, tokenizer, texts):
    assert_matches_reference_tokenizer(texts, vocabulary, tokenizer)


def test_long_fragments_match_reference(vocabulary, tokenizer):
    long_word = "".join(random.Random(0).choices("aeinst", k=20_000))
    texts = ["a" * 20_001, long_word, " " * 999 + "x", "<|endof", "text|>"]
    assert_matches_reference_tokenizer(texts, vocabulary, tokenizer)


def test_splits_word_at_unmergeable_byte_pair(vocabulary):
    assert not any(b"qZ" in token for token in vocabulary.tokens.to_pylist())
    assert vocabulary.cuts(*ragged_bytes(to_arrow(["seqZero"]))).tolist() == [0, 3, 7]


def test_decoding_random_ids_matches_reference(vocabulary, tokenizer):
    rng = np.random.default_rng(0)
    sequences = [
        rng.integers(0, upper_bound, 6).tolist()
        for upper_bound in (256, 51_000)
        for _ in range(500)
    ]
    decoded = vocabulary.decode(
        np.concatenate(sequences), sizes_to_offsets([6] * len(sequences))
    )
    assert decoded.to_pylist() == tokenizer.decode_batch(
        sequences, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_documents_match_reference(spark, sample_dir, tokenizer):
    texts = load_sample_texts(sample_dir)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    expected = [
        (
            doc_id,
            len(token_ids := encoding.ids),
            hashlib.sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(token_ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, encoding in zip(texts, encodings)
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("as_bytes", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, as_bytes):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 1_000) * 400, "after the long one"]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "ids decoded"
    ).coalesce(1)
    decoded_df = bpe.decode(
        bpe.encode(docs_df, vocabulary, as_bytes=as_bytes), vocabulary
    )
    assert decoded_df.columns == docs_df.columns
    assert [row.decoded for row in decoded_df.select("decoded").collect()] == [
        t or "" for t in texts
    ]


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    ids_df = spark.sql(
        "VALUES (array(64, NULL, -1, 99999, 65)), (NULL), (array())"
    ).toDF("ids")
    assert [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()] == [
        "ab",
        "",
        "",
    ]


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
