import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import anchors, queries, repeats
from patronage.llm.arrays import ragged_bytes
from patronage.llm.columns import checksum
from patronage.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from patronage.operators import skew
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.brute_force import get_retained_segments, find_duplicate_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)


def assert_spans_match_brute_force(spark, texts: list, min_length: int) -> None:
    doc_ids = random.Random(0).sample(range(-500, 500), len(texts))
    rows = repeats.mark_repeats(
        create_documents_df(spark, texts, doc_ids), min_length
    ).collect()
    expected = find_duplicate_spans(dict(zip(doc_ids, texts)), min_length)
    assert {row.doc_id: row.removed for row in rows} == expected
    assert all(
        row.kept_bytes == b"".join(get_retained_segments(row.text, row.removed))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=100, deadline=None)
@given(
    st.text("\0ab", min_size=1, max_size=90),
    st.integers(1, 9),
    st.text("\0a", max_size=4),
)
def test_concatenated_buckets_form_suffix_array(pattern, repetitions, tail):
    text = (pattern * repetitions + tail).encode()
    offsets = [offset for offset in range(len(text)) if offset % 7 != 3]
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.array(offsets), size=20
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        offsets, key=lambda offset: text[offset:]
    )


@pytest.mark.parametrize("length", [2, 7, 100])
def test_identical_windows_have_same_anchor(length, monkeypatch):
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 300)
    body = generate_text(0, 200).encode()
    texts = [b"", body, b"x", b"a" * 3_000, b"", b"lead" + body[50:], body[:100], b""]
    anchor_by_window, covered_windows = {}, []
    runs = anchors.find_runs(*ragged_bytes(pa.array(texts)), length)
    for row, start, num_windows, anchor, _ in zip(*runs):
        for offset in range(start, start + num_windows):
            covered_windows.append((row, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[row][offset : offset + length], anchor
                )
                == anchor
            )
    assert covered_windows == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def test_repeated_passages_match_brute_force_on_sample_documents(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(
                b"".join(get_retained_segments(texts[doc_id], spans))
            ).hexdigest(),
        )
        for doc_id, spans in find_duplicate_spans(texts, 100).items()
    ]
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(result_df, expected)
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_repeats_at_length_threshold_within_and_across_documents(spark):
    body = generate_text(0, 300)
    texts = [
        body,
        f"<{body[:99]}>",
        f"[{body[200:300]}]",
        body[400:460],
        body[460:520],
        body * 2,
    ]
    assert_spans_match_brute_force(
        spark, [*texts, "ab" * 150_000, "a" * 101, *EDGE_CASE_TEXTS], 100
    )


def test_short_windows_over_small_alphabet(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé\0", k=rng.randint(0, 80))) for _ in range(100)]
    assert_spans_match_brute_force(spark, texts, 11)


def test_skewed_anchors_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(repeats, "CROWDED_RUNS", 3)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 20_000)
    line = generate_text(-1, 12, "bb")
    passage = generate_text(-2, 60, "bb")
    texts = [
        generate_text(i, 30) + (line, passage)[i % 2] + generate_text(i % 70, 30, "cc")
        for i in range(150)
    ]
    long_text = (
        generate_text(-3, 5_000) + generate_text(-4, 2_000) + generate_text(-3, 5_000)
    )
    assert_spans_match_brute_force(
        spark, [*texts, *[passage] * 50, "z" * 9_000, long_text], 100
    )


def test_remove_repeats_preserves_columns_for_edge_case_rows(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (1, f"é{text_a}é", f"é{text_a}é"),
        (1, f"é{text_a}é", f"é{text_a}é"),
        (2, f"©{text_a}è", ""),
        (2, text_b, text_b),
        (3, f"<{text_b}>", "<>"),
        (3, f"<{text_b}>", "<>"),
        (None, text_a, text_a),
        (4, None, None),
    ]
    doc_ids, texts, expected_texts = zip(*rows)
    conflicting_columns = "version anchor spans shared start removed kept_text _1"
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), conflicting_columns
    )
    result_df = repeats.remove_repeats(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df, [(*row, *["decoy"] * 8) for row in zip(doc_ids, expected_texts)]
    )


@pytest.mark.parametrize("crowded_runs", [3, 10**6])
def test_duplicate_rows_are_treated_as_one_document(spark, monkeypatch, crowded_runs):
    """If each duplicate row received the anchors of all its duplicates, these rows would total 4 GB."""
    original_cut_pieces = repeats._cut_pieces

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        assert batch["shared"].nbytes < batch["text"].nbytes
        return batch

    def cut_pieces_with_size_check(min_length, skewed_anchors, batches):
        return original_cut_pieces(
            min_length, skewed_anchors, map(check_batch_size, batches)
        )

    monkeypatch.setattr(repeats, "_cut_pieces", cut_pieces_with_size_check)
    monkeypatch.setattr(repeats, "CROWDED_RUNS", crowded_runs)
    texts = {
        1: generate_text(1, 1_500),
        2: generate_text(2, 1_500) + generate_text(1, 1_500),
    }
    doc_ids = [1, *[2] * 1_000]
    marked_df = repeats.mark_repeats(
        create_documents_df(spark, [texts[doc_id] for doc_id in doc_ids], doc_ids)
    )
    expected = find_duplicate_spans(texts, 100)
    rows = marked_df.select("doc_id", "removed").collect()
    assert sorted(rows) == [(doc_id, expected[doc_id]) for doc_id in doc_ids]


@pytest.mark.parametrize("rows_per_piece, largest_group", [(10, 1), (1_000, 31)])
def test_splitting_skewed_ids_does_not_change_result(
    spark, monkeypatch, rows_per_piece, largest_group
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", rows_per_piece)
    doc_ids = [*range(30), *[40] * 30, *[None] * 30]
    texts = [
        generate_text(seed % 60, 30) + generate_text(seed % 45, 30, "bb")
        for seed in range(len(doc_ids))
    ]
    texts[-1] = texts[0] = texts[0] * 2
    docs_df = create_documents_df(spark, texts, doc_ids)
    join_key_counts_df = (
        docs_df.withColumn("version", checksum())
        .groupBy(repeats._document_join_key(docs_df))
        .count()
    )
    assert max(row["count"] for row in join_key_counts_df.collect()) == largest_group

    doc_keys = [
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in zip(doc_ids, texts)
    ]
    expected = dict.fromkeys(doc_keys, []) | find_duplicate_spans(
        dict(zip(doc_keys[:60], texts)), 100
    )
    rows = repeats.mark_repeats(docs_df).collect()
    assert {
        (row.doc_id, zlib.crc32(row.text.encode())): row.removed for row in rows
    } == expected
    assert len(rows) == len(doc_ids)


def test_empty_input_returns_no_rows(spark):
    assert (
        repeats.mark_repeats(
            add_conflicting_columns(create_documents_df(spark, []), "removed")
        ).collect()
        == []
    )
