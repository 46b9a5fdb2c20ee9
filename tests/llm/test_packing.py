import random
import struct
import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest

from patronage.llm import bpe, ordering, packing, queries
from patronage.llm.packing import PackingConfig
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)


def assert_manifest_matches_documents(
    pieces, docs: list[tuple], tokenizer, window: int
) -> float:
    """Validate a manifest against documents in their expected order and return the padding ratio."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_tokens <= window

    remaining_pieces = iter(pieces)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(docs, encodings):
        token_ids, start = [*encoding.ids, 0], 0
        while start < len(token_ids):
            piece = next(remaining_pieces)
            assert (piece.doc_id, piece.start, piece.doc_tokens) == (
                doc_id,
                start,
                len(token_ids),
            )
            piece_token_ids = token_ids[start : (start := start + piece.length)]
            assert piece.ids_crc32 == zlib.crc32(
                struct.pack(f"<{piece.length}I", *piece_token_ids)
            )
    assert not list(remaining_pieces)
    return 1 - sum(piece.length for piece in pieces) / (window * len(sequences))


def sort_documents(docs) -> list[tuple]:
    def sort_key(doc: tuple) -> tuple:
        doc_id, text = doc
        return doc_id is not None, doc_id or 0, zlib.crc32((text or "").encode())

    return sorted(docs, key=sort_key)


@pytest.mark.parametrize("seed", range(25))
def test_optimal_splits_minimize_cost(seed):
    rng, window = random.Random(seed), 10
    positions = list(accumulate(rng.choices(range(1, 8), k=10), initial=0))
    penalties = {position: rng.choice([0, 3, 12]) for position in positions}

    def compute_cost(splits) -> float:
        fits_window = all(end - start <= window for start, end in pairwise(splits))
        total = sum(
            window - (end - start) + penalties[end] for start, end in pairwise(splits)
        )
        return total if fits_window else float("inf")

    interior_subsets = [
        subset for size in range(10) for subset in combinations(positions[1:-1], size)
    ]
    optimal_splits = packing.find_optimal_splits(
        positions, list(penalties.values()), window
    )
    assert (optimal_splits[0], optimal_splits[-1]) == (0, positions[-1])
    assert compute_cost(optimal_splits) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in interior_subsets
    )


def test_only_long_sentences_allow_mid_sentence_splits():
    config = PackingConfig(window=128, between_sentences=1, inside_sentence=9)
    positions, penalties = packing.find_candidate_splits(
        np.array([0, 15, 40]), np.array([5, 21]), config
    )
    expected = {0: 0, 5: 1, 15: 0, 21: 1, **dict.fromkeys(range(22, 40, 2), 9), 40: 0}
    assert dict(zip(positions, penalties)) == expected


def test_packs_sample_documents_with_low_padding_ratio(spark, sample_dir, tokenizer):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    docs = sorted(load_sample_texts(sample_dir).items())
    assert assert_manifest_matches_documents(pieces, docs, tokenizer, 1024) < 0.04


def test_splits_at_sentence_boundaries_and_pads_sequences(spark, vocabulary):
    config = PackingConfig(window=64)
    pieces_df = packing.pack_documents(
        create_documents_df(spark, [" This is a sentence." * 27]), vocabulary, config
    )
    rows = sorted(
        bpe.decode(packing.assemble_sequences(pieces_df, config), vocabulary).collect()
    )
    assert [(row.n_tokens, len(row.ids) // 4) for row in rows] == [
        (60, 64),
        (60, 64),
        (16, 16),
    ]
    assert rows[0].decoded == " This is a sentence." * 12 + "!!!!"


def test_packs_edge_case_rows_across_ranges_regardless_of_partitioning(
    spark, vocabulary, tokenizer
):
    rows = [
        (None, "no id"),
        *zip([-3, -2, -1, 0, 0, 2, 2, 3], EDGE_CASE_TEXTS),
        (4, "a " * 50_000),
    ]
    rows += [(doc_id, generate_text(doc_id, 60)) for doc_id in range(5, 60)]
    doc_ids, texts = zip(*random.Random(0).sample(rows, len(rows)))
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, doc_ids),
        "range start length offset ids size filled",
    )
    results = [
        queries.piece_manifest(
            packing.pack_documents(df, vocabulary, PackingConfig(128), 2_000)
        ).collect()
        for df in (docs_df.coalesce(1), docs_df.repartition(7))
    ]
    assert (
        len({piece.sequence_id // packing.SEQUENCES_PER_RANGE for piece in results[0]})
        > 5
    )
    assert_manifest_matches_documents(results[0], sort_documents(rows), tokenizer, 128)
    assert_same_rows(*results)


def test_skewed_ids_are_distributed_across_ranges(spark, vocabulary, tokenizer):
    doc_ids = [None] * 60 + [7] * 60 + [-(2**63), *range(-29, 29), 2**63 - 1]
    texts = [generate_text(seed, 40) for seed in range(len(doc_ids))]
    packed_df = packing.pack_documents(
        create_documents_df(spark, texts, doc_ids),
        vocabulary,
        PackingConfig(128),
        range_bytes=2_000,
    )
    pieces = queries.piece_manifest(packed_df).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    docs_per_range = Counter(
        piece.sequence_id // packing.SEQUENCES_PER_RANGE for piece in first_pieces
    )
    assert max(docs_per_range.values()) <= 10
    assert_manifest_matches_documents(
        pieces, sort_documents(zip(doc_ids, texts)), tokenizer, 128
    )


def test_range_count_is_capped_at_max_ranges(spark, vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_RANGES", 2)
    texts = [generate_text(seed, 40) for seed in range(40)]
    packed_df = packing.pack_documents(
        create_documents_df(spark, texts),
        vocabulary,
        PackingConfig(128),
        range_bytes=500,
    )
    pieces = queries.piece_manifest(packed_df).collect()
    assert {piece.sequence_id // packing.SEQUENCES_PER_RANGE for piece in pieces} == {
        0,
        1,
    }
    assert_manifest_matches_documents(pieces, list(enumerate(texts)), tokenizer, 128)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        packing.pack_documents(create_documents_df(spark, []), vocabulary).collect()
        == []
    )
