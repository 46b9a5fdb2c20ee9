import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import queries, simhash
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)


def generate_nearby_fingerprints(
    base_fingerprint: int, count: int, bit_flips: int, rng: random.Random
) -> set[int]:
    return {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), bit_flips))
        for _ in range(count)
    }


def to_signed_int64(fingerprints) -> np.ndarray:
    return np.array(list(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize("shared", range(1, 9))
def test_every_combination_of_matching_bytes_covers_a_sharding_mask(shared):
    masks = [mask % 2**64 for mask in simhash.sharding_masks(shared)]
    for positions in combinations(range(8), shared):
        matching_bits = sum(255 << 8 * position for position in positions)
        assert any(mask & matching_bits == mask for mask in masks)


@pytest.mark.parametrize("max_distance", [1, 3, 5, 7])
def test_count_filtering_finds_all_pairs_within_hamming_distance(
    max_distance, monkeypatch
):
    monkeypatch.setattr(simhash, "TALLIES_AT_ONCE", 2_000)
    rng = random.Random(max_distance)
    fingerprints = sorted(
        set().union(
            *(
                generate_nearby_fingerprints(2**63, 50, bit_flips, rng)
                for bit_flips in range(5)
            )
        )
    )
    zeros = np.zeros(len(fingerprints), np.int64)
    pair_batches = simhash.find_close_pairs(
        to_signed_int64(fingerprints), zeros, zeros, max_distance
    )
    assert [pair for left, right in pair_batches for pair in zip(left, right)] == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_tiling_a_skewed_shard_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 16)
    rng = random.Random(0)
    chain = {(1 << length) - 1 for length in range(18, 64, 3)}
    fingerprints = (
        generate_nearby_fingerprints(0, 300, 3, rng)
        | generate_nearby_fingerprints(2**63 + 2**40, 60, 2, rng)
        | chain
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": to_signed_int64(fingerprints)})
    )
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for edge in simhash.find_spanning_edges(fingerprints_df).distinct().collect():
        merged = components[edge.a % 2**64] | components[edge.b % 2**64]
        components.update(dict.fromkeys(merged, merged))
    expected = brute_force.find_connected_components(
        {fingerprint: fingerprint for fingerprint in fingerprints}
    )
    assert {
        fingerprint: min(members) for fingerprint, members in components.items()
    } == expected
    assert 10 < len(set(expected.values())) < len(fingerprints) - 50


def test_near_duplicates_match_brute_force_on_sample_documents(spark, sample_dir):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    components = brute_force.find_connected_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_brute_force_on_edge_case_and_long_texts(spark, size):
    long_texts = [generate_text(0, 40_000), "a" + " " * 200_000 + "b", "x " * 999]
    texts = [*EDGE_CASE_TEXTS, "A\x0bÉ\xa0b\x1cc", *long_texts]
    rows = create_documents_df(spark, texts).select(simhash.fingerprint(size)).collect()
    assert [fingerprint % 2**64 for fingerprint, in rows] == [
        brute_force.simhash(text, size) for text in texts
    ]


def test_keeps_one_row_per_near_duplicate_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 2_000) for seed in range(4))
    retained_rows = [
        (1, None),
        (3, text_a + " edited"),
        (3, text_b),
        (7, text_c),
        (None, text_d),
    ]
    duplicate_rows = [
        (2, " "),
        (4, text_a),
        (None, text_a.upper()),
        (7, text_c),
        (None, text_d),
    ]
    doc_ids, texts = zip(*duplicate_rows, *retained_rows)
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, doc_ids),
        "fingerprint leader copy group identity _0",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, [(*row, *["decoy"] * 6) for row in retained_rows])
    assert_same_rows(
        simhash.near_duplicate_groups(docs_df).select("doc_id", "component_id"),
        list(zip(doc_ids, [1, 3, 3, 7, None, 1, 3, 3, 7, None])),
    )


def test_drop_near_duplicates_shuffles_text_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = queries.read_documents(session, sample_dir)
    # The other two shuffles select each group's representative and join it to the documents.
    assert (
        get_physical_plan(simhash.drop_near_duplicates(docs_df)).count(
            "Exchange hashpartitioning"
        )
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []
