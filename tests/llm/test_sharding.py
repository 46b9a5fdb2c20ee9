import random
import zlib
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from patronage.llm import queries, sharding
from patronage.llm.sharding import ShardMap, SlotLoads
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_sample_texts,
    add_conflicting_columns,
)


def make_slot_loads(sizes: list[int]) -> SlotLoads:
    return SlotLoads(("doc_id",), [1] * len(sizes), sizes)


def get_shard_sizes(shard_map: ShardMap, sizes: list[int]) -> list[int]:
    return [
        sum(
            size
            for size, assigned_shard in zip(sizes, shard_map.shard_of)
            if assigned_shard == shard
        )
        for shard in range(shard_map.shards)
    ]


def assert_contiguous_positions(assignments) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.fixture
def sizes() -> list[int]:
    return random.Random(0).choices(range(500, 1500), k=2048)


def test_balances_sample_documents_without_python_udfs(spark, sample_dir, tmp_path):
    result_df = queries.assign_balanced_shards(spark, sample_dir, str(tmp_path))
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
    ]
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert max(shard_sizes) < 1.02 * min(shard_sizes)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    stored_map = ShardMap.load(spark, f"{tmp_path}/shard_map")
    assert all(stored_map.shard_of[row.virtual_slot] == row.shard for row in rows)


def test_shards_stay_balanced_with_null_and_duplicate_ids(spark, tmp_path):
    doc_ids = [None] * 500 + [7] * 500 + list(range(500))
    texts = [f"document {i}" for i in range(len(doc_ids))]
    create_documents_df(spark, texts, doc_ids).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.assign_balanced_shards(
        spark, str(tmp_path), str(tmp_path), shards=10
    ).collect()
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(10)
    ]
    assert len(rows) == len(doc_ids) and max(shard_sizes) < 1.02 * min(shard_sizes)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)


def test_adding_a_shard_moves_only_proportional_load(sizes):
    before = ShardMap.balanced(make_slot_loads(sizes), 10)
    after = before.rebalanced(make_slot_loads(sizes), 11)
    moved_slots = after.moved_slots(before)
    assert after.version == 2 and {after.shard_of[slot] for slot in moved_slots} == {10}
    assert sum(sizes[slot] for slot in moved_slots) == pytest.approx(
        sum(sizes) / 11, rel=0.03
    )


def test_removing_a_shard_moves_only_its_slots(sizes):
    before = ShardMap.balanced(make_slot_loads(sizes), 10)
    after = before.rebalanced(make_slot_loads(sizes), 9)
    assert {before.shard_of[slot] for slot in after.moved_slots(before)} == {9}
    assert max(get_shard_sizes(after, sizes)) < 1.021 * min(
        get_shard_sizes(after, sizes)
    )


def test_oversized_slot_gets_dedicated_shard(sizes):
    before = ShardMap.balanced(make_slot_loads(sizes), 10)
    sizes[7] = sum(sizes) // 2
    *other_sizes, largest_size = sorted(
        get_shard_sizes(before.rebalanced(make_slot_loads(sizes)), sizes)
    )
    assert largest_size == sizes[7] and other_sizes[-1] < 1.04 * other_sizes[0]


def test_versions_are_created_only_on_change_and_never_overwritten(
    spark, sizes, tmp_path
):
    map_dir = str(tmp_path)
    first_map = sharding.update_shard_map(spark, map_dir, make_slot_loads(sizes), 4)
    assert (
        sharding.update_shard_map(spark, map_dir, make_slot_loads(sizes), 4)
        == first_map
    )
    second_map = sharding.update_shard_map(spark, map_dir, make_slot_loads(sizes), 5)
    assert sharding.list_committed_versions(spark, map_dir) == [1, 2]
    assert (ShardMap.load(spark, map_dir, 1), ShardMap.load(spark, map_dir)) == (
        first_map,
        second_map,
    )
    with pytest.raises(AnalysisException):
        first_map.save(spark, map_dir)


def test_update_shard_map_rejects_different_key_or_slot_count(spark, sizes, tmp_path):
    sharding.update_shard_map(spark, str(tmp_path), make_slot_loads(sizes), 4)
    for incompatible_loads in (
        SlotLoads(("url",), [1] * len(sizes), sizes),
        make_slot_loads(sizes[1:]),
    ):
        with pytest.raises(ValueError, match="doc_id to 2048 slots"):
            sharding.update_shard_map(spark, str(tmp_path), incompatible_loads, 4)
    assert sharding.list_committed_versions(spark, str(tmp_path)) == [1]


def test_assigns_shard_and_position_to_all_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000]
    docs_df = create_documents_df(spark, texts, [None, None, 1, 2, 3, 4, 4, 5, 6])
    docs_df = add_conflicting_columns(docs_df, "shard position virtual_slot slot first")
    loads = sharding.measure_slot_loads(docs_df, sharding.record_size(), slots=16)
    assert sum(loads.sizes) == sum(len((text or "").encode()) + 16 for text in texts)
    rows = (
        sharding.assign(docs_df, ShardMap.balanced(loads, 3), loads)
        .drop("text")
        .collect()
    )
    assert len(rows) == len(texts) and {(row.slot, row.first) for row in rows} == {
        ("decoy",) * 2
    }
    assert_contiguous_positions((row.shard, row.position) for row in rows)


def test_empty_input_distributes_slots_evenly_and_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    loads = sharding.measure_slot_loads(docs_df, sharding.record_size(), slots=16)
    shard_map = ShardMap.balanced(loads, 4)
    assert sorted(shard_map.shard_of) == sorted(list(range(4)) * 4)
    assert sharding.assign(docs_df, shard_map, loads).collect() == []
