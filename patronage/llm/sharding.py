"""Size-balanced sharding that can be rebalanced without moving most records.

Each record's key is hashed to one of a fixed number of *virtual slots*, and a small versioned map
assigns slots to shards. When the data grows or the shard count changes, the map is updated and only
records in reassigned slots move. Records are processed with built-in Spark functions only; only the
map, with one row per slot, is collected or broadcast.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from patronage.llm.columns import temp_column_name
from patronage.operators.frames import literal_dataframe
from patronage.sources import folders

DEFAULT_SLOTS = 8192
MAX_SLOTS = 2**20
RECORD_OVERHEAD = 16

_ASSIGNMENT_SCHEMA = "virtual_slot int, shard int"
_MAP_SCHEMA = f"{_ASSIGNMENT_SCHEMA}, shards int, key array<string>"


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-record overhead."""
    text_bytes = coalesce(octet_length(col("text").cast("string")), lit(0))
    return text_bytes.cast("long") + RECORD_OVERHEAD


def virtual_slot(key: Sequence[str], slots: int) -> Column:
    """Return a record's slot, based only on its key. Null keys are hashed like any other."""
    return pmod(xxhash64(*key), lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotLoads:
    """Per-slot record counts and byte sizes for a table hashed by ``key``."""

    key: tuple[str, ...]
    records: list[int]
    sizes: list[int]


def measure_slot_loads(
    df: DataFrame,
    size_col: Column,
    key: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> SlotLoads:
    """Sum ``size_col`` per slot in one scan with partial aggregation. Null sizes count as 0."""
    if not 0 < slots <= MAX_SLOTS:
        raise ValueError(f"The number of slots must be from 1 to {MAX_SLOTS}")
    record_counts, sizes = [0] * slots, [0] * slots
    totals_df = df.groupBy(virtual_slot(key, slots)).agg(F.count("*"), F.sum(size_col))
    for slot, count, total_size in totals_df.collect():
        record_counts[slot], sizes[slot] = count, total_size or 0
    return SlotLoads(tuple(key), record_counts, sizes)


@dataclass(frozen=True)
class ShardMap:
    """A versioned mapping from the slots of ``key`` to shards 0 through ``shards - 1``."""

    version: int
    key: tuple[str, ...]
    shards: int
    shard_of: list[int]

    @classmethod
    def balanced(cls, loads: SlotLoads, n_shards: int) -> "ShardMap":
        """Create the first version of a map. Shard sizes differ by at most the largest slot."""
        assignments = _allocate_unassigned_slots(
            [None] * len(loads.sizes), loads.sizes, n_shards
        )
        return cls(1, loads.key, n_shards, assignments)

    def rebalanced(
        self, loads: SlotLoads, n_shards: int | None = None, tolerance: float = 0.02
    ) -> "ShardMap":
        """Return the next version, rebalanced for new loads or a new shard count.

        Slots move only out of removed shards and the largest shards. Rebalancing stops once shard
        sizes differ by at most ``tolerance`` times the mean, or no move reduces the imbalance.
        """
        if (loads.key, len(loads.sizes)) != (self.key, len(self.shard_of)):
            raise ValueError(
                f"This map hashes {', '.join(self.key)} to {len(self.shard_of)} slots. "
                "Another key or number of slots would move nearly all records; start a new map."
            )
        n_shards = self.shards if n_shards is None else n_shards
        retained = [shard if shard < n_shards else None for shard in self.shard_of]
        assignments = _allocate_unassigned_slots(retained, loads.sizes, n_shards)
        balanced_assignments = _rebalance_slots(
            assignments, loads.sizes, n_shards, tolerance
        )
        return ShardMap(self.version + 1, self.key, n_shards, balanced_assignments)

    def moved_slots(self, previous: "ShardMap") -> list[int]:
        """Return the slots whose records must be copied to migrate from ``previous``."""
        pairs = zip(previous.shard_of, self.shard_of, strict=True)
        return [slot for slot, (old, new) in enumerate(pairs) if old != new]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version alongside earlier ones. Existing versions are never overwritten."""
        df = literal_dataframe(spark, enumerate(self.shard_of), _ASSIGNMENT_SCHEMA)
        df = df.withColumns({"shards": lit(self.shards), "key": lit(list(self.key))})
        df.write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "ShardMap | None":
        """Load a version, by default the latest committed one, or None if there is none yet."""
        version = version or max(list_committed_versions(spark, folder), default=None)
        if version is None:
            return None
        rows = (
            spark.read.schema(_MAP_SCHEMA)
            .parquet(f"{folder}/version={version}")
            .collect()
        )
        return cls(
            version,
            tuple(rows[0].key),
            rows[0].shards,
            [row.shard for row in sorted(rows)],
        )


def list_committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Return the map versions that have a ``_SUCCESS`` marker, in ascending order."""
    return sorted(
        int(name.removeprefix("version="))
        for name in folders.list_folder(spark, folder)
        if name.startswith("version=")
        and folders.contains(spark, f"{folder}/{name}", "_SUCCESS")
    )


def update_shard_map(
    spark: SparkSession, folder: str, loads: SlotLoads, n_shards: int
) -> ShardMap:
    """Create or rebalance the map in ``folder``, writing a new version only if it changed."""
    current = ShardMap.load(spark, folder)
    target = (
        current.rebalanced(loads, n_shards)
        if current
        else ShardMap.balanced(loads, n_shards)
    )
    if current and current.shards == n_shards and not target.moved_slots(current):
        return current
    target.save(spark, folder)
    return target


def assign(
    df: DataFrame, shard_map: ShardMap, loads: SlotLoads, ties: Sequence[str] = ()
) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and zero-based ``position`` in that shard.

    ``loads`` must have been measured on ``df``. Within a shard, records are ordered by slot, then
    by key, then by the tie-breaker columns in ``ties``. Rows are numbered per slot and offset by
    the shard's preceding record count, which avoids sorting a whole shard in one task.

    No rows are dropped. Rows with duplicate or null keys share a slot and get consecutive
    positions, so choose a unique key. Empty input gives empty output, and existing columns with
    the same names as the output columns are overwritten.
    """
    shard_offsets = [0] * shard_map.shards
    placements = []
    for slot, (shard, n_records) in enumerate(
        zip(shard_map.shard_of, loads.records, strict=True)
    ):
        placements.append((slot, shard, shard_offsets[shard]))
        shard_offsets[shard] += n_records

    slot = temp_column_name()
    placement = temp_column_name()
    lookup_df = literal_dataframe(
        df.sparkSession, placements, "slot int, shard int, first long"
    )
    lookup_df = lookup_df.select(
        col("slot").alias(slot), struct("shard", "first").alias(placement)
    )
    position_in_slot = (
        row_number().over(Window.partitionBy(slot).orderBy(*loads.key, *ties)) - 1
    )
    return (
        df.withColumn(slot, virtual_slot(loads.key, len(placements)))
        .join(broadcast(lookup_df), slot)
        .withColumns(
            {
                "virtual_slot": col(slot),
                "shard": col(placement)["shard"],
                "position": col(placement)["first"] + position_in_slot,
            }
        )
        .drop(slot, placement)
    )


def _allocate_unassigned_slots(
    slot_to_shard: list[int | None], sizes: list[int], n_shards: int
) -> list[int]:
    """Greedily place unassigned slots, largest first, on the least-loaded shard."""
    if not 0 < n_shards <= len(sizes):
        raise ValueError(
            "There must be at least one shard, and no more shards than slots"
        )
    shard_sizes = [0] * n_shards
    for shard, size in zip(slot_to_shard, sizes):
        if shard is not None:
            shard_sizes[shard] += size
    shard_heap = sorted(
        (shard_size, shard) for shard, shard_size in enumerate(shard_sizes)
    )
    assignments = list(slot_to_shard)
    unassigned_slots = [
        slot for slot, shard in enumerate(slot_to_shard) if shard is None
    ]
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        shard_size, shard = shard_heap[0]
        # Assign empty slots round-robin so that future records are also evenly distributed.
        assignments[slot] = shard if sizes[slot] else slot % n_shards
        heapq.heapreplace(shard_heap, (shard_size + sizes[slot], shard))
    return assignments


def _rebalance_slots(
    slot_to_shard: list[int], sizes: list[int], n_shards: int, tolerance: float
) -> list[int]:
    """Move slots from the largest shards to the smallest, reducing their size gap each time."""
    assignments = list(slot_to_shard)
    slots_by_shard = [[] for _ in range(n_shards)]
    for size, slot in sorted((size, slot) for slot, size in enumerate(sizes) if size):
        slots_by_shard[slot_to_shard[slot]].append((size, slot))
    shard_sizes = {
        shard: sum(size for size, _ in slots)
        for shard, slots in enumerate(slots_by_shard)
    }
    allowed_gap = tolerance * sum(sizes) / n_shards
    while True:
        source = max(shard_sizes, key=shard_sizes.get)
        target = min(shard_sizes, key=shard_sizes.get)
        gap = shard_sizes[source] - shard_sizes[target]
        if gap <= allowed_gap:
            return assignments
        # Pick the largest slot no bigger than half the gap, falling back to the smallest slot.
        index = max(0, bisect_left(slots_by_shard[source], (gap // 2 + 1,)) - 1)
        if slots_by_shard[source][index][0] >= gap:
            del shard_sizes[source]
            continue
        size, slot = slots_by_shard[source].pop(index)
        insort(slots_by_shard[target], (size, slot))
        shard_sizes[source] -= size
        shard_sizes[target] += size
        assignments[slot] = target
