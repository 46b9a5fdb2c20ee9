"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` bytes.
An inverted index from (position, byte) to fingerprints counts the matching bytes of each pair.
Candidates that reach this threshold are verified by exact Hamming distance, and the connected
components of the verified pairs form the groups.

A single index would have posting lists as long as 1/256 of the corpus, so it is sharded by the
bytes at three positions. Several position masks are used so that every qualifying pair matches
under at least one. Only distinct fingerprints are indexed, shards skewed by near-duplicates are
split into tiles, and each task emits a spanning forest instead of all matching pairs.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from patronage.llm.arrays import (
    change_mask,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    rebatch_by_key,
)
from patronage.llm.columns import with_positional_names, doc_id, to_utf8
from patronage.operators.components import connected_components
from patronage.operators.skew import skew_join
from patronage.sources.scratch import materialize

SEED = 42
POSITIONS = 8
SHARDING_POSITIONS = 3
# Larger shards are split into blocks of about this size, and each pair of blocks forms a tile.
BLOCK_SIZE = 1024
TALLIES_AT_ONCE = 2**20
# Long texts are tokenized in chunks of about this many bytes.
CHUNK_BYTES = 2**16

_WHITE_SPACE = re.compile(rb"\s|\Z")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Null texts and texts without words have
    fingerprint 0, which is matched like any other. Rows with null or duplicate ids are grouped by
    text as usual; ``component_id`` is null if all ids in the group are null. Other columns are
    ignored, and empty input produces no groups.
    """
    fingerprints, groups, representatives = _groups(docs, shingle_words, max_distance)
    labeled_groups = skew_join(
        groups, representatives, "group", spread_by="fingerprint"
    )
    labels = labeled_groups.select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    members = fingerprints.select("identity.doc_id", "fingerprint")
    joined = skew_join(members, labels, "fingerprint", spread_by="doc_id")
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of
    the row's content, so the result is deterministic. Columns may have any names.
    """
    _, _, representatives = _groups(docs, shingle_words, max_distance)
    keyed_docs, columns = with_positional_names(docs, leader=_row_key())
    content_hash = xxhash64(*(col(name).cast("string") for name in columns))
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy(content_hash))
    deduped = keyed_docs.withColumn("copy", row_number).where("copy = 1")
    return (
        deduped.join(representatives, "leader", "left_semi")
        .select(columns)
        .toDF(*docs.columns)
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full ``text`` column value.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words is
    treated as one shingle, and a text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        digests = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(digests, "<i8"))

    return simhash(to_utf8())


def find_spanning_edges(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges ``a``, ``b`` spanning each near-duplicate component of distinct fingerprints."""
    if not 0 <= max_distance < POSITIONS:
        raise ValueError("A shared byte is guaranteed only up to a distance of 7")
    masks = [
        lit(mask).cast("long") for mask in sharding_masks(POSITIONS - max_distance)
    ]
    entries = fingerprints.select("fingerprint", explode(array(*masks)).alias("mask"))
    entries = entries.withColumn("shard", col("fingerprint").bitwiseAND(col("mask")))
    candidate_shards = entries.groupBy("mask", "shard").count().where("count > 1")
    tile_cols = ["mask", "shard", "tile"]
    tiled = (
        skew_join(entries, candidate_shards, ["mask", "shard"], spread_by="fingerprint")
        .withColumn("blocks", ceil(col("count") / BLOCK_SIZE))
        .withColumn("own", pmod(xxhash64("fingerprint"), "blocks"))
        .withColumn("other", explode(expr("sequence(0, blocks - 1)")))
        .where("own != other OR blocks = 1")
        .withColumn("tile", expr("least(own, other) * blocks + greatest(own, other)"))
        .select(*tile_cols, "fingerprint")
    )

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, tile_cols, limit=2**20):
            *keys, hashes = (column.to_numpy() for column in batch.columns)
            roots = np.arange(len(hashes))
            for left, right in find_close_pairs(
                hashes, keys[0], change_mask(*keys).cumsum(), max_distance
            ):
                _union_pairs(roots, left, right)
            is_child = roots != np.arange(len(hashes))
            yield pa.record_batch({"a": hashes[is_child], "b": hashes[roots[is_child]]})

    sorted_tiles = tiled.repartition(*tile_cols).sortWithinPartitions(*tiled.columns)
    return sorted_tiles.mapInArrow(build_spanning_forest, "a long, b long")


def sharding_masks(shared_bytes: int) -> list[int]:
    """Return byte masks such that any set of ``shared_bytes`` positions contains at least one.

    Positions are partitioned into few enough groups that, by the pigeonhole principle, one group
    must hold enough shared bytes. Each combination of that many positions in a group is a mask.
    """
    size = min(SHARDING_POSITIONS, shared_bytes - 1)
    num_groups = (shared_bytes - 1) // (size - 1) if size > 1 else 1
    return [
        int.from_bytes(
            [255 * (i in positions) for i in range(POSITIONS)], "little", signed=True
        )
        for group in range(num_groups)
        for positions in combinations(range(group, POSITIONS, num_groups), size)
    ]


def find_close_pairs(
    hashes: np.ndarray, masks: np.ndarray, tile_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs in the same tile within Hamming distance ``max_distance``.

    Masked bytes are identical across a tile, so only unmasked bytes are indexed.
    """
    num_rows = len(hashes)
    byte_values = hashes.astype("<i8").view(np.uint8).reshape(num_rows, POSITIONS)
    is_indexed = masks.astype("<i8").view(np.uint8).reshape(num_rows, POSITIONS) == 0
    min_overlap = is_indexed.sum(axis=1) - max_distance

    # One posting per row and indexed position. A stable sort gives posting lists in row order.
    rows, positions = np.nonzero(is_indexed)
    terms = (tile_ids[rows] * POSITIONS + positions) * 256 + byte_values[
        rows, positions
    ]
    order = np.argsort(terms, kind="stable")
    posting_rows = rows[order]
    candidate_starts = np.empty_like(order)
    candidate_starts[order] = np.arange(1, len(order) + 1)
    candidate_counts = np.searchsorted(terms[order], terms, "right") - candidate_starts

    row_offsets = sizes_to_offsets(is_indexed.sum(axis=1))
    for probes in chunk_slices(
        sizes_to_offsets(candidate_counts)[row_offsets], TALLIES_AT_ONCE
    ):
        chunk = slice(row_offsets[probes.start], row_offsets[probes.stop])
        candidates = posting_rows[
            concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
        ]
        pair_keys = (
            np.repeat(rows[chunk], candidate_counts[chunk]) * num_rows + candidates
        )
        pairs, overlap = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, num_rows)
        meets_threshold = overlap >= min_overlap[left]
        left = left[meets_threshold]
        right = right[meets_threshold]
        is_match = (
            np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_match], right[is_match]


def _groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Map rows to fingerprints, fingerprints to groups, and groups to representative row keys."""
    fingerprints = materialize(
        docs.select(
            _row_key().alias("identity"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(find_spanning_edges(nodes, max_distance))
    groups = materialize(
        nodes.join(
            components.toDF("fingerprint", "group"), "fingerprint", "left"
        ).withColumn("group", coalesce("group", "fingerprint"))
    )
    return (
        fingerprints,
        groups.drop("first"),
        groups.groupBy("group").agg(F.min("first").alias("leader")),
    )


def _row_key() -> Column:
    """Build a key that sorts by id and distinguishes null or duplicate ids by text hash."""
    # Nullable fields match the schema after a read, so joins avoid a cast and an extra shuffle.
    key_schema = "struct<unnumbered boolean, doc_id long, text_hash long>"
    return struct(isnull("doc_id"), doc_id(), xxhash64(to_utf8())).cast(key_schema)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, one iterator per chunk."""
    words, start, too_short = [], 0, True
    while start < len(text):
        stop = _WHITE_SPACE.search(text, start + CHUNK_BYTES).end()
        words += text[start:stop].lower().split()
        start = stop
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, too_short = words[len(words) - size + 1 :], False
    if words and too_short:
        yield iter([b" ".join(words)])


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place, pointing every row at its set's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
