"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each *tile* (a block-shard
pair) is scored with a matrix product, and partial selection keeps the top k per query. The per-tile
results are then merged by tree aggregation. Regardless of input size, nothing is broadcast, a task
holds one tile at a time, and each merge combines at most ``fan_in`` lists.

Each vector is shuffled once per tile it belongs to, so tiles are as large as memory allows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from patronage.llm.arrays import (
    change_mask,
    sizes_to_offsets,
    concat_ranges,
    find_row_indices,
)

# Number of scores computed per batch when multiplying a tile.
MAX_SCORES_PER_BATCH = 2**20
# Approximate maximum number of 64-bit values in a block or shard matrix (32 MB).
VALUES_PER_SIDE = 2**22
# Lower bound on vectors per shard when shrinking shards to give every core a tile.
SMALL_SHARD_SIZE = 8192


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or return null for an invalid vector."""
    scaled = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_valid_vector(vector), scaled)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    block_size: int | None = None,
    shard_size: int | None = None,
    fan_in: int = 32,
    exclude_own_id: bool = True,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    Ranks start at 1 and ties go to the smaller id. With fewer than ``k`` candidates, all are
    returned. If both inputs hold integers, scores are exact longs clamped to the type's range.
    ``block_size`` and ``shard_size`` override ``tile_shape`` and do not affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are treated
    as zero-padded. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    dtype = "long" if _is_integral(queries) and _is_integral(candidates) else "double"
    max_length = coalesce(F.max(array_size("embedding")), lit(0))
    n_queries, width = queries.agg(count("*"), max_length).first()
    n_candidates = candidates.count()
    cores = queries.sparkSession.sparkContext.defaultParallelism
    default_block_size, default_shard_size = tile_shape(
        n_queries, n_candidates, width + 2 * k, cores
    )
    n_blocks = max(1, math.ceil(n_queries / (block_size or default_block_size)))
    n_shards = max(1, math.ceil(n_candidates / (shard_size or default_shard_size)))

    def group_by_tile(
        rows: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        return (
            rows.where(col("vec_id").isNotNull())
            .select(
                col("vec_id").cast("long"), col("embedding").cast(f"array<{dtype}>")
            )
            .withColumn(
                bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
            )
            .withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
            .groupBy("block", "shard")
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_own_id)

    hits = (
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_tile(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            search,
            f"query_id long, shard int, best array<struct<loss {dtype}, id long>>",
        )
    )
    while n_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        parent_shard = expr(f"shard DIV {fan_in}").alias("shard")
        hits = hits.groupBy("query_id", parent_shard).agg(merged.alias("best"))
        n_shards = math.ceil(n_shards / fan_in)
    return hits.select("query_id", posexplode("best")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.id AS vec_id", "0 - col.loss AS score"
    )


def tile_shape(
    n_queries: int, n_candidates: int, values_per_row: int, cores: int
) -> tuple[int, int]:
    """Return the number of queries per block and candidates per shard."""
    max_rows = max(1, VALUES_PER_SIDE // values_per_row)
    candidates_per_core = math.ceil(
        n_candidates * math.ceil(n_queries / max_rows) / cores
    )
    return max_rows, min(max_rows, max(SMALL_SHARD_SIZE, candidates_per_core))


def _is_integral(rows: DataFrame) -> bool:
    return isinstance(
        rows.select("embedding").schema[0].dataType.elementType, IntegralType
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` candidates as ``best``, sorted by ``loss`` (negated score)."""
    query_ids, queries = _build_matrix(block)
    candidate_ids, candidates = _build_matrix(shard, width=queries.shape[1])
    score_batch = _make_scorer(queries[:, : candidates.shape[1]], candidates)

    results = [(np.empty(0, int), np.empty(0, int), np.empty(0, queries.dtype))]
    batch_size = max(1, MAX_SCORES_PER_BATCH // max(1, len(candidate_ids)))
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, batch_size):
        losses = -score_batch(slice(start, start + batch_size))
        rows, columns = _smallest_k_indices(losses, k + exclude_own_id)
        if exclude_own_id:
            not_self_match = query_ids[start + rows] != candidate_ids[columns]
            rows = rows[not_self_match]
            columns = columns[not_self_match]
        in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        rows, columns = rows[in_top_k], columns[in_top_k]
        results.append(
            (start + rows, columns, losses[rows, columns].astype(queries.dtype))
        )

    rows, columns, losses = map(np.concatenate, zip(*results))
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(query_ids))).astype(
        np.int32
    )
    best = pa.StructArray.from_arrays([losses, candidate_ids[columns]], ["loss", "id"])
    return pa.table(
        {
            "query_id": query_ids,
            "shard": block["shard"][: len(query_ids)],
            "best": pa.ListArray.from_arrays(offsets, best),
        }
    )


def _build_matrix(
    rows: pa.Table, width: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids with a valid vector, and their zero-padded vectors.

    Components beyond ``width`` would only be multiplied by padding, so they are validated but left
    out of the matrix.
    """
    vectors = rows["embedding"].combine_chunks()
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    components = vectors.flatten()
    values = components.fill_null(0).to_numpy()
    offsets = sizes_to_offsets(lengths)
    widths = np.minimum(lengths, width).astype(np.int64)
    matrix = np.zeros((len(rows), widths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < widths[:, None]] = values[
        concat_ranges(offsets[:-1], widths)
    ]

    valid_rows = vectors.is_valid().to_numpy(zero_copy_only=False)
    invalid_components = components.is_null().to_numpy(
        zero_copy_only=False
    ) | ~np.isfinite(values)
    valid_rows[find_row_indices(offsets, np.flatnonzero(invalid_components))] = False
    ids = rows["vec_id"].to_numpy()[valid_rows]
    matrix = matrix[valid_rows]

    order = np.argsort(ids)
    if not change_mask(ids[order]).all():
        order = np.lexsort((*matrix.T[::-1], ids))
        order = order[change_mask(ids[order])]
    return ids[order], matrix[order]


def _make_scorer(queries: np.ndarray, candidates: np.ndarray):
    """Return a function that scores a slice of the queries. Integer scores are exact."""
    left, right = queries.astype(np.float64), candidates.T.astype(np.float64)
    score_bound = np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0)
    if queries.dtype.kind == "f" or score_bound < 2**52:
        return lambda rows: left[rows] @ right
    left, right, int64_max = (
        queries.astype(object),
        candidates.T.astype(object),
        2**63 - 1,
    )
    return lambda rows: np.clip(left[rows] @ right, -int64_max, int64_max).astype(
        np.int64
    )


def _smallest_k_indices(losses: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` smallest values, sorted by row, value and column."""
    k = min(k, losses.shape[1])
    thresholds = np.partition(losses, k - 1, axis=1)[:, k - 1 : k]
    selected = losses <= thresholds
    for row in np.flatnonzero(np.count_nonzero(selected, axis=1) > k):
        n_excess = np.count_nonzero(selected[row]) - k
        selected[row, np.flatnonzero(losses[row] == thresholds[row])[-n_excess:]] = (
            False
        )
    rows, columns = np.nonzero(selected)
    order = np.lexsort((columns, losses[rows, columns], rows))
    return rows[order], columns[order]
