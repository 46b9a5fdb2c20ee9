"""Filter a large table by the keys of a much smaller batch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    xxhash64,
)

from patronage.operators.frames import union_all
from patronage.operators.skew import skew_join
from patronage.sources.scratch import materialize_with_metrics
from patronage.sources.sizes import keys_fit_broadcast

# Maximum number of keys to broadcast to avoid shuffling an entire stored table.
MAX_BROADCAST_KEYS = 2**19

_HASH = "_hash"


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``.

    Materialize ``keys`` so that Spark knows its size: if it is under the broadcast threshold,
    ``rows`` is scanned without a shuffle. Pass ``spread_by`` if keys may be skewed.
    """
    join_cols = keys.columns
    distinct_keys_df = keys.distinct()
    if spread_by:
        matched_df = skew_join(
            rows, distinct_keys_df, join_cols, "left_semi", spread_by=spread_by
        )
    else:
        matched_df = rows.join(distinct_keys_df, join_cols, "left_semi")
    return matched_df.select(rows.columns)


def prefilter_by_keys(rows: DataFrame, keys: Mapping[str, DataFrame]) -> DataFrame:
    """Return a superset of the stored ``rows`` where any column in ``keys`` matches its key table.

    Large key sets are first reduced to the keys present in ``rows``, shuffling only their hashes.
    If too many remain to broadcast, all rows are returned.
    """
    key_hashes_df = union_all(
        df.select(xxhash64(name).alias(_HASH)) for name, df in keys.items()
    )
    if keys_fit_broadcast(key_hashes_df):
        key_hashes_df = key_hashes_df.distinct()
    else:
        row_hashes_df = rows.select(explode(array(*map(xxhash64, keys))).alias(_HASH))
        matched_df = row_hashes_df.distinct().join(
            key_hashes_df.distinct(), _HASH, "left_semi"
        )
        key_hashes_df, metrics = materialize_with_metrics(matched_df, keys=count("*"))
        if metrics["keys"] > MAX_BROADCAST_KEYS:
            return rows
    joined_df = rows
    hash_cols = [f"{_HASH}_{name}" for name in keys]
    for name, hash_col in zip(keys, hash_cols):
        broadcast_df = broadcast(key_hashes_df.toDF(hash_col))
        joined_df = joined_df.join(
            broadcast_df, xxhash64(name) == col(hash_col), "left"
        )
    return joined_df.where(coalesce(*hash_cols).isNotNull()).select(rows.columns)
