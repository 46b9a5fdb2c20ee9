"""DataFrame size estimates for choosing a join strategy."""

from pyspark.sql import DataFrame

# Approximate size of one key in a broadcast join's hash table.
BYTES_PER_KEY = 64


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df``; very large if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= _broadcast_limit(df)


def keys_fit_broadcast(keys_df: DataFrame) -> bool:
    """Return whether ``keys_df`` is within the broadcast join threshold, based on a row count."""
    threshold = _broadcast_limit(keys_df)
    return threshold > 0 and keys_df.count() * BYTES_PER_KEY <= threshold


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
