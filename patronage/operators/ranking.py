"""Ranks and running totals for groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from patronage.sources.scratch import materialize

# Groups with more rows than this are sorted across multiple tasks.
ROWS_PER_TASK = 500_000

_RANGE = "_range"


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in the column ``rank``.

    For a constant limit of up to 1,000, Spark limits each input partition before the shuffle.
    """
    ranked = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.where(col(rank) <= limit)


def add_skew_aware_running_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    *,
    size: str,
    largest: int | None,
) -> DataFrame:
    """Add running sums within any number of groups, a few of which may be very large.

    The column ``size`` is an upper bound on the group's row count, and ``largest`` is its maximum.
    Groups above ``ROWS_PER_TASK`` use ``add_running_totals``; the rest use a window function.
    """
    is_large_group = col(size) > ROWS_PER_TASK
    running_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(value).over(running_window) for name, value in sums.items()
    }
    small_groups = rows.where(~is_large_group).withColumns(running_sums)
    if (largest or 0) <= ROWS_PER_TASK:
        return small_groups
    large_groups = add_running_totals(rows.where(is_large_group), by, order, sums)
    return small_groups.unionByName(large_groups.select(small_groups.columns))


def add_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add running sums within each ``by`` group, sorted by ``order``.

    Each name in ``sums`` becomes an inclusive running sum, and ``<name>_total`` holds the group
    total. Summing the constant 1 gives a rank. ``order`` must have no ties, and the ``by`` columns
    must be non-null.

    Rows are range-partitioned, and each partition is summed independently and then offset by the
    total of the preceding partitions. The offsets table has one row per shuffle partition and
    group and is broadcast, so this is best suited to a few large groups.
    """
    # Range boundaries are sampled, so materialize to give both uses the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn(_RANGE, spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*by, _RANGE)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *by,
            _RANGE,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in sums
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
        )
    )
    partition_window = Window.partitionBy(*by, _RANGE).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: col(name) + F.sum(value).over(running_window)
        for name, value in sums.items()
    }
    return (
        partitioned.join(broadcast(offsets), [*by, _RANGE])
        .withColumns(running_sums)
        .drop(_RANGE)
    )
