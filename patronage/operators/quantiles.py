"""Exact quantiles without gathering a group's values in one task, as ``percentile`` does."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

# percentile_approx is off by at most one part in this many of the rows.
APPROXIMATE_ACCURACY = 2_000


def exact_quantiles(
    counts: DataFrame,
    value: str,
    count: str,
    by: Sequence[str],
    percents: Mapping[str, int],
) -> DataFrame:
    """Per group, the number ``n`` of values and the named percentiles, as decimals.

    Each row of ``counts`` stands for ``count`` copies of an integer or decimal ``value``. Counting
    equal values first is what absorbs hot ones. Rows with a null value or group are left out.
    Percentile p lies at position (n - 1) * p / 100, interpolated between its neighbours.
    """
    sized = counts.select(
        *by, col(value).alias("value"), col(count).alias("size")
    ).where(
        " AND ".join(f"{name} IS NOT NULL" for name in [*by, "value"]) + " AND size > 0"
    )
    placed = _add_positions_for_target_buckets(sized, by, percents)
    return placed.groupBy(*by, "n").agg(
        *(
            _interpolate_percentile(percent).alias(name)
            for name, percent in percents.items()
        )
    )


def approximate_quantiles(
    rows: DataFrame, value: str, by: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Like ``exact_quantiles`` for single rows, in one pass, within 0.05% of the true rank."""
    fractions = [percent / 100 for percent in percents.values()]
    estimates = percentile_approx(value, fractions, APPROXIMATE_ACCURACY)
    return (
        rows.dropna(subset=[*by, value])
        .groupBy(*by)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            *by,
            "n",
            *(col("estimates")[i].alias(name) for i, name in enumerate(percents)),
        )
    )


def _add_positions(sized: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Add the group's number of values ``n``, and the position ``start`` of each row's first."""
    group = Window.partitionBy(*by)
    return sized.withColumns(
        {
            "n": F.sum("size").over(group),
            "start": _preceding_count(group.orderBy(order)),
        }
    )


def _add_positions_for_target_buckets(
    sized: DataFrame, by: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """``_place`` for only those bands of neighbouring values that hold a wanted position.

    Bands widen with the square root of the value, so their number and their size both depend on
    the range of the values alone, and not on how many rows there are.
    """
    # Declaring the band non-null keeps both uses of the counts identical, so they share a shuffle.
    band = expr("coalesce(floor(4 * signum(value) * sqrt(abs(value))), 0)")
    banded = sized.withColumn("band", band)
    bands = _add_positions(
        banded.groupBy(*by, "band").agg(F.sum("size").alias("size")), by, "band"
    )
    wanted = " OR ".join(
        _contains_position(at)
        for percent in percents.values()
        for at in _bounding_positions(percent)
    )
    within_band = _preceding_count(Window.partitionBy(*by, "band").orderBy("value"))
    return banded.join(bands.where(wanted).drop("size"), [*by, "band"]).withColumn(
        "start", col("start") + within_band
    )


def _preceding_count(ordered: WindowSpec) -> Column:
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(so_far) - col("size")


def _bounding_positions(percent: int) -> tuple[str, str]:
    """The whole positions at or just below, and at or just above, a percentile."""
    return f"((n - 1) * {percent}) div 100", f"((n - 1) * {percent} + 99) div 100"


def _contains_position(position: str) -> str:
    return f"({position} >= start AND {position} < start + size)"


def _interpolate_percentile(percent: int) -> Column:
    below, above = (
        f"max(IF({_contains_position(at)}, value, NULL))"
        for at in _bounding_positions(percent)
    )
    fraction = f"CAST((n - 1) * {percent} % 100 * 0.01 AS DECIMAL(2, 2))"
    return expr(f"{below} + ({above} - {below}) * {fraction}")
