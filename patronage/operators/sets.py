"""Hash signatures and exact similarity joins for sets stored as one row per element."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from patronage.operators.ranking import add_skew_aware_running_sums
from patronage.operators.skew import skew_join
from patronage.sources.scratch import materialize


def set_signature(element_col: str) -> Column:
    """Aggregate a group of distinct elements into a 128-bit hash without collecting them."""
    hashes = [F.hex(bit_xor(xxhash64(lit(seed), element_col))) for seed in (1, 2)]
    return concat_ws("-", *hashes)


def find_similar_sets(
    elements: DataFrame, min_similarity: Fraction, min_overlap: int = 1
) -> DataFrame:
    """Return ``left`` and ``right`` set pairs that meet the Jaccard and overlap thresholds.

    ``elements`` is a materialized table with the columns ``set``, ``size``, ``is_left`` and
    ``element``. In the result, ``shared`` is the intersection size and ``either`` the union size.

    Prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008) sorts elements rarest first and compares two
    sets only if they match early enough to reach the required overlap. This mostly avoids joining
    on the most frequent elements, which would approach a cross join.
    """
    numerator, denominator = min_similarity.as_integer_ratio()
    support = elements.groupBy("element").agg(count("*").alias("support"))
    with_support = skew_join(elements, support, "element", spread_by="set")
    rarest_first = ["support", "element"]
    rank_sums = {"place": lit(1)}
    (max_size,) = elements.agg(F.max("size")).first()
    prefixes = materialize(
        add_skew_aware_running_sums(
            with_support,
            ["set"],
            rarest_first,
            rank_sums,
            size="size",
            largest=max_size,
        )
        .withColumn("remaining", col("size") - col("place") + 1)
        .where(
            f"remaining >= {min_overlap} AND {denominator} * remaining >= {numerator} * size"
        )
    )

    def select_side(rows: DataFrame, side: str, *columns: str) -> DataFrame:
        side_rows = rows.where(col("is_left") == (side == "left"))
        renamed = (col(column).alias(f"{side}_{column}") for column in columns)
        return side_rows.select(col("set").alias(side), "element", *renamed)

    def meets_similarity(overlap: str) -> str:
        return f"{numerator + denominator} * {overlap} >= {numerator} * (left_size + right_size)"

    pair_cols = ["left", "right", "left_size", "right_size"]
    left, right = (
        select_side(prefixes, side, "size", "remaining") for side in pair_cols[:2]
    )
    candidates = materialize(
        skew_join(left, right, "element", spread_by="left")
        .where(meets_similarity("least(left_remaining, right_remaining)"))
        .select(pair_cols)
        .distinct()
    )
    return (
        skew_join(candidates, select_side(elements, "left"), "left", spread_by="right")
        .join(select_side(elements, "right"), ["right", "element"], "left_semi")
        .groupBy(pair_cols)
        .agg(count("*").alias("shared"))
        .where(f"shared >= {min_overlap} AND {meets_similarity('shared')}")
        .selectExpr(
            "left", "right", "shared", "left_size + right_size - shared AS either"
        )
    )
