"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Enumerating pairs is quadratic in basket size, so one bulk order could dominate. To avoid this:

1. Drop items below the minimum support.
2. Apply prefix filtering (Bayardo, Ma and Srikant, WWW 2007). A pair that shares ``t`` baskets
   shares one outside the ``t - 1`` largest of either item. Each item is therefore pruned from its
   ``t - 1`` largest bulk baskets, which are only probed for candidate pairs found elsewhere.
3. Split the rest of each bulk basket into blocks and count pairs per tile (one or two blocks). No
   task holds a whole bulk basket or expands more than two blocks at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from patronage.operators.ranking import top_per_group
from patronage.operators.skew import skew_join
from patronage.sources.scratch import materialize, materialize_with_metrics

# Items per block. A basket that needs more than one block is a bulk basket.
BLOCK_SIZE = 64


def frequent_pairs(items_df: DataFrame, min_support: int) -> DataFrame:
    """Return the item pairs ``a < b`` that co-occur in at least ``min_support`` baskets.

    ``items_df`` must be materialized, with distinct ``basket``, ``item`` rows. The result counts the
    ``baskets`` with both items, ``baskets_a`` and ``baskets_b`` with each, and ``all_baskets``.
    """
    support_df = materialize(
        items_df.groupBy("item").count().where(col("count") >= min_support)
    )
    sizes_df, metrics = materialize_with_metrics(
        items_df.groupBy("basket").agg(count("*").alias("size")),
        all_baskets=count("*"),
        bulk_baskets=count_if(col("size") > BLOCK_SIZE),
    )
    frequent_df = skew_join(
        items_df, support_df, "item", "left_semi", spread_by="basket"
    )
    multi_item_df = sizes_df.where("size > 1")
    with_size_df = skew_join(
        frequent_df, multi_item_df, "basket", spread_by="item", like=items_df
    )
    if metrics["bulk_baskets"]:
        pairs_df = _count_candidate_pairs(materialize(with_size_df), min_support)
    else:
        pairs_df = _count_tile_pairs(_small_basket_tiles(with_size_df))

    pairs_df = materialized_df = materialize(
        pairs_df.where(col("baskets") >= min_support)
    )
    for side, other in ("ab", "ba"):
        side_support_df = support_df.toDF(side, f"baskets_{side}")
        pairs_df = skew_join(
            pairs_df, side_support_df, side, spread_by=other, like=materialized_df
        )
    all_baskets = lit(metrics["all_baskets"]).alias("all_baskets")
    return pairs_df.select("a", "b", "baskets", "baskets_a", "baskets_b", all_baskets)


def _count_candidate_pairs(items_df: DataFrame, min_support: int) -> DataFrame:
    """Compute exact basket counts for every pair that could reach ``min_support``."""
    is_bulk = col("size") > BLOCK_SIZE
    bulk_df = items_df.where(is_bulk)
    largest_first = [desc("size"), "basket"]
    pruned_df = materialize(
        top_per_group(bulk_df, ["item"], largest_first, min_support - 1, "place")
    )
    prefix_df = bulk_df.join(pruned_df, ["basket", "item"], "left_anti").drop("size")
    tiles_df = _small_basket_tiles(items_df.where(~is_bulk)).unionByName(
        _block_pair_tiles(materialize(prefix_df))
    )
    candidates_df = materialize(_count_tile_pairs(tiles_df))

    def find_uncounted(side: str, other: str) -> DataFrame:
        """Find baskets where a candidate's ``side`` item was pruned and its ``other`` item occurs."""
        pruned_side_df = pruned_df.select(col("item").alias(side), "basket")
        other_side_df = bulk_df.select("basket", col("item").alias(other))
        lookups_df = skew_join(
            candidates_df.select("a", "b"), pruned_side_df, side, spread_by=other
        )
        return lookups_df.join(other_side_df, ["basket", other], "left_semi")

    uncounted_df = (
        find_uncounted("a", "b").unionByName(find_uncounted("b", "a")).distinct()
    )
    return (
        candidates_df.unionByName(
            uncounted_df.select("a", "b", lit(1).alias("baskets"))
        )
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _small_basket_tiles(items_df: DataFrame) -> DataFrame:
    """Build one tile per basket, for baskets that fit in a single block."""
    return items_df.groupBy("basket").agg(array(collect_list("item")).alias("blocks"))


def _block_pair_tiles(items_df: DataFrame) -> DataFrame:
    """Hash each basket's items into blocks and build one tile per block and per pair of blocks."""
    block, partner = col("block"), col("partner")
    block_counts_df = items_df.groupBy("basket").agg(
        ceil(count("*") / BLOCK_SIZE).alias("width")
    )
    return (
        skew_join(items_df, block_counts_df, "basket", spread_by="item")
        .groupBy("basket", "width", pmod(xxhash64("item"), "width").alias("block"))
        .agg(collect_list("item").alias("items"))
        .withColumn("partner", explode(sequence(lit(0), col("width") - 1)))
        .groupBy("basket", least(block, partner), greatest(block, partner))
        .agg(
            collect_list("items").alias("blocks"),
            bool_or(block == partner).alias("alone"),
        )
        # Drop tiles with an empty partner block to avoid double counting the other block.
        .where("alone OR size(blocks) = 2")
        .select("basket", "blocks")
    )


def _count_tile_pairs(tiles_df: DataFrame) -> DataFrame:
    """Count item pairs within single-block tiles and across the blocks of two-block tiles."""
    return (
        tiles_df.select("blocks", explode(col("blocks")[0]).alias("x"))
        .select("*", explode(element_at("blocks", -1)).alias("y"))
        .where("size(blocks) = 2 OR x < y")
        .groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .agg(count("*").alias("baskets"))
    )
