"""Build a lookalike audience for upgrade offers: customers who buy the same products as a VIP."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, INGEST_SEQ
from patronage.functions.scoring import VIP
from patronage.operators.keys import ShortKeys
from patronage.operators.sets import set_signature, find_similar_sets
from patronage.operators.skew import skew_join
from patronage.plans import rfm
from patronage.plans.lines import deduplicate_orders
from patronage.plans.purchases import order_products
from patronage.sources.scratch import ZSTD_OPTIONS, materialize


def find_lookalikes(
    fact: DataFrame,
    items: DataFrame,
    min_similarity: Fraction = Fraction(1, 2),
    min_shared: int = 2,
) -> DataFrame:
    """Return non-VIP customers whose product set is similar to a VIP's, with the closest VIP.

    Similarity is the Jaccard index of two customers' product sets. An order's products are
    attributed to the customer on its first row. Identical product sets are grouped and compared
    once, which avoids pairwise comparisons for the many customers who bought only a bestseller or
    two. Customers and products are compared by their short keys.
    """
    projected = fact.select(
        INGEST_SEQ, "order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT, "payment_value"
    )
    fact = materialize(projected, options=ZSTD_OPTIONS)
    lines = order_products(items)
    customer_keys = ShortKeys.of(fact, CUSTOMER_UNIQUE_ID)
    product_keys = ShortKeys.of(lines, "product_id")
    orders = deduplicate_orders(customer_keys.shorten(fact), [CUSTOMER_UNIQUE_ID])
    purchases = skew_join(
        product_keys.shorten(lines), orders, "order_id", spread_by="product_id"
    )
    customer_products = materialize(
        purchases.select(CUSTOMER_UNIQUE_ID, "product_id").dropna().distinct()
    )
    segments = rfm.rfm_table(fact).select(
        customer_keys.key(CUSTOMER_UNIQUE_ID).alias("key"),
        CUSTOMER_UNIQUE_ID,
        "segment",
    )
    customers = materialize(
        customer_products.groupBy(col(CUSTOMER_UNIQUE_ID).alias("key"))
        .agg(set_signature("product_id").alias("products"), count("*").alias("size"))
        .where(col("size") >= min_shared)
        .join(segments, "key")
        .select(
            CUSTOMER_UNIQUE_ID,
            "segment",
            "products",
            "size",
            (col("segment") != VIP).alias("is_left"),
        ),
        options=ZSTD_OPTIONS,
    )
    # Identify each group by its minimum customer id, which is also the tiebreaker between VIPs.
    groups = materialize(
        customers.groupBy("is_left", "products", "size").agg(
            F.min(CUSTOMER_UNIQUE_ID).alias("name"), count("*").alias("members")
        ),
        options=ZSTD_OPTIONS,
    ).withColumn("set", customer_keys.key("name"))
    representatives = groups.select("set", "size", "is_left")
    elements = skew_join(
        customer_products.toDF("set", "element"),
        representatives,
        "set",
        spread_by="element",
    )
    match_sort_key = struct(expr("-shared / either AS distance"), "name", "shared")
    matches = (
        find_similar_sets(materialize(elements), min_similarity, min_shared)
        .join(
            groups.where("NOT is_left").selectExpr("set AS right", "name", "members"),
            "right",
        )
        .groupBy(col("left").alias("set"))
        .agg(
            F.sum("members").alias("matching_vips"),
            F.min(match_sort_key).alias("closest"),
        )
        .join(groups.select("set", "products"), "set")
    )
    return skew_join(
        customers.where("is_left"), matches, "products", spread_by=CUSTOMER_UNIQUE_ID
    ).selectExpr(
        CUSTOMER_UNIQUE_ID,
        "segment",
        "matching_vips",
        "closest.name AS closest_vip",
        "closest.shared AS shared_products",
        "-closest.distance AS similarity",
    )
