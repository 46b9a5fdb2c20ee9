"""Top products by segment and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.money import safe_divide
from patronage.operators.cooccurrence import frequent_pairs
from patronage.operators.ranking import top_per_group
from patronage.operators.skew import skew_join
from patronage.plans import cleaning, rfm, segments
from patronage.plans.purchases import find_purchases, order_products
from patronage.sources.feeds import ITEMS, PAYMENTS
from patronage.sources.scratch import materialize

TOP_PRODUCTS = 10
MIN_SHARED_BASKETS = 3


def top_by_segment(
    fact: DataFrame, items: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the products with the most distinct buyers in each segment.

    ``lift`` is the product's purchase rate in the segment divided by its rate across all customers.
    """
    fact = materialize(
        fact.select("order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT, "payment_value")
    )
    scored = rfm.rfm_table(fact).select(CUSTOMER_UNIQUE_ID, "segment")
    buyer_counts = (
        find_purchases(fact, order_products(items))
        .buyers(scored)
        .withColumn(
            "all_buyers", F.sum("buyers").over(Window.partitionBy("product_id"))
        )
    )
    lift = safe_divide("buyers", "segment_size") / safe_divide(
        "all_buyers", lit(scored.count())
    )
    return (
        top_per_group(
            buyer_counts,
            ["segment"],
            [desc("buyers"), "product_id"],
            limit,
            "product_rank",
        )
        .join(segments.sizes(scored), "segment")
        .select("segment", "product_rank", "product_id", "buyers", lift.alias("lift"))
    )


def bought_together(
    orders: DataFrame,
    payments: DataFrame,
    items: DataFrame,
    min_baskets: int = MIN_SHARED_BASKETS,
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` delivered, paid orders.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    delivered_ids = cleaning.delivered_orders(orders).select("order_id").distinct()
    paid_ids = delivered_ids.join(
        PAYMENTS.typed(payments, "order_id").distinct(), "order_id"
    )
    lines = ITEMS.typed(items, "order_id", "product_id").dropna()
    basket_items = skew_join(
        lines.distinct(), paid_ids, "order_id", spread_by="product_id", like=lines
    )
    lift = expr("double(baskets) * all_baskets / (double(baskets_a) * baskets_b)")
    return (
        frequent_pairs(materialize(basket_items.toDF("basket", "item")), min_baskets)
        .withColumnsRenamed({"a": "product_a", "b": "product_b"})
        .withColumn("lift", lift)
        .drop("all_baskets")
    )
