"""Map customers to the products they purchased.

Nearly every order has one buyer, so joining orders to their lines is linear. However, a placeholder
order id can have a million customers and a million lines, and each of those customers then counts
as a buyer of each of those products. To avoid this join explosion, customers who appear in exactly
the same skewed orders form a *buyer group* (the ``crowd`` column), whose products are stored once.
Which orders are treated as skewed affects only performance, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, xxhash64

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.operators.frames import union_all
from patronage.operators.sets import set_signature
from patronage.operators.skew import skew_join
from patronage.plans.fact import filter_identified
from patronage.sources.feeds import ITEMS
from patronage.sources.scratch import (
    ZSTD_OPTIONS,
    materialize,
    materialize_with_metrics,
)

# An order is skewed if both its fact row count and its line count exceed this threshold.
MIN_BUYER_GROUP_SIZE = 16

NO_BUYER_GROUP = ""

_PERIOD, _ORDER_HASH = "_period", "_order_hash"


@dataclass(frozen=True)
class Purchases:
    """Each customer's purchases: their buyer group's products plus their ``own`` products.

    ``own`` maps customers to ``product_id``. If there are buyer groups, ``members`` maps customers
    to ``crowd``, and ``shared`` maps ``crowd`` to ``product_id``.
    """

    own: DataFrame
    members: DataFrame | None = None
    shared: DataFrame | None = None

    def buyers(self, customer_attrs: DataFrame | None = None) -> DataFrame:
        """Count distinct ``buyers`` per product, grouped by ``customer_attrs``' non-key columns."""
        own, group_cols = self.own, []
        if customer_attrs is not None:
            group_cols = customer_attrs.drop(CUSTOMER_UNIQUE_ID).columns
            own = skew_join(
                own, customer_attrs, CUSTOMER_UNIQUE_ID, spread_by="product_id"
            )
        counts = [own.withColumn("count", lit(1))]
        if self.members is not None:
            members = (
                self.members
                if customer_attrs is None
                else self.members.join(customer_attrs, CUSTOMER_UNIQUE_ID)
            )
            group_sizes = members.groupBy(*group_cols, "crowd").count()
            counts.append(
                skew_join(self.shared, group_sizes, "crowd", spread_by="product_id")
            )
        return (
            union_all(counts)
            .groupBy(*group_cols, "product_id")
            .agg(F.sum("count").alias("buyers"))
        )

    def sum_per_person(
        self, products: DataFrame, metric_cols: Sequence[str]
    ) -> DataFrame:
        """Sum metrics over all of a customer's products, with their ``crowd`` and ``own`` count."""
        sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
        own = skew_join(
            self.own, products, "product_id", "left", spread_by=CUSTOMER_UNIQUE_ID
        )
        parts = [own.withColumn("crowd", lit(NO_BUYER_GROUP))]
        if self.members is not None:
            shared = skew_join(
                self.shared, products, "product_id", "left", spread_by="crowd"
            )
            group_totals = shared.groupBy("crowd").agg(count("*"), *sum_exprs)
            parts.append(
                skew_join(
                    self.members, group_totals, "crowd", spread_by=CUSTOMER_UNIQUE_ID
                )
            )
        customer_aggs = [
            F.max("crowd").alias("crowd"),
            count("product_id").alias("own"),
        ]
        return (
            union_all(parts).groupBy(CUSTOMER_UNIQUE_ID).agg(*customer_aggs, *sum_exprs)
        )

    def mark(self, pairs: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col`` to customer-product pairs: true if the customer bought the product."""
        own = self.own.withColumn("is_own", lit(True))
        return (
            self._mark_shared(pairs)
            .join(own, [CUSTOMER_UNIQUE_ID, "product_id"], "left")
            .select(
                *pairs.columns, expr("is_shared OR is_own IS NOT NULL").alias(flag_col)
            )
        )

    def _mark_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``is_shared`` to customer-product pairs: true if their group bought the product."""
        if self.members is None:
            return pairs.withColumn("is_shared", lit(False))
        with_group = skew_join(
            pairs, self.members, CUSTOMER_UNIQUE_ID, "left", spread_by="product_id"
        )
        shared = self.shared.withColumn("found", lit(True))
        flagged = skew_join(
            with_group,
            shared,
            ["crowd", "product_id"],
            "left",
            spread_by=CUSTOMER_UNIQUE_ID,
        )
        return flagged.select(
            *pairs.columns, col("found").isNotNull().alias("is_shared")
        )


def order_products(items: DataFrame) -> DataFrame:
    """Return the order and product id of each line where both are non-null, keeping duplicates."""
    return ITEMS.typed(items, "order_id", "product_id").dropna()


def find_purchases(fact: DataFrame, products: DataFrame) -> Purchases:
    """Build ``Purchases`` from ``fact`` rows and the output of ``order_products``."""
    orders = materialize(
        filter_identified(fact).select(CUSTOMER_UNIQUE_ID, "order_id"),
        options=ZSTD_OPTIONS,
    )
    return purchases_by_period(orders, products, [lit(True)])[0]


def purchases_by_period(
    fact: DataFrame, products: DataFrame, periods: Sequence[Column]
) -> list[Purchases]:
    """Build ``Purchases`` from a materialized ``fact`` for each mutually exclusive period filter.

    Orders are joined to their lines once for all periods, and deduplicated only after the join.
    """
    period_index = coalesce(
        *(when(predicate, index) for index, predicate in enumerate(periods))
    )
    order_hash = xxhash64("order_id").alias(_ORDER_HASH)
    orders = fact.select(
        CUSTOMER_UNIQUE_ID, "order_id", period_index.alias(_PERIOD), order_hash
    ).dropna()
    hot_keys = [
        df.groupBy(order_hash)
        .count()
        .where(col("count") > MIN_BUYER_GROUP_SIZE)
        .drop("count")
        for df in (orders, products)
    ]
    skewed_keys, metrics = materialize_with_metrics(
        hot_keys[0].join(hot_keys[1], _ORDER_HASH), any=count("*")
    )

    def split_by_period(df: DataFrame) -> list[DataFrame]:
        return [df.where(col(_PERIOD) == n).drop(_PERIOD) for n in range(len(periods))]

    if not metrics["any"]:
        return [
            Purchases(own)
            for own in split_by_period(
                _materialize_buyer_products(
                    orders, products, _PERIOD, CUSTOMER_UNIQUE_ID
                )
            )
        ]

    regular_orders, skewed_orders = (
        skew_join(
            orders, skewed_keys, _ORDER_HASH, how, spread_by=CUSTOMER_UNIQUE_ID
        ).drop(_ORDER_HASH)
        for how in ("left_anti", "left_semi")
    )
    lines = products.select("*", order_hash)
    lines = skew_join(
        lines, skewed_keys, _ORDER_HASH, "left_semi", spread_by="product_id"
    )
    lines = materialize(lines.drop(_ORDER_HASH).distinct())
    own_by_period = split_by_period(
        _materialize_buyer_products(
            regular_orders, products, _PERIOD, CUSTOMER_UNIQUE_ID
        )
    )
    skewed_by_period = split_by_period(materialize(skewed_orders.distinct()))
    return [
        _add_buyer_groups(own, skewed, lines)
        for own, skewed in zip(own_by_period, skewed_by_period)
    ]


def _add_buyer_groups(
    own: DataFrame, skewed_orders: DataFrame, products: DataFrame
) -> Purchases:
    """Combine regular purchases with the distinct customers and ``products`` of skewed orders."""
    members = materialize(
        skewed_orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
            set_signature("order_id").alias("crowd")
        )
    )
    representatives = members.groupBy("crowd").agg(
        F.min(CUSTOMER_UNIQUE_ID).alias(CUSTOMER_UNIQUE_ID)
    )
    shared = _materialize_buyer_products(
        skewed_orders.join(representatives, CUSTOMER_UNIQUE_ID), products, "crowd"
    )
    overlapping = Purchases(own, members, shared)
    own_only = (
        overlapping._mark_shared(overlapping.own)
        .where("NOT is_shared")
        .drop("is_shared")
    )
    return replace(overlapping, own=materialize(own_only))


def _materialize_buyer_products(
    orders: DataFrame, products: DataFrame, *buyer_cols: str
) -> DataFrame:
    joined = skew_join(products, orders, "order_id", spread_by="product_id")
    return materialize(
        joined.select(*buyer_cols, "product_id").distinct(), options=ZSTD_OPTIONS
    )
