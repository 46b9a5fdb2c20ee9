"""Build the order fact table: one row per delivered order row that has a payment.

Payments, items and customers are reduced to one row per key before they are joined, so the joins
never fan out. Duplicate order rows in the source feed are preserved in the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, INGEST_SEQ
from patronage.operators.frames import filter_without_pushdown
from patronage.operators.skew import KeySample, skew_join
from patronage.plans import cleaning

ITEM_TOTALS = ["total_price", "total_freight"]
CUSTOMER_JOIN_KEY = "record"


def customer_join_key() -> Column:
    """Return a null-safe join key, so orders with no customer id match the record with none.

    The empty string is a safe sentinel because empty input values are read as null.
    """
    return coalesce("customer_id", lit("")).alias(CUSTOMER_JOIN_KEY)


def sample_keys(orders: DataFrame) -> KeySample:
    """Sample order rows once for hot key detection in both the totals and customer joins."""
    return KeySample(
        orders.select("order_id", customer_join_key()), "order_id", CUSTOMER_JOIN_KEY
    )


def join_totals(
    orders: DataFrame,
    totals: DataFrame,
    how: str = "inner",
    like: KeySample | None = None,
) -> DataFrame:
    """Join per-order ``totals`` to order rows."""
    return skew_join(orders, totals, "order_id", how, spread_by=INGEST_SEQ, like=like)


def join_customers(
    orders: DataFrame, customers: DataFrame, like: KeySample | None = None
) -> DataFrame:
    """Left join the cleaned ``customers``; unmatched orders get null customer columns.

    ``like`` is a sample of an upstream stage of ``orders``, where hot keys are cheaper to detect.
    """
    return skew_join(
        orders.select("*", customer_join_key()),
        customers.select("*", customer_join_key()).drop("customer_id"),
        CUSTOMER_JOIN_KEY,
        "left",
        spread_by=INGEST_SEQ,
        like=like or orders.select(customer_join_key()),
    ).drop(CUSTOMER_JOIN_KEY)


def assemble_fact(
    delivered_orders: DataFrame,
    payment_totals: DataFrame,
    customers: DataFrame,
    item_totals: DataFrame | None = None,
) -> DataFrame:
    """Join cleaned tables into the fact table; price and freight require ``item_totals``."""
    totals = payment_totals
    if item_totals is not None:
        totals = totals.join(item_totals, "order_id", "left").fillna(0, ITEM_TOTALS)
    key_sample = sample_keys(delivered_orders)
    return join_customers(
        join_totals(delivered_orders, totals, like=key_sample),
        customers,
        like=key_sample,
    )


def order_fact(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    items: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table from raw feeds. Omit ``items`` if price and freight are not needed."""
    return assemble_fact(
        cleaning.delivered_orders(orders),
        cleaning.payment_totals(payments),
        cleaning.clean_customers(customers),
        None if items is None else cleaning.item_totals(items),
    )


def paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the fact rows without the unique customer id, state, price and freight columns."""
    return join_totals(
        cleaning.delivered_orders(orders), cleaning.payment_totals(payments)
    )


def filter_dated(fact: DataFrame) -> DataFrame:
    """Keep rows with a valid purchase timestamp."""
    return filter_without_pushdown(fact, col(PURCHASED_AT).isNotNull())


def filter_identified(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null unique customer id."""
    return df.where(col(CUSTOMER_UNIQUE_ID).isNotNull())
