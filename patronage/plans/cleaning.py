"""Clean each feed independently. The functions accept raw strings or already typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, INGEST_SEQ, STATE
from patronage.functions.money import MONEY_TYPE, total
from patronage.functions.parsing import strip_whitespace
from patronage.sources.feeds import CUSTOMERS, ITEMS, ORDERS, PAYMENTS

# Order statuses. Matching is exact, so a misspelt status matches none of these.
DELIVERED = "delivered"
FULFILMENT_STATUSES = (DELIVERED, "shipped", "invoiced")
CANCELED_STATUSES = ("canceled", "unavailable")
KNOWN_STATUSES = (
    *FULFILMENT_STATUSES,
    "processing",
    "approved",
    "created",
    *CANCELED_STATUSES,
)


def select_customer_columns(customers: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the typed customer ID, unique ID and state, followed by ``extra_cols``."""
    stripped = customers.withColumn(
        CUSTOMER_UNIQUE_ID, strip_whitespace(CUSTOMER_UNIQUE_ID)
    )
    return CUSTOMERS.typed(
        stripped, "customer_id", CUSTOMER_UNIQUE_ID, STATE, *extra_cols
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate on ``customer_id``, keeping the first ingested row. Null IDs form one group."""
    return (
        select_customer_columns(customers, INGEST_SEQ)
        .groupBy("customer_id")
        .agg(min_by(struct(CUSTOMER_UNIQUE_ID, STATE), INGEST_SEQ).alias("first"))
        .select("customer_id", "first.*")
    )


def has_status(orders: DataFrame, *statuses: str) -> Column:
    """Return a predicate for orders whose status is in ``statuses``.

    If the feed has no status column, all orders count as delivered. The predicate uses the raw
    column so that it can be pushed down to the Parquet reader.
    """
    if "order_status" not in orders.columns:
        return lit(DELIVERED in statuses)
    status = col("order_status")
    return status.isNotNull() & status.isin(*statuses)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Return typed orders, excluding canceled and unavailable ones. Null statuses are kept."""
    non_canceled = orders.where(~has_status(orders, *CANCELED_STATUSES))
    return ORDERS.typed(non_canceled, INGEST_SEQ, *ORDERS.columns)


def fulfilment_orders(orders: DataFrame) -> DataFrame:
    """Return typed orders that are invoiced, shipped or delivered."""
    fulfilled = orders.where(has_status(orders, *FULFILMENT_STATUSES))
    return ORDERS.typed(fulfilled, INGEST_SEQ, *ORDERS.columns)


def delivered_orders(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ingest sequence, IDs, purchase time and ``extra_cols`` of delivered orders."""
    delivered = orders.where(has_status(orders, DELIVERED))
    return ORDERS.typed(
        delivered, INGEST_SEQ, "order_id", "customer_id", PURCHASED_AT, *extra_cols
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sum payments per order. Rows are not deduplicated, and refunds reduce the total."""
    return (
        PAYMENTS.typed(payments, "order_id", "payment_value")
        .where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(total("payment_value").alias("payment_value"))
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Sum item price and freight per order. The result is empty if the feed has no price column."""
    return (
        ITEMS.typed(items, "order_id", "price", "freight_value")
        .where(col("order_id").isNotNull() & lit("price" in items.columns))
        .groupBy("order_id")
        .agg(
            total("price").alias("total_price"),
            total("freight_value").alias("total_freight"),
        )
    )


def payment_amounts(payments: DataFrame) -> DataFrame:
    """Return the unaggregated rows of ``payment_totals``, for callers to group themselves."""
    rows = PAYMENTS.typed(payments, "order_id", "payment_value").where(
        "order_id IS NOT NULL"
    )
    return rows.select(
        "order_id", _amount_or_zero("payment_value").alias("payment_value")
    )


def item_amounts(items: DataFrame) -> DataFrame:
    """Return the unaggregated rows of ``item_totals``, for callers to group themselves."""
    return (
        ITEMS.typed(items, "order_id", "price", "freight_value")
        .where(col("order_id").isNotNull() & lit("price" in items.columns))
        .select("order_id", _amount_or_zero("price"), _amount_or_zero("freight_value"))
        .toDF("order_id", "total_price", "total_freight")
    )


def _amount_or_zero(amount_col: str) -> Column:
    return coalesce(amount_col, lit(0)).cast(MONEY_TYPE)
