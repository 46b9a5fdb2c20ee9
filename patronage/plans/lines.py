"""Build the line fact table: each order's payment allocated exactly across products and sellers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, INGEST_SEQ
from patronage.functions.money import MONEY_TYPE, total
from patronage.operators.ranking import add_skew_aware_running_sums
from patronage.operators.skew import skew_join
from patronage.sources.feeds import ITEMS
from patronage.sources.scratch import materialize, materialize_with_metrics

LINE_KEY = ("order_id", "product_id", "seller_id")
LINE_COLUMNS = (
    *LINE_KEY,
    PURCHASED_AT,
    CUSTOMER_UNIQUE_ID,
    "units",
    "total_price",
    "total_freight",
    "paid_value",
)


def deduplicate_orders(
    fact: DataFrame,
    columns: Sequence[str] = (PURCHASED_AT, CUSTOMER_UNIQUE_ID, "payment_value"),
) -> DataFrame:
    """Return one row per order, taking ``columns`` from its first fact row in ingestion order."""
    first_row = min_by(struct(*columns), INGEST_SEQ).alias("first")
    return fact.groupBy("order_id").agg(first_row).select("order_id", "first.*")


def line_fact(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per order, product and seller, with its allocated ``paid_value``.

    ``orders`` is the output of ``deduplicate_orders``. Lines are weighted by price plus freight, or
    equally if the total weight is zero. Rounding is applied to the running sum, so an order's
    allocations add up to exactly its payment. An order without lines gets a single placeholder line
    with a null product and seller.
    """
    # Scale weights and payments to integer ten-thousandths to avoid intermediate rounding.
    weight_sql = (
        "CAST(greatest(total_price + total_freight, 0) * 10000 AS DECIMAL(28, 0))"
    )
    lines = materialize(
        ITEMS.typed(items, *LINE_KEY, "price", "freight_value")
        .groupBy(*LINE_KEY)
        .agg(
            count("*").alias("units"),
            total("price").cast(MONEY_TYPE).alias("total_price"),
            total("freight_value").cast(MONEY_TYPE).alias("total_freight"),
        )
        .withColumn("weight", expr(weight_sql))
    )
    order_stats = lines.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum("weight").alias("whole")
    )
    orders_with_stats, metrics = materialize_with_metrics(
        orders.join(order_stats, "order_id", "left"), most=F.max("lines")
    )
    weighted_lines = skew_join(
        lines, orders_with_stats, "order_id", spread_by=LINE_KEY[1:]
    ).withColumns(
        {
            "weight": expr("IF(whole = 0, 1, weight)"),
            "whole": expr("IF(whole = 0, lines, whole)"),
        }
    )

    sum_columns = {"so_far": col("weight")}
    with_running_sums = add_skew_aware_running_sums(
        weighted_lines,
        ["order_id"],
        LINE_KEY[1:],
        sum_columns,
        size="lines",
        largest=metrics["most"],
    )

    allocation_sql = (
        f"{_prorate_payment('so_far')} - {_prorate_payment('(so_far - weight)')}"
    )
    paid_value_sql = f"CAST(({allocation_sql}) * 0.0001 AS {MONEY_TYPE})"
    placeholder_lines = orders_with_stats.where("lines IS NULL").withColumn(
        "paid_value", col("payment_value").cast(MONEY_TYPE)
    )
    return (
        with_running_sums.withColumn("paid_value", expr(paid_value_sql))
        .unionByName(placeholder_lines, allowMissingColumns=True)
        .fillna(0, ["units", "total_price", "total_freight"])
        .select(*LINE_COLUMNS)
    )


def unbalanced_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders whose lines do not reconcile with their payment, with the ``difference``."""
    negated_payments = orders.select(
        "order_id", (-col("payment_value")).alias("paid_value")
    )
    entries = lines.select(negated_payments.columns).union(negated_payments)
    balances = entries.groupBy("order_id").agg(total("paid_value").alias("difference"))
    return balances.where("difference != 0")


def _prorate_payment(weight: str) -> str:
    """Return SQL for the payment's ``weight / whole`` share in ten-thousandths, rounded half-even."""
    scaled = f"(CAST(abs(payment_value) * 10000 AS DECIMAL(32, 0)) * {weight})"
    quotient = f"({scaled} DIV whole)"
    doubled_remainder = f"2 * ({scaled} % whole)"
    rounds_up = f"{doubled_remainder} + {quotient} % 2 > whole"
    return f"(IF(payment_value < 0, -1, 1) * ({quotient} + int({rounds_up})))"
