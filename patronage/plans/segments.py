"""Segment profiles: order value, payment methods and time between purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, lag

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.dates import truncate_to_date, elapsed_days
from patronage.functions.money import safe_divide, total
from patronage.operators.quantiles import exact_quantiles
from patronage.operators.skew import skew_join
from patronage.plans import rfm
from patronage.plans.fact import ITEM_TOTALS, filter_identified
from patronage.sources.feeds import PAYMENTS
from patronage.sources.scratch import materialize


def sizes(scored: DataFrame) -> DataFrame:
    """Count customers per segment as ``segment_size``, with a broadcast hint (at most six rows)."""
    return broadcast(scored.groupBy("segment").agg(count("*").alias("segment_size")))


def payments_by_person(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payment count and amount per customer and payment type, counting each order once."""
    order_payments = (
        PAYMENTS.typed(payments, "order_id", "payment_type", "payment_value")
        .dropna(subset=["order_id", "payment_type"])
        .groupBy("order_id", "payment_type")
        .agg(count("*").alias("payment_rows"), total("payment_value").alias("amount"))
    )
    customer_orders = (
        filter_identified(fact).select(CUSTOMER_UNIQUE_ID, "order_id").distinct()
    )
    return (
        skew_join(
            customer_orders,
            order_payments,
            "order_id",
            spread_by=CUSTOMER_UNIQUE_ID,
            like=fact,
        )
        .groupBy(CUSTOMER_UNIQUE_ID, "payment_type")
        .agg(
            F.sum("payment_rows").alias("payment_rows"), F.sum("amount").alias("amount")
        )
    )


def payment_methods(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the percentage of each segment using each payment type, and the amount paid."""
    fact = materialize(
        fact.select("order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT, "payment_value")
    )
    scored = rfm.rfm_table(fact)
    return (
        payments_by_person(fact, payments)
        .join(scored, CUSTOMER_UNIQUE_ID)
        .groupBy("segment", "payment_type")
        .agg(
            count("*").alias("people"),
            F.sum("payment_rows").alias("payment_rows"),
            F.sum("amount").alias("amount"),
        )
        .join(sizes(scored), "segment")
        .withColumn("people_percent", safe_divide(100 * col("people"), "segment_size"))
        .select(
            "segment",
            "payment_type",
            "people",
            "people_percent",
            "payment_rows",
            "amount",
        )
    )


def basket_stats(fact: DataFrame) -> DataFrame:
    """Compute mean and exact median order value and freight's share of total cost per segment."""
    item_sums = [F.sum(name).alias(name) for name in ITEM_TOTALS]
    customer_value_totals = materialize(
        rfm.person_totals(
            fact, col("payment_value").alias("order_value"), extra=item_sums
        )
    )
    sums = [
        F.sum("frequency").alias("frequency"),
        F.sum("spend").alias("spend"),
        *item_sums,
    ]
    segments = rfm.segments_from_totals(customer_value_totals)
    segment_value_totals = materialize(
        skew_join(
            filter_identified(customer_value_totals),
            segments,
            CUSTOMER_UNIQUE_ID,
            spread_by="order_value",
        )
        .groupBy("segment", "order_value")
        .agg(*sums)
    )
    medians = exact_quantiles(
        segment_value_totals, "order_value", "frequency", ["segment"], {"median": 50}
    )
    return (
        segment_value_totals.groupBy("segment")
        .agg(*sums)
        .join(medians, "segment")
        .select(
            "segment",
            col("frequency").alias("orders"),
            safe_divide("spend", "frequency").alias("avg_order_value"),
            col("median").alias("median_order_value"),
            *ITEM_TOTALS,
            safe_divide("total_freight", expr("total_price + total_freight")).alias(
                "freight_share"
            ),
        )
    )


def purchase_gaps(fact: DataFrame) -> DataFrame:
    """Summarize whole days between a customer's consecutive distinct purchase times, per segment.

    Same-day purchases are 0 days apart, so only each day's first and last timestamp and distinct
    timestamp count are needed. The window therefore processes one row per customer and day, even
    for a shared account.
    """
    daily_totals = materialize(
        rfm.person_totals(
            fact,
            truncate_to_date(PURCHASED_AT).alias("day"),
            extra=[
                F.min(PURCHASED_AT).alias("first_purchase"),
                count_distinct(PURCHASED_AT).alias("times"),
            ],
        )
    )
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("day")
    previous_purchase = lag("last_purchase").over(customer_window)
    customer_days = (
        filter_identified(daily_totals)
        .where("day IS NOT NULL")
        .join(rfm.segments_from_totals(daily_totals), CUSTOMER_UNIQUE_ID)
        .withColumns(
            {
                "since": elapsed_days(previous_purchase, col("first_purchase")),
                "times_so_far": F.sum("times").over(customer_window),
            }
        )
    )
    # Count each customer once, on the day of their second distinct purchase timestamp.
    gaps_expr = """stack(2,
        since, bigint(since IS NOT NULL), 0,
        0L, times - 1, int(times_so_far >= 2 AND times_so_far - times < 2)
    ) AS (days, gaps, people)"""
    gap_histogram = materialize(
        customer_days.selectExpr("segment", gaps_expr)
        .groupBy("segment", "days")
        .agg(F.sum("gaps").alias("gaps"), F.sum("people").alias("people"))
    )
    percentiles = {"median_days": 50, "p90_days": 90}
    quantiles = exact_quantiles(gap_histogram, "days", "gaps", ["segment"], percentiles)
    return (
        gap_histogram.groupBy("segment")
        .agg(
            F.sum("people").alias("people"),
            F.sum("gaps").alias("gaps"),
            safe_divide(F.sum(col("days") * col("gaps")), F.sum("gaps")).alias(
                "mean_days"
            ),
        )
        .join(quantiles.drop("n"), "segment")
    )
