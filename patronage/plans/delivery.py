"""Delivery times and the effect of late deliveries on repeat purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from patronage.columns import (
    DELIVERED_AT,
    CUSTOMER_UNIQUE_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    INGEST_SEQ,
    STATE,
)
from patronage.functions.dates import (
    truncate_to_date,
    days,
    elapsed_days,
    truncate_to_month,
    timestamp_literal,
)
from patronage.functions.labels import first_matching_label, state_label
from patronage.functions.money import safe_divide, total
from patronage.operators.quantiles import exact_quantiles
from patronage.operators.skew import skew_join
from patronage.plans import cleaning
from patronage.plans.fact import (
    assemble_fact,
    filter_dated,
    filter_identified,
    join_customers,
    sample_keys,
)
from patronage.sources.scratch import materialize, materialize_with_metrics

REPEAT_WINDOW_DAYS = 180


def is_late() -> Column:
    """Return whether the delivery date is after the estimated date, or null if either is null."""
    return truncate_to_date(DELIVERED_AT) > truncate_to_date(ESTIMATED_DELIVERY_AT)


def performance(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute delivery metrics per state and purchase month.

    Reports order, delivery and late delivery counts, plus mean and p90 days to deliver. A delivery
    timestamp before the purchase is a data error and counts as not delivered.
    """
    group_cols = [STATE, "order_month"]
    fulfilled = cleaning.fulfilment_orders(orders)
    is_delivered = col(DELIVERED_AT) >= col(PURCHASED_AT)
    cleaned_customers = cleaning.clean_customers(customers)
    durations = materialize(
        join_customers(
            filter_dated(fulfilled), cleaned_customers, like=sample_keys(fulfilled)
        )
        .groupBy(
            state_label().alias(STATE),
            truncate_to_month(PURCHASED_AT).alias("order_month"),
            when(
                is_delivered, elapsed_days(col(PURCHASED_AT), col(DELIVERED_AT))
            ).alias("days"),
        )
        .agg(count("*").alias("rows"), count_if(is_delivered & is_late()).alias("late"))
    )
    delivered_count = total(when(col("days").isNotNull(), col("rows")))
    p90_durations = exact_quantiles(
        durations, "days", "rows", group_cols, {"p90_days": 90}
    )
    return (
        durations.groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("order_rows"),
            delivered_count.alias("arrived"),
            F.sum("late").alias("late"),
            safe_divide(F.sum(col("days") * col("rows")), delivered_count).alias(
                "mean_days"
            ),
        )
        .join(p90_durations.drop("n"), group_cols, "left")
    )


def repeat_rate(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the 180-day repeat purchase rate by the delivery status of the first order.

    Customers with an incomplete 180-day window are excluded, as they would bias the rate downward.
    """
    fact = assemble_fact(
        cleaning.delivered_orders(orders, DELIVERED_AT, ESTIMATED_DELIVERY_AT),
        cleaning.payment_totals(payments),
        cleaning.clean_customers(customers),
    )
    status = first_matching_label({"late": is_late(), "on_time": ~is_late()}, "unknown")
    purchases, metrics = materialize_with_metrics(
        filter_dated(fact).select(
            CUSTOMER_UNIQUE_ID,
            PURCHASED_AT,
            INGEST_SEQ,
            "order_id",
            status.alias("delivery"),
        ),
        latest=F.max(PURCHASED_AT),
    )
    window_start = col(f"first.{PURCHASED_AT}")
    window_end = window_start + days(REPEAT_WINDOW_DAYS)
    first_orders = (
        filter_identified(purchases)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min(struct(PURCHASED_AT, INGEST_SEQ, "order_id", "delivery")).alias(
                "first"
            )
        )
        .where(window_end <= timestamp_literal(metrics["latest"]))
    )
    is_repeat = (
        (col("order_id") != col("first.order_id"))
        & (col(PURCHASED_AT) > window_start)
        & (col(PURCHASED_AT) <= window_end)
    )
    return (
        skew_join(
            filter_identified(purchases),
            first_orders,
            CUSTOMER_UNIQUE_ID,
            spread_by=INGEST_SEQ,
        )
        .groupBy(CUSTOMER_UNIQUE_ID, col("first.delivery").alias("first_delivery"))
        .agg(bool_or(is_repeat).alias("repeats"))
        .groupBy("first_delivery")
        .agg(count("*").alias("people"), count_if("repeats").alias("repeat_people"))
        .withColumn("repeat_rate", safe_divide("repeat_people", "people"))
    )
