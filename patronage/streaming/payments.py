"""Streaming payment totals, and alerts for duplicate or missing payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, lit, when

from patronage.columns import LOAD_DATE
from patronage.functions.money import total
from patronage.jobs.store import Batch, KeyedTable
from patronage.operators.frames import union_all
from patronage.plans import cleaning
from patronage.sources.feeds import ORDERS, PAYMENTS
from patronage.sources.scratch import materialize_with_metrics
from patronage.streaming.runtime import Stream

PAYMENT_GRACE_DAYS = 7

TOTALS = KeyedTable("payment_totals", ("order_id",))
DUPLICATE_ALERTS = KeyedTable(
    "duplicate_payments", tuple(PAYMENTS.columns), null_keys=True
)
UNPAID_ALERTS = KeyedTable("unpaid_orders", ("order_id",))
NOT_YET_DUE = KeyedTable("not_yet_due")


def running_totals(payments: DataFrame) -> Stream:
    """Upsert each order's payment total, row count and last load date into ``TOTALS``."""
    totals_df = (
        PAYMENTS.typed(payments, "order_id", "payment_value", LOAD_DATE)
        .where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            total("payment_value").alias("payment_value"),
            count("*").alias("payment_rows"),
            F.max(LOAD_DATE).alias("last_load_date"),
        )
    )
    return Stream(totals_df, lambda batch, updates_df: batch.upsert(TOTALS, updates_df))


def duplicate_alerts(payments: DataFrame) -> Stream:
    """Upsert one row into ``DUPLICATE_ALERTS`` per payment that arrived more than once."""
    duplicates_df = (
        PAYMENTS.typed(payments, *PAYMENTS.columns, LOAD_DATE)
        .where(col("order_id").isNotNull())
        .groupBy(*PAYMENTS.columns)
        .agg(
            count("*").alias("copies"),
            F.min(LOAD_DATE).alias("first_load_date"),
            F.max(LOAD_DATE).alias("last_load_date"),
        )
        .where("copies > 1")
    )
    return Stream(
        duplicates_df,
        lambda batch, updates_df: batch.upsert(DUPLICATE_ALERTS, updates_df),
    )


def unpaid_alerts(orders: DataFrame, payments: DataFrame) -> Stream:
    """Maintain one row in ``UNPAID_ALERTS`` per delivered order with no payment within a week.

    The current date is the latest load date seen, never wall-clock time, so a replay raises the
    same alerts. A payment after the due date is recorded on the alert. An on-time payment that
    reaches this job late retracts the alert.
    """
    load_date = col(LOAD_DATE)
    event_dfs = [
        orders.select(
            ORDERS.value(orders, "order_id").alias("order_id"),
            when(cleaning.has_status(orders, cleaning.DELIVERED), load_date).alias(
                "delivered"
            ),
            load_date,
        ),
        PAYMENTS.typed(payments, "order_id", LOAD_DATE).withColumn("paid", load_date),
    ]
    payment_status_df = (
        union_all(event_dfs)
        .groupBy("order_id")
        .agg(
            F.min("delivered").alias("delivered_load_date"),
            date_add(F.min("delivered"), PAYMENT_GRACE_DAYS).alias("due_date"),
            F.min("paid").alias("first_payment_date"),
            F.max(load_date).alias("last_seen"),
        )
    )
    return Stream(payment_status_df, _raise_unpaid_alerts)


def _raise_unpaid_alerts(batch: Batch, standings: DataFrame) -> None:
    updates_df, metrics = materialize_with_metrics(
        standings, today=F.max("last_seen").cast("string")
    )
    max_load_dates = [
        day for day in (batch.notes.get("today"), metrics["today"]) if day
    ]
    batch.notes["today"] = max(max_load_dates, default=None)
    is_overdue = col("due_date") < lit(batch.notes["today"]).cast("date")
    paid_on_time = expr("(first_payment_date <= due_date) IS TRUE")

    orders = updates_df.drop("last_seen").dropna(subset=["order_id", "due_date"])
    retracted_df = orders.limit(0)
    if batch.has(NOT_YET_DUE):
        retracted_df = orders.where(paid_on_time).join(
            batch.read(UNPAID_ALERTS), "order_id", "left_semi"
        )
        # An order can become overdue without any new events, so re-evaluate pending orders.
        orders = orders.unionByName(
            batch.read(NOT_YET_DUE).join(orders, "order_id", "left_anti")
        )
    unpaid_df = orders.where(~paid_on_time)
    batch.upsert(
        UNPAID_ALERTS,
        unpaid_df.where(is_overdue).unionByName(retracted_df),
        removed=paid_on_time,
    )
    batch.replace(NOT_YET_DUE, unpaid_df.where(~is_overdue))
