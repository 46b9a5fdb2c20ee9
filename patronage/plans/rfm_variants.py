"""RFM scoring variants: per state, trailing window, latest order versions and as of an earlier load."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from patronage.columns import (
    LOAD_DATE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    RFM_COLUMNS,
    INGEST_SEQ,
    STATE,
)
from patronage.functions.dates import days, timestamp_literal
from patronage.functions.labels import first_matching_label, state_label
from patronage.plans import cleaning, rfm
from patronage.plans.fact import assemble_fact, order_fact
from patronage.session import run_concurrently
from patronage.sources.feeds import ORDERS
from patronage.sources.scratch import materialize_with_metrics

TRAILING_DAYS = 365
CHANGE_FEED_DAYS = 30


def score_by_state(fact: DataFrame) -> DataFrame:
    """Score each customer's purchases in a state against that state's quartiles.

    Recency is still measured from the snapshot time of the full fact table.
    """
    totals = rfm.person_totals(fact, state_label().alias(STATE))
    return rfm.score_within_group(rfm.rfm_values_at(*rfm.with_snapshot(totals)), STATE)


def score_trailing_window(
    fact: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Score only purchases in the last ``window_days``, adding ``lifetime_segment`` for comparison."""
    purchases, snapshot = rfm.with_snapshot(
        fact.select(CUSTOMER_UNIQUE_ID, PURCHASED_AT, "payment_value"), PURCHASED_AT
    )
    return score_subset(
        purchases, col(PURCHASED_AT) >= snapshot - days(window_days), "lifetime_segment"
    )


def score_current_orders(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Score only the latest version of each order, adding ``standard_segment`` for comparison.

    Duplicate orders count once, and orders that were later canceled are excluded.
    """
    latest_versions = (
        ORDERS.typed(orders, "order_id", INGEST_SEQ)
        .groupBy("order_id")
        .agg(F.max(INGEST_SEQ).alias("latest_version"))
    )
    fact = assemble_fact(
        cleaning.delivered_orders(orders),
        cleaning.payment_totals(payments).join(latest_versions, "order_id"),
        cleaning.clean_customers(customers),
    )
    return score_subset(
        fact, col(INGEST_SEQ) == col("latest_version"), "standard_segment"
    )


def score_subset(
    fact: DataFrame, predicate: Column, full_segment_col: str
) -> DataFrame:
    """Score only the rows matching ``predicate``, adding each customer's segment over all rows.

    Both sets of totals come from a single aggregation, which avoids joining the two results.
    """
    subset_aggregates = struct(
        F.max(when(predicate, col(PURCHASED_AT))).alias("last_purchase"),
        count_if(predicate).alias("frequency"),
        F.sum(when(predicate, col("payment_value"))).alias("spend"),
    )
    totals, latest_purchases = materialize_with_metrics(
        rfm.person_totals(fact, extra=[subset_aggregates.alias("subset")]),
        full=F.max("last_purchase"),
        subset=F.max("subset.last_purchase"),
    )

    def compute_subset_values(df: DataFrame) -> DataFrame:
        subset_customers = df.where("subset.frequency > 0").drop(
            "last_purchase", "frequency", "spend"
        )
        snapshot = rfm.snapshot_after(timestamp_literal(latest_purchases["subset"]))
        return rfm.rfm_values_at(subset_customers.select("*", "subset.*"), snapshot)

    full_values = rfm.rfm_values_at(
        totals, rfm.snapshot_after(timestamp_literal(latest_purchases["full"]))
    )
    cuts = run_concurrently(
        fact.sparkSession,
        {
            "full": lambda: rfm.collect_cut_points(rfm.cut_points(full_values)),
            "subset": lambda: rfm.collect_cut_points(
                rfm.cut_points(compute_subset_values(full_values))
            ),
        },
    )
    full_scores = rfm.score(full_values, cuts["full"]).withColumnRenamed(
        "segment", full_segment_col
    )
    return rfm.score(compute_subset_values(full_scores), cuts["subset"]).select(
        *RFM_COLUMNS, full_segment_col
    )


def score_as_of_earlier_load(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    lookback_days: int = CHANGE_FEED_DAYS,
) -> DataFrame:
    """Rebuild the RFM table as of ``lookback_days`` before the latest order load date."""
    last_load_date = orders.agg(F.max(LOAD_DATE)).first()[0]
    loaded_by_cutoff = col(LOAD_DATE) <= lit(
        last_load_date and last_load_date - timedelta(lookback_days)
    )
    feeds = (feed.where(loaded_by_cutoff) for feed in (customers, orders, payments))
    return rfm.rfm_table(order_fact(*feeds))


def segment_changes(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    lookback_days: int = CHANGE_FEED_DAYS,
) -> DataFrame:
    """Return the ``change_feed`` from ``lookback_days`` before the latest order load to now."""
    feeds = (customers, orders, payments)
    tasks = {
        "old": lambda: score_as_of_earlier_load(*feeds, lookback_days),
        "new": lambda: rfm.rfm_table(order_fact(*feeds)),
    }
    return change_feed(**run_concurrently(orders.sparkSession, tasks))


def change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers added, removed or moved to another segment between two RFM tables."""
    before = old.selectExpr(
        CUSTOMER_UNIQUE_ID, "segment AS old_segment", "rfm_score AS old_rfm_score"
    )
    after = new.selectExpr(
        CUSTOMER_UNIQUE_ID, "segment AS new_segment", "rfm_score AS new_rfm_score"
    )
    change_type = first_matching_label(
        {"added": isnull("old_segment"), "removed": isnull("new_segment")},
        default="moved",
    )
    comparison_columns = [
        "old_segment",
        "new_segment",
        "old_rfm_score",
        "new_rfm_score",
    ]
    return (
        before.join(after, CUSTOMER_UNIQUE_ID, "full")
        .where("old_segment IS DISTINCT FROM new_segment")
        .withColumn("change_type", change_type)
        .select(CUSTOMER_UNIQUE_ID, "change_type", *comparison_columns)
    )
