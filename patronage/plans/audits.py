"""Data quality audits for invalid rows, conflicting rows and rows dropped before scoring."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from patronage.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    LOAD_DATE,
    ORDER_TIMESTAMP_COLUMNS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    INGEST_SEQ,
    STATE,
)
from patronage.functions.dates import truncate_to_date, truncate_to_month
from patronage.functions.labels import all_matching_labels, first_matching_label
from patronage.functions.money import total
from patronage.functions.parsing import read_text
from patronage.operators.frames import literal_dataframe, left_join_fill_zero, union_all
from patronage.operators.lookup import filter_by_keys
from patronage.operators.quantiles import exact_quantiles
from patronage.plans import cleaning, fact
from patronage.sources.feeds import ITEMS, ORDERS, PAYMENTS
from patronage.sources.scratch import materialize

# Maximum difference between the paid and billed amounts before an order is reported.
TOLERANCE = "0.01"


def order_attrition(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count order rows and sum their payments by first exclusion reason, or as ``complete``."""
    typed_orders = ORDERS.typed(
        orders.withColumns(
            {
                "called_off": cleaning.has_status(orders, *cleaning.CANCELED_STATUSES),
                "delivered": cleaning.has_status(orders, cleaning.DELIVERED),
            }
        ),
        *(
            INGEST_SEQ,
            "order_id",
            "customer_id",
            PURCHASED_AT,
            "called_off",
            "delivered",
        ),
    )
    known_customers = cleaning.clean_customers(customers).withColumn("known", lit(True))
    with_payments = fact.join_totals(
        typed_orders, cleaning.payment_totals(payments), "left"
    )
    outcomes = {
        "excluded_status": col("called_off"),
        "not_delivered": ~col("delivered"),
        "no_payment": isnull("payment_value"),
        "unknown_customer": isnull("known"),
        "no_person": isnull(CUSTOMER_UNIQUE_ID),
        "no_purchase_time": isnull(PURCHASED_AT),
        "complete": lit(True),
    }
    outcome_totals = (
        fact.join_customers(
            with_payments, known_customers, like=fact.sample_keys(typed_orders)
        )
        .groupBy(first_matching_label(outcomes).alias("outcome"))
        .agg(
            count("*").alias("order_rows"),
            total("payment_value").alias("payment_value"),
        )
    )
    return left_join_fill_zero(
        literal_dataframe(orders.sparkSession, zip(outcomes), "outcome string"),
        outcome_totals,
    )


def orphan_keys(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Return keys that are present in orders but missing from a related feed, or vice versa."""
    return _find_unmatched_keys(
        "customer_id", orders, {"customer": customers}
    ).unionByName(
        _find_unmatched_keys("order_id", orders, {"payment": payments, "item": items})
    )


def _find_unmatched_keys(
    key: str, orders: DataFrame, related_feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Find unmatched keys with one count aggregation instead of two anti joins per related feed."""
    feeds = {"order": orders, **related_feeds}
    feed_keys = union_all(
        rows.select(read_text(key).alias("key_value"), lit(name).alias("feed"))
        for name, rows in feeds.items()
        if key in rows.columns
    )
    counts = (
        feed_keys.dropna()
        .groupBy("key_value")
        .agg(*(count_if(col("feed") == name).alias(name) for name in feeds))
    )
    feed_pairs = [
        pair for name in related_feeds for pair in (("order", name), (name, "order"))
    ]
    checks = [
        struct(
            lit(f"{source}_without_{target}").alias("check_name"),
            when(col(target) == 0, col(source)).alias("row_count"),
        )
        for source, target in feed_pairs
    ]
    return (
        counts.select("key_value", inline(array(*checks)))
        .where(col("row_count") > 0)
        .select("check_name", "key_value", "row_count")
    )


def payment_reconciliation(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with only payments, only items, or a paid-to-billed mismatch over one cent."""
    paid = cleaning.payment_totals(payments).selectExpr(
        "order_id", "payment_value AS paid"
    )
    billed = cleaning.item_totals(items).selectExpr(
        "order_id", "total_price + total_freight AS billed"
    )
    findings = {
        "no_payment": isnull("paid"),
        "no_items": isnull("billed"),
        "overpaid": expr(f"difference > {TOLERANCE}"),
        "underpaid": expr(f"difference < -{TOLERANCE}"),
    }
    return (
        paid.join(billed, "order_id", "full")
        .withColumn("difference", zeroifnull("paid") - zeroifnull("billed"))
        .withColumn("finding", first_matching_label(findings))
        .where(col("finding").isNotNull())
    )


def customer_conflicts(customers: DataFrame) -> DataFrame:
    """Return each ``customer_id`` whose rows have conflicting unique IDs or states.

    Null counts as a distinct value. Comparing min and max finds the few conflicting IDs in one
    pass, so the more expensive distinct counts run only on their rows.
    """
    rows = (
        cleaning.select_customer_columns(customers, INGEST_SEQ)
        .where(col("customer_id").isNotNull())
        .selectExpr(
            "*",
            f"coalesce({CUSTOMER_UNIQUE_ID}, '') AS person",
            f"coalesce({STATE}, '') AS state",
        )
    )
    has_conflict = (F.min("person") != F.max("person")) | (
        F.min("state") != F.max("state")
    )
    conflicting_ids = materialize(
        rows.groupBy("customer_id")
        .agg(has_conflict.alias("differ"))
        .where("differ")
        .drop("differ")
    )
    return (
        filter_by_keys(rows, conflicting_ids, spread_by=[INGEST_SEQ])
        .groupBy("customer_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("person").alias("person_variants"),
            count_distinct("state").alias("state_variants"),
            min_by(CUSTOMER_UNIQUE_ID, INGEST_SEQ).alias("kept_person"),
            min_by(STATE, INGEST_SEQ).alias("kept_state"),
        )
    )


def validate_orders(orders: DataFrame) -> DataFrame:
    """Return all orders typed, with the source row in ``raw`` and failed checks in ``reasons``."""
    has_known_status = cleaning.has_status(orders, *cleaning.KNOWN_STATUSES)
    annotated = ORDERS.widened(orders).withColumns(
        {
            "raw": struct(*(f"`{name}`" for name in orders.columns)),
            "known_status": has_known_status,
            "given": struct(
                *(
                    read_text(name).isNotNull().alias(name)
                    for name in ORDER_TIMESTAMP_COLUMNS
                )
            ),
        }
    )
    typed_orders = ORDERS.typed(
        annotated, INGEST_SEQ, *ORDERS.columns, "raw", "known_status", "given"
    )

    event_cols = (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
    out_of_order = [
        col(event_cols[i]) < greatest(*event_cols[: i + 1])
        for i in range(1, len(event_cols))
    ]
    unparseable = [
        col(f"given.{name}") & isnull(name) for name in ORDER_TIMESTAMP_COLUMNS
    ]
    violations = {
        "missing_id": isnull("order_id") | isnull("customer_id"),
        "unknown_status": ~col("known_status"),
        "missing_purchase_time": ~col(f"given.{PURCHASED_AT}"),
        "unreadable_time": greatest(*unparseable),
        "times_out_of_order": greatest(*out_of_order),
    }
    return typed_orders.withColumn("reasons", all_matching_labels(violations)).drop(
        "known_status", "given"
    )


def feed_lateness(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Return percentiles of the days between purchase and load, per feed and purchase month.

    An order's purchase time is the earliest parseable one among its rows. Rows of unknown or
    undated orders are excluded. The upper percentiles show how long to wait for late-arriving data
    before treating a month as final.
    """
    feeds = {
        ORDERS: ORDERS.typed(orders, "order_id", LOAD_DATE, PURCHASED_AT),
        PAYMENTS: PAYMENTS.typed(payments, "order_id", LOAD_DATE),
        ITEMS: ITEMS.typed(items, "order_id", LOAD_DATE),
    }
    group_cols = ["table_name", "order_month"]
    # Pre-aggregate so the window sees at most one row per feed and day, even for a hot order_id.
    delays = materialize(
        union_all(
            rows.withColumn("table_name", lit(feed.table))
            for feed, rows in feeds.items()
        )
        .where(col("order_id").isNotNull())
        .groupBy("order_id", "table_name", LOAD_DATE)
        .agg(count("*").alias("rows"), F.min(PURCHASED_AT).alias(PURCHASED_AT))
        .withColumn(
            PURCHASED_AT, F.min(PURCHASED_AT).over(Window.partitionBy("order_id"))
        )
        .withColumn("order_month", truncate_to_month(PURCHASED_AT))
        .groupBy(
            *group_cols,
            datediff(LOAD_DATE, truncate_to_date(PURCHASED_AT)).alias("days"),
        )
        .agg(F.sum("rows").alias("rows"))
    )
    percentiles = {"median_days": 50, "p99_days": 99, "max_days": 100}
    lateness = exact_quantiles(delays, "days", "rows", group_cols, percentiles)
    return lateness.withColumnRenamed("n", "row_count")
