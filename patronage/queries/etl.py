"""ETL queries that build the order fact table from the raw feeds, end to end or by stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from patronage.columns import (
    FACT_COLUMNS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    INGEST_SEQ,
    STATE,
)
from patronage.functions.money import cast_decimals_to_double, total
from patronage.jobs import monthly
from patronage.jobs.refresh import refresh, store_line_fact
from patronage.operators.frames import union_all
from patronage.plans import cleaning, fact
from patronage.queries.inputs import load_fact
from patronage.sources.feeds import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    Feed,
    read_feed,
    read_feeds,
)
from patronage.sources.scratch import output_folder
from patronage.sources.tables import (
    CUSTOMERS_CLEAN,
    ITEMS_AGG,
    ORDER_FACT,
    PAYMENTS_AGG,
    RFM,
    Table,
)

_ORDER_COLUMNS = (INGEST_SEQ, "order_id", "customer_id", PURCHASED_AT)


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all five tables as CSV and return each written table's row count and total amount."""
    output_root = output_folder(spark, output_dir)
    refresh(spark, data_dir, output_root, file_format="csv")
    control_totals = {
        CUSTOMERS_CLEAN: lit(None),
        PAYMENTS_AGG: total("payment_value"),
        ITEMS_AGG: total("total_price"),
        ORDER_FACT: total("payment_value"),
        RFM: total("monetary"),
    }
    return union_all(
        table.read(spark, table.path_in(output_root)).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            amount.cast("double").alias("amount_total"),
        )
        for table, amount in control_totals.items()
    )


def order_fact_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three staging tables and the fact table of delivered, paid orders."""
    output_root = output_folder(spark, output_dir)
    refresh(spark, data_dir, output_root, score=False)
    return cast_decimals_to_double(
        ORDER_FACT.read(spark, ORDER_FACT.path_in(output_root))
    )


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of delivered, paid orders in a single plan, without writing it."""
    return cast_decimals_to_double(
        load_fact(spark, data_dir, with_items=True).select(*FACT_COLUMNS)
    )


def order_line_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's payment allocated by product and seller, preserving the exact total."""
    *scoring_feeds, items = read_feeds(
        spark, data_dir, CUSTOMERS, ORDERS, PAYMENTS, ITEMS
    )
    path = f"{output_folder(spark, output_dir)}/order_lines"
    return cast_decimals_to_double(
        store_line_fact(fact.order_fact(*scoring_feeds), items, path)
    )


def order_fact_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table partitioned by purchase month and return a monthly summary.

    The latest month's partition is compacted after the write.
    """
    path = f"{output_folder(spark, output_dir)}/orders_by_month"
    monthly.write_fact_by_month(load_fact(spark, data_dir, with_items=True), path)
    if months := set(monthly.list_partitions(spark, path, monthly.MONTH)) - {
        monthly.UNDATED
    }:
        monthly.compact_month(spark, path, max(months))
    summary_df = (
        monthly.read_fact_by_month(spark, path)
        .groupBy(monthly.MONTH)
        .agg(
            count("*").alias("orders"),
            count_distinct(CUSTOMER_UNIQUE_ID).alias("people"),
            *(F.sum(name).alias(name) for name in ("payment_value", *fact.ITEM_TOTALS)),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
    )
    return cast_decimals_to_double(summary_df)


def customers_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated customer records, keeping the first row and trimming its unique ID."""
    customers_df = cleaning.clean_customers(read_feed(spark, data_dir, CUSTOMERS))
    return _write_and_read_back(CUSTOMERS_CLEAN, customers_df, output_dir)


def payment_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payment total for each order."""
    totals_df = cleaning.payment_totals(read_feed(spark, data_dir, PAYMENTS))
    return _write_and_read_back(PAYMENTS_AGG, totals_df, output_dir)


def item_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the price and freight totals for each order."""
    return _write_and_read_back(
        ITEMS_AGG, cleaning.item_totals(read_feed(spark, data_dir, ITEMS)), output_dir
    )


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order timestamps and filter out canceled and unavailable orders."""
    return cleaning.clean_orders(read_feed(spark, data_dir, ORDERS))


def fulfilment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoiced, shipped and delivered orders used for delivery analysis."""
    return cleaning.fulfilment_orders(read_feed(spark, data_dir, ORDERS))


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders used to build the fact table."""
    return cleaning.delivered_orders(read_feed(spark, data_dir, ORDERS))


def join_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join delivered orders to payment totals, leaving the total null for unpaid orders."""
    orders, payments = read_feeds(spark, data_dir, ORDERS, PAYMENTS)
    totals_df = cleaning.payment_totals(payments)
    joined_df = fact.join_totals(cleaning.delivered_orders(orders), totals_df, "left")
    return cast_decimals_to_double(joined_df.select(*_ORDER_COLUMNS, "payment_value"))


def drop_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders that have a payment, the only input needed for revenue metrics."""
    paid_df = fact.paid_orders(*read_feeds(spark, data_dir, ORDERS, PAYMENTS))
    return cast_decimals_to_double(paid_df.select(*_ORDER_COLUMNS, "payment_value"))


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders with customer unique ID and state, the only input needed for scoring."""
    fact_df = load_fact(spark, data_dir)
    return cast_decimals_to_double(
        fact_df.select(*_ORDER_COLUMNS, "payment_value", CUSTOMER_UNIQUE_ID, STATE)
    )


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full customer feed, converting missing-value placeholders to null."""
    return _read_typed_feed(spark, data_dir, CUSTOMERS)


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full order feed, cast to its schema."""
    return _read_typed_feed(spark, data_dir, ORDERS)


def scan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full payment feed, cast to its schema."""
    return _read_typed_feed(spark, data_dir, PAYMENTS)


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full order item feed, cast to its schema."""
    return _read_typed_feed(spark, data_dir, ITEMS)


def _read_typed_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return cast_decimals_to_double(feed.whole(read_feed(spark, data_dir, feed)))


def _write_and_read_back(
    table: Table, rows: DataFrame, output_dir: str | None
) -> DataFrame:
    path = table.path_in(output_folder(rows.sparkSession, output_dir))
    table.write(rows, path)
    return cast_decimals_to_double(table.read(rows.sparkSession, path))
