"""Incrementally maintained tables.

Each query processes the loads not yet applied to its ``output_dir``, batched by load date.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.money import cast_decimals_to_double
from patronage.jobs import incremental
from patronage.jobs.store import Store
from patronage.queries.inputs import SCORING_FEEDS
from patronage.sources.feeds import CUSTOMERS, FEEDS, ORDERS, read_feeds
from patronage.sources.scratch import output_folder


def customers_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new customer rows into the stored table, keeping the first row for each key."""
    store = Store(spark, f"{output_folder(spark, output_dir)}/customers_merge")
    incremental.apply_pending_loads(
        store, incremental.merge_customers, read_feeds(spark, data_dir, CUSTOMERS)
    )
    return store.read(incremental.CUSTOMER_RECORDS)


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert order status updates, keeping the latest version of each order."""
    store = Store(spark, f"{output_folder(spark, output_dir)}/orders_upsert")
    incremental.apply_pending_loads(
        store, incremental.merge_orders, read_feeds(spark, data_dir, ORDERS)
    )
    return store.read(incremental.LATEST_ORDERS)


def order_fact_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the order fact table, handling late-arriving payments, line items and customers."""
    store = Store(spark, f"{output_folder(spark, output_dir)}/order_fact_incremental")
    incremental.apply_pending_loads(
        store, incremental.merge_fact, read_feeds(spark, data_dir, *FEEDS)
    )
    return cast_decimals_to_double(store.read(incremental.FACT))


def rfm_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore all customers after each load using stored per-customer totals."""
    store = Store(spark, f"{output_folder(spark, output_dir)}/rfm_incremental")
    incremental.apply_pending_loads(
        store, incremental.merge_rfm, read_feeds(spark, data_dir, *SCORING_FEEDS)
    )
    return cast_decimals_to_double(store.read(incremental.RFM_SCORES))
