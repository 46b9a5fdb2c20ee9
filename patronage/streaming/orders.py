"""Streaming jobs for the order fact table, daily trend, RFM segments and activity spells.

Arguments not described as streams are static tables. They are cleaned once when the job is
defined, not on every micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, isnull, lit

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, INGEST_SEQ, STATE
from patronage.functions.dates import truncate_to_date
from patronage.functions.labels import state_label
from patronage.jobs import incremental
from patronage.jobs.incremental import ORDER_TOTALS, CUSTOMER_TOTALS
from patronage.jobs.store import Batch, KeyedTable, Store
from patronage.operators.frames import union_all
from patronage.operators.lookup import filter_by_keys
from patronage.operators.skew import skew_join
from patronage.plans import cleaning, fact, retention, rfm
from patronage.sources.scratch import (
    ZSTD_OPTIONS,
    materialize,
    materialize_all,
    materialize_by_key,
    materialize_with_metrics,
)
from patronage.sources.sizes import keys_fit_broadcast
from patronage.streaming.runtime import Stream

DAILY_TREND = KeyedTable("daily_trend", ("order_date", STATE))
SPELLS = KeyedTable("activity_spells", (CUSTOMER_UNIQUE_ID, "first_purchase"))


def live_fact(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, items: DataFrame
) -> Stream:
    """Join the ``orders`` and ``payments`` streams into ``FACT``, with no limit on lateness.

    A stream-stream join would pair every order row with every payment row and could not update a
    total. Instead, both sides are persisted in tables, with payments aggregated per order.
    Customers and items are bucketed by join key to avoid shuffling them in every micro-batch.
    """
    customers_df = cleaning.clean_customers(customers).select(
        fact.customer_join_key(), CUSTOMER_UNIQUE_ID, STATE
    )
    static_tables = {
        fact.CUSTOMER_JOIN_KEY: materialize_by_key(
            customers_df, fact.CUSTOMER_JOIN_KEY
        ),
        "order_id": materialize_by_key(cleaning.item_totals(items), "order_id"),
    }

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        new_orders_df = materialize(
            cleaning.delivered_orders(batch_df.where("is_order")), options=ZSTD_OPTIONS
        )
        new_payments_df = cleaning.payment_amounts(batch_df.where("NOT is_order"))
        totals_df = incremental.add_totals(
            batch, ORDER_TOTALS, new_payments_df, also=new_orders_df.select("order_id")
        )
        enriched_df = keyed_df = new_orders_df.select("*", fact.customer_join_key())
        key_sample = fact.sample_keys(new_orders_df)
        can_broadcast = keys_fit_broadcast(new_orders_df)
        for join_key, static_df in static_tables.items():
            lookup_df = (
                filter_by_keys(static_df, keyed_df.select(join_key))
                if can_broadcast
                else static_df
            )
            enriched_df = skew_join(
                enriched_df,
                lookup_df,
                join_key,
                "left",
                spread_by=INGEST_SEQ,
                like=key_sample,
                bucketed=True,
            )
        enriched_df = enriched_df.drop(fact.CUSTOMER_JOIN_KEY).fillna(
            0, fact.ITEM_TOTALS
        )
        incremental.upsert_fact(batch, enriched_df, totals_df, like=new_orders_df)

    tagged_streams = [
        orders.withColumn("is_order", lit(True)),
        payments.withColumn("is_order", lit(False)),
    ]
    return Stream(union_all(tagged_streams), process_batch)


def daily_trend(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> Stream:
    """Aggregate the ``orders`` stream into ``DAILY_TREND`` by purchase date, including late rows."""

    def process_batch(batch: Batch, fact_df: DataFrame) -> None:
        daily_totals_df = (
            fact.filter_dated(fact_df)
            .groupBy(
                truncate_to_date(PURCHASED_AT).alias("order_date"),
                state_label().alias(STATE),
            )
            .agg(count("*").alias("orders"), F.sum("payment_value").alias("revenue"))
        )
        incremental.add_totals(batch, DAILY_TREND, materialize(daily_totals_df))

    return _build_fact_stream(customers, orders, payments, process_batch)


def live_segments(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> Stream:
    """Merge the ``orders`` stream into customer totals and republish all scores per micro-batch."""

    def process_batch(batch: Batch, fact_df: DataFrame) -> None:
        batch.merge(
            CUSTOMER_TOTALS,
            materialize(rfm.person_totals(fact_df)),
            rfm.combined_totals(),
        )
        incremental.publish_scores(batch)

    return _build_fact_stream(customers, orders, payments, process_batch)


def activity_spells(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> Stream:
    """Sessionize the ``orders`` stream into per-customer activity spells, stored in ``SPELLS``.

    Session windows need a watermark to emit results and would drop late orders that extend a
    spell or merge two. Instead, each micro-batch re-merges the affected customers' stored spells.
    """

    def process_batch(batch: Batch, fact_df: DataFrame) -> None:
        previous_latest = lit(batch.notes.get("latest_purchase")).cast("timestamp_ntz")
        purchases_df, metrics = materialize_with_metrics(
            fact_df.select(CUSTOMER_UNIQUE_ID, PURCHASED_AT, "payment_value"),
            latest=greatest(F.max(PURCHASED_AT), previous_latest).cast("string"),
        )
        batch.notes["latest_purchase"] = metrics["latest"]
        days_df = retention.active_days(purchases_df)
        existing_df = (
            batch.read(SPELLS, purchases_df.select(CUSTOMER_UNIQUE_ID))
            if batch.has(SPELLS)
            else days_df.limit(0)
        )
        spells_df = retention.merge_activity_spells(days_df.unionByName(existing_df))
        changes_df = spells_df.join(
            existing_df.select(*SPELLS.key), list(SPELLS.key), "full"
        )
        batch.upsert(SPELLS, changes_df, removed=isnull("orders"))

    return _build_fact_stream(customers, orders, payments, process_batch)


def read_spells(store: Store) -> DataFrame:
    """Read the stored spells, with a ``lapsed`` flag as of the latest purchase by any customer."""
    as_of = lit(store.notes.get("latest_purchase")).cast("timestamp_ntz")
    return store.read(SPELLS).withColumn("lapsed", retention.has_lapsed(as_of))


def _build_fact_stream(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    process_batch: Callable[[Batch, DataFrame], None],
) -> Stream:
    """Build a job that calls ``process_batch`` on the fact rows of each ``orders`` micro-batch."""
    customers_df, payment_totals_df = materialize_all(
        cleaning.clean_customers(customers), cleaning.payment_totals(payments)
    )

    def join_and_process(batch: Batch, batch_df: DataFrame) -> None:
        batch_payments_df = filter_by_keys(
            payment_totals_df, batch_df.select("order_id")
        )
        process_batch(
            batch,
            fact.assemble_fact(
                batch_df, batch_payments_df, _lookup_customers(batch_df, customers_df)
            ),
        )

    return Stream(cleaning.delivered_orders(orders), join_and_process)


def _lookup_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter ``customers`` to those referenced by ``orders`` to avoid shuffling the full table."""
    keyed_df = customers.select("*", fact.customer_join_key())
    return filter_by_keys(keyed_df, orders.select(fact.customer_join_key())).drop(
        fact.CUSTOMER_JOIN_KEY
    )
