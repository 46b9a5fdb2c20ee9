"""Update stored tables incrementally instead of rebuilding them from the full history.

Each ``merge_`` function applies one incremental load within a ``Store`` batch. Late-arriving rows
are always merged, and the result does not depend on batch boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from patronage.columns import (
    FACT_COLUMNS,
    LOAD_DATE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    RFM_COLUMNS,
    INGEST_SEQ,
    STATE,
)
from patronage.jobs.store import Batch, KeyedTable, Store
from patronage.operators.frames import union_all
from patronage.operators.lookup import prefilter_by_keys
from patronage.plans import cleaning, fact, rfm
from patronage.session import run_concurrently
from patronage.sources.arrivals import (
    ClosedDateError,
    batch_end_dates,
    loaded_between,
    rows_per_day,
    find_late_rows,
    count_row_hashes,
)
from patronage.sources.feeds import ORDERS
from patronage.sources.scratch import ZSTD_OPTIONS, materialize
from patronage.sources.sizes import keys_fit_broadcast

CUSTOMER_RECORDS = KeyedTable("customers", ("customer_id",), null_keys=True)
LATEST_ORDERS = KeyedTable("orders", ("order_id",))
ORDERS_WITHOUT_ID = KeyedTable("quarantined_orders")
# Payment, price and freight totals. The payment total is null until a payment row arrives.
ORDER_TOTALS = KeyedTable("order_totals", ("order_id",))
# Every delivered order row is in one of these two tables, with its latest totals and customer.
FACT = KeyedTable("order_fact", (INGEST_SEQ,))
AWAITING_PAYMENT = KeyedTable("awaiting_payment", (INGEST_SEQ,))
CUSTOMER_RECORD_TOTALS = KeyedTable(
    "record_totals", (CUSTOMER_UNIQUE_ID, "customer_id"), null_keys=True
)
CUSTOMER_TOTALS = KeyedTable("person_totals", (CUSTOMER_UNIQUE_ID,), null_keys=True)
RFM_SCORES = KeyedTable("rfm")


def apply_incremental_load(
    store: Store,
    merge_fn: Callable[..., object],
    feeds: Sequence[DataFrame],
    end_date: date,
    complete: bool = False,
) -> bool:
    """Call ``merge_fn`` on the feed rows loaded after the watermark and through ``end_date``.

    Unless that date is marked ``complete``, its row hash counts are stored so that the next load
    can pick up late-arriving rows. Returns False without writing if ``end_date`` is before the
    watermark, or equals it and there are no new rows.
    """
    watermark = (
        date.fromisoformat(store.notes["through"]) if "through" in store.notes else None
    )
    if watermark and end_date < watermark:
        return False
    hash_count_tables = {
        KeyedTable(f"tally_{index}"): feed for index, feed in enumerate(feeds)
    }
    increments = [loaded_between(feed, watermark, end_date) for feed in feeds]
    if store.notes.get("tallied"):
        late_dfs = [
            find_late_rows(feed, [watermark], store.read(table))
            for table, feed in hash_count_tables.items()
        ]
        increments = [
            df.unionByName(late_df) for df, late_df in zip(increments, late_dfs)
        ]
    if end_date == watermark and all(df.isEmpty() for df in increments):
        return False

    with store.batch() as batch:
        tasks = {"merge": partial(merge_fn, batch, *increments)}
        for table, feed in () if complete else hash_count_tables.items():
            tasks[table.name] = partial(
                batch.replace, table, count_row_hashes(feed, [end_date])
            )
        run_concurrently(store.spark, tasks)
        batch.notes |= {"through": end_date.isoformat(), "tallied": not complete}
    return True


def apply_pending_loads(
    store: Store,
    merge_fn: Callable[..., object],
    feeds: Sequence[DataFrame],
    deliveries: int = 3,
) -> Store:
    """Apply all unprocessed rows in ``feeds`` to ``store``, in up to ``deliveries`` batches.

    Each batch commits the row counts of the load dates it closes. If a later run finds more rows
    for a closed date, it raises ``ClosedDateError`` without changing anything. Old load dates may
    safely expire from the feeds.
    """
    row_counts = rows_per_day(feeds)
    _check_closed_dates(store, row_counts)
    end_dates = batch_end_dates(row_counts, deliveries)

    def merge_and_close_dates(
        end_date: date, batch: Batch, *increments: DataFrame
    ) -> None:
        merge_fn(batch, *increments)
        closed_through = min(end_date, end_dates[-1] - timedelta(1))
        closed_counts = {
            str(day): count
            for day, count in sorted(row_counts.items())
            if day <= closed_through
        }
        batch.notes["closed_through"] = str(closed_through)
        batch.notes["closed_rows"] = closed_counts | batch.notes.get("closed_rows", {})

    for end_date in end_dates:
        merge_batch = partial(merge_and_close_dates, end_date)
        apply_incremental_load(
            store, merge_batch, feeds, end_date, complete=end_date < end_dates[-1]
        )
    return store


def _check_closed_dates(store: Store, row_counts: Mapping[date, int]) -> None:
    if "closed_through" not in store.notes:
        return
    closed_through = date.fromisoformat(store.notes["closed_through"])
    closed_counts = store.notes["closed_rows"]
    late_dates = [
        day
        for day, count in row_counts.items()
        if day <= closed_through and count > closed_counts.get(str(day), 0)
    ]
    if late_dates:
        raise ClosedDateError(
            f"New rows have the load dates {', '.join(map(str, sorted(late_dates)))}, which are closed "
            f"in {store.path}. Deliver them under a new load date, or build into a new folder."
        )


def merge_customers(
    batch: Batch, customers: DataFrame, also: DataFrame | None = None
) -> DataFrame:
    """Upsert customers and return the affected records.

    The first row in file order is kept for each ``customer_id``, even if it arrives last.
    """
    updates = cleaning.select_customer_columns(customers, INGEST_SEQ, LOAD_DATE)
    return batch.merge(
        CUSTOMER_RECORDS,
        updates.withColumn("rows_seen", lit(1)).withColumnRenamed(
            LOAD_DATE, "last_load_date"
        ),
        [
            *(
                min_by(name, INGEST_SEQ).alias(name)
                for name in (CUSTOMER_UNIQUE_ID, STATE, INGEST_SEQ)
            ),
            F.sum("rows_seen").alias("rows_seen"),
            F.max("last_load_date").alias("last_load_date"),
        ],
        also,
    )


def merge_orders(batch: Batch, orders: DataFrame) -> None:
    """Upsert each order's entire last row in file order; quarantine rows without an order id."""
    has_id = ORDERS.value(orders, "order_id").isNotNull()
    batch.upsert(ORDERS_WITHOUT_ID, orders.where(~has_id))

    update_columns = [
        name for name in (*ORDERS.columns, INGEST_SEQ) if name != "order_id"
    ]
    updates = ORDERS.typed(orders.where(has_id), "order_id", *update_columns, LOAD_DATE)
    batch.merge(
        LATEST_ORDERS,
        updates.withColumn("versions", lit(1)).withColumnRenamed(
            LOAD_DATE, "first_load_date"
        ),
        [
            *(max_by(name, INGEST_SEQ).alias(name) for name in update_columns),
            F.sum("versions").alias("versions"),
            F.min("first_load_date").alias("first_load_date"),
        ],
    )


def add_totals(
    batch: Batch, table: KeyedTable, totals: DataFrame, also: DataFrame | None = None
) -> DataFrame:
    """Add ``totals`` to the stored running totals and return the results for the affected keys."""
    measure_columns = [name for name in totals.columns if name not in table.key]
    return batch.merge(
        table, totals, [F.sum(name).alias(name) for name in measure_columns], also
    )


def merge_fact(
    batch: Batch,
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    items: DataFrame | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Upsert the fact rows affected by a load and return the changes from ``upsert_fact``.

    A small load scans each stored table once; a large load needs one more scan of the fact table's
    ids. The ``extra`` columns of ``orders`` are also written to the fact table.
    """
    new_orders = materialize(
        cleaning.delivered_orders(orders, *extra), options=ZSTD_OPTIONS
    )
    amounts = cleaning.payment_amounts(payments)
    if items is not None:
        amounts = union_all([amounts, cleaning.item_amounts(items)])
    merge_tasks = {
        "totals": partial(
            add_totals, batch, ORDER_TOTALS, amounts, new_orders.select("order_id")
        ),
        "records": partial(
            merge_customers, batch, customers, new_orders.select("customer_id")
        ),
    }
    totals, customer_records = run_concurrently(batch.spark, merge_tasks).values()
    if items is not None:
        totals = totals.fillna(0, fact.ITEM_TOTALS)
    affected_keys = {
        "order_id": amounts,
        "customer_id": cleaning.select_customer_columns(customers),
    }
    return upsert_fact(
        batch,
        new_orders,
        totals,
        customer_records.select("customer_id", CUSTOMER_UNIQUE_ID, STATE),
        affected_keys,
    )


def upsert_fact(
    batch: Batch,
    new_orders: DataFrame,
    totals: DataFrame,
    customer_records: DataFrame | None = None,
    affected_keys: Mapping[str, DataFrame] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Upsert new and existing order rows using a batch's ``totals`` and ``customer_records``.

    Only new or changed rows are written. Returns those that belong in the fact table, with a
    ``was`` struct holding the previous values of rows that were already in it.

    ``affected_keys`` maps each key column to the keys whose totals or customer records may have
    changed (default: all of them). ``like`` is an optional DataFrame with the same ids as
    ``new_orders`` that is cheaper to sample for hot keys.
    """
    sources = {"order_id": totals} | (
        {} if customer_records is None else {"customer_id": customer_records}
    )
    incoming_df = union_all(
        [new_orders, *(source.limit(0) for source in sources.values())]
    )
    columns = [
        INGEST_SEQ,
        *(name for name in FACT_COLUMNS if name in incoming_df.columns),
    ]
    columns += [name for name in incoming_df.columns if name not in columns]
    existing_df, all_new = incoming_df.limit(0), True
    incoming_ids = incoming_df if like is None else like
    if batch.has(FACT):
        existing_df = batch.read(FACT).unionByName(batch.read(AWAITING_PAYMENT))
        # A replayed row replaces its stored version. The check is not worth running for small loads.
        replayed_ids = incoming_ids.select(INGEST_SEQ).join(
            existing_df, INGEST_SEQ, "left_semi"
        )
        all_new = not keys_fit_broadcast(incoming_ids) and replayed_ids.isEmpty()
        existing_df = prefilter_by_keys(existing_df, affected_keys or sources)
    key_sample = fact.sample_keys(union_all([incoming_ids, existing_df]))
    lookups = {
        key: source.select(key, struct(*source.drop(key).columns).alias(f"by_{key}"))
        for key, source in sources.items()
    }

    # Join each side separately to avoid reshuffling incoming rows already partitioned by order.
    joined_df = union_all(
        fact.join_totals(df, lookups["order_id"], "left", key_sample).withColumn(
            "known", lit(is_existing)
        )
        for df, is_existing in ((incoming_df, False), (existing_df, True))
    )
    if customer_records is not None:
        joined_df = fact.join_customers(
            joined_df, lookups["customer_id"], like=key_sample
        )
    update_exprs = {
        name: expr(f"IF(by_{key} IS NULL, {name}, by_{key}.{name})")
        for key, source in sources.items()
        for name in source.drop(key).columns
    }
    joined_df = joined_df.withColumn(
        "was", when(col("known"), struct(*columns))
    ).withColumns(update_exprs)
    is_changed = ~struct(*columns).eqNullSafe(col("was"))
    changed_df = materialize(
        joined_df.where(is_changed).select(*columns, "was"), options=ZSTD_OPTIONS
    )

    latest_df = changed_df
    if not all_new:
        incoming_seqs = changed_df.where("was IS NULL").select(
            col(INGEST_SEQ).alias("sent")
        )
        latest_df = changed_df.join(
            incoming_seqs, expr(f"{INGEST_SEQ} = sent AND was IS NOT NULL"), "left_anti"
        )
    is_paid = isnotnull("payment_value")
    was_paid = isnotnull("was.payment_value")
    paid_updates = latest_df.where(is_paid).select(
        *columns, (~was_paid & lit(all_new)).alias("added")
    )
    pending_updates = latest_df.where(~is_paid | (isnotnull("was") & ~was_paid))
    pending_updates = pending_updates.select(
        *columns, (isnull("was") & lit(all_new)).alias("added")
    )
    writes = {
        FACT: partial(batch.upsert, FACT, paid_updates, added="added"),
        AWAITING_PAYMENT: partial(
            batch.upsert, AWAITING_PAYMENT, pending_updates, is_paid, "added"
        ),
    }
    run_concurrently(batch.spark, writes)
    return changed_df.where(is_paid).select(
        *columns, when(was_paid, col("was")).alias("was")
    )


def merge_rfm(
    batch: Batch, customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> None:
    """Merge a load into the stored customer totals and recompute all RFM scores from them."""
    update_totals_and_scores(batch, merge_fact(batch, customers, orders, payments))


def update_totals_and_scores(
    batch: Batch, changed_df: DataFrame, sums: Sequence[str] = ()
) -> None:
    """Apply changed fact rows to the totals, including the ``sums`` columns, and publish scores.

    Each changed row retracts its previous contribution and adds its new values. Deltas are
    aggregated per customer record first, because a late customer row can reassign a whole record
    to another unique customer. Each customer's last purchase must then be recomputed from the
    records they still have.
    """
    previous_df = changed_df.where("was IS NOT NULL").select("was.*")
    deltas = _signed_contributions(changed_df, +1, sums).unionByName(
        _signed_contributions(previous_df, -1, sums)
    )
    agg_exprs = [*rfm.combined_totals(), *(F.sum(name).alias(name) for name in sums)]
    # The merge returns all records of the customers in ``deltas``, so ``also`` needs no extra keys.
    record_totals = batch.merge(
        CUSTOMER_RECORD_TOTALS,
        deltas,
        agg_exprs,
        also=deltas.select(CUSTOMER_UNIQUE_ID).limit(0),
    )

    has_orders = col("frequency") > 0
    record_totals = record_totals.withColumn(
        "last_purchase", when(has_orders, col("last_purchase"))
    )
    batch.upsert(
        CUSTOMER_TOTALS,
        record_totals.groupBy(CUSTOMER_UNIQUE_ID).agg(*agg_exprs),
        removed=~has_orders,
    )
    publish_scores(batch, sums)


def _signed_contributions(df: DataFrame, sign: int, sums: Sequence[str]) -> DataFrame:
    def apply_sign(value: Column) -> Column:
        return value if sign > 0 else -value

    return df.select(
        *CUSTOMER_RECORD_TOTALS.key,
        col(PURCHASED_AT).alias("last_purchase"),
        lit(sign).alias("frequency"),
        apply_sign(col("payment_value")).alias("spend"),
        *(apply_sign(col(name)).alias(name) for name in sums),
    )


def publish_scores(batch: Batch, extra: Sequence[str] = ()) -> None:
    """Rebuild the RFM table from customer totals, since quartile shifts can affect any customer."""
    rfm_values = rfm.rfm_values_at(*rfm.with_snapshot(batch.read(CUSTOMER_TOTALS)))
    batch.replace(
        RFM_SCORES, rfm.score(rfm_values).select(*RFM_COLUMNS, "last_purchase", *extra)
    )
