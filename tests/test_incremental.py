"""Tests for incremental loads and streams: late data, replayed batches and failure recovery."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronage.cli import main
from patronage.columns import CUSTOMER_UNIQUE_ID, RFM_COLUMNS
from patronage.jobs import incremental
from patronage.jobs.store import Store
from patronage.plans import rfm
from patronage.plans.fact import order_fact
from patronage.queries import deliveries, etl, streams
from patronage.sources.arrivals import ClosedDateError, loaded_between
from patronage.sources.feeds import FEEDS, ORDERS, PAYMENTS, read_feed, read_feeds
from patronage.streaming import orders as order_jobs
from patronage.streaming import payments as payment_jobs
from patronage.streaming.runtime import Stream, read_feed_stream
from tests import samples
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    watching_writes,
)

ORDER_COLUMNS = "order_id customer_id order_status order_purchase_timestamp load_date"


def day(number: int) -> date:
    return date(2024, 6, number)


@pytest.fixture
def late_feeds(spark, tmp_path):
    """Return feeds with late data: a payment and a remapped customer c1 on day 2, a refund on day 3."""
    data_dir = samples.write(
        tmp_path / "data",
        raw_customers=samples.records(
            "ingest_seq customer_id customer_unique_id load_date",
            (5, "c1", "ana", day(1)),
            (6, "c2", "ana", day(1)),
            (7, "c3", "cy", day(1)),
            (2, "c1", "bo", day(2)),
            (9, "c2", "ignored", day(2)),
            (1, "c3", "bo", day(3)),
        ),
        raw_orders=samples.records(
            ORDER_COLUMNS,
            ("newest", "c1", "delivered", "2024-05-20", day(1)),
            ("oldest", "c2", "delivered", "2024-01-01", day(1)),
            ("waiting", "c3", "delivered", "2024-03-01", day(1)),
        ),
        raw_payments=samples.records(
            "order_id payment_value load_date",
            ("newest", "10", day(1)),
            ("oldest", "20", day(1)),
            ("waiting", "30", day(2)),
            ("oldest", "-20", day(3)),
        ),
        raw_order_items=samples.records(
            "order_id price load_date", ("newest", "9", day(3))
        ),
    )
    return read_feeds(spark, str(data_dir), *FEEDS)


def test_scores_match_full_refresh_after_each_incremental_load(
    spark, late_feeds, tmp_path
):
    feeds = late_feeds[:3]
    for end_date in map(day, (1, 2, 3)):
        store = Store(spark, str(tmp_path / "store"))
        assert incremental.apply_incremental_load(
            store, incremental.merge_rfm, feeds, end_date
        )
        full_fact_df = order_fact(
            *(loaded_between(feed, None, end_date) for feed in feeds)
        )
        assert_same_rows(
            store.read(incremental.RFM_SCORES).select(*RFM_COLUMNS),
            rfm.rfm_table(full_fact_df),
        )
    assert collect_sorted_rows(
        store.read(incremental.RFM_SCORES).select(CUSTOMER_UNIQUE_ID, "last_purchase")
    ) == [
        ("ana", datetime(2024, 1, 1)),
        ("bo", datetime(2024, 5, 20)),
    ]


def test_incremental_load_writes_only_affected_fact_rows(spark, late_feeds, tmp_path):
    written_order_ids = []

    def merge_and_record(batch, *feeds):
        changed_df = incremental.merge_fact(batch, *feeds)
        written_order_ids.append(sorted(row.order_id for row in changed_df.collect()))

    store = Store(spark, str(tmp_path / "store"))
    for end_date in (day(1), day(2), day(2), day(1)):
        incremental.apply_incremental_load(
            store, merge_and_record, late_feeds, end_date
        )
    assert written_order_ids == [["newest", "oldest"], ["newest", "waiting"]]


def test_incremental_load_scans_each_stored_table_once(spark, late_feeds, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    scan_counts = Counter()
    incremental.apply_incremental_load(
        store, incremental.merge_rfm, late_feeds[:3], day(1), complete=True
    )

    def count_scans(df) -> None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                root_paths = leaf.relation().location().rootPaths().toString()
                scan_counts.update(re.findall(r"(\w+)/changes-0", root_paths))

    with watching_writes(count_scans):
        incremental.apply_incremental_load(
            store, incremental.merge_rfm, late_feeds[:3], day(2)
        )
    tables = (
        "customers order_totals order_fact awaiting_payment record_totals person_totals"
    )
    assert scan_counts == dict.fromkeys(tables.split(), 1)


@pytest.mark.parametrize(
    "query", [deliveries.orders_upsert, streams.stream_payment_totals]
)
def test_rerun_picks_up_new_rows_for_partially_loaded_date(spark, tmp_path, query):
    rows = [
        ("a", "1", day(1)),
        ("b", "2", day(2)),
        ("b", "2", day(2)),
        ("c", "4", day(2)),
    ]
    for name, loaded_rows in {"noon": rows[:2], "night": rows, "again": rows}.items():
        records = samples.records("order_id payment_value load_date", *loaded_rows)
        data_dir = samples.write(
            tmp_path / name, raw_orders=records, raw_payments=records
        )
        result = query(spark, str(data_dir), str(tmp_path / "out"))
        assert_matches_sql(result, query.__name__, data_dir)


@pytest.fixture
def run_on(spark, tmp_path, tmp_path_factory):
    """Return a query runner that uses rows as both orders and payments and reuses its output path."""

    def run_query(query, *rows: tuple):
        records = samples.records("order_id payment_value load_date", *rows)
        data_dir = tmp_path_factory.mktemp("feeds")
        samples.write(data_dir, raw_orders=records, raw_payments=records)
        return query(spark, str(data_dir), str(tmp_path))

    return run_query


def test_incremental_load_rejects_new_rows_for_closed_dates_but_allows_expired_dates(
    run_on,
):
    rows = [
        (order_id, "1", day(number)) for order_id, number in zip("abcd", (1, 3, 5, 6))
    ]
    run_on(deliveries.orders_upsert, *rows[:3])
    for closed_date in (day(1), day(2)):
        with pytest.raises(ClosedDateError, match=str(closed_date)):
            run_on(deliveries.orders_upsert, *rows, ("late", "1", closed_date))
    stored_df = run_on(deliveries.orders_upsert, *rows[2:])
    assert collect_sorted_rows(stored_df.select("order_id", "versions")) == [
        (order_id, 1) for order_id in "abcd"
    ]
    assert run_on(deliveries.orders_upsert, *rows).count() == 4


def test_replay_ingests_late_rows_exactly_once(run_on):
    rows = [("a", "1", day(1)), ("b", "2", day(3)), ("c", "4", day(5))]
    run_on(streams.stream_payment_totals, *rows)
    rows += [rows[0], ("b", "10", day(2)), ("d", "8", day(5)), ("c", "20", day(6))]
    for _ in range(2):
        totals = [
            row[:3]
            for row in collect_sorted_rows(run_on(streams.stream_payment_totals, *rows))
        ]
        assert totals == [("a", 2, 2), ("b", 12, 2), ("c", 24, 2), ("d", 8, 1)]


def test_stream_without_status_column_counts_all_orders(spark, tmp_path):
    data_dir = samples.write(tmp_path / "data", **samples.build_small_shop())
    orders_path = data_dir / "raw_orders.parquet"
    pq.write_table(pq.read_table(orders_path).drop_columns("order_status"), orders_path)
    streamed_df = streams.stream_order_fact(spark, str(data_dir), str(tmp_path / "out"))
    assert streamed_df.count() == 11
    assert_same_rows(
        streamed_df.drop("ingest_seq"), etl.order_fact(spark, str(data_dir))
    )


def test_interrupted_load_is_discarded_even_if_retried_with_different_batches(
    spark, rough_dir, tmp_path
):
    def fail_after_write(batch, orders_df):
        incremental.merge_orders(batch, orders_df)
        raise KeyboardInterrupt

    feeds = [read_feed(spark, str(rough_dir), ORDERS)]
    store = Store(spark, str(tmp_path))
    incremental.apply_incremental_load(
        store, incremental.merge_orders, feeds, date(2023, 2, 1)
    )
    rows_before = collect_sorted_rows(store.read(incremental.LATEST_ORDERS))
    with pytest.raises(KeyboardInterrupt):
        incremental.apply_incremental_load(
            store, fail_after_write, feeds, date(2030, 1, 1)
        )

    resumed_store = Store(spark, str(tmp_path))
    assert (
        collect_sorted_rows(resumed_store.read(incremental.LATEST_ORDERS))
        == rows_before
    )
    incremental.apply_pending_loads(
        resumed_store, incremental.merge_orders, feeds, deliveries=2
    )
    assert_matches_sql(
        resumed_store.read(incremental.LATEST_ORDERS), "orders_upsert", rough_dir
    )
    null_id_df = ORDERS.typed(feeds[0], "order_id").where("order_id IS NULL")
    assert (
        resumed_store.read(incremental.ORDERS_WITHOUT_ID).count()
        == null_id_df.count()
        > 0
    )


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new file in a feed's landing directory."""

    def write_landing_file(feed, columns: str, *rows: tuple) -> None:
        landing_dir = tmp_path / feed.table
        landing_dir.mkdir(exist_ok=True)
        table = samples.table(feed.table, samples.records(columns, *rows))
        pq.write_table(table, tmp_path / "arriving")
        (tmp_path / "arriving").rename(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        )

    return write_landing_file


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a stream over the available files and returns its store."""

    def run_once(stream: Stream) -> Store:
        stream.start(str(tmp_path / "store")).awaitTermination()
        return Store(spark, str(tmp_path / "store"))

    return run_once


def test_stream_counts_rows_exactly_once_across_failures(spark, tmp_path, land, run):
    stream = payment_jobs.running_totals(
        read_feed_stream(spark, str(tmp_path), PAYMENTS)
    )
    commit_once = Stream._commit_once

    def fail_before_commit(batch, df):
        stream.apply(batch, df)
        raise RuntimeError("stopped")

    def fail_after_commit(*args):
        commit_once(*args)
        raise RuntimeError("stopped")

    def read_totals(store: Store) -> list[tuple]:
        return collect_sorted_rows(
            store.read(payment_jobs.TOTALS).drop("last_load_date")
        )

    land(PAYMENTS, "order_id payment_value", ("a", "1"))
    assert read_totals(run(stream)) == [("a", 1, 1)]

    land(PAYMENTS, "order_id payment_value", ("a", "10"), ("b", "5"))
    with pytest.raises(StreamingQueryException):
        run(replace(stream, apply=fail_before_commit))
    assert read_totals(Store(spark, str(tmp_path / "store"))) == [("a", 1, 1)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Stream, "_commit_once", fail_after_commit)
        run(stream)

    land(PAYMENTS, "order_id payment_value", ("a", "100"))
    assert read_totals(run(stream)) == [("a", 111, 3), ("b", 5, 1)]
    assert list(
        tmp_path.glob("store/_checkpoint/state/**/*.changelog")
    ), "state is not in RocksDB"


def test_unpaid_alerts_are_raised_updated_and_retracted(spark, tmp_path, land, run):
    feeds = [
        read_feed_stream(spark, str(tmp_path), feed) for feed in (ORDERS, PAYMENTS)
    ]
    stream = payment_jobs.unpaid_alerts(*feeds)

    def run_and_collect_alerts() -> list[tuple]:
        alerts_df = run(stream).read(payment_jobs.UNPAID_ALERTS)
        return collect_sorted_rows(alerts_df.select("order_id", "first_payment_date"))

    delivered_orders = [(order_id, "delivered", day(1)) for order_id in "abc"]
    land(ORDERS, "order_id order_status load_date", *delivered_orders)
    land(PAYMENTS, "order_id load_date", ("c", day(8)))
    assert run_and_collect_alerts() == []
    land(PAYMENTS, "order_id load_date", (None, day(9)))
    assert run_and_collect_alerts() == [("a", None), ("b", None)]
    land(PAYMENTS, "order_id load_date", ("a", day(10)), ("b", day(3)))
    assert run_and_collect_alerts() == [("a", day(10))]


def test_late_order_merges_two_activity_sessions(spark, tmp_path, frame, land, run):
    stream = order_jobs.activity_spells(
        frame("raw_customers", f"customer_id {CUSTOMER_UNIQUE_ID}", ("c", "ana")),
        read_feed_stream(spark, str(tmp_path), ORDERS),
        frame("raw_payments", "order_id payment_value", ("o", "1")),
    )

    def ingest_and_collect_sessions(*timestamps: str) -> list[tuple]:
        land(ORDERS, ORDER_COLUMNS, *(("o", "c", "delivered", ts) for ts in timestamps))
        sessions_df = order_jobs.read_spells(run(stream))
        return collect_sorted_rows(
            sessions_df.selectExpr("string(date(first_purchase))", "orders", "lapsed")
        )

    ninety_days_apart = ("2024-01-02", "2024-04-01")
    assert ingest_and_collect_sessions(*ninety_days_apart) == [
        ("2024-01-02", 1, True),
        ("2024-04-01", 1, False),
    ]
    assert ingest_and_collect_sessions("2024-01-01", "2024-01-02 00:00:01") == [
        ("2024-01-01", 4, False)
    ]


def test_cli_stream_handles_payment_arriving_before_order(spark, tmp_path, land):
    customers = samples.records(f"customer_id {CUSTOMER_UNIQUE_ID}", ("c", "ana"))
    static_dir = samples.write(tmp_path / "complete", raw_customers=customers)
    command = f"stream order_fact --landing {tmp_path} --input {static_dir} --output {tmp_path}/out"

    def run_and_collect_fact() -> list[tuple]:
        assert main(command.split()) == 0
        fact_df = Store(spark, f"{tmp_path}/out").read(incremental.FACT)
        return collect_sorted_rows(
            fact_df.select("order_id", CUSTOMER_UNIQUE_ID, "payment_value")
        )

    land(PAYMENTS, "order_id payment_value", ("o", "4"))
    assert run_and_collect_fact() == []
    land(ORDERS, ORDER_COLUMNS, ("o", "c", "delivered", "2024-01-01"))
    assert run_and_collect_fact() == [("o", "ana", 4)]


def test_running_stream_picks_up_new_files(spark, tmp_path, land):
    stream = payment_jobs.duplicate_alerts(
        read_feed_stream(spark, str(tmp_path), PAYMENTS)
    )
    query = stream.start(str(tmp_path / "store"), every="200 milliseconds")
    try:
        for raw_amount in ("5.0", " 5.00"):
            land(PAYMENTS, "order_id payment_value", ("o", raw_amount))
            query.processAllAvailable()
    finally:
        query.stop()
    alerts_df = Store(spark, str(tmp_path / "store")).read(
        payment_jobs.DUPLICATE_ALERTS
    )
    assert collect_sorted_rows(alerts_df.select("order_id", "copies")) == [("o", 2)]


def test_replay_resumes_with_newly_loaded_rows(spark, tmp_path):
    rows = [("a", str(number), day(number)) for number in range(1, 9)]
    for name, loaded_rows in {"then": rows[:4], "now": rows, "again": rows}.items():
        payments = samples.records("order_id payment_value load_date", *loaded_rows)
        data_dir = samples.write(tmp_path / name, raw_payments=payments)
        result = streams.stream_payment_totals(
            spark, str(data_dir), str(tmp_path / "out")
        )
        assert_matches_sql(result, "stream_payment_totals", data_dir)
