"""Test against hand-computed results for a six-customer dataset, independent of the SQL statements."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from patronage.columns import CUSTOMER_UNIQUE_ID, STATE
from patronage.plans import cleaning, history, panels, profiling, rfm, slices
from patronage.plans.fact import order_fact
from patronage.queries import reports, scoring
from patronage.queries.inputs import load_filters
from patronage.sources.feeds import FEEDS, PAYMENTS, read_feeds
from patronage.sources.filters import ReportFilter, SavedFilters
from tests.compare import assert_same_rows, collect_sorted_rows

ORDER_COLUMNS = "order_id customer_id order_status order_purchase_timestamp"


@pytest.fixture(scope="module")
def feeds(spark, shop_dir):
    names = ("customers", "orders", "payments", "items")
    return dict(zip(names, read_feeds(spark, str(shop_dir), *FEEDS)))


def get_amounts_by_order(fact) -> dict:
    rows = fact.select(
        "order_id", "payment_value", "total_price", "total_freight"
    ).collect()
    return {order_id: tuple(amounts) for order_id, *amounts in rows}


def test_row_counts_after_each_cleaning_step(feeds):
    assert cleaning.clean_customers(feeds["customers"]).count() == 8
    assert cleaning.clean_orders(feeds["orders"]).count() == 14
    assert cleaning.fulfilment_orders(feeds["orders"]).count() == 13
    assert cleaning.delivered_orders(feeds["orders"]).count() == 11
    assert cleaning.payment_totals(feeds["payments"]).count() == 11
    assert cleaning.item_totals(feeds["items"]).count() == 3


def test_payment_and_item_joins_do_not_duplicate_orders(feeds):
    fact = order_fact(**feeds)
    assert fact.count() == 10
    amounts = get_amounts_by_order(fact)
    assert (amounts["o01"], amounts["o02"], amounts["o09"]) == (
        (250, 220, 30),
        (150, 140, 0),
        (0, 0, 0),
    )
    assert "o15" not in amounts and "o16" in amounts


def test_missing_status_column_keeps_all_paid_orders(feeds):
    orders_df = feeds["orders"].drop("order_status")
    assert "o10" in get_amounts_by_order(order_fact(**feeds | {"orders": orders_df}))
    assert cleaning.clean_orders(orders_df).count() == 16


def test_missing_freight_column_defaults_to_zero(feeds):
    totals_df = cleaning.item_totals(feeds["items"].drop("freight_value"))
    assert collect_sorted_rows(totals_df) == [
        ("o01", 220, 0),
        ("o02", 140, 0),
        ("o04", 480, 0),
    ]


@pytest.mark.parametrize("dropped", [["price"], ["price", "order_id"]])
def test_missing_price_column_yields_empty_item_totals(feeds, dropped):
    items_df = feeds["items"].drop(*dropped)
    totals_df = cleaning.item_totals(items_df)
    assert (
        totals_df.columns == ["order_id", "total_price", "total_freight"]
        and totals_df.isEmpty()
    )
    assert get_amounts_by_order(order_fact(**feeds | {"items": items_df}))["o01"] == (
        250,
        0,
        0,
    )


def test_order_with_null_customer_id_joins_first_customer_with_null_id(frame):
    fact = order_fact(
        frame(
            "raw_customers",
            f"customer_id {CUSTOMER_UNIQUE_ID} {STATE}",
            ("NA", "a", "X"),
            (None, "b", "Y"),
        ),
        frame("raw_orders", ORDER_COLUMNS, ("o", "", "delivered", "2024-01-01")),
        frame(
            "raw_payments",
            "order_id payment_value",
            ("o", "10"),
            ("o", " 20.5"),
            ("o", "1,5"),
        ),
    )
    assert collect_sorted_rows(
        fact.select("customer_id", CUSTOMER_UNIQUE_ID, STATE, "payment_value")
    ) == [(None, "a", "X", 30.5)]


def test_cut_points(spark, shop_dir):
    snapshot = datetime(2024, 4, 1, 10)
    assert collect_sorted_rows(scoring.rfm_cut_points(spark, str(shop_dir))) == [
        ("frequency", 6, 1, 1, 1.75, snapshot),
        ("monetary", 6, 29.125, 50, 315, snapshot),
        ("recency", 5, 1, 17, 31, snapshot),
    ]


def test_scores_and_segments(spark, shop_dir):
    assert collect_sorted_rows(scoring.rfm_scoring(spark, str(shop_dir))) == [
        ("u1", 1, 2, 400, 4, 4, 4, "444", "VIP High-Spender"),
        ("u2", 1, 1, 60, 4, 1, 3, "413", "New Potential"),
        ("u3", 90, 1, 500, 1, 1, 4, "114", "One-Time Big Purchase"),
        ("u4", 31, 2, 25.5, 2, 4, 1, "241", "Frequent Bargain Buyer"),
        ("u5", 17, 1, 40, 3, 1, 2, "312", "Opportunity Segment"),
        ("u6", None, 1, 0, 1, 1, 1, "111", "At Risk"),
    ]


def test_cut_points_separate_amounts_one_cent_apart(spark):
    """The median (10.005) and upper quartile (10.0075) must not be rounded up to 10.01."""
    totals_df = spark.sql(
        f"""SELECT *, 'X' AS {STATE}, TIMESTAMP_NTZ'2024-01-01' AS last_purchase, 1L AS frequency,
            CAST(amount AS DECIMAL(38, 4)) AS spend
        FROM VALUES ('a', 10.00), ('b', 10.01) AS people({CUSTOMER_UNIQUE_ID}, amount)"""
    )
    rfm_df = rfm.rfm_values_at(*rfm.with_snapshot(totals_df))
    for scored_df in (rfm.score(rfm_df), rfm.score_within_group(rfm_df, STATE)):
        assert collect_sorted_rows(
            scored_df.select(CUSTOMER_UNIQUE_ID, "rfm_score")
        ) == [("a", "411"), ("b", "414")]


def test_filters_select_customers_but_preserve_lifetime_metrics(spark, shop_dir):
    assert collect_sorted_rows(reports.report_kpis(spark, str(shop_dir))) == [
        (1, 5, 1025.5, 1.4, 28),
        (2, 0, 0, 0, 0),
        (3, 1, 400, 2, 1),
        (4, 0, 0, 0, 0),
        (5, 1, 25.5, 2, 31),
        (6, 1, 25.5, 2, 31),
    ]


def test_daily_trend_ignores_segments_and_sums_only_filtered_orders(spark, shop_dir):
    trend_df = reports.daily_trend(spark, str(shop_dir))
    totals_df = trend_df.groupBy("filter_id").agg(
        count("*"), F.sum("orders"), F.sum("revenue")
    )
    assert collect_sorted_rows(totals_df) == [
        (1, 7, 9, 1100.5),
        (2, 7, 9, 1100.5),
        (3, 1, 1, 250),
        (5, 1, 1, 15.5),
        (6, 2, 3, 30.5),
    ]


def test_slicing_precomputed_scores_matches_score_and_slice(spark, shop_dir, feeds):
    fact = order_fact(**feeds)
    saved_filters = load_filters(spark, str(shop_dir))
    sliced_df = slices.customer_slices(fact, rfm.rfm_table(fact), saved_filters)
    assert_same_rows(sliced_df, slices.score_and_slice(fact, saved_filters))


def test_kpis_with_multiple_filter_batches(spark, feeds):
    states = ["SP", "RJ", "MG"]
    saved_filters = SavedFilters.of(
        spark, *(ReportFilter(n, states=[states[n % 3]]) for n in range(70))
    )
    kpis_df = panels.kpis(
        slices.score_and_slice(order_fact(**feeds), saved_filters), saved_filters
    )
    revenues = [460, 440, 500]
    assert collect_sorted_rows(kpis_df.select("filter_id", "total_revenue")) == [
        (n, revenues[n % 3]) for n in range(70)
    ]


def test_payments_profile(feeds):
    payments_df = PAYMENTS.typed(
        feeds["payments"], "order_id", "payment_type", "payment_value"
    )
    assert collect_sorted_rows(profiling.duplicate_count(payments_df)) == [(13, 12, 1)]
    null_counts_df = profiling.table_profile(payments_df, "typed").select(
        "column_name", "null_count"
    )
    assert collect_sorted_rows(null_counts_df) == [
        ("order_id", 0),
        ("payment_type", 1),
        ("payment_value", 1),
    ]
    assert collect_sorted_rows(profiling.payment_mix(payments_df)) == [
        ("card", 6, 50, 1),
        ("transfer", 3, 25, 2),
        ("voucher", 3, 25, 3),
    ]


def test_mistyped_year_adds_only_one_month_to_history(frame, feeds):
    outlier_df = frame(
        "raw_orders", ORDER_COLUMNS, ("o10", "c3", "delivered", "0024-01-05")
    )
    fact = order_fact(**feeds | {"orders": feeds["orders"].unionByName(outlier_df)})
    monthly_scores = history.MonthlyScores(fact)
    assert len(monthly_scores.month_ends) == 4
    first_month_df = monthly_scores.at([date(24, 1, 31)]).select(
        CUSTOMER_UNIQUE_ID, "recency", "rfm_score"
    )
    assert collect_sorted_rows(first_month_df) == [("u2", 1, "411")]
