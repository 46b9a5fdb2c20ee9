"""Test physical plan properties that affect performance on large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.operators.frames import literal_dataframe
from patronage.plans import panels, slices
from patronage.queries.inputs import load_fact, load_filters
from patronage.sources.filters import SCHEMA, ReportFilter, SavedFilters
from patronage.sources.scratch import materialize
from tests.compare import get_physical_plan, collect_sorted_rows, watching_writes


@pytest.fixture
def session(spark):
    """A session with auto-broadcast disabled and untruncated scan metadata in plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def test_fact_scans_each_feed_once_and_prunes_columns(session, shop_dir):
    plan = get_physical_plan(load_fact(session, str(shop_dir), with_items=True))
    assert plan.count("FileScan") == 4
    assert "EqualTo(order_status,delivered)" in plan
    assert not re.search(
        "customer_city|order_approved_at|payment_type|product_id", plan
    )


def test_payments_and_items_join_orders_without_extra_shuffle(session, shop_dir):
    plan = get_physical_plan(load_fact(session, str(shop_dir), with_items=True))
    assert plan.count("Exchange hashpartitioning(order_id") == 3


def test_all_filters_share_one_fact_scan(session, shop_dir):
    fact = materialize(load_fact(session, str(shop_dir)))
    plan = get_physical_plan(
        panels.daily_trend(fact, load_filters(session, str(shop_dir)))
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_fact_is_materialized_once_across_filter_batches(spark, shop_dir):
    filter_rows = [
        (filter_id, None, ["SP" if filter_id % 2 else "MG"]) for filter_id in range(240)
    ]
    saved_filters = SavedFilters(literal_dataframe(spark, filter_rows, SCHEMA))
    writes = []
    with watching_writes(writes.append):
        customers_df = slices.score_and_slice(
            load_fact(spark, str(shop_dir)), saved_filters
        )
    assert len(writes) == 1
    actual = collect_sorted_rows(
        customers_df.groupBy(expr("filter_id % 2"), CUSTOMER_UNIQUE_ID).count()
    )
    assert actual == [(0, "u3", 120), (1, "u1", 120), (1, "u2", 120)]


def test_single_filter_is_pushed_down_to_fact_scan(session, shop_dir):
    fact = materialize(load_fact(session, str(shop_dir)))
    filtered_df = slices.order_slice(
        fact, ReportFilter(states=["SP"], start_date=date(2024, 3, 31))
    )
    assert "GreaterThanOrEqual(order_purchase_timestamp" in get_physical_plan(
        filtered_df
    )
    assert sorted(row.order_id for row in filtered_df.collect()) == ["o03", "o08"]
