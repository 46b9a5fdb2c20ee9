"""Test the shuffle volume of the more expensive jobs with auto-broadcast disabled."""

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from patronage.jobs import incremental
from patronage.jobs.store import KeyedTable, Store
from patronage.operators import keys, lookup
from patronage.queries.catalog import QUERIES
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

NUM_ORDERS = 20_000


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    """A directory of synthetic feeds with long hashed IDs and nine load dates."""
    data_dir = tmp_path_factory.mktemp("busy")
    source_df = spark.range(NUM_ORDERS, numPartitions=2).selectExpr(
        "id AS ingest_seq",
        "md5(concat('o', id)) AS order_id",
        "md5(concat('c', id DIV 2)) AS customer_id",
        "md5(concat('p', pmod(hash(id DIV 2), 5000))) AS customer_unique_id",
        "'SP' AS customer_state",
        "'delivered' AS order_status",
        "string(date'2023-01-01' + int(id DIV 30)) AS order_purchase_timestamp",
        "string(id % 97) AS payment_value",
        "md5(concat('i', pmod(hash(id), 40) * pmod(hash(-id), 40))) AS product_id",
        "string(id % 89) AS price",
        "'1' AS freight_value",
        f"date'2025-01-01' + int(id * 9 DIV {NUM_ORDERS}) AS load_date",
    )
    columns_by_table = {
        "customers": "ingest_seq customer_id customer_unique_id customer_state",
        "orders": "ingest_seq order_id customer_id order_status order_purchase_timestamp",
        "payments": "order_id payment_value",
        "order_items": "order_id product_id price freight_value",
    }
    for name, columns in columns_by_table.items():
        source_df.select(*columns.split(), "load_date").write.parquet(
            f"{data_dir}/raw_{name}.parquet"
        )
    return str(data_dir)


def measure_shuffle_bytes(session, action: Callable[[], object]) -> int:
    """Run ``action`` and return its total shuffle write bytes."""
    context = session.sparkContext
    tracker = context.statusTracker()
    jvm_context = context._jsc.sc()

    def run_marker_job() -> int:
        context.setJobGroup(group_id := uuid4().hex, "marker")
        session.range(1).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup(group_id))

    first_job_id = run_marker_job()
    action()
    stages = {
        n
        for job in range(first_job_id, run_marker_job())
        for n in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = (stage for stage in stages if tracker.getStageInfo(stage))
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stages
    )


@pytest.mark.parametrize(
    "name, bytes_per_order",
    [
        ("stream_order_fact", 700),
        ("rfm_incremental", 800),
        ("lookalike_audience", 850),
        ("order_fact_incremental", 750),
    ],
)
def test_shuffle_bytes_per_order_stay_within_budget(
    session, busy_dir, name, bytes_per_order
):
    def run_query() -> None:
        QUERIES[name](session, busy_dir).write.format("noop").mode("overwrite").save()

    assert 0 < measure_shuffle_bytes(session, run_query) / NUM_ORDERS < bytes_per_order


def test_short_keys_reseed_after_hash_collision(spark, monkeypatch):
    original_hash = keys._hashed
    monkeypatch.setattr(
        keys,
        "_hashed",
        lambda column, seed: original_hash(column, seed) if seed else length(column),
    )
    df = spark.range(30).selectExpr("string(nullif(id % 20, 0)) AS name")
    short_keys = keys.ShortKeys.of(df, "name")
    assert short_keys.shorten(df).dropna().distinct().count() == 19
    assert_same_rows(short_keys.restore(short_keys.shorten(df)), df.dropna())


@pytest.mark.parametrize("most_keys", [0, 3])
def test_read_after_large_merge_avoids_shuffle_when_few_rows_are_updated(
    session, tmp_path, monkeypatch, most_keys
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", most_keys)
    store = Store(session, str(tmp_path))
    counts_table = KeyedTable("counts", ("id",))
    for start in (0, 9):
        with store.batch() as batch:
            df = session.range(start, start + 10).withColumn("n", lit(1))
            merged_df = batch.merge(
                counts_table, df, [F.sum("n").alias("n")], session.range(-1, 1)
            )
    expected = [(key, 1 + (key == 9)) for key in range(19)]
    assert_same_rows(merged_df, [expected[0], *expected[9:]])
    assert_same_rows(store.read(counts_table), expected)
    assert ("hashpartitioning" in get_physical_plan(store.read(counts_table))) == (
        most_keys == 0
    )


@pytest.mark.parametrize("most_keys, expected", [(2, [0, 2]), (1, [0, 1, 2, 3])])
def test_prefilter_by_keys_keeps_all_matching_rows(
    session, monkeypatch, most_keys, expected
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", most_keys)
    df = session.range(4).selectExpr("id", "string(nullif(id, 0)) AS name")
    lookup_keys = {
        "id": session.range(2, 100, 5),
        "name": session.sql("SELECT string(NULL) AS name"),
    }
    assert collect_sorted_rows(
        lookup.prefilter_by_keys(df, lookup_keys).select("id")
    ) == list(zip(expected))


def test_upsert_replaces_redelivered_order_row(session, tmp_path):
    store = Store(session, str(tmp_path))
    for start in (0, 2):
        orders_df = session.range(start, start + 3).selectExpr(
            "id AS ingest_seq", "string(id) AS order_id", "'c' AS customer_id"
        )
        totals_df = orders_df.select("order_id", lit(start).alias("payment_value"))
        with store.batch() as batch:
            incremental.upsert_fact(batch, orders_df, totals_df)
    stored_df = store.read(incremental.FACT).select("ingest_seq", "payment_value")
    assert collect_sorted_rows(stored_df) == [(0, 0), (1, 0), (2, 2), (3, 2), (4, 2)]
