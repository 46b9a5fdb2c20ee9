"""Test feeds, stored tables, outlet CSV exports and scratch storage. All file contents are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull, raise_error

from patronage.jobs import ingest
from patronage.jobs.store import KeyedTable, Store
from patronage.operators.frames import literal_dataframe
from patronage.plans import cleaning
from patronage.sources import csv_files, scratch, tables
from patronage.sources.arrivals import loaded_between
from patronage.sources.feeds import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    MissingColumnError,
    read_feed,
)
from tests.compare import get_physical_plan, collect_sorted_rows

EDGE_CASE_TEXT = st.text(
    ' \t\r\n,"\\#0aé\N{BYTE ORDER MARK}\N{LINE SEPARATOR}', min_size=1
)
PAIRS_TABLE = KeyedTable("pairs", ("key",), null_keys=True)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}payment_value,remark,order_id\r\n1.5,"a, ""b""",007\r\nNA,x,007\r\n'
    (tmp_path / "raw_payments.csv").write_text(text, encoding="utf-8")
    totals_df = cleaning.payment_totals(read_feed(spark, str(tmp_path), PAYMENTS))
    assert collect_sorted_rows(totals_df) == [("007", 1.5)]


def test_multi_line_option_allows_newlines_in_csv_fields(spark, tmp_path):
    (tmp_path / "paid.csv").write_text(
        'order_id,remark,payment_value\no1,"two\nlines",3\n'
    )
    df = read_feed(
        spark, {"payments": str(tmp_path / "paid.csv")}, PAYMENTS, multi_line=True
    )
    assert collect_sorted_rows(cleaning.payment_totals(df)) == [("o1", 3)]


def test_deduplication_follows_row_order_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    feed_dir = tmp_path / "raw_customers"
    feed_dir.mkdir()
    for name, num_rows in {"a": 3, "b": 400, "c": 900}.items():
        lines = [f"c{i % 100},{name}{i},X" for i in range(num_rows)]
        (feed_dir / f"{name}.csv").write_text(
            "\n".join([",".join(CUSTOMERS.required), *lines])
        )
    deduplicated_df = cleaning.clean_customers(
        read_feed(session, str(tmp_path), CUSTOMERS)
    )
    expected = [(f"c{n}", f"a{n}" if n < 3 else f"b{n}", "X") for n in range(100)]
    assert collect_sorted_rows(deduplicated_df) == sorted(expected)


def test_typed_parquet_feeds_need_no_parsing(spark, tmp_path):
    typed_df = spark.sql("VALUES (7, 1.25D), (7, double('NaN'))").toDF(
        "order_id", "payment_value"
    )
    typed_df.write.parquet(str(tmp_path / "raw_payments"))
    totals_df = cleaning.payment_totals(read_feed(spark, str(tmp_path), PAYMENTS))
    assert collect_sorted_rows(totals_df) == [("7", 1.25)]


@pytest.mark.parametrize("file_format", tables.FORMATS)
def test_loaded_between_prunes_load_date_partitions(
    spark, frame, tmp_path, file_format
):
    load_dates = [date(2024, 6, day) for day in (1, 2, 3)]
    payments_df = frame("raw_payments", "order_id load_date", *zip("abc", load_dates))
    path = str(tmp_path / f"raw_payments.{file_format}")
    tables.write_table(payments_df, path, file_format, partition_by=["load_date"])
    batch_df = loaded_between(
        read_feed(spark, str(tmp_path), PAYMENTS), load_dates[0], load_dates[1]
    )
    assert "PartitionFilters: [isnotnull(load_date" in get_physical_plan(batch_df)
    assert collect_sorted_rows(batch_df.select("order_id")) == [("b",)]


def test_error_names_missing_feed_or_columns(spark, tmp_path):
    with pytest.raises(tables.MissingTableError, match="orders feed"):
        read_feed(spark, str(tmp_path), ORDERS)
    (tmp_path / "raw_orders.csv").write_text("order_id,order_status\no1,delivered\n")
    with pytest.raises(
        MissingColumnError, match="customer_id, order_purchase_timestamp"
    ):
        read_feed(spark, str(tmp_path), ORDERS)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, st.none() | EDGE_CASE_TEXT), min_size=30))
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    stored_df = tables.store(
        literal_dataframe(spark, rows, "a string, b string"), path, "csv"
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(rows)


@pytest.mark.parametrize("file_format", tables.FORMATS)
def test_fact_table_round_trip_preserves_rows(spark, tmp_path, file_format):
    large = Decimal("123456789012345678.1234")
    tiny = Decimal("-0.0001")
    rows = [
        (
            "007",
            None,
            datetime(2024, 3, 10, 2, 30, 0, 1),
            large,
            " 1 ",
            "X\t",
            tiny,
            Decimal(0),
        ),
        ("8", "9", datetime(24, 1, 1), tiny, None, None, large, large),
        ("8", "9", None, tiny, None, None, large, large),
    ]
    fact = spark.createDataFrame(rows, tables.ORDER_FACT.schema)
    assert tables.ORDER_FACT.write(fact, str(tmp_path), file_format) == 3
    assert collect_sorted_rows(
        tables.ORDER_FACT.read(spark, str(tmp_path))
    ) == collect_sorted_rows(rows)


def test_write_table_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for non_table_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            tables.write_table(spark.range(1), str(non_table_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_write_is_not_read_as_empty_table(spark, tmp_path):
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("string").alias("order_id")
    )
    with pytest.raises(Exception, match="stopped"):
        tables.write_table(failing_df, str(tmp_path / "table"))
    with pytest.raises(tables.MissingTableError):
        tables.PAYMENTS_AGG.read(spark, str(tmp_path / "table"))


def test_ingest_preserves_line_numbers_and_quarantines_malformed_input(frame):
    header = 'payment_value,"order_id",order_id'
    lines = ["", header, '1," a,""b"" ",x', "", "2", '3,"cut', "4,a,b,"]
    files_df = frame(
        "csv_exports",
        "file_id feed csv_text",
        (1, "payments", "\N{BYTE ORDER MARK}" + "\r\n".join([*lines, '"NA",c\\'])),
        (2, "payments", "Order_Id,remark\n1,2"),
        (3, "refunds", "order_id\n1"),
        (4, "payments", None),
    )
    routed = ingest.route_lines(csv_files.split_files(files_df))
    payments_df = routed["payments"].select("line_no", "order_id", "payment_value")
    assert collect_sorted_rows(payments_df) == [
        (3, ' a,"b" ', 1),
        (5, None, 2),
        (8, "c\\", None),
    ]
    assert collect_sorted_rows(
        routed[ingest.QUARANTINED_LINES].select("line_no", "reason", "line")
    ) == [
        (6, "unbalanced quotes", '3,"cut'),
        (7, "too many fields", "4,a,b,"),
    ]
    assert collect_sorted_rows(
        routed[ingest.QUARANTINED_FILES].select("file_id", "reason")
    ) == [
        (2, "lacks order_id,payment_value"),
        (3, "unknown feed"),
    ]


def test_long_quoted_field_is_not_truncated(frame):
    text = 'order_id,payment_value\n"' + 'a,""' * 200_000 + '",1'
    files_df = frame("csv_exports", "file_id feed csv_text", (1, "payments", text))
    payments_df = csv_files.typed_rows(csv_files.split_files(files_df), PAYMENTS)
    assert payments_df.first().order_id == 'a,"' * 200_000


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_files = [
            get_first_input_file(df)
            for df in scratch.materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert outer_df.count() == 3
    assert get_first_input_file(outer_df).is_relative_to(
        urlparse(scratch.shared_folder(spark)).path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def commit_pairs(store: Store, *rows: tuple) -> None:
    """Upsert key-value pairs in a single batch. A null value deletes its key."""
    with store.batch() as batch:
        pairs_df = literal_dataframe(store.spark, rows, "key string, value int")
        batch.upsert(PAIRS_TABLE, pairs_df, removed=isnull("value"))


def test_store_keeps_latest_row_per_key_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("patronage.jobs.store.MAX_DELTAS", 3)
    expected = {}
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {"b": None},
        {None: 4},
        {"b": 5, "a": None},
    ]
    for changes in batches:
        commit_pairs(Store(spark, str(tmp_path)), *changes.items())
        expected = {key: value for key, value in (expected | changes).items() if value}
        stored_df = Store(spark, str(tmp_path)).read(PAIRS_TABLE)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(expected.items())
        assert len({Path(file).parent for file in stored_df.inputFiles()}) <= 3
    superseded = {
        Path(path).name for path in Store(spark, str(tmp_path)).superseded_folders()
    }
    in_use = {
        folder.name for folder in (tmp_path / PAIRS_TABLE.name).iterdir()
    } - superseded
    assert in_use == {"whole-3", "changes-4"}


def test_small_lookup_does_not_shuffle_stored_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    commit_pairs(store, ("a", 1), ("b", 1), (None, 1))
    commit_pairs(store, (None, 2))
    matched_df = store.read(
        PAIRS_TABLE, literal_dataframe(spark, [("a",), (None,)], "key string")
    )
    assert "LeftSemi, BuildRight" in get_physical_plan(matched_df)
    assert collect_sorted_rows(matched_df) == [(None, 2), ("a", 1)]


def test_small_delta_is_read_without_sorting_or_shuffling_base_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    commit_pairs(store, ("a", 1), ("b", 1), (None, 1))
    commit_pairs(store, (None, 2), ("b", None))
    plan = get_physical_plan(store.read(PAIRS_TABLE))
    assert "Sort" not in plan and "hashpartitioning" not in plan
    assert collect_sorted_rows(store.read(PAIRS_TABLE)) == [(None, 2), ("a", 1)]


def test_stale_writer_cannot_overwrite_committed_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    stale_store = Store(spark, str(tmp_path))
    commit_pairs(store, ("a", 1))
    with pytest.raises(FileExistsError):
        commit_pairs(stale_store, ("a", 2))
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(PAIRS_TABLE)) == [
        ("a", 1)
    ]
