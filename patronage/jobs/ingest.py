"""Ingest raw feeds into typed tables and quarantine invalid files and rows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, size, struct, when

from patronage.columns import INGEST_SEQ
from patronage.operators.frames import filter_without_pushdown
from patronage.plans import audits, cleaning, fact
from patronage.sources import csv_files
from patronage.sources.feeds import FEEDS, Feed
from patronage.sources.scratch import scratch_scope
from patronage.sources.tables import ORDER_FACT, store, store_all

QUARANTINED_FILES = "quarantined_files"
QUARANTINED_LINES = "quarantined_lines"
ASSUMED_ORDERS = "assumed_orders"


def route_lines(
    split_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> dict[str, DataFrame]:
    """Route ``split_files`` output to one typed table per feed and the two quarantine tables."""
    return {feed.name: csv_files.typed_rows(split_df, feed) for feed in feeds} | {
        QUARANTINED_FILES: csv_files.rejected_files(split_df),
        QUARANTINED_LINES: csv_files.bad_lines(split_df),
    }


def validate_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine invalid files and lines, and return a per-file validation report."""
    split_df = csv_files.split_files(files)
    quarantine_tables = store_all(route_lines(split_df, feeds=()), output_dir)
    return csv_files.file_report(split_df, quarantine_tables[QUARANTINED_LINES])


def ingest_feed(files: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    """Overwrite one feed's typed table and quarantine tables, and return the typed rows."""
    with scratch_scope():
        split_df = csv_files.split_files(files.where(col("feed") == feed.name))
        return store_all(route_lines(split_df, [feed]), f"{output_dir}/{feed.name}")[
            feed.name
        ]


def build_feeds(typed_tables: Mapping[str, DataFrame]) -> tuple[DataFrame, ...]:
    """Convert the typed tables from ``route_lines`` into the order fact's four input feeds.

    Missing optional columns are handled per file. Orders from a file with no status column are
    assumed delivered and flagged with ``assumed_orders = 1``. Items from a file with no price
    column are excluded from order totals.
    """
    customers, orders, payments, items = (
        typed_tables[feed.name].withColumn(INGEST_SEQ, struct("file_id", "line_no"))
        for feed in FEEDS
    )
    is_column_missing = partial(array_contains, "absent_columns")
    status = when(is_column_missing("order_status"), cleaning.DELIVERED).otherwise(
        col("order_status")
    )
    assumed_delivered = is_column_missing("order_status").cast("int")
    orders = orders.withColumns(
        {"order_status": status, ASSUMED_ORDERS: assumed_delivered}
    )
    return customers, orders, payments, items.where(~is_column_missing("price"))


@scratch_scope()
def fact_from_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Ingest all four feeds, then overwrite and return the order fact table built from them."""
    typed_tables = store_all(
        route_lines(csv_files.split_files(files)), f"{output_dir}/loaded"
    )
    order_fact = fact.order_fact(*build_feeds(typed_tables))
    return store(ORDER_FACT.stored_form(order_fact), ORDER_FACT.path_in(output_dir))


def quarantine_orders(orders: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Split raw orders into a typed ``valid_orders`` table and a ``quarantined_orders`` table.

    Quarantined rows keep their raw values so they can be corrected and resubmitted.
    """
    validated_df = audits.validate_orders(orders)
    is_valid = size("reasons") == 0
    tables = {
        "valid_orders": filter_without_pushdown(validated_df, is_valid).drop(
            "raw", "reasons"
        ),
        "quarantined_orders": filter_without_pushdown(validated_df, ~is_valid).select(
            "raw.*", "reasons"
        ),
    }
    return store_all(tables, output_dir)
