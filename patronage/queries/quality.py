"""Data quality profiles and audits of the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from patronage.columns import INGEST_SEQ
from patronage.functions.money import cast_decimals_to_double
from patronage.jobs.ingest import quarantine_orders
from patronage.jobs.refresh import refresh
from patronage.plans import audits, profiling
from patronage.queries.inputs import SCORING_FEEDS
from patronage.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    read_feed,
    read_feeds,
)
from patronage.sources.scratch import output_folder
from patronage.sources.tables import PUBLISHED_TABLES


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values in every column of the four feeds."""
    return profiling.feed_profile(dict(zip(FEEDS, read_feeds(spark, data_dir, *FEEDS))))


def etl_stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, data types and nulls after each stage of the order fact ETL."""
    return profiling.stage_profile(*read_feeds(spark, data_dir, *FEEDS))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each feed."""
    return profiling.feed_duplicates(
        dict(zip(FEEDS, read_feeds(spark, data_dir, *FEEDS)))
    )


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per order status to reveal new or misspelt statuses."""
    return profiling.status_counts(read_feed(spark, data_dir, ORDERS))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of payment rows for each payment type."""
    return profiling.payment_mix(read_feed(spark, data_dir, PAYMENTS))


def delivered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five delivered orders with their payments, as a post-load spot check."""
    return cast_decimals_to_double(
        profiling.delivered_preview(*read_feeds(spark, data_dir, ORDERS, PAYMENTS))
    )


def table_previews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the five tables, then preview the first five rows of each table and raw feed."""
    output_root = output_folder(spark, output_dir)
    refresh(spark, data_dir, output_root)
    feeds = zip(FEEDS, read_feeds(spark, data_dir, *FEEDS))
    return profiling.preview_cells(
        {feed.table: feed.whole(df) for feed, df in feeds}
        | {
            table.name: table.read(spark, table.path_in(output_root))
            for table in PUBLISHED_TABLES
        }
    )


def order_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order rows and amounts dropped at each stage before customer scoring."""
    return cast_decimals_to_double(
        audits.order_attrition(*read_feeds(spark, data_dir, *SCORING_FEEDS))
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys with no match in the related feed."""
    return audits.orphan_keys(*read_feeds(spark, data_dir, *FEEDS))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total differs from their price plus freight."""
    return cast_decimals_to_double(
        audits.payment_reconciliation(*read_feeds(spark, data_dir, PAYMENTS, ITEMS))
    )


def customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer records with conflicting rows, where deduplication loses information."""
    return audits.customer_conflicts(read_feed(spark, data_dir, CUSTOMERS))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's lag from purchase to load, to decide when a month can be closed."""
    return cast_decimals_to_double(
        audits.feed_lateness(*read_feeds(spark, data_dir, ORDERS, PAYMENTS, ITEMS))
    )


def order_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid orders separately and return one row per validation failure."""
    tables = quarantine_orders(
        read_feed(spark, data_dir, ORDERS), output_folder(spark, output_dir)
    )
    failures_df = tables["quarantined_orders"].withColumn("reason", explode("reasons"))
    return ORDERS.typed(failures_df, INGEST_SEQ, "reason", "order_id")
