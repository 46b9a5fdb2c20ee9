"""Validate and ingest CSV files from outlet stores."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.money import cast_decimals_to_double
from patronage.jobs import ingest
from patronage.sources.csv_files import read_files
from patronage.sources.feeds import CUSTOMERS, INTEGER, ITEMS, ORDERS, PAYMENTS, Feed
from patronage.sources.scratch import output_folder


def csv_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each file against its feed's required columns and quarantine invalid data."""
    return ingest.validate_files(
        read_files(spark, data_dir), output_folder(spark, output_dir)
    )


def csv_order_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the order fact table from the CSV files, regardless of column order."""
    files = read_files(spark, data_dir)
    return cast_decimals_to_double(
        ingest.fact_from_files(files, output_folder(spark, output_dir))
    )


def ingest_customers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest customer files into one table with each row's source file and line number."""
    return _ingest(spark, data_dir, output_dir, CUSTOMERS)


def ingest_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest order files into one typed table with each row's source file and line number."""
    return _ingest(spark, data_dir, output_dir, ORDERS)


def ingest_payments_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest payment files into one typed table with each row's source file and line number."""
    return _ingest(spark, data_dir, output_dir, PAYMENTS)


def ingest_order_items_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest order item files into one typed table with each row's source file and line number."""
    return _ingest(spark, data_dir, output_dir, ITEMS)


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    """Ingest a feed and return its lineage, string, timestamp and amount columns.

    The feed's integer columns are written to the table but omitted from the result.
    """
    ingested_df = ingest.ingest_feed(
        read_files(spark, data_dir), feed, output_folder(spark, output_dir)
    )
    output_columns = [
        name for name, data_type in feed.columns.items() if data_type != INTEGER
    ]
    return cast_decimals_to_double(
        ingested_df.select("file_id", "line_no", *output_columns)
    )
