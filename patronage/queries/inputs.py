"""Load query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.fact import order_fact
from patronage.sources.feeds import CUSTOMERS, FEEDS, ORDERS, PAYMENTS, read_feeds
from patronage.sources.filters import SavedFilters

# Scores use payment amounts only, so most queries can skip reading the items feed.
SCORING_FEEDS = (CUSTOMERS, ORDERS, PAYMENTS)


def load_fact(
    spark: SparkSession, data_dir: str, with_items: bool = False
) -> DataFrame:
    """Build the order fact table from the raw feeds in ``data_dir``."""
    return order_fact(
        *read_feeds(spark, data_dir, *(FEEDS if with_items else SCORING_FEEDS))
    )


def load_filters(spark: SparkSession, data_dir: str) -> SavedFilters:
    """Read the saved dashboard filters from ``data_dir``."""
    return SavedFilters.read(spark, f"{data_dir}/report_filters.parquet")
