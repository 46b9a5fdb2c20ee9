"""Write dashboard panels and CSV exports from the tables published by the refresh job."""

from pyspark.sql import DataFrame, SparkSession

from patronage.columns import FACT_COLUMNS
from patronage.jobs.refresh import refresh
from patronage.plans import panels, slices
from patronage.sources.feeds import Source
from patronage.sources.filters import SavedFilters
from patronage.sources.tables import ORDER_FACT, RFM, store, store_all


def read_published(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the order fact and RFM tables, raising ``MissingTableError`` if either is missing."""
    return (
        ORDER_FACT.read(spark, ORDER_FACT.path_in(tables_dir)),
        RFM.read(spark, RFM.path_in(tables_dir)),
    )


def refresh_panels(
    spark: SparkSession,
    tables_dir: str,
    filters: SavedFilters,
    panels_dir: str,
    refresh_from: Source | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the six panel tables for all ``filters`` and return them by name.

    If ``refresh_from`` is set, the tables in ``tables_dir`` are first rebuilt from those raw feeds.
    """
    if refresh_from is not None:
        refresh(spark, refresh_from, tables_dir)
    fact, rfm_df = read_published(spark, tables_dir)
    fact_panels = {
        "scatter": panels.scatter(slices.customer_slices(fact, rfm_df, filters)),
        "trend": panels.daily_trend(fact, filters),
    }
    stored_panels = store_all(fact_panels, panels_dir)
    # The scatter panel has each filter's customers, so reuse it to avoid refiltering the fact table.
    customers = stored_panels["scatter"]
    customer_panels = {
        "kpis": panels.kpis(customers, filters),
        "segments": panels.segment_summary(customers),
        "histograms": panels.histograms(customers),
        "top_customers": panels.top_customers(customers, filters),
    }
    return stored_panels | store_all(customer_panels, panels_dir)


def export_orders(fact: DataFrame, filters: SavedFilters, path: str) -> DataFrame:
    """Overwrite ``path`` with matching orders as CSV partitioned by filter, and return the rows."""
    orders = slices.order_slices(
        slices.with_order_date(fact.select(*FACT_COLUMNS)), filters
    )
    return store(orders, path, "csv", partition_by=["filter_id"])


def export_customers(customers: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with customer slices as CSV partitioned by filter, and return the rows."""
    exported = store(
        RFM.stored_form(customers, "filter_id"), path, "csv", partition_by=["filter_id"]
    )
    return exported.toDF(*map(str.lower, exported.columns))
