"""Dashboard panels and exports, computed for all saved filters at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit, when

from patronage.columns import FACT_COLUMNS, CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from patronage.functions.money import MONEY_TYPE, cast_decimals_to_double, total
from patronage.jobs import dashboard
from patronage.operators.frames import union_all
from patronage.plans import panels, rfm, slices
from patronage.plans.fact import filter_identified
from patronage.queries.inputs import load_fact, load_filters
from patronage.sources.filters import SavedFilters
from patronage.sources.scratch import materialize, output_folder

# Revenue column for each panel.
_PANEL_REVENUE = {
    "kpis": "total_revenue",
    "segments": "revenue",
    "scatter": "monetary",
    "top_customers": "monetary",
    "trend": "revenue",
}


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the tables and all six panels; return row count and revenue per filter and panel."""
    output_root = output_folder(spark, output_dir)
    saved_filters = load_filters(spark, data_dir)
    panel_dfs = dashboard.refresh_panels(
        spark, output_root, saved_filters, f"{output_root}/panels", data_dir
    )
    metric_dfs = [
        panel_df.select(
            "filter_id",
            lit(name).alias("panel"),
            lit(1).alias("row"),
            expr(_PANEL_REVENUE.get(name, "NULL")).cast(MONEY_TYPE).alias("money"),
        )
        for name, panel_df in panel_dfs.items()
    ]
    filter_panel_pairs_df = saved_filters.table.select(
        "filter_id", explode(lit(list(panel_dfs))).alias("panel")
    )
    revenue = when(col("panel").isin(*_PANEL_REVENUE), total("money"))
    return cast_decimals_to_double(
        union_all([*metric_dfs, filter_panel_pairs_df])
        .groupBy("filter_id", "panel")
        .agg(count("row").alias("row_count"), revenue.alias("revenue"))
    )


def export_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the orders matching each filter's states and date range as CSV."""
    fact_df = load_fact(spark, data_dir, with_items=True)
    saved_filters = load_filters(spark, data_dir)
    path = f"{output_folder(spark, output_dir)}/exports/orders"
    return cast_decimals_to_double(
        dashboard.export_orders(fact_df, saved_filters, path)
    )


def export_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scored customers matching each filter as CSV."""
    path = f"{output_folder(spark, output_dir)}/exports/customers"
    return cast_decimals_to_double(
        dashboard.export_customers(_load_customer_slices(spark, data_dir), path)
    )


def order_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders matching each filter's states and date range."""
    fact_df = load_fact(spark, data_dir, with_items=True).select(*FACT_COLUMNS)
    saved_filters = load_filters(spark, data_dir)
    return cast_decimals_to_double(
        slices.order_slices(slices.with_order_date(fact_df), saved_filters)
    )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with orders in each filter's states and date range, ignoring segment."""
    orders_df = slices.with_order_date(filter_identified(load_fact(spark, data_dir)))
    matched_df = slices.order_slices(orders_df, load_filters(spark, data_dir))
    return matched_df.select("filter_id", CUSTOMER_UNIQUE_ID).distinct()


def filter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored customers in each filter's segments, ignoring order state and date."""
    rfm_df = rfm.rfm_table(load_fact(spark, data_dir))
    return cast_decimals_to_double(
        slices.segment_slices(rfm_df, load_filters(spark, data_dir))
    )


def customer_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored customers in each filter's segments with orders in its states and dates."""
    return cast_decimals_to_double(_load_customer_slices(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments, states and date range available for filtering."""
    fact_df = materialize(
        load_fact(spark, data_dir).select(
            CUSTOMER_UNIQUE_ID, STATE, PURCHASED_AT, "payment_value"
        )
    )
    return panels.filter_options(fact_df, rfm.rfm_table(fact_df))


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count, lifetime revenue, and mean frequency and recency per filter."""
    saved_filters = load_filters(spark, data_dir)
    return cast_decimals_to_double(
        panels.kpis(
            _load_customer_slices(spark, data_dir, saved_filters), saved_filters
        )
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count, revenue and revenue share per filter and segment."""
    return cast_decimals_to_double(
        panels.segment_summary(_load_customer_slices(spark, data_dir))
    )


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of recency, frequency and monetary value for each filter."""
    return panels.histograms(_load_customer_slices(spark, data_dir))


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filter's RFM scatter plot data, with one point per customer."""
    return cast_decimals_to_double(
        panels.scatter(_load_customer_slices(spark, data_dir))
    )


def rfm_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filter's scatter plot data, aggregated by recency and frequency."""
    return cast_decimals_to_double(
        panels.scatter_grid(_load_customer_slices(spark, data_dir))
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customers by spend for each filter."""
    saved_filters = load_filters(spark, data_dir)
    return cast_decimals_to_double(
        panels.top_customers(
            _load_customer_slices(spark, data_dir, saved_filters), saved_filters
        )
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order count and revenue for each filter's states and date range."""
    return cast_decimals_to_double(
        panels.daily_trend(load_fact(spark, data_dir), load_filters(spark, data_dir))
    )


def _load_customer_slices(
    spark: SparkSession, data_dir: str, saved: SavedFilters | None = None
) -> DataFrame:
    saved = saved or load_filters(spark, data_dir)
    return slices.score_and_slice(load_fact(spark, data_dir), saved)
