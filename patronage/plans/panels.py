"""Build the dashboard tables. ``customer_slices`` has one row per filter and customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
)

from patronage.columns import METRICS, CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from patronage.functions.dates import truncate_to_date
from patronage.functions.labels import state_label
from patronage.functions.money import safe_divide
from patronage.functions.scoring import ALL_SCORES
from patronage.operators.frames import literal_dataframe, left_join_fill_zero, union_all
from patronage.operators.ranking import top_per_group
from patronage.plans import rfm, slices
from patronage.sources.filters import SavedFilters

HISTOGRAM_BINS = 30

# Top-N list size: the default, and the minimum and maximum that a filter may request.
DEFAULT_TOP = 25
SHORTEST_TOP = 5
LONGEST_TOP = 100


def kpis(customer_slices: DataFrame, saved_filters: SavedFilters) -> DataFrame:
    """Return customer count, lifetime revenue, mean frequency and recency per filter; 0 if empty."""
    aggregates = customer_slices.groupBy("filter_id").agg(
        count("*").alias("total_customers"),
        F.sum("monetary").alias("total_revenue"),
        avg("frequency").alias("avg_frequency"),
        avg("recency").alias("avg_recency"),
    )
    return left_join_fill_zero(saved_filters.table.select("filter_id"), aggregates)


def segment_totals(customers: DataFrame, *group_cols: str) -> DataFrame:
    """Return the customer count and revenue of each segment present in the data."""
    return customers.groupBy(*group_cols, "segment").agg(
        count("*").alias("customer_count"), F.sum("monetary").alias("revenue")
    )


def segment_summary(customer_slices: DataFrame) -> DataFrame:
    """Return each segment's totals, revenue share and revenue rank within each filter."""
    filter_window = Window.partitionBy("filter_id")
    rank_window = filter_window.orderBy(desc("revenue"), "segment")
    return segment_totals(customer_slices, "filter_id").withColumns(
        {
            "revenue_share": safe_divide(
                "revenue", F.sum("revenue").over(filter_window)
            ),
            "revenue_rank": row_number().over(rank_window),
        }
    )


def scatter(customer_slices: DataFrame) -> DataFrame:
    """Return one scatter plot point per filter and customer."""
    return customer_slices.select("filter_id", CUSTOMER_UNIQUE_ID, *METRICS, "segment")


def scatter_grid(customer_slices: DataFrame) -> DataFrame:
    """Aggregate overlapping scatter points so the chart scales to any number of customers."""
    return customer_slices.groupBy("filter_id", "segment", "recency", "frequency").agg(
        count("*").alias("people"),
        F.sum("monetary").alias("total_monetary"),
        F.max("monetary").alias("max_monetary"),
    )


def histograms(customer_slices: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return the non-empty equal-width bins from min to max for each filter and metric.

    Values are binned as integer hundredths, so a value on an inner edge always falls in the
    higher bin.
    """
    group_cols = ["filter_id", "metric"]
    value_counts = (
        customer_slices.unpivot("filter_id", list(METRICS), "metric", "value")
        .dropna()
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("people"))
        .withColumn("value", (col("value") * 100).cast("decimal(30,0)"))
    )
    ranges = value_counts.groupBy(*group_cols).agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    bin_index = expr(
        f"int(IF(span = 0, 0, least((value - low) * {bins} div span, {bins - 1})))"
    )
    lower_edge = col("low") * bins + col("bin") * col("span")
    return (
        value_counts.join(ranges, group_cols)
        .groupBy(*group_cols, "low", "span", bin_index.alias("bin"))
        .agg(F.sum("people").alias("people"))
        .select(
            *group_cols,
            "bin",
            safe_divide(lower_edge, lit(100 * bins)).alias("bin_lower"),
            safe_divide(lower_edge + col("span"), lit(100 * bins)).alias("bin_upper"),
            "people",
        )
    )


def top_customers(customer_slices: DataFrame, saved_filters: SavedFilters) -> DataFrame:
    """Return each filter's ``top_n`` customers by spend, breaking ties by unique customer id."""
    requested_limit = coalesce("top_n", lit(DEFAULT_TOP))
    limit = greatest(requested_limit, lit(SHORTEST_TOP))
    filter_limits = saved_filters.table.select("filter_id", limit.alias("length"))
    sort_cols = [desc("monetary"), CUSTOMER_UNIQUE_ID]
    return (
        top_per_group(
            customer_slices, ["filter_id"], sort_cols, LONGEST_TOP, "spend_rank"
        )
        .join(filter_limits, "filter_id")
        .where(col("spend_rank") <= col("length"))
        .select("filter_id", "spend_rank", CUSTOMER_UNIQUE_ID, "segment", *METRICS)
    )


def daily_trend(fact: DataFrame, saved_filters: SavedFilters) -> DataFrame:
    """Return daily order counts and revenue for each filter's order slice, ignoring segments.

    The fact table is pre-aggregated by day and state, so additional filters cost almost nothing.
    """
    daily_totals = fact.groupBy(
        truncate_to_date(PURCHASED_AT).alias("order_date"), STATE
    ).agg(F.sum("payment_value").alias("revenue"), count("*").alias("orders"))
    return (
        slices.order_slices(daily_totals, saved_filters)
        .groupBy("filter_id", "order_date")
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )


def date_bounds(fact: DataFrame) -> DataFrame:
    """Return a single row with the first and last purchase dates."""
    purchase_date = truncate_to_date(PURCHASED_AT)
    return fact.agg(
        F.min(purchase_date).alias("first_date"),
        F.max(purchase_date).alias("last_date"),
    )


def filter_options(fact: DataFrame, scored: DataFrame) -> DataFrame:
    """Return the available filter options: distinct segments, distinct states and the date range."""
    option_dfs = [
        scored.select("segment").distinct(),
        fact.select(state_label().alias("state")).distinct(),
        date_bounds(fact).selectExpr("string(first_date)", "string(last_date)"),
    ]
    options = union_all(
        df.unpivot([], None, "option_kind", "option_value") for df in option_dfs
    )
    position = row_number().over(
        Window.partitionBy("option_kind").orderBy("option_value")
    )
    return options.select(
        "option_kind", position.cast("long").alias("sort_position"), "option_value"
    )


def code_grid(scored: DataFrame) -> DataFrame:
    """Return segment, customer count and revenue for all 64 RFM codes, including unused ones."""
    all_scores = literal_dataframe(
        scored.sparkSession, ALL_SCORES, "r_score int, f_score int, m_score int"
    )
    aggregates = scored.groupBy("rfm_score", "segment").agg(
        count("*").alias("people"), F.sum("monetary").alias("revenue")
    )
    return left_join_fill_zero(
        rfm.with_code_and_segment(all_scores).select("rfm_score", "segment"), aggregates
    )
