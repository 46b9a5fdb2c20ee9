"""Queries for recency, frequency and monetary (RFM) metrics, quartiles and segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from patronage.columns import METRICS, CUSTOMER_UNIQUE_ID
from patronage.functions.money import cast_decimals_to_double
from patronage.jobs.refresh import score_stored_fact
from patronage.plans import identity, panels, rfm, rfm_variants
from patronage.plans.fact import order_fact
from patronage.queries.inputs import SCORING_FEEDS, load_fact
from patronage.sources.feeds import read_feeds
from patronage.sources.scratch import output_folder
from patronage.sources.tables import ORDER_FACT, RFM


def rfm_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order fact table, score customers from that copy and publish the scores as CSV."""
    output_root = output_folder(spark, output_dir)
    fact_path = ORDER_FACT.path_in(output_root)
    rfm_path = RFM.path_in(output_root)
    ORDER_FACT.write(load_fact(spark, data_dir, with_items=True), fact_path)
    score_stored_fact(spark, fact_path, rfm_path, "csv")
    return cast_decimals_to_double(RFM.read(spark, rfm_path))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics, scores and segment without publishing a table."""
    return cast_decimals_to_double(rfm.rfm_table(load_fact(spark, data_dir)))


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's days since last purchase, order count and total spend."""
    return cast_decimals_to_double(
        rfm.rfm_values(load_fact(spark, data_dir)).select(CUSTOMER_UNIQUE_ID, *METRICS)
    )


def rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and the snapshot time used to score customers."""
    totals_df, snapshot_time = rfm.with_snapshot(
        rfm.person_totals(load_fact(spark, data_dir))
    )
    quartiles_df = rfm.fill_missing_metrics(
        rfm.cut_points(rfm.rfm_values_at(totals_df, snapshot_time))
    )
    return cast_decimals_to_double(
        quartiles_df.withColumn("snapshot_time", snapshot_time)
    )


def segments_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and revenue per segment, sorted by descending revenue."""
    totals_df = panels.segment_totals(rfm.rfm_table(load_fact(spark, data_dir)))
    return cast_decimals_to_double(totals_df.orderBy(desc("revenue"), "segment"))


def rfm_code_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, revenue and segment for each of the 64 RFM score codes."""
    return cast_decimals_to_double(
        panels.code_grid(rfm.rfm_table(load_fact(spark, data_dir)))
    )


def rfm_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers relative to others in the same state, for regional campaigns."""
    return cast_decimals_to_double(
        rfm_variants.score_by_state(load_fact(spark, data_dir))
    )


def rfm_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers over a trailing 365-day window and include their lifetime segment."""
    return cast_decimals_to_double(
        rfm_variants.score_trailing_window(load_fact(spark, data_dir))
    )


def rfm_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using only the latest version of each order.

    Shows whose scores are inflated by resent or canceled orders.
    """
    return cast_decimals_to_double(
        rfm_variants.score_current_orders(*read_feeds(spark, data_dir, *SCORING_FEEDS))
    )


def rfm_merged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unique IDs linked by shared records as one customer, to avoid splitting their spend."""
    customers, orders, payments = read_feeds(spark, data_dir, *SCORING_FEEDS)
    fact_df = order_fact(customers, orders, payments)
    return cast_decimals_to_double(
        identity.score_merged(fact_df, identity.identity_groups(customers))
    )
