"""Approximate queries with known error bounds, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.money import cast_decimals_to_double
from patronage.jobs.refresh import score_approximately
from patronage.plans import estimates, rfm, slices
from patronage.queries.inputs import load_fact, load_filters
from patronage.sources.feeds import CUSTOMERS, ITEMS, ORDERS, read_feeds
from patronage.sources.scratch import output_folder
from patronage.sources.tables import store


def approx_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the RFM quartiles in a single pass, with a rank error of at most 0.05%."""
    cuts = rfm.approximate_cut_points(rfm.rfm_values(load_fact(spark, data_dir)))
    return cast_decimals_to_double(rfm.fill_missing_metrics(cuts))


def approx_rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all customers against approximate quartiles, and store the scores and quartiles."""
    path = f"{output_folder(spark, output_dir)}/approximate"
    return cast_decimals_to_double(
        score_approximately(load_fact(spark, data_dir), path)
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per month and state, and use them to estimate distinct customers per rollup."""
    sketches = estimates.buyer_sketches(load_fact(spark, data_dir))
    path = f"{output_folder(spark, output_dir)}/buyer_sketches"
    return estimates.active_customers(store(sketches, path))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per state."""
    return cast_decimals_to_double(
        estimates.order_value_percentiles(load_fact(spark, data_dir))
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts, products and sellers in the feeds, such as a guest account."""
    return estimates.dominant_keys(
        *read_feeds(spark, data_dir, CUSTOMERS, ORDERS, ITEMS)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap of each pair of saved filters, to avoid duplicate outreach."""
    saved_filters = load_filters(spark, data_dir)
    audiences = slices.score_and_slice(load_fact(spark, data_dir), saved_filters)
    return estimates.audience_overlap(audiences, saved_filters)
