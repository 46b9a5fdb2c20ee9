"""Analyses of customers, segments, revenue, deliveries and products."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.money import cast_decimals_to_double
from patronage.jobs.marketing import export_campaigns
from patronage.plans import (
    customers,
    delivery,
    identity,
    products,
    retention,
    revenue,
    rfm,
    segments,
)
from patronage.plans.fact import order_fact, paid_orders
from patronage.plans.lookalikes import find_lookalikes
from patronage.queries.inputs import SCORING_FEEDS, load_fact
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


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with segment, purchase history, location and payment habits."""
    customer_records, orders, payments, items = read_feeds(spark, data_dir, *FEEDS)
    return cast_decimals_to_double(
        customers.build_customer_profile(
            order_fact(customer_records, orders, payments, items), payments
        )
    )


def campaign_audiences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export prioritised VIP reward and win-back audiences, excluding their control groups."""
    rfm_df = rfm.rfm_table(load_fact(spark, data_dir))
    return cast_decimals_to_double(
        export_campaigns(rfm_df, f"{output_folder(spark, output_dir)}/campaigns")
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute their cumulative share of revenue."""
    return cast_decimals_to_double(
        customers.revenue_concentration(rfm.rfm_values(load_fact(spark, data_dir)))
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted random sample of up to 200 customers per segment for scatter plots."""
    return cast_decimals_to_double(
        customers.scatter_sample(rfm.rfm_table(load_fact(spark, data_dir)))
    )


def outlier_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spend outliers that distort averages, such as resellers and shared accounts."""
    return cast_decimals_to_double(
        customers.outlier_accounts(rfm.rfm_values(load_fact(spark, data_dir)))
    )


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer unique IDs linked by shared customer records into merge candidates."""
    return identity.identity_groups(read_feed(spark, data_dir, CUSTOMERS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative spend for each monthly acquisition cohort."""
    return cast_decimals_to_double(retention.cohorts(load_fact(spark, data_dir)))


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return cast_decimals_to_double(retention.growth(load_fact(spark, data_dir)))


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-time buyers' cumulative repeat purchase rate by week, to time offers."""
    return retention.second_purchase_curve(load_fact(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days between purchases per segment, to time reminders and win-back offers."""
    return cast_decimals_to_double(segments.purchase_gaps(load_fact(spark, data_dir)))


def payment_methods_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each segment using each payment method, and the amount paid."""
    customer_records, orders, payments = read_feeds(spark, data_dir, *SCORING_FEEDS)
    return cast_decimals_to_double(
        segments.payment_methods(
            order_fact(customer_records, orders, payments), payments
        )
    )


def basket_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order value and freight share per segment."""
    return cast_decimals_to_double(
        segments.basket_stats(load_fact(spark, data_dir, with_items=True))
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders, revenue and buyers by month, state and segment."""
    return cast_decimals_to_double(revenue.cube(load_fact(spark, data_dir)))


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 25 customers by spend in that state."""
    return cast_decimals_to_double(
        revenue.top_customers_by_state(load_fact(spark, data_dir))
    )


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of rolling revenue and rolling distinct buyers."""
    return cast_decimals_to_double(revenue.rolling_trend(load_fact(spark, data_dir)))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue to a recent same-weekday baseline to flag outages and sales spikes."""
    paid_df = paid_orders(*read_feeds(spark, data_dir, ORDERS, PAYMENTS))
    return cast_decimals_to_double(revenue.detect_anomalies(paid_df))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving orders and payments changed each month's first reported revenue."""
    return cast_decimals_to_double(
        revenue.restatement(*read_feeds(spark, data_dir, ORDERS, PAYMENTS))
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery times and late deliveries per state and month."""
    return cast_decimals_to_double(
        delivery.performance(*read_feeds(spark, data_dir, CUSTOMERS, ORDERS))
    )


def late_delivery_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat purchase rates after late and on-time first deliveries."""
    return delivery.repeat_rate(*read_feeds(spark, data_dir, *SCORING_FEEDS))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most widely purchased products per segment, to select campaign offers."""
    *scoring_feeds, items = read_feeds(spark, data_dir, *FEEDS)
    return products.top_by_segment(order_fact(*scoring_feeds), items)


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-VIP customers whose purchases are similar to a VIP's, for upgrade offers."""
    *scoring_feeds, items = read_feeds(spark, data_dir, *FEEDS)
    return find_lookalikes(order_fact(*scoring_feeds), items)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, for cross-sell offers."""
    return products.bought_together(
        *read_feeds(spark, data_dir, ORDERS, PAYMENTS, ITEMS)
    )
