"""Low-cost approximate aggregates with known error, mostly from bounded-size mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from patronage.functions.dates import truncate_to_month
from patronage.functions.labels import state_label
from patronage.functions.money import total
from patronage.operators.frames import union_all
from patronage.operators.quantiles import approximate_quantiles
from patronage.operators.ranking import top_per_group
from patronage.plans.cleaning import select_customer_columns
from patronage.plans.fact import filter_dated, filter_identified
from patronage.sources.feeds import ITEMS, ORDERS
from patronage.sources.filters import SavedFilters
from patronage.sources.scratch import materialize

# Distinct-count sketches have 2^14 slots, for a standard error of about 0.8%.
SKETCH_BITS = 14

ORDER_VALUE_PERCENTS = {"p50": 50, "p90": 90, "p99": 99}

DOMINANT_KEYS = 10


def order_value_percentiles(fact: DataFrame) -> DataFrame:
    """Return the exact order count and approximate median, p90 and p99 order value per state."""
    labelled = fact.withColumn(STATE, state_label())
    estimates = approximate_quantiles(
        labelled, "payment_value", [STATE], ORDER_VALUE_PERCENTS
    )
    return estimates.withColumnRenamed("n", "orders")


def buyer_sketches(fact: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of buyers per month and state."""
    return (
        filter_identified(filter_dated(fact))
        .groupBy(
            truncate_to_month(PURCHASED_AT).alias("order_month"),
            state_label().alias(STATE),
        )
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(CUSTOMER_UNIQUE_ID, SKETCH_BITS).alias("buyers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers from sketches by month and state, by month, by state and overall."""
    aggregations = [
        total("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_people"),
    ]
    grouping_sets = [["order_month", STATE], ["order_month"], [STATE]]
    grouped = sketches.groupingSets(grouping_sets, "order_month", STATE).agg(
        *aggregations
    )
    return union_all([grouped, sketches.agg(*aggregations)])


def audience_overlap(audiences: DataFrame, filters: SavedFilters) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of saved filters.

    Each audience is aggregated into one theta sketch, so the join pairs sketches, not customers.
    """
    members = union_all(
        [
            audiences.select("filter_id", CUSTOMER_UNIQUE_ID),
            filters.table.select("filter_id"),
        ]
    )
    sketches = materialize(
        members.groupBy("filter_id").agg(
            theta_sketch_agg(CUSTOMER_UNIQUE_ID, SKETCH_BITS).alias("sketch")
        )
    )
    filter_ids = lit(
        [saved_filter.filter_id for page in filters.pages() for saved_filter in page]
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        sketches.toDF("filter_a", "a")
        .withColumn("filter_b", explode(filter_ids.cast("array<bigint>")))
        .where("filter_a < filter_b")
        .join(sketches.toDF("filter_b", "b"), "filter_b")
        .select(
            "filter_a",
            "filter_b",
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )
    )


def dominant_keys(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the most frequent customer, unique customer, product and seller IDs in raw feeds."""
    return most_frequent(
        {
            "customer_id": ORDERS.typed(orders, "customer_id"),
            CUSTOMER_UNIQUE_ID: select_customer_columns(customers).select(
                CUSTOMER_UNIQUE_ID
            ),
            "product_id": ITEMS.typed(items, "product_id"),
            "seller_id": ITEMS.typed(items, "seller_id"),
        }
    )


def most_frequent(
    sources: Mapping[str, DataFrame], limit: int = DOMINANT_KEYS
) -> DataFrame:
    """Return the most frequent non-null values of each single-column source.

    Ties are broken by ascending value. Counts are exact because a frequent-items sketch cannot rank
    values whose frequency is below its error bound, which usually includes most of the top ten.
    Each task pre-aggregates before the shuffle and emits only its top ``limit`` values after it.
    """
    keys = union_all(
        source.toDF("key_value").dropna().withColumn("source_column", lit(name))
        for name, source in sources.items()
    )
    counts = keys.groupBy("source_column", "key_value").agg(
        count("*").alias("approx_rows")
    )
    totals = counts.groupBy("source_column").agg(
        F.sum("approx_rows").alias("total_rows")
    )
    by_frequency = [desc("approx_rows"), "key_value"]
    return (
        top_per_group(counts, ["source_column"], by_frequency, limit, "key_rank")
        .join(totals, "source_column")
        .select("source_column", "key_rank", "key_value", "approx_rows", "total_rows")
    )
