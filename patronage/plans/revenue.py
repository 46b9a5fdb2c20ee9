"""Revenue over time and by region: drill-downs, rolling metrics, anomalies and restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    transform,
    trunc,
    weekday,
    when,
    zeroifnull,
)

from patronage.columns import LOAD_DATE, CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from patronage.functions.dates import truncate_to_date, truncate_to_month
from patronage.functions.labels import first_matching_label, state_label
from patronage.functions.money import MONEY_TYPE, total
from patronage.functions.scoring import NO_SEGMENT
from patronage.operators.calendar import build_date_spine
from patronage.operators.frames import left_join_fill_zero, union_all
from patronage.operators.ranking import top_per_group
from patronage.operators.skew import skew_join
from patronage.plans import cleaning, rfm
from patronage.plans.fact import filter_dated, filter_identified
from patronage.sources.feeds import PAYMENTS
from patronage.sources.scratch import materialize, materialize_with_metrics

TOP_PER_STATE = 25
WEEK, FOUR_WEEKS = 7, 28

# Each day is compared with the same weekday in the previous BASELINE_WEEKS weeks. It is an anomaly
# if it differs from their median by more than ANOMALY_FACTOR times the median absolute deviation.
BASELINE_WEEKS = 8
ANOMALY_FACTOR = 5


def cube(fact: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and distinct customers for every subset of month, state and segment.

    Rolled-up dimensions are null. Segments are disjoint, so distinct counts are additive across
    them, and only month and state need to be expanded at the customer grain.
    """
    customer_totals = materialize(
        rfm.person_totals(
            fact,
            truncate_to_month(PURCHASED_AT).alias("order_month"),
            state_label().alias(STATE),
        )
    )
    segmented_totals = skew_join(
        customer_totals.where("order_month IS NOT NULL"),
        rfm.segments_from_totals(customer_totals),
        CUSTOMER_UNIQUE_ID,
        "left",
        spread_by=["order_month", STATE],
    ).fillna(NO_SEGMENT, ["segment"])
    dimensions = ["order_month", STATE, "segment"]
    grouping_sets = [
        dimensions,
        ["order_month", "segment"],
        [STATE, "segment"],
        ["segment"],
    ]
    return (
        segmented_totals.groupingSets(grouping_sets, *dimensions)
        .agg(
            F.sum("frequency").alias("orders"),
            F.sum("spend").alias("revenue"),
            count_distinct(CUSTOMER_UNIQUE_ID).alias("people"),
        )
        .withColumn("segment", explode(array("segment", lit(None))))
        .groupBy(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in ("orders", "revenue", "people")))
    )


def top_customers_by_state(fact: DataFrame, limit: int = TOP_PER_STATE) -> DataFrame:
    """Return each state's top customers by spend in that state, with their lifetime segment."""
    totals = materialize(rfm.person_totals(fact, state_label().alias(STATE)))
    return (
        top_per_group(
            filter_identified(totals),
            [STATE],
            [desc("spend"), CUSTOMER_UNIQUE_ID],
            limit,
            "spend_rank",
        )
        .join(rfm.segments_from_totals(totals), CUSTOMER_UNIQUE_ID)
        .withColumnsRenamed({"frequency": "orders", "spend": "revenue"})
        .select(STATE, "spend_rank", CUSTOMER_UNIQUE_ID, "segment", "orders", "revenue")
    )


def rolling_trend(fact: DataFrame) -> DataFrame:
    """Compute daily orders and revenue, 7- and 28-day revenue and exact 28-day active customers.

    A customer is active for 28 days from each purchase date, or until their next one. These
    intervals never overlap, so the distinct count reduces to a sum, and only the totals per date
    and interval length are exploded.
    """
    next_order_date = lead("order_date").over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("order_date")
    )
    interval_days = least(datediff(next_order_date, "order_date"), lit(FOUR_WEEKS))
    interval_totals, bounds = materialize_with_metrics(
        filter_dated(fact)
        .groupBy(CUSTOMER_UNIQUE_ID, truncate_to_date(PURCHASED_AT).alias("order_date"))
        .agg(count("*").alias("orders"), F.sum("payment_value").alias("revenue"))
        .withColumn("counted_for", interval_days)
        .groupBy("order_date", "counted_for")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            count(CUSTOMER_UNIQUE_ID).alias("people"),
        ),
        first=F.min("order_date"),
        last=F.max("order_date"),
    )

    def rolling_sum(window_days: Column | int, column: str) -> Column:
        return total(when(col("age") < window_days, col(column)))

    daily_metrics = (
        interval_totals.withColumn(
            "age", explode(sequence(lit(0), lit(FOUR_WEEKS - 1)))
        )
        .groupBy(date_add("order_date", "age").alias("order_date"))
        .agg(
            rolling_sum(1, "orders").alias("orders"),
            rolling_sum(1, "revenue").alias("revenue"),
            rolling_sum(WEEK, "revenue").alias("revenue_7d"),
            rolling_sum(FOUR_WEEKS, "revenue").alias("revenue_28d"),
            rolling_sum(col("counted_for"), "people").alias("active_people_28d"),
        )
    )
    return left_join_fill_zero(
        build_date_spine(fact.sparkSession, "order_date", **bounds), daily_metrics
    )


def detect_anomalies(fact: DataFrame) -> DataFrame:
    """Label daily revenue as high, low or normal relative to the same weekday in previous weeks.

    Uses the median and median absolute deviation so that one sales spike does not mask the next.
    """
    daily_revenue, bounds = materialize_with_metrics(
        filter_dated(fact)
        .groupBy(truncate_to_date(PURCHASED_AT).alias("order_date"))
        .agg(F.sum("payment_value").cast(MONEY_TYPE).alias("revenue")),
        first=F.min("order_date"),
        last=F.max("order_date"),
    )
    weekday_window = Window.partitionBy(weekday("order_date")).orderBy("order_date")
    baseline_revenues = collect_list("revenue").over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    expected = col("expected_revenue")
    threshold = ANOMALY_FACTOR * col("typical_deviation")
    deviations = transform("earlier", lambda revenue: F.abs(revenue - expected))
    residual = col("revenue") - expected
    anomaly_label = first_matching_label(
        {"high": residual > threshold, "low": -residual > threshold}, "normal"
    )
    return (
        left_join_fill_zero(
            build_date_spine(fact.sparkSession, "order_date", **bounds), daily_revenue
        )
        .withColumn("earlier", baseline_revenues)
        .where(F.size("earlier") == BASELINE_WEEKS)
        .withColumn("expected_revenue", _median(col("earlier"), BASELINE_WEEKS))
        .withColumn("typical_deviation", _median(deviations, BASELINE_WEEKS))
        .withColumn("finding", anomaly_label)
        .drop("earlier")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) * expr("0.5BD")


def restatement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare monthly orders and revenue as of the first of the next month with current values.

    Orders and payments are unioned into a monthly timeline per order. A running sum gives the
    amount paid as of each reporting date, which avoids rebuilding the fact table for every month.
    """
    first_reporting_month = trunc(date_sub(LOAD_DATE, 1), "month")
    order_events = filter_dated(cleaning.delivered_orders(orders, LOAD_DATE)).select(
        "order_id",
        truncate_to_month(PURCHASED_AT).alias("order_month"),
        lit(1).alias("rows"),
        (first_reporting_month <= truncate_to_month(PURCHASED_AT))
        .cast("int")
        .alias("timely_rows"),
    )
    payment_events = PAYMENTS.typed(
        payments, "order_id", "payment_value", LOAD_DATE
    ).select(
        "order_id",
        first_reporting_month.alias("order_month"),
        zeroifnull("payment_value").alias("paid"),
    )
    order_window = Window.partitionBy("order_id")
    paid_as_of_report = col("paid_then")
    paid_to_date = col("paid_now")
    return (
        union_all([order_events, payment_events])
        .where(col("order_id").isNotNull())
        .groupBy("order_id", "order_month")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "timely_rows", "paid")))
        .withColumns(
            {
                "paid_then": F.sum("paid").over(order_window.orderBy("order_month")),
                "paid_now": F.sum("paid").over(order_window),
            }
        )
        .where(col("rows").isNotNull() & paid_to_date.isNotNull())
        .groupBy("order_month")
        .agg(
            total(when(paid_as_of_report.isNotNull(), col("timely_rows"))).alias(
                "reported_orders"
            ),
            total(col("timely_rows") * paid_as_of_report).alias("reported_revenue"),
            F.sum("rows").alias("final_orders"),
            F.sum(col("rows") * paid_to_date).alias("final_revenue"),
        )
        .withColumn("restated_revenue", col("final_revenue") - col("reported_revenue"))
    )
