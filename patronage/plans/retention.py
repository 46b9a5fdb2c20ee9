"""Customer retention: cohorts, monthly growth accounting, activity spells and second purchases.

Orders are first aggregated to one row per customer and month or day, so per-customer window
partitions stay small regardless of how many orders an account has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    lag,
    product,
    when,
)

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.dates import (
    date_literal,
    truncate_to_date,
    days,
    elapsed_months,
    truncate_to_month,
)
from patronage.functions.money import safe_divide, total
from patronage.operators.calendar import build_month_spine
from patronage.operators.frames import left_join_fill_zero
from patronage.operators.ranking import top_per_group
from patronage.plans.fact import filter_dated, filter_identified
from patronage.sources.scratch import materialize_with_metrics

# An activity spell ends after this many days without a purchase.
INACTIVITY_DAYS = 90


def _person_months(fact: DataFrame) -> DataFrame:
    return (
        filter_identified(filter_dated(fact))
        .groupBy(
            CUSTOMER_UNIQUE_ID, truncate_to_month(PURCHASED_AT).alias("order_month")
        )
        .agg(F.sum("payment_value").alias("revenue"))
    )


def cohorts(fact: DataFrame) -> DataFrame:
    """Compute retention and cumulative value per customer by first-purchase month and cohort age."""
    cohort_month = F.min("order_month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        _person_months(fact)
        .withColumn("cohort_month", cohort_month)
        .withColumn("months_since", elapsed_months("cohort_month", "order_month"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_people"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", first("active_people").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_people",
            safe_divide("active_people", "cohort_size").alias("retention"),
            "revenue",
            safe_divide(F.sum("revenue").over(cohort_window), "cohort_size").alias(
                "cumulative_value"
            ),
        )
    )


def growth(fact: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, including empty months."""
    previous_active_month = lag("order_month").over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("order_month")
    )
    gap_months = col("absence")
    monthly_totals, bounds = materialize_with_metrics(
        _person_months(fact)
        .withColumn("absence", elapsed_months(previous_active_month, "order_month"))
        .groupBy("order_month")
        .agg(
            count("*").alias("active_people"),
            count_if(gap_months.isNull()).alias("new_people"),
            count_if(gap_months == 1).alias("retained_people"),
            count_if(gap_months > 1).alias("reactivated_people"),
            total(when(gap_months.isNull(), col("revenue"))).alias("new_revenue"),
            total(when(gap_months.isNotNull(), col("revenue"))).alias(
                "returning_revenue"
            ),
        ),
        first=F.min("order_month"),
        last=F.max("order_month"),
    )
    prior_month_counts = monthly_totals.select(
        add_months("order_month", 1).alias("order_month"),
        col("active_people").alias("active_before"),
    )
    month_spine = build_month_spine(fact.sparkSession, "order_month", **bounds)
    return left_join_fill_zero(
        month_spine, monthly_totals.join(prior_month_counts, "order_month", "full")
    ).select(
        "order_month",
        "new_people",
        "retained_people",
        "reactivated_people",
        (col("active_before") - col("retained_people")).alias("lapsed_people"),
        "new_revenue",
        "returning_revenue",
    )


def active_days(fact: DataFrame) -> DataFrame:
    """Return a single-day activity spell for each customer and purchase date."""
    return (
        filter_identified(filter_dated(fact))
        .groupBy(CUSTOMER_UNIQUE_ID, truncate_to_date(PURCHASED_AT).alias("day"))
        .agg(
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
            count("*").alias("orders"),
            F.sum("payment_value").alias("revenue"),
        )
        .drop("day")
    )


def merge_activity_spells(spells: DataFrame) -> DataFrame:
    """Merge a customer's spells that overlap or are less than ``INACTIVITY_DAYS`` apart.

    The merge is associative, so late-arriving orders can be merged into stored spells at any time.
    """
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("first_purchase")
    max_previous_end = F.max("last_purchase").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "opens", col("first_purchase") >= max_previous_end + days(INACTIVITY_DAYS)
        )
        .withColumn("spell", count_if("opens").over(customer_window))
        .groupBy(CUSTOMER_UNIQUE_ID, "spell")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("spell")
    )


def has_lapsed(as_of: Column) -> Column:
    """Return whether a spell's last purchase is at least ``INACTIVITY_DAYS`` before ``as_of``."""
    return as_of >= col("last_purchase") + days(INACTIVITY_DAYS)


def second_purchase_curve(fact: DataFrame) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by week since the first purchase date.

    Uses the Kaplan-Meier estimator: customers with no second purchase are right-censored and count
    as at risk (``waiting``) only for observed weeks, so recent customers do not bias the curve down.
    """
    customer_days, metrics = materialize_with_metrics(
        filter_dated(fact)
        .select(CUSTOMER_UNIQUE_ID, truncate_to_date(PURCHASED_AT).alias("day"))
        .distinct(),
        today=F.max("day"),
    )
    has_repurchased = count("*") == 2
    end_date = when(has_repurchased, F.max("day")).otherwise(
        date_literal(metrics["today"])
    )
    week = (datediff(end_date, F.min("day")) / 7).cast("int")
    weekly_counts = (
        top_per_group(
            filter_identified(customer_days), [CUSTOMER_UNIQUE_ID], ["day"], 2, "visit"
        )
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(week.alias("week"), has_repurchased.alias("back"))
        .groupBy("week")
        .agg(count("*").alias("people"), count_if("back").alias("returned"))
    )
    # Only one row per week remains, so unpartitioned windows are safe here.
    ascending_window = Window.orderBy("week")
    descending_window = Window.orderBy(desc("week"))
    survival_probability = product(1 - safe_divide("returned", "waiting")).over(
        ascending_window
    )
    risk_table = weekly_counts.select(
        "week", F.sum("people").over(descending_window).alias("waiting"), "returned"
    )
    return risk_table.withColumn("returned_share", 1 - survival_probability)
