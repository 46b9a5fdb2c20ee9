"""Predict each customer's churn and spend over the next 180 days.

Both predictions use the ``lifetime`` model, which is fitted on purchase timing and needs no
labels, so it works the same way with three months or ten years of order history.
The model is fitted and evaluated at a cutoff 180 days before the snapshot. Purchases from the
cutoff onward are held out, so they cannot leak into the model or its test predictions.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    when,
)

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.dates import truncate_to_date, days, elapsed_days
from patronage.functions.money import total
from patronage.models import lifetime
from patronage.plans import rfm
from patronage.plans.fact import filter_identified
from patronage.sources.scratch import materialize

HORIZON_DAYS = 180

# Offset of each cutoff before the snapshot, in horizons.
CUTOFFS = {"test": 1, "current": 0}


def build_customer_histories(fact_df: DataFrame) -> dict[str, DataFrame]:
    """Build features and outcomes at each of ``CUTOFFS`` for customers who purchased before it.

    The features include the columns of ``lifetime.summarize_purchases``.
    """
    orders_df, snapshot = rfm.with_snapshot(
        fact_df.select(CUSTOMER_UNIQUE_ID, PURCHASED_AT, "payment_value"), PURCHASED_AT
    )
    cutoff_aggs = [
        _aggregate_at_cutoff(snapshot - days(offset * HORIZON_DAYS)).alias(name)
        for name, offset in CUTOFFS.items()
    ]
    customers_df = materialize(
        filter_identified(orders_df).groupBy(CUSTOMER_UNIQUE_ID).agg(*cutoff_aggs)
    )
    return {
        name: customers_df.select(CUSTOMER_UNIQUE_ID, f"{name}.*").where(
            "past_orders > 0"
        )
        for name in CUTOFFS
    }


def _aggregate_at_cutoff(cutoff: Column) -> Column:
    purchased_at = col(PURCHASED_AT)
    amount = col("payment_value")
    before_cutoff = purchased_at < cutoff
    first_day = F.min(truncate_to_date(PURCHASED_AT))
    last_purchase = F.max(when(before_cutoff, purchased_at))
    return struct(
        count_if(before_cutoff).alias("past_orders"),
        total(when(before_cutoff, amount)).alias("past_spend"),
        elapsed_days(last_purchase, cutoff).alias("past_recency"),
        (count_distinct(when(before_cutoff, truncate_to_date(PURCHASED_AT))) - 1).alias(
            "repeats"
        ),
        datediff(last_purchase.cast("date"), first_day).alias("last"),
        datediff(cutoff.cast("date"), first_day).alias("age"),
        total(when(before_cutoff, amount)).cast("double").alias("spend"),
        total(when(~before_cutoff, amount)).alias("actual_spend"),
        (count_if(~before_cutoff) == 0).alias("churned"),
    )


def with_predictions(
    customers_df: DataFrame, params: lifetime.PopulationParams, mean_value: float
) -> DataFrame:
    """Add ``churn_probability`` (no order within the horizon) and ``predicted_spend``."""
    spend = lifetime.expected_purchases(
        HORIZON_DAYS
    ) * lifetime.expected_purchase_value(mean_value)
    return lifetime.with_population_params(customers_df, params).select(
        *customers_df.columns,
        (1 - lifetime.purchase_probability(HORIZON_DAYS)).alias("churn_probability"),
        spend.alias("predicted_spend"),
    )


def churn_figures(tested: DataFrame) -> DataFrame:
    """Return one row of churn calibration and ROC AUC metrics, with a recency-only baseline."""
    outcomes_df = tested.selectExpr(
        "double(churned) AS label",
        "churn_probability",
        "double(past_recency) AS past_recency",
    )
    has_both_classes = outcomes_df.agg(F.min("label") != F.max("label")).first()[0]

    def compute_auc(score_col: str) -> Column:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        return lit(evaluator.evaluate(outcomes_df) if has_both_classes else None).cast(
            "double"
        )

    return outcomes_df.agg(
        count("*").alias("people"),
        avg("label").alias("churned_share"),
        avg("churn_probability").alias("mean_probability"),
        compute_auc("churn_probability").alias("area_under_roc"),
        compute_auc("past_recency").alias("recency_area_under_roc"),
    )


def spend_figures(tested: DataFrame) -> DataFrame:
    """Return one row with actual and predicted total spend and the per-customer MAE."""
    return tested.agg(
        count("*").alias("people"),
        F.sum("actual_spend").cast("double").alias("actual_total"),
        F.sum("predicted_spend").alias("predicted_total"),
        avg(expr("abs(predicted_spend - actual_spend)")).alias("mean_absolute_error"),
    )
