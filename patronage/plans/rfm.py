"""Recency, frequency and monetary value (RFM) per customer, scored against population quartiles.

The fact table is scanned once. Per-customer totals are materialized to scratch storage, and the
snapshot time, quartiles and scores are all derived from that much smaller table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from patronage.columns import METRICS, CUSTOMER_UNIQUE_ID, PURCHASED_AT, RFM_COLUMNS
from patronage.functions import scoring
from patronage.functions.dates import days, elapsed_days, timestamp_literal
from patronage.functions.labels import first_matching_label
from patronage.functions.money import round_to_cents, total
from patronage.operators.frames import literal_dataframe
from patronage.operators.quantiles import approximate_quantiles, exact_quantiles
from patronage.operators.skew import skew_join
from patronage.plans.fact import filter_identified
from patronage.sources.scratch import (
    ZSTD_OPTIONS,
    materialize,
    materialize_with_metrics,
)

QUARTILES = {"q25": 25, "q50": 50, "q75": 75}

# Maps each metric to its three quartile cut points.
CutPoints = Mapping[str, Sequence[Column]]


def person_totals(
    fact: DataFrame, *by: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate latest purchase, order count and unrounded spend per customer and ``by`` group.

    Orders with a null customer ID keep their own row because they also affect the snapshot time.
    """
    return fact.groupBy(*by, CUSTOMER_UNIQUE_ID).agg(
        F.max(PURCHASED_AT).alias("last_purchase"),
        count("*").alias("frequency"),
        total("payment_value").alias("spend"),
        *extra,
    )


def combined_totals() -> list[Column]:
    """Return the aggregate expressions that roll up multiple ``person_totals`` rows into one."""
    return [
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("spend").alias("spend"),
    ]


def snapshot_after(latest_purchase: Column) -> Column:
    """Return the reference time for recency, derived from the data rather than the system clock."""
    return latest_purchase + days(1)


def with_snapshot(
    rows: DataFrame, timestamp_col: str = "last_purchase"
) -> tuple[DataFrame, Column]:
    """Materialize ``rows`` and compute the snapshot time from ``timestamp_col`` in the same pass."""
    materialized, observed_metrics = materialize_with_metrics(
        rows, ZSTD_OPTIONS, latest=F.max(timestamp_col)
    )
    return materialized, snapshot_after(timestamp_literal(observed_metrics["latest"]))


def recency_at(snapshot: Column) -> Column:
    """Return the number of whole days from a customer's last purchase to ``snapshot``."""
    return elapsed_days(col("last_purchase"), snapshot)


def rfm_values_at(totals: DataFrame, snapshot: Column) -> DataFrame:
    """Keep identified customers and add ``recency`` in whole days and ``monetary`` rounded to cents."""
    return filter_identified(totals).withColumns(
        {"recency": recency_at(snapshot), "monetary": round_to_cents("spend")}
    )


def rfm_values(fact: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Return one row per customer with their RFM values and any ``extra`` order aggregates."""
    return rfm_values_at(*with_snapshot(person_totals(fact, extra=extra)))


def cut_points(values: DataFrame, *by: str) -> DataFrame:
    """Compute exact quartiles and the non-null count (``people``) per ``by`` group and metric."""
    # Pre-aggregate each metric in its native type to avoid casting most rows to wide decimals.
    metric = first_matching_label({name: col(name).isNotNull() for name in METRICS})
    counts = (
        values.groupingSets([[*by, name] for name in METRICS], *by, *METRICS)
        .count()
        .select(*by, metric.alias("metric"), coalesce(*METRICS).alias("value"), "count")
    )
    cuts = exact_quantiles(counts, "value", "count", [*by, "metric"], QUARTILES)
    return cuts.withColumnRenamed("n", "people")


def approximate_cut_points(values: DataFrame) -> DataFrame:
    """Approximate ``cut_points`` using one quantile sketch per metric."""
    unpivoted = values.unpivot([], list(METRICS), "metric", "value")
    cuts = approximate_quantiles(unpivoted, "value", ["metric"], QUARTILES)
    return cuts.withColumnRenamed("n", "people")


def fill_missing_metrics(cuts: DataFrame) -> DataFrame:
    """Add a zero-count row for each metric missing from ``cuts``."""
    metrics = literal_dataframe(cuts.sparkSession, zip(METRICS), "metric string")
    return metrics.join(cuts, "metric", "left").fillna(0, ["people"])


def collect_cut_points(cuts: DataFrame) -> CutPoints:
    """Collect the three rows of ungrouped ``cut_points`` as literals to avoid a join."""
    # The defaults are arbitrary: they only apply to metrics with no non-null values.
    points_by_metric = dict.fromkeys(METRICS, (0, 0, 0))
    points_by_metric |= {
        metric: points
        for metric, *points in cuts.select("metric", *QUARTILES).collect()
    }
    return {
        metric: [lit(point) for point in points]
        for metric, points in points_by_metric.items()
    }


def score(values: DataFrame, cuts: CutPoints | None = None) -> DataFrame:
    """Add RFM scores and segment. ``cuts`` defaults to the exact quartiles of ``values``."""
    cuts = cuts or collect_cut_points(cut_points(values))
    scores = {
        "r_score": scoring.recency_score(col("recency"), cuts["recency"]),
        "f_score": scoring.quartile(col("frequency"), cuts["frequency"]),
        "m_score": scoring.quartile(col("monetary"), cuts["monetary"]),
    }
    return with_code_and_segment(values.withColumns(scores))


def score_within_group(values: DataFrame, group_col: str) -> DataFrame:
    """Add RFM scores and segment using quartiles computed per ``group_col`` value."""
    quartiles = struct(*QUARTILES)
    cuts = materialize(
        cut_points(values, group_col)
        .groupBy(group_col)
        .agg(
            *(
                F.max(when(col("metric") == m, quartiles)).alias(f"{m}_cuts")
                for m in METRICS
            )
        )
    )
    cut_columns = {
        metric: [col(f"{metric}_cuts.{name}") for name in QUARTILES]
        for metric in METRICS
    }
    scored = score(
        skew_join(values, cuts, group_col, spread_by=CUSTOMER_UNIQUE_ID), cut_columns
    )
    return scored.select(group_col, *RFM_COLUMNS)


def rfm_table(fact: DataFrame) -> DataFrame:
    """Return the RFM values, scores and segment for each customer."""
    return score(rfm_values(fact)).select(*RFM_COLUMNS)


def segments_from_totals(totals: DataFrame) -> DataFrame:
    """Roll up finer-grained totals to the customer level and return each customer's segment."""
    lifetime_totals = totals.groupBy(CUSTOMER_UNIQUE_ID).agg(*combined_totals())
    return score(rfm_values_at(*with_snapshot(lifetime_totals))).select(
        CUSTOMER_UNIQUE_ID, "segment"
    )


def with_code_and_segment(scores: DataFrame) -> DataFrame:
    """Add ``rfm_score`` and ``segment``, derived from the R, F and M scores."""
    r = col("r_score")
    f = col("f_score")
    m = col("m_score")
    return scores.withColumns(
        {"rfm_score": scoring.score_code(r, f, m), "segment": scoring.segment(r, f, m)}
    )
