"""Measure drift between a newly scored table and an earlier baseline."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct

from patronage.columns import METRICS, CUSTOMER_UNIQUE_ID
from patronage.functions.money import total
from patronage.operators.frames import union_all
from patronage.operators.ranking import add_running_totals


def compute_drift_metrics(old: DataFrame, new: DataFrame) -> dict[str, Fraction | None]:
    """Compute seven exact drift metrics between two scored tables.

    ``people`` and ``revenue`` are unsigned relative changes. ``people_lost`` is the share of old
    customers missing from ``new``, and ``segment_moves`` is the share of retained customers who
    changed segment. Each RFM metric maps to the Kolmogorov-Smirnov distance between its old and new
    distributions. A result is None if its denominator is zero.
    """
    before, after = (
        table.select(CUSTOMER_UNIQUE_ID, struct("monetary", "segment").alias(name))
        for name, table in {"old": old, "new": new}.items()
    )
    old_count, new_count, old_revenue, new_revenue, retained_count, segment_changes = (
        before.join(after, CUSTOMER_UNIQUE_ID, "full")
        .agg(
            count("old"),
            count("new"),
            total("old.monetary"),
            total("new.monetary"),
            count_if(isnotnull("old") & isnotnull("new")),
            count_if(col("old.segment") != col("new.segment")),
        )
        .first()
    )
    ratios = {
        "people": (new_count - old_count, old_count),
        "revenue": (Fraction(new_revenue) - Fraction(old_revenue), old_revenue),
        "people_lost": (old_count - retained_count, old_count),
        "segment_moves": (segment_changes, retained_count),
        **dict.fromkeys(METRICS, (0, 0)),
        **{
            metric: (gap, scale)
            for metric, gap, scale in _max_cdf_gaps(old, new).collect()
        },
    }
    return {
        name: abs(Fraction(numerator) / Fraction(denominator)) if denominator else None
        for name, (numerator, denominator) in ratios.items()
    }


def _max_cdf_gaps(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each metric's maximum gap between empirical CDFs as a numerator and denominator."""
    counts = (
        union_all(
            [old.withColumn("is_old", lit(True)), new.withColumn("is_old", lit(False))]
        )
        .unpivot("is_old", list(METRICS), "metric", "value")
        .dropna()
        .groupBy("metric", "value")
        .agg(
            count_if("is_old").alias("in_old"), count_if(~col("is_old")).alias("in_new")
        )
    )
    sums = {"old": col("in_old"), "new": col("in_new")}
    old_total, new_total = (col(f"{name}_total").cast("decimal(19,0)") for name in sums)
    gap = F.abs(col("old") * new_total - col("new") * old_total)
    cumulative = add_running_totals(counts, ["metric"], ["value"], sums)
    return cumulative.groupBy("metric").agg(F.max(gap), F.max(old_total * new_total))
