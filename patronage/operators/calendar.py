"""Daily and monthly date spines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, date_add

from patronage.functions.dates import date_literal


def build_date_spine(
    spark: SparkSession, name: str, first: date | None, last: date | None
) -> DataFrame:
    """Return one row per day from ``first`` to ``last`` inclusive, or no rows if they are None."""
    num_days = (last - first).days + 1 if first else 0
    day = date_add(date_literal(first), col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(day.alias(name))


def build_month_spine(
    spark: SparkSession, name: str, first: date | None, last: date | None
) -> DataFrame:
    """Return one row per month from ``first`` to ``last``, which must be month starts or None."""
    num_months = (
        (last.year - first.year) * 12 + last.month - first.month + 1 if first else 0
    )
    month = add_months(date_literal(first), col("id").cast("int"))
    return spark.range(num_months, numPartitions=1).select(month.alias(name))
