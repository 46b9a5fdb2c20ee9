"""Exact monetary arithmetic. Amounts remain decimals until the final output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide
from pyspark.sql.types import DecimalType

# Types for totals. They leave precision headroom because Spark reduces the scale when it
# compares or unions a 38-digit decimal with one that has a larger scale.
MONEY_TYPE = "decimal(28,4)"
CENTS_TYPE = "decimal(26,2)"


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return bround(amount, 2).cast(CENTS_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null on division by zero.

    Decimal division would keep only six decimal places.
    """
    return try_divide(_to_double(numerator), _to_double(denominator))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the final step before output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: _to_double(name) for name in decimal_columns})


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
