"""Parse raw feed strings into typed values. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, expr, lit, when

# Null markers written by spreadsheets and export tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace plus the four ASCII separators. Excludes the zero-width space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

AMOUNT_TYPE = "decimal(18,4)"

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_TIMESTAMP_PATTERN = (
    r"^\s*(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\s*\z"
)
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_AMOUNT_PATTERN = rf"^\s*{_NUMBER_PATTERN}\s*\z"
_SCIENTIFIC_AMOUNT_PATTERN = rf"^\s*{_NUMBER_PATTERN}[eE][+-]?\d+\s*\z"


def read_text(name: str) -> Column:
    """Cast a column to string without trimming, replacing ``MISSING_TOKENS`` with null."""
    cast_sql = f"CAST(`{name}` AS STRING)"
    return expr(
        f"CASE WHEN {cast_sql} NOT IN ({_MISSING_TOKENS_SQL}) THEN {cast_sql} END"
    )


def strip_whitespace(name: str) -> Column:
    """Cast a column to string and strip surrounding whitespace; ``trim`` only removes spaces."""
    return btrim(col(name).cast("string"), lit(WHITESPACE_CHARS))


def read_time(name: str) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time of day as ``timestamp_ntz``.

    The format is validated first because a plain cast also accepts ``2024`` or a time zone suffix.
    """
    text = col(name)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def read_amount(name: str) -> Column:
    """Parse a decimal with magnitude below 10^14, rounded half up to four decimal places.

    Unlike doubles, decimals sum to the same total regardless of partitioning.
    """
    text = col(name)
    amount = text.try_cast(AMOUNT_TYPE)
    # Rounding a decimal like 1e-999999999 would expand all its digits.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-5
    return when(text.rlike(_PLAIN_AMOUNT_PATTERN), amount).when(
        text.rlike(_SCIENTIFIC_AMOUNT_PATTERN), when(is_near_zero, 0).otherwise(amount)
    )


def read_integer(name: str) -> Column:
    """Parse an integer, such as a line number or installment count."""
    return col(name).try_cast("int")
