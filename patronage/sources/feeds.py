"""Schemas, type conversion and readers for the shop's four raw feeds."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, to_date

from patronage.columns import (
    LOAD_DATE,
    ORDER_TIMESTAMP_COLUMNS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    INGEST_SEQ,
    STATE,
)
from patronage.functions import parsing
from patronage.session import run_concurrently
from patronage.sources.tables import MissingTableError, detect_format

TEXT = "string"
INTEGER = "int"
TIME = "timestamp_ntz"
AMOUNT = parsing.AMOUNT_TYPE
_READERS = {
    TEXT: parsing.read_text,
    INTEGER: parsing.read_integer,
    TIME: parsing.read_time,
    AMOUNT: parsing.read_amount,
}

# A directory containing the feeds under their table names, or a mapping of feed name to path.
Source = str | Mapping[str, str]


class MissingColumnError(ValueError):
    """Raised when a feed is missing a required column."""


@dataclass(frozen=True, eq=False)
class Feed:
    """The expected schema of a feed. Inputs may have extra columns and any column order.

    The ``required`` columns must be present; if ``only_with`` is set, this applies only to inputs
    with that column. ``ordered`` marks feeds where row order in the source files matters.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...]
    only_with: str | None = None
    ordered: bool = False

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    def check(self, header: Collection[str]) -> None:
        """Raise ``MissingColumnError`` unless ``header`` has all required columns."""
        if self.only_with and self.only_with not in header:
            return
        if missing := [name for name in self.required if name not in header]:
            raise MissingColumnError(
                f"The {self.name} feed lacks the columns {', '.join(missing)}"
            )

    def value(self, df: DataFrame, name: str) -> Column:
        """Convert a column to its declared type, parsing strings. A missing column becomes null."""
        target_type = self.columns[name]
        source_type = dict(df.dtypes).get(name)
        if source_type is None:
            return lit(None).cast(target_type)
        return (
            _READERS[target_type](name)
            if TEXT in (target_type, source_type)
            else col(name).try_cast(target_type)
        )

    def typed(self, df: DataFrame, *names: str) -> DataFrame:
        """Select ``names``, converting feed columns to their types and passing others through."""
        return df.select(
            [
                self.value(df, name).alias(name) if name in self.columns else name
                for name in names
            ]
        )

    def whole(self, df: DataFrame) -> DataFrame:
        """Select the ingest sequence (if ordered), all typed feed columns and the load date."""
        return self.typed(
            df, *([INGEST_SEQ] if self.ordered else []), *self.columns, LOAD_DATE
        )

    def widened(self, df: DataFrame) -> DataFrame:
        """Add a null string column for each optional column missing from ``df``."""
        missing = [name for name in self.columns if name not in df.columns]
        return df.withColumns({name: lit(None).cast(TEXT) for name in missing})


CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": TEXT,
        CUSTOMER_UNIQUE_ID: TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        STATE: TEXT,
    },
    required=("customer_id", CUSTOMER_UNIQUE_ID, STATE),
    ordered=True,
)
ORDERS = Feed(
    "orders",
    dict.fromkeys(("order_id", "customer_id", "order_status"), TEXT)
    | dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIME),
    required=("order_id", "customer_id", PURCHASED_AT),
    ordered=True,
)
PAYMENTS = Feed(
    "payments",
    {
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": AMOUNT,
    },
    required=("order_id", "payment_value"),
)
ITEMS = Feed(
    "order_items",
    {
        "order_id": TEXT,
        "line_number": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "price": AMOUNT,
        "freight_value": AMOUNT,
    },
    required=("order_id",),
    only_with="price",
)
FEEDS = (CUSTOMERS, ORDERS, PAYMENTS, ITEMS)


def read_feed(
    spark: SparkSession, source: Source, feed: Feed, multi_line: bool = False
) -> DataFrame:
    """Read a feed from Parquet or from CSV files with headers, without converting types.

    In a source directory, orders are read from ``raw_orders.parquet``, ``raw_orders.csv`` or
    ``raw_orders``, each a file or a directory. If missing, ``ingest_seq`` is derived from the file
    path and row position, and ``load_date`` from the file's modification time.

    ``multi_line`` allows line breaks in quoted CSV fields, but limits reads to one task per file.
    """
    path, file_format = locate(spark, source, feed)
    if file_format == "csv":
        df = spark.read.csv(
            path, header=True, escape='"', enforceSchema=False, multiLine=multi_line
        )
    else:
        df = spark.read.parquet(path)
    feed.check(df.columns)

    derived_columns = {}
    if feed.ordered and INGEST_SEQ not in df.columns:
        # monotonically_increasing_id alone is not enough: Spark reads file splits largest first.
        derived_columns[INGEST_SEQ] = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("row"),
        )
    if LOAD_DATE not in df.columns:
        derived_columns[LOAD_DATE] = to_date("_metadata.file_modification_time")
    return df.withColumns(derived_columns) if derived_columns else df


def read_feeds(
    spark: SparkSession, source: Source, *feeds: Feed, multi_line: bool = False
) -> list[DataFrame]:
    """Read several feeds concurrently and validate their required columns."""
    read_tasks = {
        feed.name: partial(read_feed, spark, source, feed, multi_line) for feed in feeds
    }
    return list(run_concurrently(spark, read_tasks).values())


def locate(spark: SparkSession, source: Source, feed: Feed) -> tuple[str, str]:
    """Resolve a feed's path and file format."""
    if isinstance(source, Mapping):
        candidates = [source[feed.name]] if feed.name in source else []
    else:
        candidates = [
            f"{source}/{feed.table}{suffix}" for suffix in (".parquet", ".csv", "")
        ]
    for path in candidates:
        if file_format := detect_format(spark, path):
            return path, file_format
    raise MissingTableError(
        f"The {feed.name} feed was not found; looked for {candidates}"
    )
