"""Read and write tables stored as directories of Parquet files or CSV files with headers."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from patronage.functions.money import CENTS_TYPE, MONEY_TYPE
from patronage.session import run_concurrently
from patronage.sources import folders

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet")

# These options round-trip whitespace, quotes, line breaks and microseconds. Multiline CSV files
# are not splittable, so the writer caps the number of records per file.
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": 2_000_000,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}


class MissingTableError(FileNotFoundError):
    """Raised when a required feed or stored table cannot be found."""


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    options: Mapping[str, object] | None = None,
) -> int:
    """Overwrite the table at ``path``, or only the partitions in ``df``; return the row count."""
    _check_safe_to_overwrite(df.sparkSession, path)
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.save(
        path,
        format=file_format,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
        **{**_WRITE_OPTIONS[file_format], **(options or {})},
    )
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds data but is not a table, so a mistyped path does not get wiped."""
    is_table = folders.contains(spark, path, "{_SUCCESS,_temporary,part-*,*=*}")
    if not is_table and (
        folders.is_file(spark, path) or folders.contains(spark, path, "[!.]*")
    ):
        raise FileExistsError(
            f"{path} holds something other than a table and is not replaced"
        )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read ``write_table`` output with an explicit schema, so numeric-looking IDs stay strings."""
    return spark.read.load(
        path, format=file_format, schema=schema, **_READ_OPTIONS[file_format]
    )


def store(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    write_table(df, path, file_format, partition_by)
    return read_table(df.sparkSession, path, df.schema, file_format).select(df.columns)


def store_all(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Call ``store`` on several tables concurrently, each under its name in ``output_dir``."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = {
        name: partial(store, df, f"{output_dir}/{name}") for name, df in tables.items()
    }
    return run_concurrently(spark, write_tasks)


def detect_format(spark: SparkSession, path: str) -> str | None:
    """Return the format of a file or directory, or None if it is missing or partially written."""
    contains = partial(folders.contains, spark, path)
    if not folders.is_file(spark, path) and (
        contains("_temporary") or not contains("[!_.]*")
    ):
        return None
    return (
        "csv"
        if path.endswith((".csv", ".csv.gz")) or contains("*.{csv,csv.gz}")
        else "parquet"
    )


@dataclass(frozen=True, eq=False)
class Table:
    """An output table published by a refresh.

    ``columns`` maps stored column names to their types. DataFrames use the lowercase names.
    """

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path_in(self, base_dir: str) -> str:
        return f"{base_dir}/{self.name}"

    def stored_form(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select ``extra_columns``, then the table's columns cast and renamed to its schema."""
        casts = [
            f"CAST({name.lower()} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*extra_columns, *casts)

    def write(self, df: DataFrame, path: str, file_format: str = "parquet") -> int:
        return write_table(self.stored_form(df), path, file_format)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        file_format = detect_format(spark, path)
        if file_format is None:
            raise MissingTableError(
                f"No complete {self.name} table at {path}; run a refresh first"
            )
        return read_table(spark, path, self.schema, file_format).toDF(
            *map(str.lower, self.columns)
        )


CUSTOMERS_CLEAN = Table(
    "customers_clean",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_state": "string",
    },
)
PAYMENTS_AGG = Table(
    "payments_agg", {"order_id": "string", "payment_value": MONEY_TYPE}
)
ITEMS_AGG = Table(
    "items_agg",
    {"order_id": "string", "total_price": MONEY_TYPE, "total_freight": MONEY_TYPE},
)
ORDER_FACT = Table(
    "orders_rfm",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "payment_value": MONEY_TYPE,
        "customer_unique_id": "string",
        "customer_state": "string",
        "total_price": MONEY_TYPE,
        "total_freight": MONEY_TYPE,
    },
)
RFM = Table(
    "rfm",
    {
        "customer_unique_id": "string",
        "Recency": "bigint",
        "Frequency": "bigint",
        "Monetary": CENTS_TYPE,
        "R_Score": "int",
        "F_Score": "int",
        "M_Score": "int",
        "RFM_Score": "string",
        "Segment": "string",
    },
)
PUBLISHED_TABLES = (CUSTOMERS_CLEAN, PAYMENTS_AGG, ITEMS_AGG, ORDER_FACT, RFM)
