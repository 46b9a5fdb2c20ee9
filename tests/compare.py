"""Compare query results with their reference SQL, or with each other."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, DataFrameWriter

from patronage.queries import sql

INPUT_TABLES = (
    "raw_customers",
    "raw_orders",
    "raw_payments",
    "raw_order_items",
    "csv_exports",
    "report_filters",
)

# Queries that produce the same result as another by a different code path, e.g. via stored files.
EQUIVALENT_QUERIES = {
    "order_fact_etl": "order_fact",
    "stream_order_fact": "order_fact_incremental",
    "rfm_scoring": "rfm_segments",
    "stream_rfm_segments": "rfm_segments",
    "export_orders": "order_slice",
    "export_customers": "customer_slice",
}
EXACT_QUERIES = sorted([*sql.names(), *EQUIVALENT_QUERIES])

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


@cache
def run_sql(name: str, data_dir: Path) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query's reference SQL in DuckDB and return its (name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.sql(sql.build_statement(EQUIVALENT_QUERIES.get(name, name)))
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def run_sql_as_pandas(name: str, data_dir: Path) -> pd.DataFrame:
    """Run a query's reference SQL and return the result as a pandas DataFrame."""
    schema, rows = run_sql(name, data_dir)
    return to_pandas(schema, rows)


def to_pandas(schema: list[tuple[str, str]], rows: list[tuple]) -> pd.DataFrame:
    pdf = pd.DataFrame(rows, columns=[name for name, _ in schema])
    pandas_types = {
        "timestamp_ntz": "datetime64[us]",
        "date": "datetime64[us]",
        "double": "float64",
    }
    return pdf.astype(
        {name: pandas_types[dtype] for name, dtype in schema if dtype in pandas_types}
    )


def assert_matches_sql(result: DataFrame, name: str, data_dir: Path) -> None:
    expected_schema, expected_rows = run_sql(name, data_dir)
    assert result.dtypes == expected_schema
    assert_same_rows(result, expected_rows)


def collect_sorted_rows(data) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples, sorted with nulls first."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for doubles."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def watching_writes(inspect: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``inspect`` on every DataFrame written in the block, including scratch tables."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        inspect(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", patched_init):
        yield
