"""Helpers for reading document columns and adding results without affecting other columns."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8


def to_utf8(text_col: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as an empty string."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit("")).cast(
        "binary"
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def checksum() -> Column:
    """Return the CRC-32 of the text, used to distinguish and order documents that share an id."""
    return crc32(to_utf8())


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_positional_names(
    df: DataFrame, **extra_cols: Column
) -> tuple[DataFrame, list[str]]:
    """Add ``extra_cols`` and rename the existing columns by position to avoid name collisions.

    Return the DataFrame and the positional names.
    """
    names = [f"_{i}" for i in range(len(df.columns))]
    return df.select("*", *extra_cols.values()).toDF(*names, *extra_cols), names
