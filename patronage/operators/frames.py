"""Small helpers for shaping DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit, when
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Return a generator column for a few constant rows, sent to Spark as one JSON literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows], default=str
    )
    return inline(from_json(lit(rows_json), ArrayType(struct_type)))


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small table in the query plan; ``createDataFrame`` would start Python workers."""
    return spark.range(1, numPartitions=1).select(literal_rows(rows, schema))


def left_join_fill_zero(spine_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left join ``spine_df`` to ``metrics_df`` on all spine columns and fill numeric nulls with 0."""
    return spine_df.join(metrics_df, spine_df.columns, "left").fillna(0)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for expensive derived columns.

    Spark pushes a regular filter below the projection and recomputes a derived column for every
    reference to it. Exploding a one-element or null array filters in place instead.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
