"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A result that several steps need is written here as Parquet. Unlike cached blocks it outlives any
executor, later steps read only the columns they use, and Spark plans joins with its true size.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from patronage.session import run_concurrently
from patronage.sources.folders import TemporaryFolder

# Parquet options for tables that consist mostly of random IDs, which Snappy cannot compress.
ZSTD_OPTIONS = {"compression": "zstd"}

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patronage-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a new output path that is not cleaned up."""
    return output_dir or f"{shared_folder(spark)}/patronage-output-{uuid4().hex}"


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    The files are deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    path = _new_path(df.sparkSession)
    df.write.options(**(options or {})).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_by_key(df: DataFrame, key: str) -> DataFrame:
    """Materialize rows already grouped by ``key`` as a bucketed table to avoid join shuffles.

    Spark only supports bucketing for catalog tables. The table is dropped at once; its files remain.
    """
    spark = df.sparkSession
    table_name = f"patronage_scratch_{uuid4().hex}"
    writer = df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    try:
        writer.saveAsTable(
            table_name, format="parquet", path=_new_path(spark), **ZSTD_OPTIONS
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _new_path(spark: SparkSession) -> str:
    folder = TemporaryFolder(spark, shared_folder(spark), "patronage-scratch")
    if (temp_folders := _scoped_folders.get()) is not None:
        temp_folders.append(folder)
    return f"{folder.path}/rows"


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    write_tasks = {i: partial(materialize, df) for i, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, write_tasks).values())


def materialize_with_metrics(
    df: DataFrame, options: Mapping[str, object] | None = None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        materialize(df.observe(observation, *metric_exprs), options=options),
        observation.get,
    )


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scope's materialized tables on exit, limiting disk usage in long-running jobs.

    Yields a ``materialize`` function for results that must outlive the scope. Can also decorate a
    function whose results are stored elsewhere.
    """
    temp_folders: list[TemporaryFolder] = []
    outer_context = copy_context()
    token = _scoped_folders.set(temp_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            folder.remove()
