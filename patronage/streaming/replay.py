"""Backfill a streaming job's tables by replaying historical data through it."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.store import Store
from patronage.session import run_concurrently
from patronage.sources import folders
from patronage.sources.arrivals import (
    batch_end_dates,
    loaded_between,
    rows_per_day,
    find_late_rows,
    count_row_hashes,
)
from patronage.sources.scratch import ZSTD_OPTIONS
from patronage.sources.sizes import input_bytes
from patronage.sources.tables import detect_format, write_table
from patronage.streaming.runtime import Stream

# AQE cannot repartition streaming state, so derive the partition count from the backfill size.
BYTES_PER_PARTITION = 32 * 2**20
MAX_PARTITIONS = 20_000


def land(rows: DataFrame, path: str, through: date) -> None:
    """Copy ``rows`` to the landing folder for load dates not yet landed, up to ``through``."""
    landed_folders = _list_landed_folders(rows.sparkSession, path)
    last_landed_date = max(landed_folders.values(), default=None)
    if not last_landed_date or last_landed_date < through:
        write_table(
            loaded_between(rows, last_landed_date, through),
            f"{path}/{through}",
            options=ZSTD_OPTIONS,
        )


def land_late_rows(rows: DataFrame, path: str) -> None:
    """Copy late-arriving rows for load dates that have already been landed.

    Only dates whose row count has increased are compared row by row.
    """
    landed_folders = _list_landed_folders(rows.sparkSession, path)
    if not landed_folders:
        return
    landed_df = rows.sparkSession.read.parquet(
        *(f"{path}/{name}" for name in landed_folders)
    )
    last_landed_date = max(landed_folders.values())
    landed_counts = rows_per_day([landed_df])
    source_counts = rows_per_day([loaded_between(rows, None, last_landed_date)])
    if stale_dates := [
        day for day, count in source_counts.items() if count > landed_counts.get(day, 0)
    ]:
        late_df = find_late_rows(
            rows, stale_dates, count_row_hashes(landed_df, stale_dates)
        )
        write_table(
            late_df,
            f"{path}/{last_landed_date}_{len(landed_folders)}",
            options=ZSTD_OPTIONS,
        )


def _list_landed_folders(spark: SparkSession, path: str) -> dict[str, date]:
    """Map each fully written folder to the last load date it covers."""
    names = [
        name
        for name in folders.list_folder(spark, path)
        if detect_format(spark, f"{path}/{name}")
    ]
    return {name: date.fromisoformat(name.partition("_")[0]) for name in names}


def replay_batches(
    job_factory: Callable[[], Stream],
    tables: Mapping[str, DataFrame],
    landing_dir: str,
    path: str,
    num_batches: int = 3,
) -> Store:
    """Land ``tables`` unchanged in load date order, running the streaming job after each batch.

    The job is created after the first files have landed so that it can inspect their columns. Its
    query terminates and restarts from its checkpoint for each batch, as a scheduled run would.
    """
    spark = next(iter(tables.values())).sparkSession
    job = None
    total_bytes = sum(map(input_bytes, tables.values()))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_PARTITION
    )
    for name, df in tables.items():
        land_late_rows(df, f"{landing_dir}/{name}")
    for end_date in batch_end_dates(rows_per_day(tables.values()), num_batches):
        landing_tasks = {
            name: partial(land, df, f"{landing_dir}/{name}", end_date)
            for name, df in tables.items()
        }
        run_concurrently(spark, landing_tasks)
        job = job or job_factory()
        job.start(
            path, partitions=min(num_partitions, MAX_PARTITIONS)
        ).awaitTermination()
    return Store(spark, path)
