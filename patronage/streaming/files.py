"""Validate and load CSV files continuously, each exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from patronage.columns import LOAD_DATE
from patronage.jobs import incremental, ingest
from patronage.jobs.store import Batch, KeyedTable, Store
from patronage.operators.frames import union_all
from patronage.plans.fact import ITEM_TOTALS
from patronage.session import run_concurrently
from patronage.sources import csv_files
from patronage.sources.feeds import FEEDS
from patronage.streaming.runtime import Stream

FILE_LOG = KeyedTable("files")


def continuous_ingest(files: DataFrame) -> Stream:
    """Append valid lines to a typed table per feed, quarantine the rest, and log every file.

    Each micro-batch commits all seven tables atomically, so a file is never partially loaded.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        split_df = csv_files.split_files(batch_df)
        tables = ingest.route_lines(split_df) | {
            FILE_LOG.name: csv_files.file_statuses(split_df)
        }
        append_tasks = {
            name: partial(batch.upsert, KeyedTable(name), df)
            for name, df in tables.items()
        }
        run_concurrently(batch.spark, append_tasks)

    return Stream(files, process_batch)


def continuous_refresh(files: DataFrame) -> Stream:
    """Update the order fact table and customer RFM scores from files of any feed, in any order.

    Also tracks each customer's total price, total freight and ``assumed_orders``: orders treated
    as delivered only because their source file had no status column.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        tables = ingest.route_lines(csv_files.split_files(batch_df))

        def refresh() -> None:
            feeds = ingest.build_feeds(tables)
            changes = incremental.merge_fact(
                batch, *feeds, extra=[ingest.ASSUMED_ORDERS]
            )
            incremental.update_totals_and_scores(
                batch, changes, sums=[*ITEM_TOTALS, ingest.ASSUMED_ORDERS]
            )

        quarantine_tasks = {
            name: partial(batch.upsert, KeyedTable(name), tables[name])
            for name in (ingest.QUARANTINED_FILES, ingest.QUARANTINED_LINES)
        }
        run_concurrently(batch.spark, {"refresh": refresh, **quarantine_tasks})

    return Stream(files, process_batch)


def ingest_summary(store: Store) -> DataFrame:
    """Count received files, stored rows and quarantined lines per feed and load date."""
    tagged_dfs = [
        store.read(FILE_LOG).withColumn("file", lit(True)),
        store.read(KeyedTable(ingest.QUARANTINED_LINES)).selectExpr(
            "feed", LOAD_DATE, "true AS bad"
        ),
        *(
            store.read(KeyedTable(feed.name)).select(
                lit(feed.name).alias("feed"), LOAD_DATE, lit(True).alias("good")
            )
            for feed in FEEDS
        ),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("feed", LOAD_DATE)
        .agg(
            count("file").alias("files"),
            count_if(col("status") == "accepted").alias("accepted_files"),
            count_if(col("status") == "rejected").alias("rejected_files"),
            count("good").alias("stored_rows"),
            count("bad").alias("quarantined_lines"),
        )
    )
