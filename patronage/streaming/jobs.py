"""Registry of streaming jobs and their required inputs."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from patronage.sources import csv_files
from patronage.sources.feeds import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    Feed,
    Source,
    read_feeds,
)
from patronage.streaming import files, orders, payments
from patronage.streaming.runtime import (
    Stream,
    read_feed_stream,
    get_landing_columns,
    read_landing_stream,
)


@dataclass(frozen=True)
class FeedJob:
    """A job that reads the ``complete`` feeds as static tables and its other feeds as streams."""

    define: Callable[..., Stream]
    feeds: tuple[Feed, ...]
    complete: tuple[Feed, ...] = ()

    @property
    def streamed(self) -> list[Feed]:
        return [feed for feed in self.feeds if feed not in self.complete]

    def open(
        self,
        spark: SparkSession,
        landing_dir: str,
        source: Source,
        excluded_columns: Collection[str] = (),
    ) -> Stream:
        """Build the job with streams from ``landing_dir`` and static feeds from ``source``.

        Each stream omits ``excluded_columns`` and any columns missing from its first landed file.
        """
        inputs = dict(zip(self.complete, read_feeds(spark, source, *self.complete)))
        for feed in self.streamed:
            landing_columns = (
                get_landing_columns(spark, f"{landing_dir}/{feed.table}")
                or feed.columns
            )
            missing_columns = {
                *excluded_columns,
                *(name for name in feed.columns if name not in landing_columns),
            }
            inputs[feed] = read_feed_stream(spark, landing_dir, feed, missing_columns)
        return self.define(*(inputs[feed] for feed in self.feeds))

    def history(self, spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
        """Read each stream's historical rows from ``source``, keyed by landing directory name."""
        history_dfs = read_feeds(spark, source, *self.streamed)
        return {feed.table: df for feed, df in zip(self.streamed, history_dfs)}


@dataclass(frozen=True)
class FileJob:
    """A job that streams the outlet stores' CSV files, with the same interface as ``FeedJob``."""

    define: Callable[[DataFrame], Stream]

    def open(
        self,
        spark: SparkSession,
        landing_dir: str,
        source: Source,
        excluded_columns: Collection[str] = (),
    ) -> Stream:
        stream_df = read_landing_stream(
            spark, f"{landing_dir}/{csv_files.TABLE}", csv_files.SCHEMA
        )
        return self.define(stream_df)

    def history(self, spark: SparkSession, source: str) -> Mapping[str, DataFrame]:
        return {csv_files.TABLE: csv_files.read_files(spark, source)}


def _order_stream_job(job_factory: Callable[..., Stream]) -> FeedJob:
    return FeedJob(
        job_factory, (CUSTOMERS, ORDERS, PAYMENTS), complete=(CUSTOMERS, PAYMENTS)
    )


JOBS = {
    "csv_ingest": FileJob(files.continuous_ingest),
    "csv_refresh": FileJob(files.continuous_refresh),
    "payment_totals": FeedJob(payments.running_totals, (PAYMENTS,)),
    "duplicate_payments": FeedJob(payments.duplicate_alerts, (PAYMENTS,)),
    "unpaid_orders": FeedJob(payments.unpaid_alerts, (ORDERS, PAYMENTS)),
    "order_fact": FeedJob(
        orders.live_fact,
        (CUSTOMERS, ORDERS, PAYMENTS, ITEMS),
        complete=(CUSTOMERS, ITEMS),
    ),
    "daily_trend": _order_stream_job(orders.daily_trend),
    "rfm_segments": _order_stream_job(orders.live_segments),
    "activity_spells": _order_stream_job(orders.activity_spells),
}
