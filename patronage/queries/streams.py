"""Replay a data directory's historical data through the streaming jobs.

Rows are split into three batches by load date, and the job restarts from its checkpoint for each.
Rerunning a query with the same ``output_dir`` resumes with the rows loaded since the last run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.columns import RFM_COLUMNS
from patronage.functions.money import cast_decimals_to_double
from patronage.jobs.incremental import FACT, RFM_SCORES
from patronage.jobs.store import Store
from patronage.sources.scratch import output_folder
from patronage.streaming import files, orders, payments
from patronage.streaming.jobs import JOBS
from patronage.streaming.replay import replay_batches


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and ingest outlet files as they arrive, and return a summary by feed and day."""
    return files.ingest_summary(_replay("csv_ingest", spark, data_dir, output_dir))


def stream_csv_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the order fact table and customer segments from outlet files for all four feeds."""
    store = _replay("csv_refresh", spark, data_dir, output_dir)
    return cast_decimals_to_double(store.read(RFM_SCORES).drop("last_purchase"))


def stream_payment_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each order's payment total as payments and refunds arrive."""
    store = _replay("payment_totals", spark, data_dir, output_dir)
    return cast_decimals_to_double(store.read(payments.TOTALS))


def stream_duplicate_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts for duplicate payments, which inflate revenue."""
    store = _replay("duplicate_payments", spark, data_dir, output_dir)
    return cast_decimals_to_double(store.read(payments.DUPLICATE_ALERTS))


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts for delivered orders that have no payment a week after they were loaded."""
    return _replay("unpaid_orders", spark, data_dir, output_dir).read(
        payments.UNPAID_ALERTS
    )


def stream_order_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order and payment streams into a continuously updated order fact table."""
    return cast_decimals_to_double(
        _replay("order_fact", spark, data_dir, output_dir).read(FACT)
    )


def stream_daily_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily orders and revenue per state, correcting past days for late-arriving rows."""
    store = _replay("daily_trend", spark, data_dir, output_dir)
    return cast_decimals_to_double(store.read(orders.DAILY_TREND))


def stream_rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's RFM scores and segment as orders arrive."""
    store = _replay("rfm_segments", spark, data_dir, output_dir)
    return cast_decimals_to_double(store.read(RFM_SCORES).select(*RFM_COLUMNS))


def stream_activity_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each customer's purchases into sessions that close after 90 days of inactivity."""
    return cast_decimals_to_double(
        orders.read_spells(_replay("activity_spells", spark, data_dir, output_dir))
    )


def _replay(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    job = JOBS[name]
    job_dir = f"{output_folder(spark, output_dir)}/streams/{name}"
    open_stream = partial(job.open, spark, f"{job_dir}/landing", data_dir)
    return replay_batches(
        open_stream,
        job.history(spark, data_dir),
        f"{job_dir}/landing",
        f"{job_dir}/tables",
    )
