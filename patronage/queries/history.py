"""Queries that track customer segments over time."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.money import cast_decimals_to_double
from patronage.jobs import monthly
from patronage.jobs.store import Store
from patronage.plans import history, rfm_variants
from patronage.queries.inputs import SCORING_FEEDS, load_fact
from patronage.sources.feeds import read_feeds
from patronage.sources.scratch import output_folder
from patronage.sources.tables import store


def rfm_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill month-end snapshots of every customer's RFM scores.

    Existing months are rewritten only if late-arriving rows have changed them.
    """
    path = f"{output_folder(spark, output_dir)}/rfm_by_month"
    monthly.backfill_scores(load_fact(spark, data_dir), path)
    return cast_decimals_to_double(monthly.read_backfill(spark, path))


def segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the history of each customer's segments and their validity periods (SCD Type 2)."""
    history_store = Store(spark, f"{output_folder(spark, output_dir)}/segment_history")
    return monthly.update_history(history_store, load_fact(spark, data_dir))


def segment_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customers added, removed or reassigned in the last 30 days, to sync marketing tools."""
    changes_df = rfm_variants.segment_changes(
        *read_feeds(spark, data_dir, *SCORING_FEEDS)
    )
    return store(changes_df, f"{output_folder(spark, output_dir)}/segment_changes")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions for each pair of segments between consecutive month ends."""
    return history.segment_migration(history.MonthlyScores(load_fact(spark, data_dir)))


def segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project current customers' segment sizes over twelve months using past transition rates."""
    return history.segment_projection(history.MonthlyScores(load_fact(spark, data_dir)))
