"""Data governance queries for pre-publish audits and data retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patronage.columns import CUSTOMER_UNIQUE_ID, INGEST_SEQ
from patronage.jobs import erasure, publishing
from patronage.jobs.store import Store
from patronage.operators.skew import skew_join
from patronage.plans import rfm, rfm_variants
from patronage.plans.fact import order_fact
from patronage.queries.inputs import SCORING_FEEDS
from patronage.sources.feeds import read_feeds
from patronage.sources.scratch import output_folder, scratch_scope
from patronage.sources.tables import RFM


def audited_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish current scores only if drift is within limits, and return the seven check results.

    If nothing is published yet, first publish a baseline from the data loaded as of 30 days ago.
    """
    feeds = read_feeds(spark, data_dir, *SCORING_FEEDS)
    store = Store(spark, f"{output_folder(spark, output_dir)}/audited_rfm")
    with scratch_scope():
        if not store.has(publishing.LIVE):
            publishing.publish_unchecked(
                store, rfm_variants.score_as_of_earlier_load(*feeds)
            )
        publishing.publish_if_stable(store, rfm.rfm_table(order_fact(*feeds)))
    live_customer_count = lit(store.read(publishing.LIVE).count()).cast("bigint")
    return store.read(publishing.AUDIT).withColumn("live_people", live_customer_count)


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase customers inactive for over 540 days from stored copies of the data.

    Returns the remaining customer rows with their segments.
    """
    personal_data = erasure.PersonalData(
        spark, f"{output_folder(spark, output_dir)}/personal_data"
    )
    personal_data.copy_from(data_dir)
    personal_data.erase_inactive()
    customers_df = personal_data.read(erasure.CUSTOMERS_TABLE)
    rfm_df = personal_data.read(RFM.name)
    segments_df = rfm_df.select(CUSTOMER_UNIQUE_ID, col("segment").alias("segment"))
    joined_df = skew_join(
        customers_df, segments_df, CUSTOMER_UNIQUE_ID, "left", spread_by=INGEST_SEQ
    )
    return joined_df.select(*customers_df.columns, "segment")
