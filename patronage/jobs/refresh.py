"""Full refresh of the published tables: three staging tables, the order fact and the RFM scores.

Every table is overwritten, never appended to, because one new order can move the snapshot time and
the quartiles, and therefore any customer's segment. An interrupted job can safely be rerun.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import timestamp_literal
from patronage.functions.money import total
from patronage.plans import cleaning, fact, lines, rfm
from patronage.session import run_concurrently
from patronage.sources.feeds import FEEDS, Source, read_feeds
from patronage.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from patronage.sources.tables import (
    CUSTOMERS_CLEAN,
    ITEMS_AGG,
    ORDER_FACT,
    PAYMENTS_AGG,
    RFM,
    store,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringReport:
    """Row counts for a scoring run: fact rows read and customers written."""

    orders_read: int
    people_written: int


def refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    *,
    save_fact: bool = True,
    score: bool = True,
    file_format: str = "parquet",
    multi_line: bool = False,
) -> dict[str, int]:
    """Build the tables from the four raw feeds and return the row count of each one written.

    The staging tables are always written, then read back and joined to build the fact table. Scores
    always come from this run's fact table, even when it is not saved.
    """
    customers, orders, payments, items = read_feeds(
        spark, source, *FEEDS, multi_line=multi_line
    )
    staging = {
        PAYMENTS_AGG: cleaning.payment_totals(payments),
        CUSTOMERS_CLEAN: cleaning.clean_customers(customers),
        ITEMS_AGG: cleaning.item_totals(items),
    }
    writes = {
        table.name: partial(table.write, df, table.path_in(output_dir), file_format)
        for table, df in staging.items()
    }
    counts = run_concurrently(spark, writes)

    staged_dfs = [table.read(spark, table.path_in(output_dir)) for table in staging]
    order_fact = fact.assemble_fact(cleaning.delivered_orders(orders), *staged_dfs)
    if save_fact:
        fact_path = ORDER_FACT.path_in(output_dir)
        counts[ORDER_FACT.name] = ORDER_FACT.write(order_fact, fact_path, file_format)
        order_fact = ORDER_FACT.read(spark, fact_path)
    if score:
        counts[RFM.name] = _score(
            order_fact, RFM.path_in(output_dir), file_format
        ).people_written
    return counts


def score_stored_fact(
    spark: SparkSession, fact_path: str, rfm_path: str, file_format: str = "parquet"
) -> ScoringReport:
    """Score the customers in a stored order fact and overwrite the table at ``rfm_path``."""
    return _score(ORDER_FACT.read(spark, fact_path), rfm_path, file_format)


@scratch_scope()
def score_approximately(order_fact: DataFrame, output_dir: str) -> DataFrame:
    """Score using approximate quartiles, write the cut points and scores, and return the scores.

    Only customers ranked within 0.05% of a quartile can score differently than with exact ones.
    """
    rfm_values = rfm.rfm_values(order_fact)
    cut_points = store(
        rfm.approximate_cut_points(rfm_values), f"{output_dir}/cut_points"
    )
    RFM.write(
        rfm.score(rfm_values, rfm.collect_cut_points(cut_points)),
        RFM.path_in(output_dir),
    )
    return RFM.read(order_fact.sparkSession, RFM.path_in(output_dir))


@scratch_scope()
def store_line_fact(order_fact: DataFrame, items: DataFrame, path: str) -> DataFrame:
    """Overwrite the line fact at ``path``, reconcile it with order payments, and return it."""
    orders = materialize(lines.deduplicate_orders(order_fact))
    line_fact = store(lines.line_fact(orders, items), path)
    if unbalanced := lines.unbalanced_orders(line_fact, orders).take(3):
        raise ArithmeticError(
            f"Lines in {path} do not add up to their payment: {unbalanced}"
        )
    return line_fact


@scratch_scope()
def _score(order_fact: DataFrame, path: str, file_format: str) -> ScoringReport:
    totals, metrics = materialize_with_metrics(
        rfm.person_totals(order_fact),
        latest=F.max("last_purchase"),
        rows=total("frequency"),
    )
    rfm_values = rfm.rfm_values_at(
        totals, rfm.snapshot_after(timestamp_literal(metrics["latest"]))
    )
    report = ScoringReport(
        metrics["rows"], RFM.write(rfm.score(rfm_values), path, file_format)
    )
    log.info(
        "Scored %d people from %d orders", report.people_written, report.orders_read
    )
    return report
