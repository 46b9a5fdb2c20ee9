"""Apply report filters to the order fact table and to scored customers.

Filters are compiled into predicates, so one scan evaluates many of them without a join to the
filter table. They only select customers: RFM values, scores and segments remain lifetime metrics.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, col, explode, lit, when

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, RFM_COLUMNS
from patronage.functions.dates import date_literal, truncate_to_date
from patronage.functions.labels import all_matching_labels, state_label
from patronage.operators.frames import union_all
from patronage.plans import rfm
from patronage.sources.filters import ReportFilter, SavedFilters

_ACTIVITY = "activity"

Pages = Sequence[Sequence[ReportFilter]]


def order_predicate(
    report_filter: ReportFilter, order_date: Column, state: Column
) -> Column:
    """Build a predicate for the filter's date range and states. Null order dates never match."""
    predicates = [
        (
            order_date >= date_literal(report_filter.start_date)
            if report_filter.start_date
            else order_date.isNotNull()
        )
    ]
    if report_filter.end_date:
        predicates.append(order_date <= date_literal(report_filter.end_date))
    if report_filter.states:
        predicates.append(state.isin(*report_filter.states))
    return reduce(operator.and_, predicates)


def segment_predicate(report_filter: ReportFilter) -> Column:
    """Build a predicate that matches customers in the filter's segments."""
    return (
        lit(True)
        if report_filter.segments is None
        else col("segment").isin(*report_filter.segments)
    )


def order_slice(fact: DataFrame, report_filter: ReportFilter) -> DataFrame:
    """Return the fact rows matching one filter, with ``order_date`` added."""
    order_date = truncate_to_date(PURCHASED_AT)
    return fact.where(
        order_predicate(report_filter, order_date, state_label())
    ).withColumn("order_date", order_date)


def order_slices(df: DataFrame, saved_filters: SavedFilters) -> DataFrame:
    """Return each row once per matching filter. Requires ``order_date`` and state columns."""
    order_date = col("order_date")
    state = state_label()
    return union_all(
        _explode_by_filter(
            df, {f.filter_id: order_predicate(f, order_date, state) for f in page}
        )
        for page in saved_filters.pages()
    )


def with_order_date(fact: DataFrame) -> DataFrame:
    """Add the purchase date as ``order_date``."""
    return fact.withColumn("order_date", truncate_to_date(PURCHASED_AT))


def segment_slices(scored: DataFrame, saved_filters: SavedFilters) -> DataFrame:
    """Return each scored customer once per filter matching their segment, ignoring order criteria."""
    return union_all(
        _explode_by_filter(scored, {f.filter_id: segment_predicate(f) for f in page})
        for page in saved_filters.pages()
    )


def customer_slices(
    fact: DataFrame, scored: DataFrame, saved_filters: SavedFilters
) -> DataFrame:
    """Return each scored customer once per filter matching their segment and any of their orders."""
    pages = list(saved_filters.pages())
    return _build_audiences(
        scored.join(
            fact.groupBy(CUSTOMER_UNIQUE_ID).agg(_activity_bitmasks(pages)),
            CUSTOMER_UNIQUE_ID,
        ),
        pages,
    )


def score_and_slice(fact: DataFrame, saved_filters: SavedFilters) -> DataFrame:
    """Compute RFM scores and ``customer_slices`` together, sharing one shuffle by customer."""
    pages = list(saved_filters.pages())
    return _build_audiences(
        rfm.score(rfm.rfm_values(fact, extra=[_activity_bitmasks(pages)])), pages
    )


def _activity_bitmasks(pages: Pages) -> Column:
    """Build an aggregate with one bitmask per page and one bit per filter, set if any order matches."""
    order_date = truncate_to_date(PURCHASED_AT)
    state = state_label()

    def build_bitmask(page: Sequence[ReportFilter]) -> Column:
        bits = [
            when(
                order_predicate(report_filter, order_date, state), 1 << bit_index
            ).otherwise(0)
            for bit_index, report_filter in enumerate(page)
        ]
        return bit_or(sum(bits, lit(0).cast("bigint")))

    return array(*map(build_bitmask, pages)).alias(_ACTIVITY)


def _build_audiences(customers: DataFrame, pages: Pages) -> DataFrame:
    masks = col(_ACTIVITY)
    predicates = {
        report_filter.filter_id: (masks[page_index].bitwiseAND(1 << bit_index) != 0)
        & segment_predicate(report_filter)
        for page_index, page in enumerate(pages)
        for bit_index, report_filter in enumerate(page)
    }
    return _explode_by_filter(customers, predicates).select("filter_id", *RFM_COLUMNS)


def _explode_by_filter(df: DataFrame, predicates: dict[int, Column]) -> DataFrame:
    matching_filter_ids = all_matching_labels(predicates).cast("array<bigint>")
    return df.select(explode(matching_filter_ids).alias("filter_id"), "*")
