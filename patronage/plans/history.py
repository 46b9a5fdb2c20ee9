"""Month-end snapshots of scores and segments, and customer transitions between segments."""

import hashlib
from collections.abc import Collection, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.dates import date_literal, truncate_to_date
from patronage.functions.money import safe_divide, round_to_cents
from patronage.functions.scoring import NO_SEGMENT, SEGMENTS
from patronage.operators.frames import literal_dataframe
from patronage.plans import rfm
from patronage.plans.fact import filter_dated, filter_identified
from patronage.sources.scratch import materialize

AS_OF = "as_of_date"
PROJECTED_MONTHS = 12


def as_of(month_ends: Collection[date]) -> Column:
    """Return a predicate matching rows whose as-of date is in ``month_ends``."""
    return col(AS_OF).isin(*map(date_literal, month_ends))


class MonthlyScores:
    """Scores for every month with a purchase, computed in a single pass over the fact table.

    The fact table is aggregated to one row per customer and active month. Running sums over those
    rows give each customer's cumulative totals, which carry forward until their next active month.
    Each window therefore sees at most one row per customer and month, regardless of order volume.

    ``bases`` maps each month end with scored customers to a digest of the inputs to its scores.
    The digest changes when late-arriving data lands in that month or an earlier one.
    """

    def __init__(self, fact: DataFrame):
        month_end = last_day(truncate_to_date(PURCHASED_AT)).alias(AS_OF)
        self._totals = materialize(rfm.person_totals(filter_dated(fact), month_end))
        row_hash = xxhash64(
            CUSTOMER_UNIQUE_ID,
            "last_purchase",
            "frequency",
            col("spend").cast("string"),
        )
        monthly_stats = self._totals.groupBy(AS_OF).agg(
            F.max("last_purchase"), count(CUSTOMER_UNIQUE_ID), bit_xor(row_hash)
        )
        self._latest_purchase = {}
        self.bases = {}
        running_hash = hashlib.sha256()
        for end, latest, customer_count, checksum in sorted(monthly_stats.collect()):
            self._latest_purchase[end] = latest
            running_hash.update(f"{customer_count} {checksum};".encode())
            if customer_count or self.bases:
                self.bases[end] = running_hash.hexdigest()
        self.month_ends: list[date] = list(self._latest_purchase)

    def at(self, month_ends: Collection[date] | None = None) -> DataFrame:
        """Score each customer at ``month_ends`` (default: all), from their first purchase on."""
        # Index only months that have data, so an outlier date cannot add centuries of empty months.
        months = literal_dataframe(
            self._totals.sparkSession,
            [
                (index, end, self._latest_purchase[end])
                for index, end in enumerate(self.month_ends)
            ],
            f"place int, {AS_OF} date, latest_purchase string",
        )
        requested_months = self.month_ends if month_ends is None else month_ends
        first_index = min(map(self.month_ends.index, requested_months), default=0)

        customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("place")
        running_totals = materialize(
            filter_identified(self._totals)
            .join(broadcast(months), AS_OF)
            .select(
                CUSTOMER_UNIQUE_ID,
                greatest("place", lit(first_index)).alias("from_place"),
                lead("place", default=len(self.month_ends))
                .over(customer_window)
                .alias("next_place"),
                F.max("last_purchase").over(customer_window).alias("last_purchase"),
                F.sum("frequency").over(customer_window).alias("frequency"),
                round_to_cents(F.sum("spend").over(customer_window)).alias("monetary"),
            )
            .where("from_place < next_place")
        )
        snapshot = rfm.snapshot_after(col("latest_purchase").cast("timestamp_ntz"))
        rfm_values = (
            running_totals.withColumn(
                "place", expr("explode(sequence(from_place, next_place - 1))")
            )
            .join(broadcast(months.where(as_of(requested_months))), "place")
            .withColumn("recency", rfm.recency_at(snapshot))
        )
        return rfm.score_within_group(rfm_values, AS_OF)


def _with_previous_segment(scores: DataFrame) -> DataFrame:
    previous = lag("segment", default=NO_SEGMENT).over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(AS_OF)
    )
    return scores.select(
        CUSTOMER_UNIQUE_ID, AS_OF, "segment", previous.alias("from_segment")
    )


def build_segment_intervals(scores: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals of each customer's monthly segment; ``valid_to`` is exclusive."""
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(AS_OF)
    month_count = count("*").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    months_left = month_count - row_number().over(customer_window) + 1
    snapshot_count = col("months_left") - lead("months_left", default=0).over(
        customer_window
    )
    valid_to = lead(AS_OF).over(customer_window)
    return (
        _with_previous_segment(scores)
        .withColumn("months_left", months_left)
        .where("segment != from_segment")
        .select(
            CUSTOMER_UNIQUE_ID,
            col(AS_OF).alias("valid_from"),
            valid_to.alias("valid_to"),
            "segment",
            snapshot_count.alias("snapshots"),
            valid_to.isNull().alias("is_current"),
        )
    )


def advance_intervals(current_intervals: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the intervals that the next monthly ``snapshot`` extends, closes or opens.

    ``current_intervals`` holds each customer's open interval. Intervals of customers missing from
    the snapshot are left unchanged and are not returned.
    """
    joined = snapshot.selectExpr(CUSTOMER_UNIQUE_ID, AS_OF, "segment AS now").join(
        current_intervals, CUSTOMER_UNIQUE_ID, "left"
    )
    is_unchanged = col("segment").eqNullSafe(col("now"))
    updated_interval = struct(
        "valid_from",
        when(~is_unchanged, col(AS_OF)).alias("valid_to"),
        "segment",
        (col("snapshots") + is_unchanged.cast("int")).alias("snapshots"),
        is_unchanged.alias("is_current"),
    )
    new_interval = struct(
        when(~is_unchanged, col(AS_OF)).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        col("now").alias("segment"),
        lit(1).cast("bigint").alias("snapshots"),
        lit(True).alias("is_current"),
    )
    return joined.select(
        CUSTOMER_UNIQUE_ID, inline(array(updated_interval, new_interval))
    ).dropna(subset=["valid_from"])


def roll_back_intervals(intervals: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Truncate and reopen intervals extending past ``month_ends``.

    Intervals that start after the last month end get null ``snapshots``.
    """
    start_position = array_position(
        array(*map(date_literal, month_ends)), col("valid_from")
    )
    ends_after_cutoff = col("is_current") | (
        col("valid_to") > date_literal(month_ends[-1])
    )
    return intervals.where(ends_after_cutoff).withColumns(
        {
            "valid_to": date_literal(None),
            "snapshots": when(start_position > 0, len(month_ends) - start_position + 1),
            "is_current": lit(True),
        }
    )


def segment_migration(monthly_scores: MonthlyScores) -> DataFrame:
    """Return customer counts and shares per month and segment transition, including no change."""
    from_segment_window = Window.partitionBy(AS_OF, "from_segment")
    return (
        _with_previous_segment(monthly_scores.at())
        .where(as_of(monthly_scores.month_ends[1:]))
        .groupBy(AS_OF, "from_segment", col("segment").alias("to_segment"))
        .agg(count("*").alias("people"))
        .withColumn(
            "share", safe_divide("people", F.sum("people").over(from_segment_window))
        )
    )


def segment_projection(
    monthly_scores: MonthlyScores, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Project segment sizes for current customers from historical monthly transition rates.

    Spark aggregates the history to a count per segment pair; the resulting 6x6 Markov transition
    matrix is applied on the driver.
    """
    scores = monthly_scores.at()
    is_latest_month = as_of(monthly_scores.month_ends[-1:])
    pair_counts = (
        _with_previous_segment(scores)
        .groupBy("from_segment", "segment")
        .agg(count("*"), count_if(is_latest_month))
    )
    transitions = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    sizes = np.zeros(len(SEGMENTS))
    for from_segment, to_segment, total_count, latest_count in pair_counts.collect():
        sizes[SEGMENTS.index(to_segment)] += latest_count
        if from_segment != NO_SEGMENT:
            transitions[SEGMENTS.index(from_segment), SEGMENTS.index(to_segment)] = (
                total_count
            )
    # Treat a segment with no observed outgoing or self-transitions as an absorbing state.
    transitions += np.diag(transitions.sum(axis=1) == 0)
    rates = transitions / transitions.sum(axis=1, keepdims=True)

    rows = [
        (months_ahead, segment, float(expected_size))
        for months_ahead in range(months + 1)
        for segment, expected_size in zip(
            SEGMENTS, sizes @ np.linalg.matrix_power(rates, months_ahead)
        )
    ]
    return literal_dataframe(
        scores.sparkSession,
        rows,
        "months_ahead int, segment string, expected_people double",
    )
