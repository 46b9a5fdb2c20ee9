"""Tables maintained monthly: the order fact, historical scores and the segment history."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, RFM_COLUMNS
from patronage.functions.dates import truncate_to_date
from patronage.jobs.store import KeyedTable, Store
from patronage.plans.history import (
    AS_OF,
    MonthlyScores,
    advance_intervals,
    as_of,
    roll_back_intervals,
    build_segment_intervals,
)
from patronage.sources import folders
from patronage.sources.scratch import materialize, scratch_scope
from patronage.sources.tables import ORDER_FACT, RFM, read_table, write_table

MONTH = "order_month"
UNDATED = "unknown"

SEGMENT_HISTORY = KeyedTable("segment_history", (CUSTOMER_UNIQUE_ID, "valid_from"))

# Commit metadata key for the merged months' input fingerprints, and an empty month's fingerprint.
_BASES, _NOBODY = "bases", "nobody"


def _month_label() -> Column:
    return coalesce(
        truncate_to_date(PURCHASED_AT).cast("string").substr(1, 7), lit(UNDATED)
    )


def write_fact_by_month(fact: DataFrame, path: str) -> int:
    """Write the fact table partitioned by purchase month (``2024-03``) and return the row count.

    Rebalancing keeps file sizes even when the data is skewed across months.
    """
    df = ORDER_FACT.stored_form(fact).withColumn(MONTH, _month_label())
    return write_table(df.hint("rebalance", MONTH), path, partition_by=[MONTH])


def overwrite_month(fact: DataFrame, path: str, month: str) -> int:
    """Overwrite only the partition for ``month`` with its rows from ``fact``, if any."""
    month_df = ORDER_FACT.stored_form(fact).where(_month_label() == month)
    return write_table(month_df.hint("rebalance"), f"{path}/{MONTH}={month}")


def compact_month(spark: SparkSession, path: str, month: str) -> int:
    """Compact one month's partition into evenly sized files."""
    with scratch_scope():
        month_df = materialize(
            read_fact_by_month(spark, path).where(col(MONTH) == month)
        )
        return write_table(
            month_df.hint("rebalance"),
            path,
            partition_by=[MONTH],
            keep_other_partitions=True,
        )


def read_fact_by_month(
    spark: SparkSession, path: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read the fact rows from ``start`` to ``end``, inclusive, using partition pruning."""
    df = read_table(spark, path, f"{ORDER_FACT.schema}, {MONTH} string")
    month = col(MONTH)
    day = truncate_to_date(PURCHASED_AT)
    if start:
        df = df.where(
            (month >= start.isoformat()[:7]) & (month != UNDATED) & (day >= start)
        )
    if end:
        df = df.where((month <= end.isoformat()[:7]) & (day <= end))
    return df


def list_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of a partition column, parsed from the table's folder names."""
    prefix = f"{column}="
    names = folders.list_folder(spark, path)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


@scratch_scope()
def backfill_scores(
    fact: DataFrame, path: str, redo: Collection[date] = ()
) -> list[date]:
    """Backfill month-end scores that are missing, stale due to late-arriving data or in ``redo``.

    Each partition is moved into place only once complete, then marked with its input fingerprint.
    Rerunning therefore resumes an interrupted run, and writes nothing if the fact is unchanged.
    A month with no remaining customers is truncated. Returns the month ends written.
    """
    spark = fact.sparkSession
    monthly = MonthlyScores(fact)
    stored_months = list(map(date.fromisoformat, list_partitions(spark, path, AS_OF)))
    fingerprints = dict.fromkeys(stored_months, _NOBODY) | monthly.bases
    marker_paths = {end: f"{path}/{AS_OF}={end}/_basis" for end in fingerprints}

    def is_up_to_date(end: date) -> bool:
        marker = marker_paths[end]
        return (
            folders.is_file(spark, marker)
            and folders.read_text_file(spark, marker) == fingerprints[end]
        )

    pending_months = sorted(
        end for end in fingerprints if end in redo or not is_up_to_date(end)
    )
    if pending_months or not stored_months:
        scores = RFM.stored_form(
            monthly.at(monthly.bases.keys() & pending_months), AS_OF
        )
        write_table(scores, path, partition_by=[AS_OF], keep_other_partitions=True)
        for end in pending_months:
            if fingerprints[end] == _NOBODY:
                write_table(scores.drop(AS_OF).limit(0), f"{path}/{AS_OF}={end}")
            folders.write_text_atomically(spark, marker_paths[end], fingerprints[end])
    return pending_months


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored month-end scores."""
    scores = read_table(spark, path, f"{RFM.schema}, {AS_OF} date").toDF(
        *RFM_COLUMNS, AS_OF
    )
    return scores.select(AS_OF, *RFM_COLUMNS)


def initialize_history(
    store: Store, scores: DataFrame, fingerprints: Mapping[date, str]
) -> None:
    """Rebuild the segment history from the ``scores`` for the month ends in ``fingerprints``."""
    with store.batch() as batch:
        batch.replace(
            SEGMENT_HISTORY, build_segment_intervals(scores.where(as_of(fingerprints)))
        )
        batch.notes[_BASES] = {
            end.isoformat(): value for end, value in fingerprints.items()
        }


def merge_month(
    store: Store, scores: DataFrame, month_end: date, fingerprint: str = ""
) -> bool:
    """Extend, close and open intervals for the next month end; return False if already merged."""
    if month_end.isoformat() <= max(store.notes[_BASES], default=""):
        return False
    with store.batch() as batch:
        current = batch.read(SEGMENT_HISTORY).where("is_current")
        snapshot = scores.where(as_of([month_end]))
        batch.upsert(SEGMENT_HISTORY, advance_intervals(current, snapshot))
        batch.notes[_BASES] = store.notes[_BASES] | {month_end.isoformat(): fingerprint}
    return True


def roll_back_history(store: Store, month_ends: Sequence[date]) -> None:
    """Roll the segment history back so it covers only its earliest months, ``month_ends``."""
    with store.batch() as batch:
        intervals = roll_back_intervals(batch.read(SEGMENT_HISTORY), month_ends)
        batch.upsert(SEGMENT_HISTORY, intervals, removed=isnull("snapshots"))
        batch.notes[_BASES] = dict(
            sorted(store.notes[_BASES].items())[: len(month_ends)]
        )


@scratch_scope()
def update_history(store: Store, fact: DataFrame) -> DataFrame:
    """Update the segment history through the last month in ``fact`` and return it.

    Rolls back to before the earliest month affected by late-arriving data, then merges the
    remaining months in order. If no month is reusable, all but the last are rebuilt in one batch.
    """
    monthly = MonthlyScores(fact)
    merged = store.notes.get(_BASES, {})
    unchanged = [
        end
        for end, fingerprint in monthly.bases.items()
        if merged.get(end.isoformat()) == fingerprint
    ]
    pending = [end for end in monthly.bases if end not in unchanged]
    if 0 < len(unchanged) < len(merged):
        roll_back_history(store, unchanged)
    if pending or (not unchanged and (merged or not store.has(SEGMENT_HISTORY))):
        scores = materialize(
            monthly.at(pending).select(AS_OF, CUSTOMER_UNIQUE_ID, "segment")
        )
        if not unchanged:
            initialize_history(
                store, scores, {end: monthly.bases[end] for end in pending[:-1]}
            )
        for month_end in pending:
            merge_month(store, scores, month_end, monthly.bases[month_end])
    return store.read(SEGMENT_HISTORY)
