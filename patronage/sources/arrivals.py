"""Split feeds into chronological batches of whole load dates and detect late-arriving rows."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, md5, row_number, struct, to_json

from patronage.columns import LOAD_DATE, INGEST_SEQ


class ClosedDateError(ValueError):
    """Raised when rows arrive for a load date that was already processed as complete."""


def rows_per_day(feeds: Iterable[DataFrame]) -> dict[date, int]:
    """Count rows per load date across all feeds."""
    load_dates_df = reduce(
        lambda acc, df: acc.union(df), (feed.select(LOAD_DATE) for feed in feeds)
    )
    return dict(load_dates_df.groupBy(LOAD_DATE).count().collect())


def batch_end_dates(load_dates: Iterable[date], num_batches: int) -> list[date]:
    """Split load dates evenly into batches and return the batch end dates in ascending order.

    If there are fewer load dates than ``num_batches``, the first batches are empty.
    """
    dates = sorted(load_dates) or [date(1970, 1, 1)]
    while len(dates) < num_batches:
        dates.insert(0, dates[0] - timedelta(1))
    return [dates[len(dates) * (i + 1) // num_batches - 1] for i in range(num_batches)]


def loaded_between(df: DataFrame, after: date | None, through: date) -> DataFrame:
    """Filter to load dates between ``after`` (exclusive, optional) and ``through`` (inclusive)."""
    filtered_df = df.where(col(LOAD_DATE) <= through)
    return filtered_df.where(col(LOAD_DATE) > after) if after else filtered_df


def count_row_hashes(df: DataFrame, load_dates: Collection[date]) -> DataFrame:
    """Count occurrences (``copies``) of each row hash (``content``) for the given load dates."""
    filtered_df = df.where(col(LOAD_DATE).isin(*load_dates))
    return filtered_df.groupBy(_row_hash(df)).agg(count("*").alias("copies"))


def find_late_rows(
    df: DataFrame, load_dates: Collection[date], hash_counts_df: DataFrame
) -> DataFrame:
    """Return rows for the given load dates that arrived after the ``count_row_hashes`` snapshot."""
    sort_column = f"row.{INGEST_SEQ if INGEST_SEQ in df.columns else LOAD_DATE}"
    return (
        df.where(col(LOAD_DATE).isin(*load_dates))
        .select(struct("*").alias("row"), _row_hash(df))
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy("content").orderBy(sort_column)),
        )
        .join(hash_counts_df, "content", "left")
        .where("copy > coalesce(copies, 0)")
        .select("row.*")
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash each row, excluding the ingest sequence because new files can shift it."""
    hash_columns = (f"`{name}`" for name in sorted(df.columns) if name != INGEST_SEQ)
    return md5(to_json(struct(*hash_columns))).alias("content")
