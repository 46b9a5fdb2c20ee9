"""Saved dashboard filters that restrict a report by segment, state and purchase date."""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEMA = (
    "filter_id bigint, segments array<string>, states array<string>, "
    "start_date date, end_date date, top_n int"
)

# Number of filters evaluated per scan of the orders. Each uses one bit of a 64-bit mask.
PAGE_SIZE = 60


@dataclass(frozen=True)
class ReportFilter:
    """Filter criteria for one report. None means no restriction, and both dates are inclusive.

    An empty ``states`` matches every state, but an empty ``segments`` matches no customers.
    """

    filter_id: int = 0
    segments: Sequence[str] | None = None
    states: Sequence[str] | None = None
    start_date: date | None = None
    end_date: date | None = None
    top_n: int | None = None


class SavedFilters:
    """A table of filters, collected in pages small enough to compile into a query plan."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SavedFilters":
        return cls(spark.read.schema(SCHEMA).parquet(path))

    @classmethod
    def of(cls, spark: SparkSession, *filters: ReportFilter) -> "SavedFilters":
        return cls(
            spark.createDataFrame(
                [astuple(report_filter) for report_filter in filters], SCHEMA
            )
        )

    def pages(self) -> Iterator[list[ReportFilter]]:
        """Yield pages of filters in ascending ID order. An empty table yields one empty page."""
        page = self._first_page
        yield page
        while len(page) == PAGE_SIZE:
            page = _collect_page(
                self.table.where(col("filter_id") > page[-1].filter_id)
            )
            if page:
                yield page

    @cached_property
    def _first_page(self) -> list[ReportFilter]:
        return _collect_page(self.table)


def _collect_page(df: DataFrame) -> list[ReportFilter]:
    return [
        ReportFilter(**row.asDict()) for row in df.orderBy("filter_id").take(PAGE_SIZE)
    ]
