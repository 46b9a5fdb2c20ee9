"""Eight-byte surrogate keys that replace long ids in rows that are shuffled repeatedly."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when, xxhash64

from patronage.operators.skew import skew_join
from patronage.sources.scratch import ZSTD_OPTIONS, materialize

_ID = "_id"


@dataclass(frozen=True)
class ShortKeys:
    """The distinct ``ids`` of a ``column``, and a ``seed`` that hashes them without collisions."""

    column: str
    ids: DataFrame
    seed: int

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "ShortKeys":
        """Build keys for the ids in ``rows``, checking for hash collisions so results stay exact."""
        ids_df = materialize(
            rows.select(column).dropna().distinct(), options=ZSTD_OPTIONS
        )
        seed = 0
        while (
            not ids_df.groupBy(_hashed(column, seed))
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            seed += 1
        return cls(column, ids_df, seed)

    def key(self, column: str) -> Column:
        """Return the surrogate key for ``column``, whose values must be null or in ``ids``."""
        return when(isnotnull(column), _hashed(column, self.seed))

    def shorten(self, rows: DataFrame) -> DataFrame:
        """Replace ids with surrogate keys, without a join."""
        return rows.withColumn(self.column, self.key(self.column))

    def restore(self, rows: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Replace surrogate keys with the original ids. Pass ``spread_by`` if keys may be skewed."""
        mapping_df = self.shorten(self.ids.withColumn(_ID, col(self.column)))
        if spread_by:
            joined_df = skew_join(rows, mapping_df, self.column, spread_by=spread_by)
        else:
            joined_df = rows.join(mapping_df, self.column)
        return joined_df.withColumn(self.column, col(_ID)).select(rows.columns)


def _hashed(column: str, seed: int) -> Column:
    return xxhash64(lit(seed), column)
