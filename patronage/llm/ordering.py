"""Partition a corpus into contiguous id ranges balanced by text size.

Spark's built-in range partitioning balances row counts using a random sample. These ranges balance
bytes and are deterministic, so processing that depends on document order is reproducible.

Documents are ordered by id, nulls first, and then by text checksum. Rows with the same id may span
several ranges, so a placeholder id shared by much of the corpus does not cause skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lpad,
    octet_length,
)

from patronage.llm.columns import checksum, doc_id, to_utf8
from patronage.operators.ranking import add_running_totals
from patronage.sources.scratch import scratch_scope

RANGE_BYTES = 4 * 2**20
# The range size grows as needed to stay within this count, capping the boundary array at 24 MB.
MAX_RANGES = 2**20
# Per-row overhead added to the text size, so empty documents also count towards the range size.
ROW_BYTES = 16

_KEY_TYPE = "S24"


def document_order() -> list[Column | str]:
    """Return the sort columns for documents within a range."""
    return ["doc_id", checksum(), "text"]


@dataclass(frozen=True)
class IdRanges:
    """Ranges numbered from 0 in id order, each defined by its maximum key."""

    last_keys: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, range_bytes: int = RANGE_BYTES) -> "IdRanges":
        """Compute range boundaries for ``docs``, shuffling only ids, checksums and sizes."""
        sizes = docs.groupBy(_key()).agg(
            F.sum(octet_length(to_utf8()) + ROW_BYTES).alias("size")
        )
        with scratch_scope():
            running_totals = add_running_totals(
                sizes, [], ["key"], {"filled": col("size")}
            )
            range_size = f"greatest({range_bytes}, filled_total DIV {MAX_RANGES} + 1)"
            bounds = running_totals.groupBy(
                expr(f"(filled - size) DIV {range_size}")
            ).agg(F.max("key").alias("last"))
            return cls(
                np.sort(
                    bounds.select("last").toArrow()["last"].to_numpy().astype(_KEY_TYPE)
                )
            )

    @property
    def count(self) -> int:
        return max(1, len(self.last_keys))

    def locate(self) -> Column:
        """Return a struct of each document's ``range`` and whether it ``is_last`` in that range."""
        last_keys = self.last_keys

        @arrow_udf("range int, is_last boolean")
        def locate(batch: pa.Array) -> pa.Array:
            keys = batch.to_numpy(zero_copy_only=False).astype(_KEY_TYPE)
            range_ids = np.searchsorted(last_keys, keys)
            is_last = np.searchsorted(last_keys, keys, "right") > range_ids
            fields = [range_ids.astype(np.int32), is_last]
            return pa.StructArray.from_arrays(fields, ["range", "is_last"])

        return locate(_key())

    def deal(self, rows: DataFrame, range_col: str) -> DataFrame:
        """Repartition by ``range_col``, assigning ranges round-robin for less skew than hashing."""
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return rows.repartitionById(min(self.count, shuffle_partitions), range_col)


def _key() -> Column:
    """Encode the id and checksum as a hex key that sorts in document order."""
    unsigned_id = lpad(F.hex(doc_id().bitwiseXOR(-(2**63))), 16, "0")
    key_parts = coalesce(unsigned_id, lit("-")), lpad(F.hex(checksum()), 8, "0")
    return concat(*key_parts).alias("key")
