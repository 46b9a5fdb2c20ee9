"""Keyed merge-on-read Parquet tables, updated in atomic batches.

Plain Parquet has no ``MERGE``, and with random keys every batch would touch every partition. So a
table is a *base* folder plus *deltas*: a batch writes only changed rows, which override the base on
read. A small commit file, written last, lists the active folders. An interrupted batch is therefore
invisible to readers, and a retry overwrites its uncommitted files.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from patronage.operators import lookup
from patronage.operators.frames import union_all
from patronage.sources import folders
from patronage.sources.scratch import ZSTD_OPTIONS, materialize, scratch_scope
from patronage.sources.sizes import keys_fit_broadcast
from patronage.sources.tables import MissingTableError, write_table

log = logging.getLogger(__name__)

# A keyed table with this many deltas is compacted into a new base.
MAX_DELTAS = 32

_BATCH = "_batch"
_REMOVED = "_removed"
_KEY = "_key"
# Whether a row's key is known to be in no earlier folder, and whether a merge returns the row.
_ADDED, _WANTED = "_added", "_wanted"


@dataclass(frozen=True)
class KeyedTable:
    """A table's name and primary key. A table without a key supports only append and overwrite.

    With ``null_keys``, key matching is null-safe, which adds a shuffle to lookups.
    """

    name: str
    key: tuple[str, ...] = ()
    null_keys: bool = False


@dataclass
class _Snapshot:
    """The tables under ``path`` as of batch ``number``.

    ``tables`` holds each table's schema, folders and count of rows that may supersede earlier ones.
    ``notes`` holds small metadata values committed with the data, such as the last load date.
    """

    spark: SparkSession
    path: str
    number: int
    tables: dict[str, dict]
    notes: dict

    def has(self, table: KeyedTable) -> bool:
        """Return whether any batch has written to ``table``."""
        return table.name in self.tables

    def read(self, table: KeyedTable, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the keys in ``keys_df``.

        ``keys_df`` has some or all of the key columns. An anti join drops superseded rows. It needs
        no shuffle while the updated keys fit in a broadcast, however many rows were inserted.
        """
        if not self.has(table):
            raise MissingTableError(f"No batch has written {table.name} in {self.path}")
        metadata = self.tables[table.name]
        folder_names = metadata["folders"]
        if not table.key or len(folder_names) == 1 or not _count_upsert_rows(metadata):
            return _drop_tombstones(self._scan(table, folder_names, keys_df))
        updates = self._scan(table, folder_names[1:]).where(f"{_ADDED} IS NOT TRUE")
        updates = updates.select(_join_key(table, table.key), _BATCH).toDF(
            "_newer_key", "_newer_batch"
        )
        if _count_upsert_rows(metadata) <= lookup.MAX_BROADCAST_KEYS:
            updates = broadcast(updates)
        is_superseded = expr(f"{_KEY} = _newer_key AND {_BATCH} < _newer_batch")
        older_df = self._scan(table, folder_names[:-1], keys_df).withColumn(
            _KEY, _join_key(table, table.key)
        )
        unchanged_df = older_df.join(updates, is_superseded, "left_anti").drop(_KEY)
        return _drop_tombstones(
            unchanged_df.unionByName(self._scan(table, folder_names[-1:], keys_df))
        )

    def _scan(
        self,
        table: KeyedTable,
        folder_names: Sequence[str],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(self.tables[table.name]["schema"])
        reader = self.spark.read.schema(schema.add(_ADDED, "boolean"))
        df = reader.parquet(
            *(f"{self.path}/{table.name}/{name}" for name in folder_names)
        )
        if keys_df is None:
            return df
        # A full key matches at most one row per folder, but a partial key may match any number.
        remaining_key_columns = [
            name for name in table.key if name not in keys_df.columns
        ]
        key = _join_key(table, keys_df.columns)
        matched_df = lookup.filter_by_keys(
            df.select("*", key), keys_df.select(key), remaining_key_columns
        )
        return matched_df.drop(_KEY)


class Batch(_Snapshot):
    """An uncommitted batch. It writes each table at most once and can read its own writes."""

    def __init__(self, snapshot: _Snapshot):
        tables = dict(snapshot.tables)
        notes = dict(snapshot.notes)
        super().__init__(
            snapshot.spark, snapshot.path, snapshot.number + 1, tables, notes
        )
        self.before = snapshot

    def upsert(
        self,
        table: KeyedTable,
        df: DataFrame,
        removed: Column | bool = False,
        added: str | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by key and return the written rows, read back from storage.

        Rows that satisfy the ``removed`` condition delete their key from the table instead.
        ``added`` names an extra column that is true only for keys that the table has never held.
        """
        delta_folder = f"changes-{self.number}"
        existing_folders = self.tables[table.name]["folders"] if self.has(table) else []
        self._write(table, df, [*existing_folders, delta_folder], removed, added)
        if table.key and len(existing_folders) >= MAX_DELTAS:
            self.replace(table, self.read(table))
        return _drop_tombstones(self._scan(table, [delta_folder]))

    def merge(
        self,
        table: KeyedTable,
        df: DataFrame,
        agg_exprs: Sequence[Column],
        also: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate ``df`` with the existing rows for its keys, then upsert and return the results.

        ``agg_exprs`` must reduce a key's rows to one with the same columns, ignoring all-null rows.
        Existing rows that match the key columns in ``also`` are included in the result, which
        avoids a second scan. ``df`` and ``also`` should be cheap to recompute.
        """
        join_columns = list(table.key) if also is None else also.columns

        def select_keys(source: DataFrame) -> DataFrame:
            return (
                source.select(join_columns)
                if also is None
                else also.union(source.select(join_columns))
            )

        full_scan_dfs, lookup_dfs = [], []
        if self.has(table):
            if can_broadcast := keys_fit_broadcast(select_keys(df)):
                # Materializing gives Spark the size statistics it needs to broadcast the keys.
                df = materialize(df.groupBy(*table.key).agg(*agg_exprs))
            if can_broadcast or len(join_columns) < len(table.key):
                lookup_dfs = [
                    self.read(table, select_keys(df)).withColumn(_ADDED, lit(False))
                ]
            else:
                # A lookup this large would shuffle the table too, so filter and merge in one groupBy.
                full_scan_dfs = [self.read(table).withColumn(_ADDED, lit(False))]
                lookup_dfs = [] if also is None else [also]
        requested_df = union_all([df.withColumn(_ADDED, lit(True)), *lookup_dfs])
        merged_df = (
            union_all([requested_df.withColumn(_WANTED, lit(True)), *full_scan_dfs])
            .groupBy(*table.key)
            .agg(
                *agg_exprs,
                bool_and(_ADDED).alias(_ADDED),
                bool_or(_WANTED).alias(_WANTED),
            )
            .where(f"{_WANTED} AND {_ADDED} IS NOT NULL")
        )
        return self.upsert(table, merged_df.drop(_WANTED), added=_ADDED)

    def replace(self, table: KeyedTable, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(table, df, [f"whole-{self.number}"], removed=False)

    def _write(
        self,
        table: KeyedTable,
        df: DataFrame,
        folder_names: list[str],
        removed: Column | bool,
        added: str | None = None,
    ) -> None:
        """Write ``df`` to the last of ``folder_names`` and record them as the active folders."""
        metadata_columns = {_BATCH: lit(self.number), _REMOVED: lit(removed)}
        if added:
            output_df = df.withColumns(metadata_columns).withColumnRenamed(
                added, _ADDED
            )
        else:
            output_df = df.withColumns(metadata_columns | {_ADDED: lit(False)})
        observation = Observation()
        observed_df = output_df.observe(observation, count_if(_ADDED).alias("added"))
        row_count = write_table(
            observed_df,
            f"{self.path}/{table.name}/{folder_names[-1]}",
            options=ZSTD_OPTIONS,
        )
        upsert_count = 0
        if len(folder_names) > 1:
            upsert_count = (
                _count_upsert_rows(self.tables[table.name])
                + row_count
                - observation.get["added"]
            )
        schema = output_df.drop(_ADDED).schema.jsonValue()
        self.tables[table.name] = {
            "schema": schema,
            "folders": folder_names,
            "replacing": upsert_count,
        }


class Store(_Snapshot):
    """The tables under one folder as of the latest commit. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        commits = [
            name
            for name in folders.list_folder(spark, f"{path}/_commits")
            if name.isdigit()
        ]
        if commits:
            commit = json.loads(
                folders.read_text_file(spark, f"{path}/_commits/{commits[-1]}")
            )
            super().__init__(
                spark, path, int(commits[-1]), commit["tables"], commit["notes"]
            )
        else:
            super().__init__(spark, path, number=-1, tables={}, notes={})

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Start the next batch, and commit it atomically if the block exits without an error."""
        batch = Batch(self)
        commit_path = f"{self.path}/_commits/{batch.number:010}"
        if folders.is_file(self.spark, commit_path):
            raise FileExistsError(
                f"Another run has changed {self.path} since it was opened"
            )
        with scratch_scope():
            yield batch
        commit = {"tables": batch.tables, "notes": batch.notes}
        folders.write_text_atomically(self.spark, commit_path, json.dumps(commit))
        self.number, self.tables, self.notes = batch.number, batch.tables, batch.notes
        log.info("Committed batch %d of %s", self.number, self.path)

    def superseded_folders(self) -> list[str]:
        """List the folders that are no longer referenced by any table.

        They are left in place, because a reader that started earlier may still be using them.
        """
        return [
            f"{self.path}/{table}/{name}"
            for table, metadata in self.tables.items()
            for name in folders.list_folder(self.spark, f"{self.path}/{table}")
            if name not in metadata["folders"]
            and int(name.split("-")[-1]) <= self.number
        ]


def _join_key(table: KeyedTable, columns: Sequence[str]) -> Column:
    """Build a single join key from ``columns``. Wrapping them in a struct makes it null-safe."""
    is_scalar_key = len(columns) == 1 and not table.null_keys
    return (col(columns[0]) if is_scalar_key else struct(*columns)).alias(_KEY)


def _count_upsert_rows(metadata: dict) -> int:
    """Count delta rows that may supersede older ones; if unknown, assume too many to broadcast."""
    return metadata.get("replacing", lookup.MAX_BROADCAST_KEYS + 1)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~col(_REMOVED)).drop(_BATCH, _REMOVED, _ADDED)
