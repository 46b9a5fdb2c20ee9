"""Read landing folders as streams, and apply each micro-batch to a ``Store`` exactly once."""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.columns import LOAD_DATE, INGEST_SEQ
from patronage.jobs.store import Batch, Store
from patronage.sources import folders
from patronage.sources.feeds import INTEGER, TEXT, Feed

# State grows unbounded without a watermark, so keep it off the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files from ``path`` and its immediate subfolders."""
    return spark.readStream.schema(schema).parquet(f"{path}/*")


def get_landing_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the columns of the first file ``read_landing_stream`` would read, if one exists."""
    if any(
        folders.contains(spark, path, pattern)
        for pattern in ("*.parquet", "*/*.parquet")
    ):
        return spark.read.parquet(f"{path}/*").columns
    return []


def read_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    missing_columns: Collection[str] = (),
) -> DataFrame:
    """Stream a feed's raw rows from ``<landing_dir>/raw_<feed>``.

    A stream's schema is fixed before any file is read, so list the optional columns the feed lacks
    in ``missing_columns``. The distinction matters: orders without a status column all count as
    delivered, but orders with a null status do not.
    """
    feed_columns = {
        name: dtype
        for name, dtype in feed.columns.items()
        if name not in missing_columns
    }
    feed.check(feed_columns)
    columns = {INGEST_SEQ: "bigint"} if feed.ordered else {}
    columns |= {
        name: dtype if dtype == INTEGER else TEXT
        for name, dtype in feed_columns.items()
    }
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (columns | {LOAD_DATE: "date"}).items()
    )
    return read_landing_stream(spark, f"{landing_dir}/{feed.table}", schema)


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and the callback that applies each micro-batch to stored tables."""

    rows: DataFrame
    apply: Callable[[Batch, DataFrame], object]

    def start(
        self, path: str, every: str | None = None, partitions: int = 200
    ) -> StreamingQuery:
        """Start writing to the store at ``path``, resuming from its checkpoint if there is one.

        With a trigger interval such as ``every="5 minutes"`` the query keeps running; without one
        it processes the available data and stops. ``partitions`` applies only if the session does
        not set the number of shuffle partitions.
        """
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{path}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(partial(self._commit_once, path))
        )
        config = _ROCKSDB_STATE_CONFIG | {
            "spark.sql.shuffle.partitions": str(partitions)
        }
        with _apply_config_defaults(self.rows.sparkSession, config):
            return writer.start()

    def _commit_once(self, path: str, batch_df: DataFrame, batch_id: int) -> None:
        store = Store(self.rows.sparkSession, path)
        last_committed_id = store.notes.get("micro_batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint in {path} is older than the tables beside it"
            )
        if batch_id == last_committed_id:
            # Spark replays a micro-batch if it stopped after our commit but before its own. The
            # batch must still be evaluated, or Spark's state store would not advance.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with store.batch() as batch:
            self.apply(batch, batch_df)
            batch.notes["micro_batch"] = batch_id


@contextmanager
def _apply_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys; a query started in the block keeps them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
