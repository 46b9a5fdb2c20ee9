"""Erase long-inactive customers' PII from stored tables, preserving all orders and revenue.

Old files must be physically deleted, so this job overwrites plain tables instead of using a
``Store``. All anonymized tables are staged first, and that step is recorded in a journal. A run
that finds staged tables without a completion entry copies them again, so an interrupted run loses
no data and can be completed by rerunning it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from patronage.columns import CUSTOMER_UNIQUE_ID, INGEST_SEQ
from patronage.functions.parsing import strip_whitespace
from patronage.operators.frames import literal_dataframe, union_all
from patronage.operators.skew import skew_join
from patronage.plans import cleaning, fact, rfm
from patronage.sources import folders
from patronage.sources.feeds import CUSTOMERS, FEEDS, Source, read_feeds
from patronage.sources.scratch import materialize, scratch_scope
from patronage.sources.tables import CUSTOMERS_CLEAN, ORDER_FACT, RFM, store, store_all

MAX_RECENCY_DAYS = 540
PII_COLUMNS = (CUSTOMER_UNIQUE_ID, "customer_zip_code_prefix", "customer_city")

CUSTOMERS_TABLE = "customers"
TABLES = (CUSTOMERS_TABLE, CUSTOMERS_CLEAN.name, ORDER_FACT.name, RFM.name)
_EXPIRED = "expired"


class ErasureError(RuntimeError):
    """Raised when a stored table still references a customer who should have been erased."""


class PersonalData:
    """Manages a directory with the four ``TABLES`` that contain personal data."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._staging = f"{folder}/staging"
        self._journal = f"{folder}/_journal"

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self._spark.read.parquet(f"{self._folder}/{name}")

    @scratch_scope()
    def copy_from(self, source: Source) -> None:
        """Build the tables from the raw feeds. Skip if already built, to avoid undoing erasures."""
        if self._last_entry():
            return
        customers, *other_feeds = read_feeds(self._spark, source, *FEEDS)
        trimmed_df = customers.withColumn(
            CUSTOMER_UNIQUE_ID, strip_whitespace(CUSTOMER_UNIQUE_ID)
        )
        typed_df = CUSTOMERS.typed(trimmed_df, INGEST_SEQ, *CUSTOMERS.columns)
        tables = {
            CUSTOMERS_TABLE: typed_df.withColumn("erased", lit(False)),
            CUSTOMERS_CLEAN.name: cleaning.clean_customers(customers),
            ORDER_FACT.name: ORDER_FACT.stored_form(
                fact.order_fact(customers, *other_feeds)
            ),
        }
        _write_and_score(tables, self._folder)
        self._record("copied")

    @scratch_scope()
    def erase_inactive(self, max_recency: int = MAX_RECENCY_DAYS) -> None:
        """Erase the id and address of customers inactive for more than ``max_recency`` days.

        The remaining customers are rescored. A customer row with a null unique id is attributed
        through its ``customer_id``. Orders are retained with a null unique id, so the snapshot
        time and other customers' metrics are unchanged.
        """
        if self._last_entry() != "staged":
            expired_ids = (
                self.read(RFM.name)
                .where(col("recency") > max_recency)
                .select(CUSTOMER_UNIQUE_ID)
            )
            if expired_ids.isEmpty():
                return
            _write_and_score(self._without(materialize(expired_ids)), self._staging)
            self._record("staged")

        staged_tables = {
            name: self._spark.read.parquet(f"{self._staging}/{name}") for name in TABLES
        }
        expired_ids = self._spark.read.parquet(f"{self._staging}/{_EXPIRED}")
        stored_tables = store_all(staged_tables, self._folder)
        remaining_ids = union_all(
            table.select(CUSTOMER_UNIQUE_ID) for table in stored_tables.values()
        )
        if (
            not remaining_ids.distinct()
            .join(expired_ids, CUSTOMER_UNIQUE_ID, "left_semi")
            .isEmpty()
        ):
            raise ErasureError(
                f"The tables in {self._folder} still name an expired person"
            )
        store(
            literal_dataframe(self._spark, [], f"{CUSTOMER_UNIQUE_ID} string"),
            f"{self._staging}/{_EXPIRED}",
        )
        self._record("erased")

    def _without(self, expired_ids: DataFrame) -> dict[str, DataFrame]:
        """Return the tables with PII nulled out for ``expired_ids``, plus a table of those ids."""

        def redact_pii(df: DataFrame, join_key: str, spread_by: str) -> DataFrame:
            expiry_flags = expired_ids.select(
                col(CUSTOMER_UNIQUE_ID).alias(join_key), lit(True).alias("expires")
            )
            redacted_columns = {
                name: when(isnull("expires"), col(name))
                for name in PII_COLUMNS
                if name in df.columns
            }
            return skew_join(
                df, expiry_flags, join_key, "left", spread_by=spread_by
            ).withColumns(redacted_columns)

        customers, clean_customers, orders = map(self.read, TABLES[:3])
        id_mapping = clean_customers.select(
            "customer_id", col(CUSTOMER_UNIQUE_ID).alias("owner")
        )
        resolved_df = skew_join(
            customers, id_mapping, "customer_id", "left", spread_by=INGEST_SEQ
        )
        resolved_df = resolved_df.withColumn(
            "owner", coalesce(CUSTOMER_UNIQUE_ID, "owner")
        )
        is_erased = col("erased") | isnotnull("expires")
        return {
            CUSTOMERS_TABLE: (
                redact_pii(resolved_df, "owner", INGEST_SEQ)
                .withColumn("erased", is_erased)
                .select(customers.columns)
            ),
            CUSTOMERS_CLEAN.name: redact_pii(
                clean_customers, CUSTOMER_UNIQUE_ID, "customer_id"
            ).select(clean_customers.columns),
            ORDER_FACT.name: redact_pii(orders, CUSTOMER_UNIQUE_ID, "order_id").select(
                orders.columns
            ),
            _EXPIRED: expired_ids,
        }

    def _last_entry(self) -> str | None:
        entries = [
            name
            for name in folders.list_folder(self._spark, self._journal)
            if "." not in name
        ]
        return entries[-1].partition("-")[2] if entries else None

    def _record(self, step: str) -> None:
        sequence_number = len(folders.list_folder(self._spark, self._journal))
        folders.write_text_atomically(
            self._spark, f"{self._journal}/{sequence_number:06}-{step}", ""
        )


def _write_and_score(tables: dict[str, DataFrame], folder: str) -> None:
    stored_fact = store_all(tables, folder)[ORDER_FACT.name]
    RFM.write(rfm.rfm_table(stored_fact), RFM.path_in(folder))
