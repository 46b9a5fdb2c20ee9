"""Profile the feeds and fact table stages: row counts, nulls, duplicates and value distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from patronage.columns import (
    LOAD_DATE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    INGEST_SEQ,
    STATE,
)
from patronage.functions.money import safe_divide, total
from patronage.functions.parsing import read_text
from patronage.operators.frames import literal_dataframe, left_join_fill_zero, union_all
from patronage.operators.ranking import add_running_totals
from patronage.plans import cleaning, fact
from patronage.sources.feeds import AMOUNT, ORDERS, PAYMENTS, Feed
from patronage.sources.scratch import materialize

PREVIEW_ROWS = 5
_CELL_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "time_value": "timestamp_ntz",
}


def table_profile(df: DataFrame, stage: str) -> DataFrame:
    """Return one row per column with its data type, row count and null count."""
    return _profile_views(df, {stage: (lit(True), df.columns)})


def stage_profile(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the ``table_profile`` of each stage of the fact table build.

    Each order stage is a filter and projection of a single outer join, which is computed once.
    """
    delivered = cleaning.delivered_orders(orders)
    payment_totals = cleaning.payment_totals(payments)
    totals = payment_totals.join(cleaning.item_totals(items), "order_id", "left")
    key_sample = fact.sample_keys(delivered)
    with_totals = fact.join_totals(delivered, totals, "left", like=key_sample)
    joined = fact.join_customers(
        with_totals, cleaning.clean_customers(customers), like=key_sample
    )
    all_rows = lit(True)
    is_paid = col("payment_value").isNotNull()
    order_cols = ["order_id", "customer_id", PURCHASED_AT]
    stages = {
        "delivered": (all_rows, order_cols),
        "with_payments": (all_rows, [*order_cols, "payment_value"]),
        "paid": (is_paid, [*order_cols, "payment_value"]),
        "with_customers": (
            is_paid,
            [*order_cols, "payment_value", CUSTOMER_UNIQUE_ID, STATE],
        ),
        "with_items": (
            is_paid,
            [
                *order_cols,
                "payment_value",
                CUSTOMER_UNIQUE_ID,
                STATE,
                *fact.ITEM_TOTALS,
            ],
        ),
    }
    return _profile_views(joined, stages).unionByName(
        table_profile(payment_totals, "payments_agg")
    )


def _profile_views(
    df: DataFrame, views: Mapping[str, tuple[Column, Sequence[str]]]
) -> DataFrame:
    dtypes = dict(df.dtypes)
    column_stats = [
        struct(
            lit(stage).alias("stage"),
            lit(name).alias("column_name"),
            lit(dtypes[name]).alias("data_type"),
            count_if(predicate).alias("row_count"),
            count_if(predicate & df[f"`{name}`"].isNull()).alias("null_count"),
        )
        for stage, (predicate, columns) in views.items()
        for name in columns
    ]
    return (
        df.agg(array(*column_stats).alias("lines"))
        .select(inline("lines"))
        .withColumn("non_null_count", col("row_count") - col("null_count"))
    )


def feed_profile(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows and missing, unparseable and exact distinct values per feed and column.

    Values are compared after parsing, so ``5.0`` and ``5.00`` count as the same amount.
    """
    value_counts = union_all(
        _count_column_values(feed, feed.widened(df), column_type)
        for feed, df in feeds.items()
        for column_type in dict.fromkeys(feed.columns.values())
    )
    count = col("count")
    is_missing = col("missing")
    is_parseable = col("readable")
    column_stats = value_counts.groupBy("table_name", "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_missing, count)).alias("missing_count"),
        F.sum(when(~is_missing & ~is_parseable, count)).alias("unreadable_count"),
        count_if(is_parseable).alias("distinct_count"),
    )
    feed_columns = [(feed.table, name) for feed in feeds for name in feed.columns]
    columns_df = literal_dataframe(
        value_counts.sparkSession, feed_columns, "table_name string, column_name string"
    )
    return left_join_fill_zero(columns_df, column_stats)


def _count_column_values(feed: Feed, df: DataFrame, column_type: str) -> DataFrame:
    """Return a ``count`` per distinct value for each feed column of type ``column_type``.

    Unpivoting the columns shuffles each cell once; a distinct count per column would shuffle a
    full-width row for each.
    """
    cells = [
        struct(
            lit(name).alias("column_name"),
            read_text(name).isNull().alias("missing"),
            feed.value(df, name).alias("value"),
        )
        for name in feed.columns
        if feed.columns[name] == column_type
    ]
    return (
        df.select(inline(array(*cells)))
        .groupBy("column_name", "missing", "value")
        .count()
        .withColumns(
            {"table_name": lit(feed.table), "readable": col("value").isNotNull()}
        )
        .drop("value")
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts."""
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    return row_counts.agg(
        total("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total(col("_copies") - 1).alias("duplicate_rows"),
    )


def feed_duplicates(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Run ``duplicate_count`` per feed, comparing amounts numerically and other columns as text."""

    def normalize_columns(feed: Feed, df: DataFrame) -> DataFrame:
        return df.select(
            [
                (
                    feed.value(df, name) if column_type == AMOUNT else read_text(name)
                ).alias(name)
                for name, column_type in feed.columns.items()
            ]
        )

    return union_all(
        duplicate_count(normalize_columns(feed, feed.widened(df))).select(
            lit(feed.table).alias("table_name"), "*"
        )
        for feed, df in feeds.items()
    )


def status_counts(orders: DataFrame) -> DataFrame:
    """Count rows and distinct orders per raw status value, including null."""
    return (
        ORDERS.typed(orders, "order_status", "order_id")
        .groupBy("order_status")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("order_id").alias("distinct_orders"),
        )
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Return each payment type's percentage of rows with a non-null type, ranked by frequency."""
    type_counts = materialize(
        PAYMENTS.typed(payments, "payment_type")
        .dropna()
        .groupBy("payment_type")
        .agg(F.count("*").alias("payment_rows"))
    )
    # The payment type is free text, so its cardinality is unbounded.
    sum_columns = {"rank": lit(1), "rows": col("payment_rows")}
    return add_running_totals(
        type_counts, [], [desc("payment_rows"), "payment_type"], sum_columns
    ).select(
        *type_counts.columns,
        safe_divide(100 * col("payment_rows"), "rows_total").alias("share_percent"),
        col("rank").cast("int").alias("share_rank"),
    )


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows in a deterministic order, numbered from 1 in ``row_no``.

    Rows are sorted by ingestion order and load date where present, then by all columns, nulls
    last. Each task emits only its local top rows.
    """
    leading_cols = [name for name in (INGEST_SEQ, LOAD_DATE) if name in df.columns]
    sort_cols = [
        asc_nulls_last(f"`{name}`")
        for name in dict.fromkeys([*leading_cols, *df.columns])
    ]
    row_number = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        df.orderBy(*sort_cols).limit(num_rows).select(row_number.alias("row_no"), "*")
    )


def preview_cells(
    tables: Mapping[str, DataFrame], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Union each table's ``preview`` in long format: one row per text, number or time cell."""

    def build_cell_struct(field: StructField) -> Column:
        target_type = "double" if isinstance(field.dataType, NumericType) else "string"
        if field.dataType.typeName().startswith(("date", "timestamp")):
            target_type = "timestamp_ntz"
        values = (
            (col(f"`{field.name}`") if dtype == target_type else lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in _CELL_TYPES.items()
        )
        return struct(lit(field.name).alias("column_name"), *values)

    return union_all(
        preview(df, num_rows).select(
            lit(name).alias("table_name"),
            "row_no",
            inline(array(*map(build_cell_struct, df.schema))),
        )
        for name, df in tables.items()
    )


def delivered_preview(
    orders: DataFrame, payments: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first delivered order rows in ingestion order, with their payment total if any."""
    first_orders = materialize(
        cleaning.delivered_orders(orders).orderBy(INGEST_SEQ).limit(num_rows)
    )
    matched_payments = payments.join(
        broadcast(first_orders.select("order_id")), "order_id", "left_semi"
    )
    totals = broadcast(cleaning.payment_totals(matched_payments))
    return first_orders.join(totals, "order_id", "left").select(
        *first_orders.columns, "payment_value"
    )
