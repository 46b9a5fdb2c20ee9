"""Parse CSV files from outlet stores, stored in a table with one row of raw text per file.

Every file has its own header, so Spark's CSV reader, which applies one schema to all files, cannot
read them together. Here each line is parsed against its own file's header, keeps its line number,
and can be quarantined without failing the load.

CSV dialect: optional byte order mark; one record per line, ending in LF or CRLF; comma-delimited
fields; optional double quoting, with embedded quotes doubled; no trimming or escape characters.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
)

from patronage.columns import LOAD_DATE
from patronage.functions.labels import all_matching_labels, first_matching_label
from patronage.sources.feeds import FEEDS, Feed
from patronage.sources.scratch import materialize

TABLE = "csv_exports"
SCHEMA = "file_id bigint, feed string, csv_text string, load_date date"

# Stage chunks of lines in small row groups so that many tasks can read one large file in parallel.
LINES_PER_CHUNK = 1_000
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 2 * 2**20,
    "parquet.page.size.row.check.min": 10,
    "parquet.page.size.row.check.max": 10,
    "parquet.enable.dictionary": False,
}

_LINEAGE_COLUMNS = ("file_id", "feed", LOAD_DATE)
# Captures any leading empty lines (group 1) and the header line (group 2).
_HEADER_PATTERN = r"\A\x{feff}?+((?:\r?\n)*+)([^\n]*?)(?:\r?\n|\z)"
# Matches one field and its comma. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw CSV files from ``data_dir``."""
    return spark.read.schema(SCHEMA).parquet(f"{data_dir}/{TABLE}.parquet")


def split_files(files_df: DataFrame) -> DataFrame:
    """Validate and split all files in one pass, staging the result for the functions below.

    The ``files`` partition has one row per file, with the raw text in ``lines`` if it was rejected.
    Each feed's partition has the ``lines`` of its accepted files, in chunks numbered from 1.
    """
    chunk_starts = sequence(lit(1), size("all_lines"), lit(LINES_PER_CHUNK))
    chunks = transform(
        chunk_starts, lambda start: F.slice("all_lines", start, LINES_PER_CHUNK)
    )
    file_entry = array(array(when(col("status") == "rejected", col("csv_text"))))
    entries = when(col("status") == "accepted", concat(file_entry, chunks)).otherwise(
        file_entry
    )
    metadata_columns = [
        *_LINEAGE_COLUMNS,
        "status",
        "missing_columns",
        "header_no",
        "width",
        "places",
    ]
    split_df = (
        _validate_headers(files_df)
        .withColumn("all_lines", _split_lines())
        .select(*metadata_columns, posexplode(entries).alias("run", "lines"))
        .withColumn("part", expr("IF(run = 0, 'files', feed)"))
    )
    return materialize(split_df, ["part"], _SMALL_ROW_GROUPS)


def file_statuses(split_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` (accepted, rejected or empty) and missing required columns."""
    return split_df.where("part = 'files'").select(
        *_LINEAGE_COLUMNS, "status", "missing_columns"
    )


def rejected_files(split_df: DataFrame) -> DataFrame:
    """Return rejected files with their raw text and rejection reason."""
    reason_expr = "IF(missing_columns = '', 'unknown feed', 'lacks ' || missing_columns) AS reason"
    rejected_df = split_df.where("part = 'files' AND status = 'rejected'")
    return rejected_df.selectExpr(
        *_LINEAGE_COLUMNS, reason_expr, "lines[0] AS csv_text"
    )


def bad_lines(split_df: DataFrame) -> DataFrame:
    """Return malformed lines from accepted files with their rejection reason."""
    lines_df = _data_lines(split_df).withColumn("reason", _line_error())
    return lines_df.where("reason IS NOT NULL").select(
        *_LINEAGE_COLUMNS, "line_no", "reason", "line"
    )


def typed_rows(split_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid lines into typed rows, with nulls for missing columns and fields.

    ``absent_columns`` lists the columns missing from a row's source file, because a missing
    status or price column has a different meaning from an empty value.
    """
    positions = {name: col("places")[i] for i, name in enumerate(feed.columns)}
    raw_df = (
        _data_lines(split_df.where(col("part") == feed.name))
        .where(_line_error().isNull())
        .withColumn("fields", _fields(col("line")))
        .select(
            "file_id",
            "line_no",
            *(get("fields", pos).alias(name) for name, pos in positions.items()),
            all_matching_labels(
                {name: pos < 0 for name, pos in positions.items()}
            ).alias("absent_columns"),
            LOAD_DATE,
        )
        .withColumns({name: _unquote(col(name)) for name in feed.columns})
    )
    return feed.typed(raw_df, *raw_df.columns)


def file_report(split_df: DataFrame, bad_lines_df: DataFrame) -> DataFrame:
    """Return ``file_statuses`` with good and bad line counts, given the output of ``bad_lines``."""
    line_counts_df = (
        _data_lines(split_df).groupBy("file_id").agg(count("*").alias("lines"))
    )
    statuses_df = file_statuses(split_df).drop(LOAD_DATE)
    return (
        statuses_df.join(line_counts_df, "file_id", "left")
        .join(
            bad_lines_df.groupBy("file_id").agg(count("*").alias("bad_lines")),
            "file_id",
            "left",
        )
        .fillna(0, ["lines", "bad_lines"])
        .selectExpr(
            *statuses_df.columns, "lines - bad_lines AS good_lines", "bad_lines"
        )
    )


def _data_lines(split_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header of each accepted file.

    ``line_no`` is 1-based and counts the header and empty lines, matching a text editor.
    """
    return (
        split_df.where("part != 'files'")
        .select("*", posexplode("lines").alias("index", "line"))
        .withColumn("line_no", expr(f"(run - 1) * {LINES_PER_CHUNK}L + index + 1"))
        .where("line_no > header_no AND line != ''")
    )


def _validate_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's validation result, header line number, column count and column positions."""

    def dispatch_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
        return coalesce(
            *(when(col("feed") == feed.name, build_expr(feed)) for feed in FEEDS)
        )

    header_names = when(
        col("header") != "", transform(_fields(col("header")), _unquote)
    )
    status_conditions = {
        "empty": isnull("header"),
        "accepted": array_size("lacking") == 0,
    }
    return (
        files_df.withColumn("header", regexp_extract("csv_text", _HEADER_PATTERN, 2))
        .withColumn("header", header_names)
        .withColumn("lacking", dispatch_by_feed(_missing_columns))
        .withColumns(
            {
                "status": first_matching_label(status_conditions, "rejected"),
                "missing_columns": coalesce(array_join("lacking", ","), lit("")),
                "header_no": _count_occurrences(
                    regexp_extract("csv_text", _HEADER_PATTERN, 1), "\n"
                )
                + 1,
                "width": array_size("header"),
                "places": dispatch_by_feed(_places),
            }
        )
    )


def _places(feed: Feed) -> Column:
    """Return each feed column's first 0-based position in the header, or -1 if it is missing."""
    return array(
        *(array_position("header", name).cast("int") - 1 for name in feed.columns)
    )


def _split_lines() -> Column:
    text = col("csv_text")
    has_bom = text.startswith("\N{BYTE ORDER MARK}")
    text_without_bom = when(has_bom, substr(text, lit(2))).otherwise(text)
    return split(replace(text_without_bom, lit("\r\n"), lit("\n")), "\n")


def _line_error() -> Column:
    """Return the reason a line is malformed, or null if it is valid."""
    line, column_count = col("line"), col("width")
    # Counting commas is cheap and short-circuits the split for nearly every line.
    has_extra_fields = (_count_occurrences(line, ",") >= column_count) & (
        size(_fields(line)) > column_count
    )
    has_unbalanced_quotes = _count_occurrences(line, '"') % 2 == 1
    return first_matching_label(
        {
            "unbalanced quotes": has_unbalanced_quotes,
            "too many fields": has_extra_fields,
        }
    )


def _missing_columns(feed: Feed) -> Column:
    should_check = (
        array_contains("header", feed.only_with) if feed.only_with else lit(True)
    )
    return all_matching_labels(
        {
            name: should_check & ~array_contains("header", name)
            for name in sorted(feed.required)
        }
    )


def _fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Most lines are unquoted and skip the regex."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))
