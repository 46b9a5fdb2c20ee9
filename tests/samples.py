"""Small test datasets. All rows, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from patronage.columns import ORDER_TIMESTAMP_COLUMNS
from patronage.functions.scoring import SEGMENTS
from patronage.sources.feeds import FEEDS, INTEGER, Feed

DEFAULT_LOAD_DATE = date(2024, 5, 1)


def _build_feed_schema(feed: Feed) -> pa.Schema:
    column_types = feed.columns.items()
    feed_fields = [
        (name, pa.int32() if dtype == INTEGER else pa.string())
        for name, dtype in column_types
    ]
    sequence_fields = [("ingest_seq", pa.int64())] if feed.ordered else []
    return pa.schema([*sequence_fields, *feed_fields, ("load_date", pa.date32())])


SCHEMAS = {feed.table: _build_feed_schema(feed) for feed in FEEDS} | {
    "csv_exports": pa.schema(
        {
            "file_id": pa.int64(),
            "feed": pa.string(),
            "csv_text": pa.string(),
            "load_date": pa.date32(),
        }
    ),
    "report_filters": pa.schema(
        {
            "filter_id": pa.int64(),
            "filter_name": pa.string(),
            "segments": pa.list_(pa.string()),
            "states": pa.list_(pa.string()),
            "start_date": pa.date32(),
            "end_date": pa.date32(),
            "top_n": pa.int32(),
        }
    ),
}


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table. ``ingest_seq`` defaults to the row index, ``load_date`` to a constant."""
    rows_with_defaults = [
        {"ingest_seq": index, "load_date": DEFAULT_LOAD_DATE} | row
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, SCHEMAS[name])


def write(data_dir: Path, **tables: list[dict]) -> Path:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return data_dir


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def build_small_shop() -> dict[str, list[dict]]:
    """Build a dataset of six customers, one per segment, small enough to verify by hand."""
    return {
        "raw_customers": records(
            "customer_id customer_unique_id customer_state",
            ("c1", "u1", "SP"),
            ("c2", " u1 ", "RJ"),
            ("c1", "u9", "MG"),
            ("c3", "u2", "SP"),
            ("c4", "u3", "MG"),
            ("c5", "u4", ""),
            ("c6", "u5", "RJ"),
            ("c7", "", "SP"),
            ("c8", "u6", "SP"),
        ),
        "raw_orders": records(
            "order_id customer_id order_status order_purchase_timestamp",
            ("o01", "c1", "delivered", "2024-01-10 09:00:00"),
            ("o02", "c2", "delivered", "2024-03-30 23:00:00"),
            ("o03", "c3", "delivered", "2024-03-31 08:00:00"),
            ("o04", "c4", "delivered", "2024-01-01 12:00:00"),
            ("o05", "c5", "delivered", "2024-02-01 00:00:00"),
            ("o06", "c5", "delivered", "2024-02-29 23:59:59"),
            ("o07", "c6", "delivered", "2024-03-15 10:00:00"),
            ("o08", "c7", "delivered", "2024-03-31 10:00:00"),
            ("o09", "c8", "delivered", "not-a-date"),
            ("o10", "c3", "canceled", "2024-04-05 00:00:00"),
            ("o11", "c3", "unavailable", "2024-04-06 00:00:00"),
            ("o12", "c3", "shipped", "2024-04-07 00:00:00"),
            ("o13", "c3", "invoiced", "2024-04-08 00:00:00"),
            ("o14", "c3", "", "2024-04-09 00:00:00"),
            ("o15", "c3", "delivered", "2024-04-10 00:00:00"),
            ("o16", "c99", "delivered", "2024-02-01 12:00:00"),
        ),
        "raw_payments": records(
            "order_id payment_type payment_value",
            ("o01", "card", "200.00"),
            ("o01", "voucher", "25.00"),
            ("o01", "voucher", "25.00"),
            ("o02", "card", "150.00"),
            ("o03", "transfer", "60.00"),
            ("o04", "card", "500.00"),
            ("o05", "transfer", "10.00"),
            ("o06", "voucher", "15.50"),
            ("o07", "card", "40.00"),
            ("o08", "card", "70.00"),
            ("o09", "", ""),
            ("o10", "card", "99.00"),
            ("o16", "transfer", "5.00"),
        ),
        "raw_order_items": records(
            "order_id price freight_value",
            ("o01", "100.00", "10.00"),
            ("o01", "120.00", "20.00"),
            ("o02", "140.00", ""),
            ("o04", "480.00", "20.00"),
        ),
        "report_filters": records(
            "filter_id segments states start_date end_date",
            (1, None, None, None, None),
            (2, [], [], None, None),
            (3, None, ["SP"], date(2024, 1, 1), date(2024, 1, 31)),
            (4, None, ["RJ"], date(2024, 1, 1), date(2024, 1, 31)),
            (5, None, None, date(2024, 2, 29), date(2024, 2, 29)),
            (6, None, ["nan"], None, None),
        ),
    }


NULL_MARKERS = [None, "", "NA", "nan", "#N/A N/A", "-1.#IND"]
EDGE_CASE_IDS = [
    "007",
    " padded ",
    'say "hi", ok',
    "back\\slash",
    "two\nlines",
    "#hash",
    "é",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
EDGE_CASE_PERSON_IDS = [
    " p1",
    "p2\t",
    "\N{NO-BREAK SPACE}p3\N{IDEOGRAPHIC SPACE}",
    "\x1fp4\x85",
    "\N{ZERO WIDTH SPACE}p5",
    "P6",
    " nan ",
    "  ",
    *EDGE_CASE_IDS,
]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01 10:00",
    "2024",
    "2024-03-01 10:00:00Z",
    "2024-03-01 10:00:00.1234567",
    "2024-3-1",
    "0000-00-00 00:00:00",
    "soon",
    "2024-03-10 02:30:00",
    "2023-11-05T01:30:00",
    "\t2024-02-29 ",
    "2023-12-31 23:59:59.999999",
]
EDGE_CASE_AMOUNTS = [
    "12,50",
    "$ 9.90",
    "1e14",
    "Infinity",
    "1.2.3",
    "5d",
    "0x10",
    "--1",
    "0",
    "-35.5",
    " 7.125 ",
    "+.5",
    "5.",
    "1.5e2",
    "2E-3",
    "0.00005",
    "-0.00005",
    "10.005",
    "10.015",
    "1e-30",
]
STATES = ["QV", "QV", "XR", "ZM"]
STATUSES = [
    "shipped",
    "invoiced",
    "processing",
    "canceled",
    "unavailable",
    "Delivered",
    "cancelled",
]
# Use every third day to produce ties, and leave June of the first year empty.
PURCHASE_DAYS = [*range(0, 150, 3), *range(183, 600, 3)]


def generate_dirty_shop(seed: int, num_orders: int = 700) -> dict[str, list[dict]]:
    """Generate data with hot keys, ties, late and duplicate rows, an empty month and bad values."""
    rng = random.Random(seed)

    def add_noise(value, *edge_cases: list, rate: float = 0.1):
        return rng.choice(sum(edge_cases, [])) if rng.random() < rate else value

    def random_load_date(purchase_date: date) -> date:
        return purchase_date + timedelta(rng.choice([1, 1, 2, 8, 9, 35, 300]))

    def random_amount() -> str:
        valid_amount = rng.choice(["10", "10.01", f"{rng.uniform(1, 300):.2f}"])
        return add_noise(valid_amount, NULL_MARKERS, EDGE_CASE_AMOUNTS, rate=0.2)

    start = datetime(2023, 1, 1)
    customer_ids = [f"c{index}" for index in range(num_orders // 3)] + EDGE_CASE_IDS
    tables = {feed.table: [] for feed in FEEDS}
    for customer_id in (
        ["guest"] * 5
        + customer_ids
        + rng.choices(customer_ids, k=num_orders // 12)
        + NULL_MARKERS
    ):
        unique_id = f"p{rng.randrange(num_orders // 4)}"
        tables["raw_customers"].append(
            {
                "customer_id": customer_id,
                "customer_unique_id": add_noise(
                    unique_id, NULL_MARKERS, EDGE_CASE_PERSON_IDS, rate=0.2
                ),
                "customer_zip_code_prefix": "01234",
                "customer_city": add_noise("são vale", NULL_MARKERS, EDGE_CASE_IDS),
                "customer_state": add_noise(
                    rng.choice(STATES), NULL_MARKERS, ["qv", "QV "]
                ),
                "load_date": start.date() + timedelta(rng.randrange(700)),
            }
        )
    for index in range(num_orders):
        order_id = add_noise(f"o{index}", NULL_MARKERS, EDGE_CASE_IDS, ["resent"] * 20)
        purchased_at = start + timedelta(
            rng.choice(PURCHASE_DAYS), hours=rng.choice([0, 0, 9, 23])
        )
        hour_offsets = (0, 1, 50, rng.randrange(-9, 400), 240)
        timestamps = [
            str(purchased_at + timedelta(hours=hours)) for hours in hour_offsets
        ]
        customer_id = rng.choice(["guest", *rng.sample(customer_ids, 2)])
        order = {
            "order_id": order_id,
            "customer_id": add_noise(customer_id, NULL_MARKERS, ["stranger"]),
            "order_status": add_noise(
                "delivered", NULL_MARKERS, STATUSES * 2, rate=0.2
            ),
            **{
                name: add_noise(ts, NULL_MARKERS, EDGE_CASE_TIMESTAMPS)
                for name, ts in zip(ORDER_TIMESTAMP_COLUMNS, timestamps)
            },
        }
        payments = [
            {
                "order_id": add_noise(order_id, NULL_MARKERS, ["unknown"], rate=0.03),
                "payment_sequential": add_noise(payment_seq, [None]),
                "payment_type": add_noise(
                    rng.choice(["card", "voucher"]), NULL_MARKERS, ["Card"]
                ),
                "payment_installments": 1,
                "payment_value": random_amount(),
            }
            for payment_seq in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
        ]
        items = [
            {
                "order_id": add_noise(order_id, NULL_MARKERS, ["unknown"], rate=0.03),
                "line_number": line_number,
                "product_id": add_noise(
                    f"g{int(rng.expovariate(0.1))}", NULL_MARKERS, EDGE_CASE_IDS
                ),
                "seller_id": add_noise(f"s{rng.randrange(4)}", NULL_MARKERS),
                "price": random_amount(),
                "freight_value": random_amount(),
            }
            for line_number in range(add_noise(rng.randrange(4), [30], rate=0.02))
        ]
        new_rows = {
            "raw_orders": [order],
            "raw_payments": payments,
            "raw_order_items": items,
        }
        for name, rows in new_rows.items():
            duplicates = [row for row in rows if rng.random() < 0.08]
            tables[name] += [
                row | {"load_date": random_load_date(purchased_at.date())}
                for row in rows + duplicates
            ]
    for rows in tables.values():
        rng.shuffle(rows)
        for row, ingest_seq in zip(
            rows, rng.sample(range(-len(rows), 2**40), len(rows))
        ):
            row["ingest_seq"] = ingest_seq
    return tables | {
        "csv_exports": _generate_csv_exports(rng, tables),
        "report_filters": _build_edge_case_filters(),
    }


def _build_edge_case_filters() -> list[dict]:
    return records(
        "filter_id segments states start_date end_date top_n",
        (-3, None, None, None, None, 1000),
        (0, [], None, None, None, None),
        (
            5,
            [SEGMENTS[0], None, SEGMENTS[0], "Dormant"],
            [],
            date(2023, 3, 2),
            None,
            -1,
        ),
        (6, list(SEGMENTS), ["nan", "QV ", None, "nan"], None, date(2024, 1, 2), 7),
        (7, None, [None], None, None, 5),
        (8, [None], None, None, None, 5),
        (9, None, ["QV"], date(2024, 2, 29), date(2024, 3, 10), None),
        (2**40, None, None, date(2024, 2, 1), date(2024, 1, 1), None),
    )


def _generate_csv_exports(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    """Serialize the rows as CSVs with varying columns, quoting and line endings, some malformed."""

    def format_csv_line(values: list, quote_all: bool) -> str:
        fields = [
            "" if value is None else str(value).replace("\n", " ") for value in values
        ]
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or set(field) & set(',"')
                else field
            )
            for field in fields
        )

    files = [
        ("orders", None),
        ("orders", ""),
        ("payments", "\N{BYTE ORDER MARK}\r\n\n"),
        ("refunds", "a,b\n1,2"),
        ("payments", "order_id,payment_value"),
        ("customers", " customer_id,Customer_State\n1,2"),
    ]
    for feed in FEEDS:
        rows = tables[feed.table]
        for start in range(0, len(rows), 25):
            columns = [name for name in feed.columns if rng.random() < 0.9] + ["remark"]
            rng.shuffle(columns)
            quote_all, line_ending = rng.random() < 0.3, rng.choice(["\n", "\r\n"])
            lines = [""] * rng.choice([0, 0, 2]) + [
                format_csv_line([*columns, columns[0]], quote_all)
            ]
            for row in rows[start : start + 25]:
                values = [*map(row.get, columns), "second of its name"]
                valid_line = format_csv_line(values, quote_all)
                malformed_lines = [
                    "",
                    " ",
                    format_csv_line(values[:3], quote_all),
                    valid_line + ",",
                    valid_line + '"',
                ]
                lines.append(
                    rng.choice(malformed_lines) if rng.random() < 0.1 else valid_line
                )
            text = (
                rng.choice(["", "\ufeff"])
                + line_ending.join(lines)
                + rng.choice(["", line_ending])
            )
            files += [(feed.name, text)] * rng.choice([1] * 9 + [2])
    return [
        dict(
            file_id=file_id,
            feed=feed,
            csv_text=text,
            load_date=DEFAULT_LOAD_DATE + timedelta(file_id % 9),
        )
        for file_id, (feed, text) in zip(rng.sample(range(10**6), len(files)), files)
    ]
