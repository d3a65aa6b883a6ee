"""Sample input data for the tests. All rows are synthetic, including the deliberately malformed ones."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.operators.cleaning import clean_transactions
from tillmark.runtime import create_local_df
from tillmark.schemas import CUSTOMER_FEATURES_SCHEMA, FEED_SCHEMA, INVOICE_LINES_SCHEMA


class Line(NamedTuple):
    invoice_no: str | None
    stock_code: str | None
    description: str | None
    quantity: int | None
    invoice_date: datetime | None
    unit_price: Decimal | None
    customer_id: int | None
    country: str | None


def line(
    invoice_no,
    customer_id,
    timestamp,
    price="1",
    quantity=1,
    code="A",
    description="Mug",
    country="UK",
) -> Line:
    """Build an invoice line. The timestamp and price may be passed as strings."""
    invoice_date = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    unit_price = None if price is None else Decimal(price)
    return Line(
        invoice_no,
        code,
        description,
        quantity,
        invoice_date,
        unit_price,
        customer_id,
        country,
    )


def as_exported(row: Line) -> Line:
    """Return the line as exported, with its timestamp rounded to the nearest second and empty strings as null."""
    rounded_timestamp = row.invoice_date and (
        row.invoice_date + timedelta(seconds=0.5)
    ).replace(microsecond=0)
    return Line(
        *[
            None if value == "" else value
            for value in row._replace(invoice_date=rounded_timestamp)
        ]
    )


SMALL_SHOP = [
    line("1001", 1, "2021-01-04 09:00", "5", 2),
    line("1001", 1, "2021-01-04 09:00", "5", 2),
    line("1001", 1, "2021-01-04 09:01", "20", 1, "B", "Lamp"),
    line("1002", 2, "2021-01-31 23:00", "5", 4, country="FR"),
    line("1003", 2, "2021-02-01 01:00", "20", 1, "B", "Lamp", "FR"),
    line("1004", 3, "2021-02-10 12:00", "5", 7, "A", "MUG", "DE"),
    line("1006", 1, "2021-02-15 08:00", "1.5", 10, "C", None),
    line("1005", 1, "2021-03-20 10:00", "20", 3, "B", "Lamp"),
    line("1007", 4, "2021-03-25 15:00", "1.5", 2, "C", "Card"),
    line("1008", 3, "2021-04-05 00:00", "5", 1, country="DE"),
    line("1009", 5, "2021-04-18 11:00", "20", 5, "B", "Lamp", "FR"),
    line("1010", 1, "2021-04-30 16:00", "5", 6),
    line("C1011", 1, "2021-01-05 10:00", "5", -2),
    line("c1012", 2, "2021-01-06 10:00", "5", 1, country="FR"),
    line("1013", None, "2021-01-07 10:00", "20", 1, "B", "Lamp"),
    line("1014", 3, "2021-01-08 10:00", "0", 1, "C", "Card", "DE"),
    line("1015", 4, "2021-01-09 10:00", "1.5", 0, "C", "Card"),
]

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "007",
    " padded ",
    "a,b",
    '"',
    '""',
    '"quoted"',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nbreak",
    "lone\rreturn",
    "\n",
    "\ttab",
    "#hash",
    "crème",
    "cre\N{COMBINING GRAVE ACCENT}me",
    "陶器 🎁",
    "～ wide",
    "long note " * 600,
]


def generate_messy_lines(
    seed: int, num_invoices: int, start: str = "2023-01-20", num_days: int = 330
) -> list[Line]:
    """Generate invoice lines with customer skew, nulls, duplicates, ties, inactive months and edge-case timestamps."""
    rng = random.Random(seed)
    start_date = datetime.fromisoformat(start)
    prices = [
        "0.005",
        "0.0049",
        "1.005",
        "2.5",
        "2.5",
        "7.3333",
        "60",
        "125",
        "0",
        "-3",
        None,
    ]
    lines = []
    for i in range(num_invoices):
        customer_id = (
            7
            if rng.random() < 0.35
            else rng.choice([None, -4, 2**40, *range(100, 160)])
        )
        invoice_time = start_date + timedelta(
            days=rng.randrange(num_days), hours=rng.choice([0, 2.5, 12, 23.999])
        )
        if invoice_time.month == 6:
            continue
        invoice_no = rng.choice(["", "", "", "", "", "", "C", "c", " C", "J"]) + str(
            i % (num_invoices - 9)
        )
        for _ in range(rng.choice([1, 1, 2, 5])):
            line_time = invoice_time + timedelta(days=rng.choice([0] * 14 + [1, 3]))
            lines.append(
                line(
                    rng.choice([invoice_no] * 24 + [None, ""]),
                    customer_id,
                    rng.choice([line_time] * 24 + [None]),
                    rng.choice(prices),
                    rng.choice([1, 1, 1, 2, 4, 12, 150, 0, -2, None]),
                    rng.choice(
                        [None, "", "a", "A", "A ", "01", "1", "POST", "POST", "POST"]
                    ),
                    rng.choice(EDGE_CASE_STRINGS),
                    rng.choice(["UK"] * 20 + EDGE_CASE_STRINGS[:14]),
                )
            )
    return lines + rng.sample(lines, len(lines) // 10)


def boundary_case_lines() -> list[Line]:
    """Return lines for boundary cases: null dates, null invoice numbers, ties and timestamps in a DST gap."""
    tied_lines = [
        line(f"T{customer_id}", customer_id, "2023-05-02 10:00", "3000.004")
        for customer_id in range(900, 925)
    ]
    return [
        *tied_lines,
        line("T0", 925, "2023-05-02 10:00", "2999.995"),
        line("U1", 801, None, "9"),
        line(None, 802, "2023-12-30 18:00", "9"),
        line("G1", 803, "2023-03-11 02:45", "9"),
        line("G2", 803, "2023-03-12 02:30", "9"),
        line("G3", 803, "2023-03-13 02:30", "9"),
        line("S1", 804, "2023-04-01 08:00", "250"),
        line("S2", 804, "2023-04-01 08:00", "250"),
        line("M1", 805, "2023-04-01 08:00", "9"),
        line("M2", 805, "2023-05-01 08:00", "9"),
        line("N1", 806, "2023-04-01 08:00", "9"),
        line("N2", 806, "2023-05-01 08:00:00.000001", "9"),
    ]


def extreme_value_lines() -> list[Line]:
    """Return lines with the minimum and maximum values of each type, and dates decades apart."""
    max_quantity = 2**31 - 1
    max_price = "9999999999.9999"
    return [
        *[
            line(
                f"X{n}",
                2**63 - 1,
                f"2023-0{n}-01",
                max_price,
                max_quantity,
                code=str(n % 2),
            )
            for n in range(1, 6)
        ],
        line("X6", -(2**63), "2001-12-31 23:59:59.999999", "0.0001"),
        line("X7", 0, "2023-02-02", max_price, -(2**31)),
        *[
            line(f"Y{n}", n % 9, f"2023-0{n % 7 + 1}-1{n % 10}", f"{n}.5")
            for n in range(30)
        ],
    ]


def make_feed_rows(
    lines: Iterable[Line], seed: int = 0, start: str = "2024-01-05"
) -> list[tuple]:
    """Convert invoice lines to feed rows with random arrival times spread over about three months."""
    rng = random.Random(seed)
    start_time = datetime.fromisoformat(start)
    return [
        (n, start_time + timedelta(hours=rng.randrange(2000)), *row)
        for n, row in enumerate(lines)
    ]


def messy_ledger_and_feed() -> tuple[list[Line], list[tuple]]:
    """Return a ledger and a feed containing new lines, late-arriving lines and duplicates of ledger lines."""
    ledger = generate_messy_lines(1, 700) + boundary_case_lines()
    feed_lines = (
        generate_messy_lines(2, 120, "2024-01-01", 100)
        + generate_messy_lines(3, 40, "2022-12-01")
        + ledger[::25]
    )
    return ledger, make_feed_rows(feed_lines)


def write_parquet_rows(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_data_dir(
    data_dir: Path, ledger: Iterable[Line], feed: Iterable[tuple] = ()
) -> str:
    """Write a ledger and a feed in the directory layout the built-in queries expect."""
    write_parquet_rows(data_dir / "invoice_lines.parquet", ledger, INVOICE_LINES_SCHEMA)
    write_parquet_rows(data_dir / "invoice_feed.parquet", feed, FEED_SCHEMA)
    return str(data_dir)


def create_lines_df(spark: SparkSession, lines: Iterable[Line]) -> DataFrame:
    """Create a DataFrame of raw invoice lines."""
    return create_local_df(spark, lines, INVOICE_LINES_SCHEMA)


def create_transactions_df(spark: SparkSession, lines: Iterable[Line]) -> DataFrame:
    """Create a DataFrame of cleaned transactions from invoice lines."""
    return clean_transactions(create_lines_df(spark, lines))


def create_customer_features_df(
    spark: SparkSession, feature_values: Iterable[Sequence]
) -> DataFrame:
    """Create customer features from (recency, frequency, monetary, total items, lifetime), with IDs starting at 0."""
    rows = [
        (
            customer_id,
            None,
            None,
            frequency,
            Decimal(str(monetary)),
            total_items,
            float(monetary) / frequency,
            recency,
            lifetime,
            None,
        )
        for customer_id, (
            recency,
            frequency,
            monetary,
            total_items,
            lifetime,
        ) in enumerate(feature_values)
    ]
    return create_local_df(spark, rows, CUSTOMER_FEATURES_SCHEMA)
