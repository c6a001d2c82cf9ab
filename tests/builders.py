"""Builders for test rows, files and datasets. All data, including the malformed data, is synthetic."""

import csv
import io
import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets.tables import TABLE_SCHEMAS, table_path
from tillhouse.schemas import SALES_COLUMNS

NOON_UTC = datetime(2025, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def sale(
    order_id: str | None, source_file: str = "raw/a.csv", **changes: str | None
) -> dict:
    """Build a valid raw sales row, defaulting to three units at 4.00."""
    values = (
        order_id,
        "C1",
        "P1",
        "Kettle",
        "Kitchen",
        "2024-03-15",
        "3",
        "4.00",
        "12.00",
        "North",
    )
    return dict(zip(SALES_COLUMNS, values), source_file=source_file) | changes


def order(
    order_id: str, order_date: date = date(2024, 3, 15), **changes: object
) -> dict:
    """Build a valid fact row. Monetary values may be passed as strings or integers."""
    date_parts = {
        "year": order_date.year,
        "month": order_date.month,
        "quarter": (order_date.month + 2) // 3,
    }
    typed_fields = {
        "order_date": order_date,
        "quantity": 3,
        "revenue": "36.00",
        "processed_timestamp": NOON_UTC,
    }
    row = sale(order_id) | typed_fields | date_parts | changes
    amounts = {
        name: Decimal(row[name])
        for name in ("unit_price", "sales_amount", "revenue")
        if row[name] is not None
    }
    return row | amounts


def make_notification_payload(*keys: str | None, bucket: str | None = "sales") -> str:
    """Build an S3 event notification payload for the given object keys."""
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": 10}}}
        for key in keys
    ]
    return json.dumps({"Records": records})


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from the rows, using the schema of the named dataset table."""
    fields = [
        field.split()
        for field in " ".join(TABLE_SCHEMAS[table_name].split()).split(", ")
    ]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_raw_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, "raw_sales", rows)


def make_fact_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, "sales_fact", rows)


def csv_bytes(
    *rows: Mapping, columns: Sequence[str] = SALES_COLUMNS, line_end: str = "\n"
) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_end
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def json_bytes(*rows: Mapping) -> bytes:
    return "".join(
        json.dumps({name: row[name] for name in SALES_COLUMNS}) + "\n" for row in rows
    ).encode()


def parquet_bytes(*orders: Mapping, row_group_size: int | None = None) -> bytes:
    buffer = io.BytesIO()
    parquet.write_table(
        make_arrow_table("sales_fact", orders).select(SALES_COLUMNS),
        buffer,
        row_group_size,
    )
    return buffer.getvalue()


def upload(landing_dir: str | Path, files: Mapping[str, bytes]) -> str:
    """Write each file to the landing directory under its object key, and return the directory path."""
    for key, content in files.items():
        path = Path(landing_dir, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(landing_dir)


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a dataset and return its directory path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        parquet.write_table(
            make_arrow_table(name, tables.get(name, ())), table_path(data_dir, name)
        )
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    """Write a small, low-cardinality dataset in which ties, duplicates and boundary values are common."""
    generator = _EdgeCaseGenerator(seed)
    events = [generator.event(i) for i in range(150)]
    return write_dataset(
        data_dir,
        raw_sales=[row for key in generator.keys for row in generator.file_rows(key)],
        sales_fact=[
            row
            for _ in range(2500)
            for row in [generator.fact_row()] * generator.mostly(1, 2)
        ],
        landing_files=[
            {
                "object_key": key,
                "modified_at": NOON_UTC,
                "content": generator.content(key),
            }
            for key in generator.keys
        ],
        store_objects=[
            generator.listing(key)
            for key in [*generator.keys[3:], "raw/folder/", "raw/unread.csv"]
        ],
        file_events=events + generator.choices(events, k=60),
        report_docs=[generator.report(i) for i in range(70)],
        job_runs=[generator.job_run(i) for i in range(200)],
        load_audit=[generator.dispatch(i) for i in range(600)],
    )


class _EdgeCaseGenerator(random.Random):
    """Generates skewed rows for each table: one customer, product and file each account for about a third."""

    LABELS = (
        None,
        "",
        "NA",
        " North",
        "north",
        "R\u00edo",
        "Ri\u0301o",
        "\uff5e",
        "\U0001f600",
        'a,"b"\nc',
    )
    NUMBERS = (
        None,
        "",
        "0",
        "-0",
        "-1",
        "abc",
        "NaN",
        "-inf",
        "Infinity",
        " 7 ",
        "1e11",
        "0.004",
        "1.005",
        "1d",
        ".5",
    )
    DIRT = {
        "order_id": (None, "", "NA", "o1", "x" * 51),
        "customer_id": (*LABELS, "\U0001f600" * 50, "c" * 51),
        "product_id": LABELS,
        "product_name": (*LABELS, "n" * 256),
        "category": LABELS,
        "order_date": (
            None,
            "",
            "2024-02-30",
            "2024-1-5",
            " 2024-01-05",
            "0000-01-01",
            "0001-01-01",
            "9999-12-31",
        ),
        "quantity": (
            None,
            "",
            "0",
            "-2",
            "2.9",
            "+3",
            " 4 ",
            "x",
            "1e2",
            "2147483647",
            "2147483648",
        ),
        "unit_price": (*NUMBERS, "99999999.995"),
        "sales_amount": NUMBERS,
        "region": (*LABELS, "r" * 51),
    }

    def __init__(self, seed: int):
        super().__init__(seed)
        suffixes = ["csv"] * 5 + ["json", "json", "parquet", "CSV", "csv.gz"]
        regular_keys = [
            f"raw/d{n % 4}/{self.choice(['web', 'web', 'app', 'Web'])}/{n}.{suffixes[n % 10]}"
            for n in range(30)
        ]
        edge_case_keys = [
            "raw/top.csv",
            "old/raw/x.csv",
            "raw/d1/raw/a.csv.csv",
            "raw/d=1/_é [x]/a%20b+c:d.csv",
            "raw/d1/.json",
        ]
        self.keys = regular_keys + edge_case_keys

    def mostly(self, default, *alternatives, share: float = 0.85):
        return default if self.random() < share else self.choice(alternatives)

    def instant(self) -> datetime:
        """Return a timestamp near a month boundary, in 30-minute steps and sometimes offset by a microsecond."""
        offset = timedelta(
            minutes=30 * self.randint(-6, 6), microseconds=self.mostly(0, 1, -1)
        )
        return datetime(2025, 2, 1, tzinfo=UTC) + offset

    def key(self) -> str:
        return self.mostly(self.choice(self.keys), self.keys[0], share=2 / 3)

    def file_rows(self, key: str) -> list[dict]:
        rows = []
        corruption_rate = self.choice([0, 0.1, 0.5])
        for order_number in self.sample(
            range(1500, 3500), 300 if key == self.keys[0] else self.randint(1, 35)
        ):
            order_date = f"2025-01-{self.randint(20, 28)}"
            row = sale(
                f"O{order_number}",
                key,
                order_date=order_date,
                customer_id=f"C{order_number % 9}",
            )
            while self.random() < corruption_rate:
                column = self.choice(SALES_COLUMNS)
                row = row | {column: self.choice(self.DIRT[column])}
                rows += [row] * (corruption_rate > 0.1 and self.random() < 0.3)
            rows.append(row)
        return rows

    def fact_row(self) -> dict:
        offset_days = self.mostly(
            self.randrange(0, 700, 5), 0, 29, 30, 365, 639, -9000, 9000, share=0.9
        )
        order_date = date(2023, 1, 1) + timedelta(offset_days)
        processed_at = datetime(
            order_date.year, order_date.month, 1, tzinfo=UTC
        ) + timedelta(self.choice([0, 30, 31, 61, 400, -1]))
        product_number = self.mostly(self.randrange(60), 0, share=2 / 3)
        row = order(
            self.mostly(f"O{self.randrange(2000)}", "NA", "", share=0.95),
            order_date,
            customer_id=self.mostly(
                f"C{self.randrange(400)}",
                "WALK-IN",
                "WALK-IN",
                "WALK-IN",
                "",
                share=0.55,
            ),
            product_id=f"P{product_number}",
            product_name=self.mostly(f"Pan {product_number % 25}", *self.LABELS),
            category=self.mostly(f"K{product_number % 3}", *self.LABELS),
            quantity=self.mostly(3, 0, -1, 1, 2**31 - 1),
            unit_price=self.mostly(
                "4.00",
                None,
                "0",
                "0.79",
                "0.80",
                "4.01",
                "20.00",
                "20.01",
                "-4",
                share=0.6,
            ),
            sales_amount=self.mostly("12.00", None, "0", "-3", "9999999999.99"),
            revenue=self.mostly(
                "36.00", None, "0", "500", "500.01", "1000", "-900", share=0.5
            ),
            region=self.mostly("North", *self.LABELS, share=0.6),
            processed_timestamp=self.mostly(
                processed_at, None, processed_at - timedelta(microseconds=1)
            ),
        )
        return row | self.mostly(
            {}, {"year": None}, {"month": None}, {"quarter": 9}, share=0.95
        )

    def content(self, key: str) -> bytes:
        rows = self.file_rows(key)
        if key.endswith(".json"):
            return json_bytes(*rows)[: self.choice([None, -9])]
        if key.endswith(".parquet"):
            return parquet_bytes(*(order(f"O{i}") for i in range(len(rows))))[
                : self.choice([None, -9])
            ]
        columns = self.mostly(
            SALES_COLUMNS, SALES_COLUMNS[::-1], (*SALES_COLUMNS[1:], "note"), share=0.6
        )
        body = csv_bytes(*rows, columns=columns, line_end=self.choice(["\n", "\r\n"]))
        return self.mostly(
            body,
            b"\xef\xbb\xbf\n" + body,
            body + b"O7,caf\xe9\n",
            csv_bytes(),
            b"",
            share=0.6,
        )

    def listing(self, key: str) -> dict:
        size = self.choice([0, 1, 2**17, 3 * 2**17, 5 * 2**30])
        return {"object_key": key, "size_bytes": size, "modified_at": self.instant()}

    def event(self, event_id: int) -> dict:
        keys = [self.mostly(self.key(), None) for _ in range(self.randint(0, 4))]
        payload = make_notification_payload(*keys, bucket=self.mostly("sales", None))
        edge_cases = (
            payload[:-1],
            payload + "x",
            f"[{payload}]",
            "",
            "null",
            "{}",
            json.dumps({"key": self.key()}),
        )
        return {
            "event_id": event_id,
            "event_time": self.instant(),
            "payload": self.mostly(payload, *edge_cases, share=0.6),
        }

    def report(self, version_id: int) -> dict:
        stats = {
            "total_rows": self.choice([None, 0, 7]),
            "null_values": self.choice([None, {}, {"a": 1, "b": 2}]),
        }
        status = self.choice(["PASSED", "WARNING", "passed", "UNKNOWN", "", None])
        fields = {
            "validation_status": status,
            "issues": self.choice([None, [], ["a", "b"]]),
            "stats": stats,
        }
        body = json.dumps(
            dict(self.sample(sorted(fields.items()), self.mostly(3, 2))), indent=2
        )
        return {
            "version_id": version_id,
            "report_key": self.key()
            .replace("raw/", "metadata/")
            .replace(".csv", "_metadata.json"),
            "written_at": self.instant(),
            "body": self.mostly(
                body, body[:-2], body + body, f"[{body}]", "", "7", share=0.7
            ),
        }

    def job_run(self, run_number: int) -> dict:
        state = self.choice(
            ["SUCCEEDED", "FAILED", "FAILED", "TIMEOUT", "STOPPED", "RUNNING"]
        )
        return {
            "run_id": f"r{run_number}",
            "input_file": self.mostly(self.key(), None),
            "attempt": self.mostly(0, 1),
            "run_state": state,
            "started_at": self.instant(),
            "execution_seconds": None if state == "RUNNING" else run_number,
            "error_message": (
                self.choice(["", "Lost\n  at step 1", "Lost"])
                if state == "FAILED"
                else None
            ),
        }

    def dispatch(self, run_number: int) -> dict:
        return {
            "run_id": f"d{run_number}",
            "job_name": self.choice(["etl-sales-data", "data-quality-check", ""]),
            "input_file": self.key(),
            "file_size_mb": self.choice([0.0, 9.99, 10.0, 100.0, 500.0]),
            "total_rows": self.mostly(
                self.randint(29, 31),
                None,
                0,
                9,
                10,
                90,
                91,
                10_000,
                1_000_000,
                share=0.7,
            ),
            "triggered_at": self.instant(),
            "validation_status": self.choice(["PASSED", None]),
        }
