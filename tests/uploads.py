"""Decode a dataset's uploads sequentially in Python, as a reference implementation for the distributed scan."""

import csv
import io
import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import parquet

from tests.builders import make_arrow_table
from tests.comparison import run_sql
from tillhouse.datasets.tables import table_path


def read_uploads(
    data_dir: str, suffixes: tuple[str, ...] = (".csv", ".json", ".parquet")
) -> dict[str, bytes]:
    """Return the contents of raw zone uploads that match one of `suffixes`, keyed by object key."""
    objects = parquet.read_table(table_path(data_dir, "landing_files")).to_pylist()
    contents = {row["object_key"]: row["content"] for row in objects}
    return {
        key: content
        for key, content in contents.items()
        if key.startswith("raw/") and key.endswith(suffixes)
    }


def decode_uploads(files: dict[str, bytes]) -> pa.Table:
    """Parse the files into an Arrow table with the `raw_sales` schema."""
    rows = (
        record | {"source_file": key}
        for key, content in files.items()
        for record in _parse_records(key, content)
    )
    return make_arrow_table("raw_sales", rows)


def run_sql_on_uploads(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement with the decoded uploads as `raw_sales` and an empty `sales_fact`."""
    return run_sql(
        statement,
        raw_sales=decode_uploads(read_uploads(data_dir)),
        sales_fact=make_arrow_table("sales_fact", []),
    )


def expected_file_outcomes(data_dir: str) -> pa.Table:
    """Return the expected outcome for each file after one quality-gated load of all uploads."""
    outcomes_sql = """
        SELECT source_file, raw_rows AS total_rows, validation_status, route, loaded AS loaded_rows, loaded_revenue
        FROM ${gated_ingest}
    """
    return run_sql_on_uploads(outcomes_sql, data_dir)


def get_read_status(key: str, content: bytes) -> tuple[str, int]:
    """Return a file's read status and its number of skipped lines."""
    if key.endswith(".json"):
        num_lines = sum(bool(line.strip(b" \t\r")) for line in content.split(b"\n"))
        num_rows = len([*_parse_records(key, content)])
        status_flags = {
            "empty": not num_lines,
            "unreadable": not num_rows,
            "partial": num_rows < num_lines,
        }
    elif key.endswith(".csv"):
        header = next(iter(csv_records(content)), [])
        is_utf8 = content.decode(errors="ignore").encode() == content
        status_flags = {
            "empty": not header,
            "not_utf8": not is_utf8,
            "no_key": "order_id" not in header,
        }
    else:
        status_flags = {
            "empty": not content,
            "unreadable": not content.endswith(b"PAR1"),
        }
    return next(filter(status_flags.get, status_flags), "ok"), (
        num_lines - num_rows if key.endswith(".json") else 0
    )


def csv_records(content: bytes) -> list[list[str]]:
    text = io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
    return [record for record in csv.reader(text) if record]


def _parse_records(key: str, content: bytes) -> Iterator[dict]:
    if key.endswith(".csv"):
        records = csv_records(content)
        yield from (
            {name: field or None for name, field in zip(records[0], record)}
            for record in records[1:]
        )
    elif key.endswith(".json"):
        for line in content.split(b"\n"):
            try:
                record = json.loads(line, parse_int=str, parse_float=str)
            except ValueError:
                continue
            if isinstance(record, dict):
                yield {
                    name: json.dumps(value) if isinstance(value, bool) else value
                    for name, value in record.items()
                }
    elif content.endswith(b"PAR1"):
        for record in parquet.read_table(pa.BufferReader(content)).to_pylist():
            yield {
                name: None if value is None else str(value)
                for name, value in record.items()
            }
