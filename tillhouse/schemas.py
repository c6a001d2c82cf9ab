"""Schemas for sales orders at each pipeline stage and for the metadata about their source files."""

from enum import StrEnum

# The header columns of a sales file, in the order expected from feeds.
SALES_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "order_date",
    "quantity",
    "unit_price",
    "sales_amount",
    "region",
)

# The declared columns of the fact table, in table order.
FACT_TYPES = {
    "order_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "order_date": "date",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "sales_amount": "decimal(12,2)",
    "revenue": "decimal(12,2)",
    "year": "int",
    "month": "int",
    "quarter": "int",
    "region": "string",
    "processed_timestamp": "timestamp",
}
FACT_COLUMNS = tuple(FACT_TYPES)

# Cleaned orders keep the feed's column order, and their monetary values are not rounded yet.
PROCESSED_COLUMNS = (
    *SALES_COLUMNS,
    "processed_timestamp",
    "year",
    "month",
    "quarter",
    "revenue",
)
_PROCESSED_TYPES = FACT_TYPES | {
    "unit_price": "string",
    "sales_amount": "double",
    "revenue": "double",
}

RAW_SCHEMA = ", ".join(f"{name} string" for name in (*SALES_COLUMNS, "source_file"))
PROCESSED_SCHEMA = ", ".join(
    f"{name} {_PROCESSED_TYPES[name]}" for name in PROCESSED_COLUMNS
)
FACT_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FACT_TYPES.items())

REPORT_SCHEMA = """
    processed_by string, processed_at timestamp, file_name string, validation_status string,
    issues array<string>,
    stats struct<
        total_rows: bigint, null_values: map<string, bigint>, duplicate_orders: bigint,
        invalid_amounts: bigint, date_range: struct<min: string, max: string>>
"""

AUDIT_SCHEMA = """
    run_id string, job_name string, input_file string, file_size_mb double, total_rows bigint,
    triggered_at timestamp, validation_status string
"""

EVENT_SCHEMA = "event_id bigint, event_time timestamp, payload string"

JOB_RUN_SCHEMA = """
    run_id string, input_file string, attempt int, run_state string, started_at timestamp,
    execution_seconds int, error_message string
"""


class ReadStatus(StrEnum):
    """The outcome of reading a file. Only `EMPTY`, `UNREADABLE` and `MISSING` files never yield rows."""

    OK = "ok"
    PARTIAL = "partial"
    NOT_UTF8 = "not_utf8"
    NO_KEY = "no_key"
    EMPTY = "empty"
    UNREADABLE = "unreadable"
    MISSING = "missing"
