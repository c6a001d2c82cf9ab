"""Incrementally maintained streaming aggregates. Each job has a reader for its summary table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.dates import utc_date, utc_hour
from tillhouse.functions.measures import (
    HIGH_VALUE_THRESHOLD,
    MEDIUM_VALUE_THRESHOLD,
    safe_divide,
    total,
    sum_or_zero,
    value_segment,
)
from tillhouse.operators.ordering import running_sums
from tillhouse.operators.profiling import (
    WARNING,
    count_invalid_amounts,
    quality_verdict,
)
from tillhouse.operators.tracking import load_metrics
from tillhouse.sources.summary_table import SummaryTable
from tillhouse.streaming.batches import computed_once, for_each_batch
from tillhouse.streaming.state import totals_and_members, upsert_totals

# DDL schemas of each summary table, as (key columns, value columns).
_TABLES = {
    "file_totals": (
        "source_file string",
        "total_rows bigint, invalid_amounts bigint, members bigint",
    ),
    "alerts": (
        "source_file string",
        "duplicate_orders bigint, invalid_amounts bigint, subject string, message string",
    ),
    "monthly_revenue": (
        "year int, month int, region string",
        "total_orders bigint, total_revenue decimal(22,2), amount_sum decimal(22,2), amount_count bigint, "
        "members bigint",
    ),
    "customers": (
        "customer_id string",
        "frequency bigint, last_order_date date, monetary_value decimal(22,2), customer_segment string, "
        f"passed_{MEDIUM_VALUE_THRESHOLD}_at timestamp, passed_{HIGH_VALUE_THRESHOLD}_at timestamp",
    ),
    "hourly_metrics": (
        "window_start timestamp, job_name string, metric string",
        "unit string, points bigint, total_value double, max_value double",
    ),
}


def stream_quality_alerts(
    raw: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one alert per file with data quality issues, even if its rows span micro-batches.

    Alerts are only stored. Downstream consumers are responsible for delivering them.
    """
    totals_table, alerts_table = (
        _table(raw.sparkSession, root, name) for name in ("file_totals", "alerts")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_totals(totals_table, batch_df, batch_id)
        file_quality_df = quality_verdict(
            totals_table.changes(batch_id).withColumn(
                "duplicate_orders", F.expr("total_rows - members")
            )
        )
        alert_columns = {
            "subject": F.lit("Data Quality Warning"),
            "message": F.concat_ws(
                "\n", F.format_string("Issues in %s:", "source_file"), "issues"
            ),
        }
        alerts_table.upsert(
            file_quality_df.filter(F.col("validation_status") == WARNING).withColumns(
                alert_columns
            ),
            batch_id,
        )

    count_exprs = (F.count("*").alias("total_rows"), count_invalid_amounts())
    updates_df = totals_and_members(raw, totals_table.keys, "order_id", *count_exprs)
    return for_each_batch(updates_df, upsert_batch, f"{root}/checkpoint", every)


def read_quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Return the current alert for each file with data quality issues."""
    return _table(spark, root, "alerts").read().drop("last_batch")


def stream_monthly_revenue(
    fact: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain revenue, order counts and exact distinct customer counts per month and region."""
    table = _table(fact.sparkSession, root, "monthly_revenue")
    updates_df = totals_and_members(
        fact,
        table.keys,
        "customer_id",
        F.count("*").alias("total_orders"),
        total("revenue").alias("total_revenue"),
        total("sales_amount").alias("amount_sum"),
        F.count("sales_amount").alias("amount_count"),
    )
    return for_each_batch(
        updates_df, partial(upsert_totals, table), f"{root}/checkpoint", every
    )


def read_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Return the current revenue metrics per month and region."""
    table = _table(spark, root, "monthly_revenue")
    return table.read().select(
        *table.keys,
        "total_orders",
        "total_revenue",
        safe_divide("amount_sum", "amount_count").alias("avg_order_value"),
        F.col("members").alias("unique_customers"),
    )


def load_time() -> Column:
    """Return a fact row's load timestamp. Rows with a null timestamp count as one load at the Unix epoch."""
    return F.coalesce("processed_timestamp", F.timestamp_seconds(F.lit(0)))


def stream_customer_segments(
    fact: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's segment and the load time at which they first exceeded each value threshold.

    Loads must arrive complete and in chronological order. Orders are aggregated per customer and load.
    Running totals continue from the stored totals and are computed per day, so skewed customer keys
    are partitioned by date.
    """
    table = _table(fact.sparkSession, root, "customers")

    def get_first_exceeded_at(threshold: int) -> Column:
        column_name = f"passed_{threshold}_at"
        return F.expr(
            f"coalesce(min({column_name}), min(loaded_at) FILTER (WHERE running_value > {threshold})) AS {column_name}"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_totals_df = batch_df.groupBy(
            "customer_id", load_time().alias("loaded_at")
        ).agg(
            F.count("*").alias("frequency"),
            F.max("order_date").alias("last_order_date"),
            total("revenue").alias("monetary_value"),
        )
        history_df = load_totals_df.unionByName(
            table.read(matching=batch_df), allowMissingColumns=True
        )
        dated_history_df = history_df.withColumn(
            "block", F.coalesce(utc_date("loaded_at"), F.expr("DATE'0001-01-01'"))
        )
        customers_df = (
            running_sums(
                dated_history_df,
                ["customer_id"],
                ["loaded_at"],
                {"value": F.col("monetary_value")},
            )
            .groupBy("customer_id")
            .agg(
                F.sum("frequency").alias("frequency"),
                F.max("last_order_date").alias("last_order_date"),
                sum_or_zero("monetary_value").alias("monetary_value"),
                get_first_exceeded_at(MEDIUM_VALUE_THRESHOLD),
                get_first_exceeded_at(HIGH_VALUE_THRESHOLD),
            )
        )
        table.upsert(
            customers_df.withColumn(
                "customer_segment", value_segment(F.col("monetary_value"))
            ),
            batch_id,
        )

    return for_each_batch(fact, upsert_batch, f"{root}/checkpoint", every)


def read_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Return the current totals and segment for each customer."""
    return _table(spark, root, "customers").read().drop("last_batch")


def stream_load_metrics(
    audit: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain size and row metrics per job and UTC hour."""
    table = _table(audit.sparkSession, root, "hourly_metrics")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            table.upsert(batch_df, batch_id)

    hourly_metrics_df = load_metrics(
        audit, utc_hour("triggered_at").alias("window_start")
    )
    return for_each_batch(hourly_metrics_df, upsert_batch, f"{root}/checkpoint", every)


def read_load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return the current load metrics per job and UTC hour."""
    return _table(spark, root, "hourly_metrics").read().drop("last_batch")


def _table(spark: SparkSession, root: str, name: str) -> SummaryTable:
    key_ddl, value_ddl = _TABLES[name]
    schema = StructType.fromDDL(f"{key_ddl}, {value_ddl}")
    return SummaryTable(
        spark, f"{root}/{name}", StructType.fromDDL(key_ddl).names, schema
    )
