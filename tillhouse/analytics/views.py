"""The two reporting views, available as DataFrames, temporary views and persistent catalog views."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_AVG_AMOUNT_SQL = "try_divide(double(sum(sales_amount)), count(sales_amount))"


class _AggregateView(NamedTuple):
    """A view's grouping keys and measures. Measures are SQL strings, so DataFrames and catalog views can share them."""

    keys: list[str]
    measures: dict[str, str]

    def of_rows(self, fact: DataFrame) -> DataFrame:
        return fact.groupBy(*self.keys).agg(
            *(F.expr(measure).alias(name) for name, measure in self.measures.items())
        )

    def of_table(self, table: str) -> str:
        columns = [
            *self.keys,
            *(f"{measure} AS {name}" for name, measure in self.measures.items()),
        ]
        return (
            f"SELECT {', '.join(columns)} FROM {table} GROUP BY {', '.join(self.keys)}"
        )


def _build_view_definitions(as_of: date | None = None) -> dict[str, _AggregateView]:
    as_of_sql = (
        f"DATE'{as_of.isoformat()}'"
        if as_of
        else "date(convert_timezone('UTC', localtimestamp()))"
    )
    monthly_measures = {
        "total_revenue": "sum(revenue)",
        "order_count": "count(DISTINCT order_id)",
        "unique_customers": "count(DISTINCT customer_id)",
        "avg_order_value": _AVG_AMOUNT_SQL,
    }
    customer_measures = {
        "total_orders": "count(*)",
        "lifetime_value": "sum(revenue)",
        "avg_order_value": _AVG_AMOUNT_SQL,
        "last_order_date": "max(order_date)",
        "days_since_last_order": f"datediff({as_of_sql}, max(order_date))",
    }
    return {
        "monthly_revenue": _AggregateView(
            ["year", "month", "category"], monthly_measures
        ),
        "customer_analytics": _AggregateView(["customer_id"], customer_measures),
    }


def monthly_revenue_view(fact: DataFrame) -> DataFrame:
    """Return revenue, distinct orders and distinct customers by the stored `year`, `month` and `category`."""
    return _build_view_definitions()["monthly_revenue"].of_rows(fact)


def customer_analytics_view(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each customer's order count, lifetime value and days from last order to `as_of` (default: today)."""
    return _build_view_definitions(as_of)["customer_analytics"].of_rows(fact)


def create_session_views(fact: DataFrame, as_of: date | None = None) -> None:
    """Register `monthly_revenue` and `customer_analytics` as temporary views over `fact`."""
    monthly_revenue_view(fact).createOrReplaceTempView("monthly_revenue")
    customer_analytics_view(fact, as_of).createOrReplaceTempView("customer_analytics")


def create_catalog_views(
    spark: SparkSession, table: str, as_of: date | None = None
) -> None:
    """Create or replace both persistent views in the fact table's database."""
    database, separator, _ = table.rpartition(".")
    for name, view in _build_view_definitions(as_of).items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}{separator}{name} AS {view.of_table(table)}"
        )
