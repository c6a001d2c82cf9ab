"""Entry points that run the analytics reports against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    products,
    reports,
    revenue,
    sketches,
    views,
)
from tillhouse.datasets.tables import AS_OF, RUN_TIME, read_table
from tillhouse.operators.cleaning import sales_etl
from tillhouse.operators.constraints import split_by_constraints
from tillhouse.runtime.workspace import materialize


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products(_read_fact(spark, data_dir))


def raw_to_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue from raw files, without loading them into the fact table."""
    valid_rows, _ = split_by_constraints(
        sales_etl(read_table(spark, data_dir, "raw_sales"), RUN_TIME)
    )
    return reports.top_products(valid_rows)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, distinct customers and order count per month, newest first."""
    return reports.monthly_revenue_trend(_read_fact(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, monetary value and value segment."""
    return reports.customer_rfm(_read_fact(spark, data_dir), AS_OF)


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average order value and distinct customers per region."""
    return reports.regional_performance(_read_fact(spark, data_dir))


def monthly_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view of revenue, distinct orders and distinct customers by month and category."""
    views.create_session_views(_read_fact(spark, data_dir), AS_OF)
    return spark.table("monthly_revenue")


def customer_analytics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view of each customer's order count, lifetime value and days since last order."""
    views.create_session_views(_read_fact(spark, data_dir), AS_OF)
    return spark.table("customer_analytics")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, revenue and exact distinct customers at every level of time, category and region."""
    return revenue.revenue_rollup(_read_fact(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue month over month and year over year."""
    return revenue.monthly_growth(_read_fact(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked revenue with unit price times quantity, by month and category."""
    return revenue.revenue_restatement(_read_fact(spark, data_dir))


def late_load_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving orders changed each month's revenue."""
    return revenue.late_load_restatement(_read_fact(spark, data_dir))


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_quintile_scores(_read_fact(spark, data_dir), AS_OF)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year customer transitions between value segments."""
    return customers.segment_migration(_read_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and customer value for each monthly acquisition cohort."""
    return customers.cohort_retention(_read_fact(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers, orders and revenue per region over a rolling 30-day window."""
    return customers.rolling_active_customers(_read_fact(spark, data_dir))


def top_products_by_region_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per region and quarter."""
    return products.top_products_by_region_quarter(_read_fact(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes: the first 80% of revenue, the next 15% and the rest."""
    return products.product_revenue_concentration(_read_fact(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history with validity intervals."""
    return products.product_price_history(_read_fact(spark, data_dir))


def product_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the purchase transition graph."""
    return products.product_purchase_rank(_read_fact(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that customers frequently order on the same day, with confidence and lift."""
    return baskets.products_bought_together(_read_fact(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by region and period from materialized daily sketches."""
    daily_sketches = materialize(
        sketches.daily_customer_sketches(_read_fact(spark, data_dir)), "daily_sketches"
    )
    return sketches.approx_unique_customers(daily_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other percentiles of order value to show the spread that averages hide."""
    return sketches.approx_order_value_quantiles(_read_fact(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers, products and source files in the raw feed."""
    return sketches.approx_frequent_keys(read_table(spark, data_dir, "raw_sales"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null count, maximum length and approximate distinct count per feed and column."""
    return sketches.approx_column_profile(read_table(spark, data_dir, "raw_sales"))


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_fact")
