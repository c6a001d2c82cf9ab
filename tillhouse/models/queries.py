"""Entry points that run the models on a dataset directory. Forecasts and recommendations train on orders before `CUTOFF`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets.tables import AS_OF, read_table
from tillhouse.models import categories, customers, demand, recommendations

CUTOFF = date(2024, 10, 1)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return customers.customer_clusters(read_table(spark, data_dir, "sales_fact"), AS_OF)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering next quarter, to identify churn risk."""
    return customers.repeat_purchase_model(
        read_table(spark, data_dir, "sales_fact"), CUTOFF
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's next-quarter revenue, alongside previous-quarter and actual revenue."""
    return customers.customer_value_forecast(
        read_table(spark, data_dir, "sales_fact"), CUTOFF
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's daily revenue over a four-week horizon."""
    return demand.daily_revenue_forecast(
        read_table(spark, data_dir, "sales_fact"), CUTOFF
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    history_df = read_table(spark, data_dir, "sales_fact").filter(
        F.col("order_date") < CUTOFF
    )
    return recommendations.product_recommendations(history_df)


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product name. Ids ending in 0 or 5 are held out to measure accuracy."""
    held_out = F.substring("product_id", -1, 1).isin("0", "5")
    return categories.category_imputation(
        read_table(spark, data_dir, "sales_fact"), held_out
    )
