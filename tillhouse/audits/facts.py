"""Data quality checks on the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import zero_if_null, total, sum_or_zero
from tillhouse.operators.constraints import loadable_orders
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.ordering import value_positions
from tillhouse.operators.primary_key import first_loaded_rows, find_existing_rows
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import SALES_COLUMNS

# Row-level rules, each mapped to the SQL predicate that identifies a violation.
_ROW_RULES = {
    "positive_quantity": "quantity <= 0",
    "positive_amount": "sales_amount <= 0",
    "revenue_formula": "revenue IS DISTINCT FROM sales_amount * quantity",
    "calendar": "NOT (year <=> year(order_date) AND month <=> month(order_date) AND quarter <=> quarter(order_date))",
    "amount_matches_price": "sales_amount != unit_price * quantity",
}


def fact_integrity_audit(fact: DataFrame) -> DataFrame:
    """Summarize violating rows, orders and affected revenue per rule, including rules with no violations."""
    measures = [F.count("*").alias("rows"), total("revenue").alias("revenue")]
    violated_rules = F.array(
        *(F.when(F.expr(condition), rule) for rule, condition in _ROW_RULES.items())
    )
    row_violations = (
        fact.select("order_id", "revenue", F.explode(violated_rules).alias("rule"))
        .filter("rule IS NOT NULL")
        .groupBy("rule", "order_id")
        .agg(*measures)
    )
    key_violations = (
        fact.groupBy("order_id")
        .agg(*measures)
        .filter("rows > 1")
        .withColumn("rule", F.lit("primary_key"))
    )
    all_rules = fact.sparkSession.range(1).select(
        F.explode(F.lit(["primary_key", *_ROW_RULES])).alias("rule")
    )
    return (
        row_violations.unionByName(key_violations)
        .unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            zero_if_null(F.sum("rows")).alias("violating_rows"),
            F.count("order_id").alias("violating_orders"),
            sum_or_zero("revenue").alias("affected_revenue"),
            F.min("order_id").alias("first_order_id"),
        )
    )


def price_outliers(fact: DataFrame, factor: int = 5, min_rows: int = 5) -> DataFrame:
    """Find orders priced more than `factor` times above or below their product's exact median price."""
    priced_orders = fact.filter("unit_price > 0").select(
        "order_id", "product_id", "unit_price"
    )
    median_predicate = "first_position <= group_rows DIV 2 + 1 AND last_position >= (group_rows + 1) DIV 2"
    medians = (
        value_positions(priced_orders, ["product_id"], "unit_price")
        .filter(f"group_rows >= {min_rows:d} AND {median_predicate}")
        .groupBy("product_id")
        .agg(F.avg("unit_price").cast("decimal(11,3)").alias("median_price"))
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        Lookup.store(medians)
        .join(priced_orders, "product_id")
        .withColumn(
            "direction",
            F.when(price > median * factor, "high").when(
                median > price * factor, "low"
            ),
        )
        .filter("direction IS NOT NULL")
        .groupBy("order_id", "product_id", "unit_price", "median_price", "direction")
        .agg(F.count("*").alias("row_count"))
    )


def resent_order_changes(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Find resent orders whose values differ from the stored row. Loads ignore these corrections."""
    compare_cols = [name for name in SALES_COLUMNS if name != "order_id"]
    diff_exprs = (
        F.expr(f"if({name} <=> stored.{name}, NULL, '{name}')") for name in compare_cols
    )
    # Resent orders are rare, so filter both sides to their IDs before sorting the wide rows.
    resent_ids = Lookup.store(find_existing_rows(fact.select("order_id"), raw))
    first_rows = first_loaded_rows(resent_ids.join(fact, "order_id", "semi"))
    stored_orders, resent_orders = run_concurrently(
        raw.sparkSession,
        lambda: Lookup.store(
            first_rows.select(
                "order_id", F.struct(*compare_cols, "revenue").alias("stored")
            )
        ),
        lambda: materialize(
            loadable_orders(resent_ids.join(raw, "order_id", "semi")), "resent"
        ),
    )
    return (
        stored_orders.join(resent_orders, "order_id")
        .select(
            "source_file",
            "order_id",
            F.concat_ws(",", *diff_exprs).alias("changed_columns"),
            F.col("stored.revenue").alias("stored_revenue"),
            F.col("revenue").alias("resent_revenue"),
            F.expr("revenue - stored.revenue").alias("revenue_change"),
        )
        .filter("changed_columns != ''")
    )
