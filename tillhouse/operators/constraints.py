"""Enforce the fact table's schema and constraints, which Parquet cannot do itself."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import round_to_cents
from tillhouse.functions.parsing import parse_double
from tillhouse.operators.cleaning import clean_each_file
from tillhouse.schemas import FACT_COLUMNS, FACT_TYPES, SALES_COLUMNS

# Fact table constraints: non-null columns, positive columns, and maximum lengths in characters.
REQUIRED_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "quantity")
POSITIVE_COLUMNS = ("quantity", "sales_amount")
MAX_LENGTHS = {
    "order_id": 50,
    "customer_id": 50,
    "product_id": 50,
    "product_name": 255,
    "category": 100,
    "region": 50,
}
MONEY_COLUMNS = ("unit_price", "sales_amount", "revenue")


class Rule(NamedTuple):
    """A column constraint, violated when the SQL predicate `broken_if` is true for a conformed row.

    As with a SQL CHECK constraint, a null result is not a violation.
    """

    column: str
    name: str
    broken_if: str


FACT_RULES = (
    *(Rule(column, "not_null", f"{column} IS NULL") for column in REQUIRED_COLUMNS),
    *(Rule(column, "positive", f"{column} <= 0") for column in POSITIVE_COLUMNS),
    *(Rule(column, "bad_number", f"cast_errors.{column}") for column in MONEY_COLUMNS),
    *(
        Rule(column, "too_long", f"length({column}) > {limit}")
        for column, limit in MAX_LENGTHS.items()
    ),
)


def conform_to_fact(processed: DataFrame) -> DataFrame:
    """Conform rows to the fact schema by column name, rounding money half up to cents.

    The fact columns come first, followed by any other columns and then `cast_errors`, which flags
    each money column that became null because its value was unparseable, non-finite or too large.
    """
    source_columns = {
        "unit_price": "_price",
        "sales_amount": "sales_amount",
        "revenue": "revenue",
    }
    rounded = processed.withColumn("_price", parse_double("unit_price")).withColumns(
        {
            f"_{name}": round_to_cents(source, FACT_TYPES[name])
            for name, source in source_columns.items()
        }
    )
    cast_errors_sql = ", ".join(
        f"{name} IS NOT NULL AND _{name} IS NULL AS {name}" for name in MONEY_COLUMNS
    )
    return rounded.selectExpr(
        *(
            f"_{name} AS {name}" if name in MONEY_COLUMNS else name
            for name in FACT_COLUMNS
        ),
        *(f"`{name}`" for name in processed.columns if name not in FACT_COLUMNS),
        f"struct({cast_errors_sql}) AS cast_errors",
    )


def check_constraints(
    conformed: DataFrame, rules: Sequence[Rule] = FACT_RULES
) -> DataFrame:
    """Add a `violations` array with the `column_name` and `rule` of each constraint the row violates."""
    checks_sql = ", ".join(
        f"if({rule.broken_if}, struct('{rule.column}' AS column_name, '{rule.name}' AS rule), NULL)"
        for rule in rules
    )
    violations = F.when(
        _violates_any(rules), F.expr(f"array_compact(array({checks_sql}))")
    ).otherwise(F.array())
    return conformed.withColumn("violations", violations).drop("cast_errors")


def split_by_constraints(
    processed: DataFrame, rules: Sequence[Rule] = FACT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Conform processed rows and split them into valid rows and rejects with their violations."""
    # A plain filter would be pushed below the parsing and rounding, re-evaluating them for every rule.
    # Exploding the flag as a single-element array prevents that predicate pushdown.
    flagged = conform_to_fact(processed).withColumn(
        "_broken", F.explode(F.array(_violates_any(rules)))
    )
    valid, invalid = (
        flagged.filter(condition).drop("_broken")
        for condition in ("NOT _broken", "_broken")
    )
    return valid.drop("cast_errors"), check_constraints(invalid, rules)


def loadable_orders(raw: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Return the valid fact rows from each raw file, with their `source_file`."""
    return split_by_constraints(clean_each_file(raw, processed_at))[0]


def constraint_rejects(raw: DataFrame) -> DataFrame:
    """Return one row per constraint violation in each file's cleaned orders, with the raw source value."""
    _, rejects = split_by_constraints(clean_each_file(raw, keep_sent=True))
    raw_values = F.create_map(
        *(
            part
            for name in SALES_COLUMNS
            for part in (F.lit(name), F.col(f"sent.{name}"))
        )
    )
    # Every reject has a violation, so `inline_outer` is safe. `inline` would add a filter that revalidates every row.
    return rejects.select(
        "source_file", "order_id", "sent", F.inline_outer("violations")
    ).select(
        "source_file",
        "order_id",
        "column_name",
        "rule",
        raw_values[F.col("column_name")].alias("raw_value"),
    )


def _violates_any(rules: Sequence[Rule]) -> Column:
    return F.expr(" OR ".join(f"({rule.broken_if}) IS TRUE" for rule in rules))
