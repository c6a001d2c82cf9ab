"""Monetary arithmetic. Sums use exact decimals; only the final division uses doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"

# Exclusive lower bounds on revenue for the high- and medium-value customer segments.
HIGH_VALUE_THRESHOLD = 1000
MEDIUM_VALUE_THRESHOLD = 500


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if all are null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if all are null."""
    return zero_if_null(total(amount))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null if the divisor is 0."""
    return F.try_divide(_as_double(dividend), _as_double(divisor))


def mean(amount: Column | str) -> Column:
    """Return the unrounded mean. Spark's built-in `avg` would limit a decimal mean to six places."""
    return safe_divide(F.sum(amount), F.count(amount))


def round_to_cents(amount: str, money_type: str) -> Column:
    """Round a double's decimal representation half up to cents (1.005 gives 1.01). Return null on overflow.

    A cast does this by converting the double to a string. Comparing against the double nearest to
    the half cent is equally exact, at half the cost.
    """
    floor_cents = f"floor(abs({amount}) * 100)"
    cents = f"bigint(signum({amount})) * ({floor_cents} + int(abs({amount}) >= (2 * {floor_cents} + 1) / 200))"
    return F.expr(
        f"if(abs({amount}) < 1e12, try_cast(cast({cents} AS decimal(15, 0)) * 0.01 AS {money_type}), NULL)"
    )


def value_segment(
    revenue: Column,
    high: float = HIGH_VALUE_THRESHOLD,
    medium: float = MEDIUM_VALUE_THRESHOLD,
) -> Column:
    """Assign a customer value segment by revenue. Null revenue maps to `Low Value`."""
    return (
        F.when(revenue > high, "High Value")
        .when(revenue > medium, "Medium Value")
        .otherwise("Low Value")
    )


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
