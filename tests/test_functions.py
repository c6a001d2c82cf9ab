"""Tests for string parsing, currency rounding and object key parsing. The malformed values are synthetic."""

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tillhouse.functions import dates, keys, measures, parsing


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate the expression with the values as column `x` and return a mapping of input to result."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return dict(zip(values, df.select(expression).toArrow()[0].to_pylist()))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_double(spark, either_mode):
    valid = {
        "12.5": 12.5,
        " -3 ": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "-INF": -math.inf,
        "1e999": math.inf,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "1e",
        "\t1",
        "1\n",
        "\u0661",
        "-NaN",
        "$5",
        "1_0",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_double("x"), expected) == expected
    assert all(
        evaluate(
            spark, F.isnan(parsing.parse_double("x")), ["NaN", "nan", " NAN "]
        ).values()
    )


def test_parse_int(spark, either_mode):
    valid = {
        "3": 3,
        " +3 ": 3,
        "2.9": 2,
        "-2.9": -2,
        "7.": 7,
        "007": 7,
        "-2147483648": -(2**31),
    }
    expected = valid | dict.fromkeys(
        [None, "", ".5", "1e2", "x", "2147483648", "3\n", "1 2"]
    )
    assert evaluate(spark, parsing.parse_int("x"), expected) == expected


def test_parse_date(spark, either_mode):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        None,
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
        " 2024-01-05",
        "2024-01-05T00:00",
        "2024-01-05\n",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_date("x"), expected) == expected


def test_is_json_object_accepts_only_single_complete_object(spark):
    valid = [
        "{}",
        ' {\n"a": [1, {"b": null}]\n}\n',
        '{"end_of_document": true, "marker": [7]}',
    ]
    invalid = [
        "",
        "null",
        "7",
        "[]",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{},{"end_of_document":true}]', '{},{"marker":"x"}]']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, parsing.is_json_object("x"), expected) == expected


half_cents = strategies.integers(-(10**12), 10**12).map(
    lambda cents: (cents * 10 + 5) / 1000
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    strategies.lists(
        half_cents | strategies.floats(allow_nan=False), min_size=200, max_size=300
    )
)
def test_round_to_cents_rounds_decimal_repr_half_up(spark, samples):
    def reference_round(amount: float) -> Decimal | None:
        in_range = abs(Decimal(repr(amount))) < Decimal("9999999999.995")
        return (
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if in_range
            else None
        )

    base_amounts = [*samples, 0.005, 1.005, 2.675, -1.005, 105.9 * 3, 9999999999.995]
    amounts = base_amounts + [
        math.nextafter(amount, towards)
        for amount in base_amounts
        for towards in (-math.inf, math.inf)
    ]
    rounded = evaluate(
        spark, measures.round_to_cents("x", "decimal(12,2)"), amounts, "double"
    )
    assert rounded == {amount: reference_round(amount) for amount in amounts}


def test_round_to_cents_returns_null_for_non_finite_or_overflowing_values(
    spark, either_mode
):
    rounded = evaluate(
        spark,
        measures.round_to_cents("x", "decimal(10,2)"),
        [math.nan, math.inf, 1e8, None],
        "double",
    )
    assert set(rounded.values()) == {None}


def test_value_segment_lower_bounds_are_exclusive(spark):
    segments = evaluate(
        spark,
        measures.value_segment(F.col("x")),
        [None, 500.0, 500.01, 1000.0, 1000.01],
        "double",
    )
    assert [segment.split()[0] for segment in segments.values()] == [
        "Low",
        "Low",
        "Medium",
        "Medium",
        "High",
    ]


def test_timestamps_truncate_to_utc_date_and_hour(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    truncated = (
        spark.range(1)
        .select(dates.utc_date(F.lit(timestamp)), dates.utc_hour(F.lit(timestamp)))
        .toArrow()
    )
    assert [column[0].as_py() for column in truncated] == [
        date(1969, 12, 31),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]


def test_is_sales_upload_requires_raw_prefix_and_supported_suffix(spark):
    accepted = ["raw/a.csv", "raw/x/y/b.json", "raw/.parquet"]
    rejected = [
        "raw/a.CSV",
        "raw/a.csv.gz",
        "archive/raw/a.csv",
        "raw/acsv",
        "Raw/a.csv",
        "raw/a.csv/",
    ]
    expected = dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False)
    assert evaluate(spark, keys.is_sales_upload("x"), expected) == expected


def test_report_key_replaces_every_occurrence(spark):
    expected = {
        "raw/raw/a.csv.csv": "metadata/metadata/a_metadata.json_metadata.json",
        "b.json": "b.json",
    }
    assert evaluate(spark, keys.report_key("x"), expected) == expected


def test_feed_is_third_path_segment(spark):
    expected = {
        "raw/day/web/x/a.csv": "web",
        "raw/day/a.csv": "a.csv",
        "raw/day/": "",
        "raw/a.csv": None,
    }
    assert evaluate(spark, keys.feed("x"), expected) == expected


def test_mebibytes_rounds_half_to_even(spark):
    expected = {0: 0.0, 2**17: 0.12, 3 * 2**17: 0.38, 2**17 + 1: 0.13}
    assert evaluate(spark, keys.mebibytes("x"), expected, "bigint") == expected
