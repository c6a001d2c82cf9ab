"""Tests for analytics reports on small order datasets with hand-computed expected values."""

from datetime import UTC, date, datetime, timedelta

from tests.builders import make_fact_df, order
from tests.comparison import rows_of, sorted_column_values
from tillhouse.analytics import customers, products, reports, revenue, views

NEW_YEAR = date(2024, 1, 1)


def day(offset: int) -> date:
    return NEW_YEAR + timedelta(offset)


def test_top_products_groups_by_name_and_breaks_revenue_ties_by_name(spark):
    ties = [
        order("O", product_name=name, revenue=10) for name in [None, *"kjihgfedcba"]
    ]
    same_name_orders = [
        order("O", product_id=name, product_name="z", revenue=6, sales_amount=n)
        for n, name in enumerate("PQ")
    ]
    result = rows_of(
        reports.top_products(
            make_fact_df(spark, *ties, *same_name_orders, order("O", revenue=None))
        ),
        ordered=True,
    )
    assert result[0] == ("z", "Kitchen", 2, 12, 0.5)
    assert "".join(row[0] for row in result) == "zabcdefghi"


def test_recency_is_days_since_last_order(spark):
    fact_df = make_fact_df(
        spark,
        order("A", day(-9)),
        order("B", day(-1)),
        order("C", day(3), customer_id="early"),
    )
    assert rows_of(
        reports.customer_rfm(fact_df, NEW_YEAR, high=70, medium=36), ordered=True
    ) == [
        ("C1", 1, 2, 72, "High Value"),
        ("early", -3, 1, 36, "Low Value"),
    ]


def test_duplicate_order_counts_once_in_monthly_view_and_twice_in_trend(spark):
    fact_df = make_fact_df(spark, order("A"), order("A"))
    views.create_session_views(fact_df)
    assert rows_of(
        spark.sql("SELECT order_count, total_revenue FROM monthly_revenue")
    ) == [(1, 72)]
    assert rows_of(reports.monthly_revenue_trend(fact_df)) == [(2024, 3, 72, 1, 2)]


def test_rollup_distinguishes_null_region_from_total_and_counts_distinct_customers(
    spark,
):
    fact_df = make_fact_df(
        spark,
        order("A", day(0), region=None),
        order("B", day(40)),
        order("C", day(100)),
    )
    yearly_df = revenue.revenue_rollup(fact_df).filter(
        "time_level = 'year' AND NOT by_category"
    )
    expected = [(False, None, 3, 1), (True, "North", 2, 1), (True, None, 1, 1)]
    assert (
        rows_of(
            yearly_df.select("by_region", "region", "total_orders", "unique_customers")
        )
        == expected
    )


def test_growth_is_null_when_comparison_month_has_no_orders(spark):
    months = [(2023, 3, 10), (2023, 12, 20), (2024, 1, 30), (2024, 3, 40)]
    fact_df = make_fact_df(
        spark,
        *(
            order("O", date(year, month, 5), revenue=value)
            for year, month, value in months
        ),
    )
    growth_df = revenue.monthly_growth(fact_df).select(
        "monthly_revenue", "month_ratio", "year_ratio", "year_to_date"
    )
    assert rows_of(growth_df) == [
        (10, None, None, 10),
        (20, None, None, 30),
        (30, 1.5, None, 30),
        (40, None, 4.0, 70),
    ]


def test_late_arriving_data_restates_order_month(spark):
    loads = [(30, None), (10, datetime(2024, 3, 1, tzinfo=UTC))]
    fact_df = make_fact_df(
        spark,
        *(
            order("O", day(30), revenue=value, processed_timestamp=ts)
            for value, ts in loads
        ),
    )
    assert rows_of(
        revenue.late_load_restatement(fact_df).select("months_late", "share_known")
    ) == [(0, 0.75), (2, 1.0)]


def test_tied_values_get_equal_rfm_scores(spark):
    values = [1, 1, 1, 1, 5, 6, 7]
    fact_df = make_fact_df(
        spark,
        *(
            order("O", customer_id=f"C{n}", revenue=value)
            for n, value in enumerate(values)
        ),
    )
    assert sorted_column_values(customers.rfm_quintile_scores(fact_df), "rfm_code") == [
        "111"
    ] * 4 + ["113", "114", "115"]


def test_customer_stays_active_for_exactly_thirty_days(spark):
    orders = [("C1", 0), ("C2", 29), ("C2", 30)]
    fact_df = make_fact_df(
        spark, *(order("O", day(offset), customer_id=name) for name, offset in orders)
    )
    active_df = customers.rolling_active_customers(fact_df).select(
        "order_date", "customers_30d", "orders_30d"
    )
    assert rows_of(active_df) == [(day(0), 1, 1), (day(29), 2, 2), (day(30), 1, 2)]


def test_segment_migration_compares_only_consecutive_years_with_orders(spark):
    orders = [("C1", 1999, 1), ("C1", 2023, 600), ("C1", 2024, 2000), ("C2", 2024, 1)]
    fact_df = make_fact_df(
        spark,
        *(
            order("O", date(year, 6, 1), customer_id=name, revenue=n)
            for name, year, n in orders
        ),
    )
    expected = [
        (2023, "Inactive", "Low Value", 1, 0, 1),
        (2023, "Medium Value", "High Value", 1, 600, 2000),
    ]
    assert rows_of(customers.segment_migration(fact_df)) == expected


def test_cohort_retention_is_measured_from_first_order_month(spark):
    fact_df = make_fact_df(
        spark,
        order("A", day(0)),
        order("B", day(1), customer_id="C2"),
        order("C", day(70)),
    )
    cohort_df = customers.cohort_retention(fact_df).select(
        "months_since", "retention", "value_per_customer"
    )
    assert rows_of(cohort_df) == [(0, 1.0, 36.0), (2, 0.5, 54.0)]


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(spark):
    fact_df = make_fact_df(
        spark,
        *(
            order("O", product_id=f"P{value}", revenue=value)
            for value in (80, 15, 5, 0)
        ),
    )
    classes_df = products.product_revenue_concentration(fact_df).select(
        "product_rank", "cumulative_share", "revenue_class"
    )
    assert rows_of(classes_df) == [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C")]


def test_reverting_to_previous_price_creates_new_version(spark):
    prices = [(0, 4), (0, 4), (0, 9), (5, 4), (6, 4), (6, 5), (7, None), (8, 4)]
    fact_df = make_fact_df(
        spark, *(order("O", day(offset), unit_price=price) for offset, price in prices)
    )
    expected = [
        (1, 4, day(0), day(6), 4),
        (2, 5, day(6), day(8), 2),
        (3, 4, day(8), None, 1),
    ]
    assert (
        rows_of(products.product_price_history(fact_df).drop("product_id")) == expected
    )
