"""Test that the `Sieve` key filter has no false negatives and that false positives do not affect results."""

from tests.builders import make_raw_df, sale
from tests.comparison import rows_of, sorted_column_values
from tillhouse.operators import sieves
from tillhouse.operators.cleaning import clean_each_file
from tillhouse.operators.sieves import Sieve


def test_filter_matches_duplicate_keys_including_nulls(spark):
    raw_df = make_raw_df(spark, *map(sale, ["A", "A", "B", None, None]))
    matched_df, unmatched_df = Sieve.of_repeats(raw_df, "order_id").split(
        raw_df, "order_id"
    )
    assert (matched_df.count(), sorted_column_values(unmatched_df, "order_id")) == (
        4,
        ["B"],
    )


def test_saturated_filter_has_bounded_size_and_does_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(sieves, "SLOTS", 2)
    ids = [f"O{number:03d}" for number in range(200)]
    raw_df = make_raw_df(
        spark,
        *map(sale, ids),
        *(sale(order_id, region="East") for order_id in ids[:80]),
    )
    assert Sieve.of(raw_df, "order_id").slots.count() == 2
    assert rows_of(clean_each_file(raw_df).select("order_id", "region")) == list(
        zip(ids, ["East"] * 80 + ["North"] * 120)
    )
