import math

import pytest

from tallyhouse.operators.histograms import histogram
from tallyhouse.operators.profiling import (
    describe_columns,
    frequencies,
    profile_text_table,
    summary_statistics,
)
from tallyhouse.operators.rollup import count_and_total, max_row_per_key
from tests.comparing import assert_rows


def test_frequencies_handles_mixed_types_and_counts_nulls(table):
    df = table("a string, b int", [("x", 1), ("x", None), ("X", 1)]).toDF("a.1", "b")
    assert_rows(
        frequencies(df, ["a.1", "b"]),
        [("a.1", "x", 2), ("a.1", "X", 1), ("b", "1", 2), ("b", None, 1)],
    )


def test_summary_statistics_excludes_missing_values_per_column(table):
    df = table(
        "two float, one int, none double",
        [(1.0, 5, None), (3.0, None, math.nan), (math.nan, None, None)],
    )
    expected = [
        ("two", 2, 1, 2.0, math.sqrt(2), 1.0, 3.0),
        ("one", 1, 2, 5.0, None, 5.0, 5.0),
        ("none", 0, 3, None, None, None, None),
    ]
    assert_rows(summary_statistics(df, df.columns), expected)


def test_column_and_table_profiles_handle_special_characters(table):
    df = table("a string, b string", [("\U0001f45e", ""), (None, "xyz")]).toDF(
        "Total($)", "{b}"
    )
    assert_rows(
        describe_columns(df),
        [(1, "Total($)", "string", 2, 1), (2, "{b}", "string", 2, 2)],
    )
    assert_rows(profile_text_table(df), [(2, 2, 1, 4)])


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(table):
    df = table(
        "x double",
        [
            (value,)
            for value in (0.0, 1.9, 2.0, 8.0, None, math.nan, math.inf, -math.inf)
        ],
    )
    bins = [("x", 1, 0.0, 2.0, 2), ("x", 2, 2.0, 4.0, 1), ("x", 4, 6.0, 8.0, 1)]
    assert_rows(histogram(df, ["x"], 4), bins)
    assert_rows(
        histogram(df, ["x"], 4, keep_empty=True), [*bins, ("x", 3, 4.0, 6.0, 0)]
    )


def test_histogram_puts_constant_values_in_first_bin_and_rejects_zero_bins(table):
    df = table("x double, kind string", [(5.0, "a"), (5.0, None)])
    assert_rows(
        histogram(df, ["x"], 3, by=["kind"]),
        [("x", 1, "a", 5.0, 5.0, 1), ("x", 1, None, 5.0, 5.0, 1)],
    )
    with pytest.raises(ValueError, match="one bin"):
        histogram(df, ["x"], 0)


def test_unparseable_amounts_are_counted_but_not_summed(table):
    df = table(
        "key int, amount string", [(1, "5"), (1, None), (2, "?"), (3, "NaN"), (3, "1")]
    )
    assert_rows(
        count_and_total(df, ["key"], "amount", "n", "total"),
        [(1, 2, 5.0), (2, 1, None), (3, 2, math.nan)],
    )


def test_currency_totals_are_exact_in_any_order_and_other_amounts_are_not_rounded(
    table,
):
    amounts = {
        1: ["0.1", "0.2", "0.3"],
        2: ["0.3", "0.2", "0.1"],
        3: ["1e-9", "0"],
        4: ["1e307"],
        5: ["1", "0.125"],
    }
    df = table(
        "key int, amount string",
        [(key, amount) for key in amounts for amount in amounts[key]],
    )
    totals_df = count_and_total(df, ["key"], "amount", "n", "total").select(
        "key", "total"
    )
    assert dict(totals_df.collect()) == {1: 0.6, 2: 0.6, 3: 1e-9, 4: 1e307, 5: 1.125}


def test_max_row_per_key_ranks_nan_highest_and_null_lowest(table):
    versions = [
        (1, 1, 9.0),
        (1, 2, None),
        (2, 1, math.nan),
        (2, 1, 1e300),
        (3, 1, None),
        (3, 1, -5.0),
    ]
    max_rows_df = max_row_per_key(
        table("key int, delivery int, x double", versions), ["key"], ["delivery", "x"]
    )
    assert_rows(max_rows_df, [(1, 2, None), (2, 1, math.nan), (3, 1, -5.0)])
