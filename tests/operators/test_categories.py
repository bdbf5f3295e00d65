import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import lookup
from tallyhouse.operators.categories import (
    CategoryList,
    CategoryTable,
    index_categories,
)
from tests.brute_force import sort_by_frequency_desc
from tests.comparing import assert_rows, get_physical_plan


@pytest.fixture(scope="module")
def receipts():
    rng = random.Random(2)
    return ["hot" if i % 3 == 0 else f"r{rng.randrange(900)}" for i in range(2400)]


@pytest.mark.parametrize("fit", [index_categories, CategoryTable.fit])
def test_indexes_by_descending_frequency_then_code_point(table, fit):
    values = ["z", "z", "z", "b", "b", "a", "a", "\U0001f45e", "～", "", None]
    indexer = fit(
        table("x string, void string", [(value, None) for value in values]),
        ["x", "void"],
    )
    assert indexer.sizes == {"x": 6, "void": 0}
    assert list(indexer.counts("x").items()) == [
        ("z", 3),
        ("a", 2),
        ("b", 2),
        ("", 1),
        ("～", 1),
        ("\U0001f45e", 1),
    ]
    df = table(
        "x string, void string", [("a", "a"), ("", None), ("new", None), (None, None)]
    )
    expected = [
        ("a", "a", 1, 0),
        ("", None, 3, 0),
        ("new", None, 6, 0),
        (None, None, 6, 0),
    ]
    assert_rows(indexer.encode(df, ["x", "void"]), expected)


@pytest.mark.parametrize(
    ("cap", "kind"), [(None, CategoryTable), (300, CategoryTable), (10, CategoryList)]
)
def test_high_cardinality_index_uses_category_table(
    table, receipts, as_if_large, cap, kind
):
    df = table("x string", zip(receipts))
    indexer = index_categories(df, ["x"], cap)
    indices = {
        value: i for i, value in enumerate(sort_by_frequency_desc(receipts)[:cap])
    }
    assert isinstance(indexer, kind)
    assert_rows(
        indexer.encode(df, ["x"]),
        [(value, indices.get(value, len(indices))) for value in receipts],
    )


def test_encode_avoids_skew_when_table_is_too_large_to_broadcast(
    table, receipts, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 700)
    indexer = CategoryTable.fit(table("x string", zip(receipts)), ["x"])
    values = [*receipts, "unseen", *[None] * 300]
    encoded_df = indexer.encode(table("x string", zip(values)).repartition(40), ["x"])
    indices = {value: i for i, value in enumerate(sort_by_frequency_desc(receipts))}
    assert "SortMergeJoin" in get_physical_plan(encoded_df)
    assert_rows(
        encoded_df, [(value, indices.get(value, len(indices))) for value in values]
    )
    encoded_rows = encoded_df.select(
        "*", F.spark_partition_id().alias("task")
    ).collect()
    for hot_key in ("hot", None):
        assert (
            max(Counter(row.task for row in encoded_rows if row.x == hot_key).values())
            < values.count(hot_key) / 3
        )


def test_ordinal_codes_sort_tied_indices_lexicographically(table):
    values = ["top", "top", *(f"c{i:02d}" for i in range(1, 12))]
    codes_df = (
        CategoryTable.fit(table("x string", zip(values)), ["x"])
        .ordinal_codes("x")
        .table()
    )
    assert_rows(
        codes_df.select("category_index", "frequency_index"),
        enumerate([0, 1, 10, 11, 2, 3, 4, 5, 6, 7, 8, 9]),
    )


def test_counts_raises_for_high_cardinality_column(table, receipts):
    with pytest.raises(ValueError, match="too many"):
        CategoryTable.fit(table("x string", zip(receipts)), ["x"]).counts("x")
