import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallyhouse.operators import sketches
from tallyhouse.operators.sketches import (
    estimate_cardinality,
    estimate_percentiles,
    frequent_values,
)
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def long_tail():
    """Return values whose cardinality far exceeds sketch capacity, with a few on each side of the frequency threshold."""
    values = (
        ["hot"] * 33_000
        + ["just in"] * 500
        + ["just out"] * 399
        + [""] * 900
        + [None] * 2000
    )
    values += [f"rare {i}" for i in range(100_000 - len(values))]
    random.Random(5).shuffle(values)
    return values


def test_cardinality_estimate_is_within_tolerance_and_ignores_nulls(
    table, long_tail, as_if_large
):
    df = table(
        "wide string, narrow string",
        [(value, value and value[:1]) for value in long_tail],
    ).repartition(7)
    stats_by_column = {
        name: stats for name, *stats in estimate_cardinality(df, df.columns).collect()
    }
    assert stats_by_column["wide"] == [
        100_000,
        pytest.approx(len(set(long_tail)) - 1, rel=0.03),
    ]
    assert stats_by_column["narrow"] == [100_000, 4]


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_value_counts_are_within_error_bounds(
    table, long_tail, as_if_large, partitions
):
    df = table(
        "x string, void string", [(value, None) for value in long_tail]
    ).repartition(partitions)
    estimates = frequent_values(df, df.columns, share=0.005, error=0.001).collect()
    counts = Counter(long_tail)
    assert {row.category for row in estimates} == {"hot", "just in", ""}
    assert all(
        abs(row.count_estimate - counts[row.category]) <= 100
        and row.row_count == 100_000
        for row in estimates
    )


@pytest.mark.parametrize("merge_groups", [sketches.MERGE_GROUPS, 3])
def test_percentile_estimates_are_input_values_within_rank_tolerance(
    table, monkeypatch, merge_groups
):
    monkeypatch.setattr(sketches, "MERGE_GROUPS", merge_groups)
    rng = random.Random(8)
    groups = {
        "long": [rng.lognormvariate(3, 2) for _ in range(60_000)],
        None: [7.0] * 50 + [1.0],
        "one": [2.5],
    }
    invalid_rows = [("long", math.nan), ("long", math.inf), ("none", None)]
    df = table(
        "kind string, x double",
        [*((kind, x) for kind in groups for x in groups[kind]), *invalid_rows],
    )
    estimates = estimate_percentiles(
        df.repartition(7), "x", [1, 50, 99], by=["kind"]
    ).collect()
    assert len(estimates) == 9
    for kind, percentile, count, estimate in estimates:
        values = sorted(groups[kind])
        tolerance = 0.001 * count + 1
        assert count == len(values) and estimate in values
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_sketches_handle_empty_input(table):
    df = table("x string, y double", [])
    assert_rows(estimate_cardinality(df, ["x"]), [("x", 0, 0)])
    assert frequent_values(df, ["x"], 0.1, 0.01).isEmpty()
    assert estimate_percentiles(df, "y", [50]).isEmpty()
