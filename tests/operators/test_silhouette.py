import random

import pytest

from tallyhouse.operators import lookup, silhouette
from tallyhouse.operators.silhouette import grouping_silhouette
from tests import brute_force
from tests.comparing import assert_rows


def test_silhouette_matches_hand_computed_value(table):
    df = table(
        "kind int, x int, y int",
        [(0, 0, 0), (0, 1, 0), (0, 0, 2), (1, 8, 8), (1, 9, 7), (2, 20, 1)],
    )
    assert grouping_silhouette(df, ["kind"], ["x", "y"]).first() == (
        "kind",
        3,
        6,
        pytest.approx(0.812599146),
    )


@pytest.mark.parametrize(
    ("slabs", "broadcast_bytes"), [(32, lookup.BROADCAST_BYTES), (1, 0)]
)
def test_matches_brute_force_across_slab_counts_and_join_strategies(
    table, monkeypatch, slabs, broadcast_bytes
):
    monkeypatch.setattr(silhouette, "SLABS_PER_DEVIATION", slabs)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(6)
    points = [
        (3.0, 3.0) if i % 3 == 0 else (rng.uniform(0, 90), rng.gauss(0, 2))
        for i in range(2500)
    ]
    groupings = {
        "bands": [f"band {int(x + rng.random())}" for x, _ in points],
        "mixed": [
            rng.choice(["a", "b", ""]) if i > 9 else f"alone {i}"
            for i in range(len(points))
        ],
        "single": ["all"] * len(points),
    }
    records = zip(*groupings.values(), *zip(*points))
    df = table("bands string, mixed string, single string, x double, y double", records)
    expected = [
        (name, len(set(labels)), 2500, brute_force.silhouette(points, labels))
        for name, labels in groupings.items()
    ]
    assert_rows(
        grouping_silhouette(df.repartition(2), list(groupings), ["x", "y"]), expected
    )


def test_finds_nearest_cluster_when_clusters_are_far_apart(table):
    records = [
        (f"near {centre}", centre + step / 1000)
        for centre in (0, 10, 500)
        for step in range(1024)
    ]
    labels, positions = zip(*records)
    expected = [
        ("kind", 3, len(records), brute_force.silhouette(list(zip(positions)), labels))
    ]
    assert_rows(
        grouping_silhouette(table("kind string, x double", records), ["kind"], ["x"]),
        expected,
    )


def test_identical_points_score_zero(table):
    df = table("kind string, x float", [("a", 0.1)] * 7 + [("b", 0.1)] * 3)
    assert_rows(grouping_silhouette(df, ["kind"], ["x"]), [("kind", 2, 10, 0.0)])
