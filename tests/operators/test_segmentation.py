import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import features, lookup, segmentation
from tallyhouse.operators.centres import assign_nearest, refine_centres
from tallyhouse.operators.features import FeatureEncoder, FeatureSpec
from tallyhouse.operators.grouped_kmeans import GroupedKMeans
from tallyhouse.operators.segmentation import (
    KMeansSettings,
    SegmentationTrainingSet,
    fit_centres,
)
from tallyhouse.operators.wide_centres import WideCentres, sample_initial_centres
from tests import brute_force
from tests.comparing import assert_rows, get_physical_plan

LINES_SCHEMA = "id int, receipt string, kind string, x double"
SPEC = FeatureSpec(one_hot=["receipt", "kind"], numeric=["x"])


def make_blobs(size: int, gap: float) -> list[dict]:
    """Generate receipt lines in three Gaussian clusters ``gap`` apart. A line's cluster is its id modulo 3."""
    rng = random.Random(size)
    return [
        {
            "id": line_id,
            "receipt": "hot" if rng.random() < 1 / 3 else f"r{rng.randrange(400)}",
            "kind": rng.choice("abc"),
            "x": rng.gauss(gap * (line_id % 3), 0.3),
        }
        for line_id in range(size)
    ]


def create_lines_df(table, lines):
    return table(LINES_SCHEMA, [list(line.values()) for line in lines])


@pytest.fixture(params=["broadcast", "grouped", "joined"])
def each_way(request, monkeypatch):
    """Return a function that adapts a feature spec to the k-means fitting strategy under test."""
    if request.param == "joined":
        monkeypatch.setattr(segmentation, "MAX_SHARED_SLOTS", -1)
    return lambda spec: (
        spec
        if request.param == "broadcast"
        else replace(spec, growing=next(iter(spec.one_hot), None))
    )


def test_recovers_clusters_and_metrics_match_brute_force(table, each_way):
    training = make_blobs(330, gap=20)
    test = make_blobs(90, gap=20)
    training_set = SegmentationTrainingSet.prepare(
        create_lines_df(table, training), each_way(SPEC)
    )
    segmenter = training_set.fit(KMeansSettings(k=3))
    scored = sorted(
        segmenter.assign_and_rate(create_lines_df(table, test), ["id"]).collect()
    )
    assert (
        len({row.segment for row in scored})
        == len({(row.id % 3, row.segment) for row in scored})
        == 3
    )

    x_train, x_test = (
        brute_force.design(rows, training, SPEC.one_hot, SPEC.numeric)
        for rows in (training, test)
    )
    assert scored[0].silhouette == pytest.approx(
        brute_force.silhouette(x_test, [row.segment for row in scored])
    )
    assert training_set.total_cost() == pytest.approx(
        brute_force.sum_of_squares(x_train)
    )
    within_cluster_cost = sum(
        brute_force.sum_of_squares(x_train[cluster::3]) for cluster in range(3)
    )
    assert segmenter.cost(create_lines_df(table, training)) == pytest.approx(
        within_cluster_cost
    )


@pytest.mark.parametrize(
    "spec",
    [
        FeatureSpec(numeric=["Pago($)"]),
        FeatureSpec(one_hot=["T.kind"]),
        FeatureSpec(ordinal=["T.kind"]),
    ],
    ids=["numeric", "one_hot", "ordinal"],
)
def test_fits_single_feature_type_with_special_characters_in_column_names(
    table, each_way, spec
):
    df = table(
        "`line no.` int, `T.kind` int, `Pago($)` int",
        [(line, line % 3, line % 3) for line in range(12)],
    )
    segmenter = SegmentationTrainingSet.prepare(df, each_way(spec)).fit(
        KMeansSettings(k=3)
    )
    scored = segmenter.assign_and_rate(df, ["line no."]).collect()
    assert (
        len({segment for _, segment, _ in scored})
        == len({(line % 3, segment) for line, segment, _ in scored})
        == 3
    )
    assert scored[0].silhouette == pytest.approx(1)


def test_identical_points_form_one_segment_with_null_silhouette(table, each_way):
    df = table(LINES_SCHEMA, [(line_id, "r", "a", 1.0) for line_id in range(4)])
    scored_df = (
        SegmentationTrainingSet.prepare(df, each_way(SPEC))
        .fit()
        .assign_and_rate(df, ["id"])
    )
    assert_rows(scored_df, [(line_id, 0, None) for line_id in range(4)])


def test_fits_one_centre_per_point_when_k_exceeds_distinct_points(table):
    columns = [f"x{axis}" for axis in range(30)]
    points = [[1.0] * 30, [2.0] * 30]
    df = table(", ".join(f"{name} double" for name in columns), points * 3)
    assert sorted(fit_centres(df, columns)) == points


def test_empty_training_set_assigns_null_segments(table):
    empty_df = table(LINES_SCHEMA, [])
    df = table(LINES_SCHEMA, [(1, "r", "a", 1.0)])
    assert_rows(
        SegmentationTrainingSet.prepare(empty_df, SPEC)
        .fit()
        .assign_and_rate(df, ["id"]),
        [(1, None, None)],
    )
    assert_rows(
        assign_nearest(df, ["x"], fit_centres(empty_df, ["x"])).select("id", "segment"),
        [(1, None)],
    )


def test_join_based_iterations_match_dense_kmeans(table, as_if_large, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    lines = make_blobs(240, gap=0.2)
    encoder = FeatureEncoder.fit(create_lines_df(table, lines), SPEC)
    points_df = encoder.encode(create_lines_df(table, lines)).checkpoint()
    initial_centres = WideCentres.of(
        points_df.withColumn("segment", F.col("id") % 3), encoder.layout
    )
    centres = initial_centres.refined(points_df, iterations=2)

    dense = brute_force.design(lines, lines, SPEC.one_hot, SPEC.numeric)
    segments = np.arange(len(lines)) % 3
    for _ in range(3):
        means = [dense[segments == segment].mean(axis=0) for segment in range(3)]
        segments, distances = brute_force.find_nearest_centroids(dense, means)
    assigned_df = centres.assign(points_df).select("id", "segment", "squared_distance")
    assert_rows(
        assigned_df, zip(range(len(lines)), segments.tolist(), distances.tolist())
    )


def dense_kmeans(dense, initial_ids, iterations: int):
    """Run reference k-means on dense vectors and return segments, squared distances and an empty-cluster flag.

    The flag is true if a cluster had no points in any iteration.
    """
    centres, had_empty_cluster = dense[initial_ids], False
    for _ in range(iterations):
        masks = (
            brute_force.find_nearest_centroids(dense, centres)[0]
            == np.arange(len(centres))[:, None]
        )
        centres = [
            dense[mask].mean(axis=0) if mask.any() else centre
            for mask, centre in zip(masks, centres)
        ]
        had_empty_cluster |= not masks.any(axis=1).all()
    return *brute_force.find_nearest_centroids(dense, centres), had_empty_cluster


def check_against_dense_kmeans(table, lines, initial_ids: list[int], iterations: int):
    training_set = SegmentationTrainingSet.prepare(
        create_lines_df(table, lines), replace(SPEC, growing="receipt")
    )
    encoded_df = training_set.encoder.encode(create_lines_df(table, lines))
    coordinates = {
        i: point
        for i, *point in encoded_df.select(
            "id", *training_set.encoder.layout.columns
        ).collect()
    }
    segmenter = training_set.fit_from(
        [list(map(float, coordinates[i])) for i in initial_ids], iterations
    )
    dense = brute_force.design(lines, lines, SPEC.one_hot, SPEC.numeric)
    segments, distances, had_empty_cluster = dense_kmeans(
        dense, initial_ids, iterations
    )
    assigned_df = segmenter.centres.assign(encoded_df).select(
        "id", "segment", "squared_distance"
    )
    assert_rows(
        assigned_df, zip(range(len(lines)), segments.tolist(), distances.tolist())
    )
    return segments, had_empty_cluster


@pytest.mark.parametrize(
    ("shared_slots", "iterations"), [(100, 20), (100, 1), (3, 20), (0, 2)]
)
def test_rare_categories_affect_assignments_as_in_dense_kmeans(
    table, monkeypatch, shared_slots, iterations
):
    monkeypatch.setattr(segmentation, "MAX_SHARED_SLOTS", shared_slots)
    monkeypatch.setattr(segmentation, "MAX_GROUPED_ROWS", 10)
    monkeypatch.setattr(features, "MAX_ROWS_PER_TASK", 70)
    lines = [
        {**line, "kind": "a", "x": line["x"] / 5} for line in make_blobs(200, gap=0)
    ]
    segments, _ = check_against_dense_kmeans(table, lines, [0, 1, 2, 3], iterations)
    frequent_features = np.array(
        [[line["receipt"] == "hot", line["x"]] for line in lines]
    )
    assert (
        dense_kmeans(frequent_features, [0, 1, 2, 3], iterations)[0] != segments
    ).sum() > 5


@pytest.mark.parametrize("shared_slots", [100, 0])
def test_empty_cluster_keeps_previous_centre(table, monkeypatch, shared_slots):
    monkeypatch.setattr(segmentation, "MAX_SHARED_SLOTS", shared_slots)
    positions = [0, 10, 100, 110, 110, 110, 110, 200]
    lines = [
        {"id": i, "receipt": f"r{i}", "kind": "a", "x": float(x)}
        for i, x in enumerate(positions)
    ]
    _, had_empty_cluster = check_against_dense_kmeans(
        table, lines, [0, 1, 7], iterations=4
    )
    assert had_empty_cluster


def test_grouped_kmeans_iterations_do_not_shuffle(table):
    kmeans = GroupedKMeans(np.array([[0.0, 1.0], [2.0, 9.0]]), shared=[1], growing=0)
    groups_df = kmeans.group(
        table(
            "receipt bigint, x double",
            [(0, 1.0), (0, 2.0), (1, 8.0), (1, 1.0), (2, 9.0)],
        )
    )
    assert sorted(len(row.points) // 2 for row in groups_df.collect()) == [1, 1, 1, 2]
    assert "Exchange" not in get_physical_plan(kmeans.fit(groups_df, iterations=5))


def test_initial_centres_use_all_features_and_are_independent_of_partitioning(table):
    df = table(
        LINES_SCHEMA, [(line_id, f"r{line_id % 3}", "a", 1.0) for line_id in range(30)]
    )
    training_set = SegmentationTrainingSet.prepare(df, replace(SPEC, growing="receipt"))
    first, second = (
        sample_initial_centres(
            training_set.points.repartition(n), training_set.encoder.layout, 5, seed=1
        )
        for n in (1, 4)
    )
    assert first == second and sorted(first) == [[0, 0, 1], [1, 0, 1], [2, 0, 1]]


def test_exceeding_broadcast_width_raises_instead_of_truncating(table, monkeypatch):
    monkeypatch.setattr(features, "MAX_BROADCAST_WIDTH", 5)
    with pytest.raises(ValueError, match="growing"):
        SegmentationTrainingSet.prepare(
            create_lines_df(table, make_blobs(30, gap=1)), SPEC
        )


def test_no_rows_are_assigned_to_empty_segment(table):
    lines_df = create_lines_df(table, make_blobs(30, gap=20))
    encoder = FeatureEncoder.fit(lines_df, SPEC)
    assigned_df = encoder.encode(lines_df).withColumn("segment", F.col("id") % 3 * 2)
    reassigned_df = WideCentres.of(assigned_df, encoder.layout).assign(
        assigned_df.drop("segment")
    )
    assert_rows(
        reassigned_df.select("id", "segment"),
        assigned_df.select("id", "segment").collect(),
    )


def test_warm_start_breaks_ties_by_lowest_index_and_keeps_empty_cluster(table):
    df = table("x float", [(0.0,), (0.0,), (3.0,), (6.0,)])
    initial_centres = [[1], [5], [99]]
    assert_rows(
        refine_centres(df, ["x"], initial_centres, 0),
        [(0, 1.0, 3, 6.0), (1, 5.0, 1, 1.0), (2, 99.0, 0, 0.0)],
    )
    assert_rows(
        refine_centres(df, ["x"], initial_centres, 20),
        [(0, 1.0, 3, 6.0), (1, 6.0, 1, 0.0), (2, 99.0, 0, 0.0)],
    )
