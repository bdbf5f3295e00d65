import math

import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import (
    CosineSettings,
    Quantizer,
    find_embedding_duplicates,
)
from tallyhouse.llm.queries import embedding_duplicates
from tests.comparing import assert_rows
from tests.extracts import read_rows
from tests.llm.corpus import propagate_min_labels

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_dedup(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = l2_normalise(vectors.astype(np.float32).astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    components = propagate_min_labels(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, int(edges.sum()), components[vec_id], components[vec_id] == vec_id)
        for vec_id, edges in zip(components, adjacency)
    ]


def generate_clustered_vectors(num_rows: int) -> list[tuple]:
    """Generate clusters with pairwise similarities near the threshold. One cluster and label hold a third of the rows."""
    rng = np.random.default_rng(2)
    cluster_ids = np.where(np.arange(num_rows) % 3, rng.integers(0, 25, num_rows), 0)
    vectors = rng.standard_normal((25, 32))[cluster_ids] + 0.15 * rng.standard_normal(
        (num_rows, 32)
    )
    vectors[-20:] = vectors[0]
    return list(
        zip(range(num_rows), vectors.tolist(), (np.arange(num_rows) % 3).tolist())
    )


def test_duplicates_near_threshold_match_brute_force(table):
    rows = generate_clustered_vectors(500)
    assert_rows(
        find_embedding_duplicates(table(VECTORS_SCHEMA, rows)), brute_force_dedup(rows)
    )


def test_lsh_with_split_cells_counts_each_pair_once(table, without_broadcasts):
    rows = generate_clustered_vectors(360)
    settings = CosineSettings(cell_rows=50, part_rows=90, miss_rate=1e-5)
    assert min(settings.hyperplanes(110)) > 1
    assert_rows(
        find_embedding_duplicates(table(VECTORS_SCHEMA, rows), settings),
        brute_force_dedup(rows),
    )


def test_embedding_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    assert_rows(embedding_duplicates(spark, sample_dir), brute_force_dedup(rows))


def test_invalid_vectors_are_not_marked_as_duplicates(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], "a"),
        (None, [1.0, 2.0], "a"),
    ]
    duplicate_rows = [
        (30, [1e300, 2e300], "a"),
        (31, [1e-300, 2e-300], "a"),
        (32, [1.0, 2.0], "a"),
        (32, [1.0, 2.0], "a"),
    ]
    one_dimensional_rows = [(40, [3.0], "a"), (41, [1.0], "a")]
    vectors_df = table(
        "vec_id long, embedding array<double>, label string",
        rows + duplicate_rows + one_dimensional_rows,
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicate_rows
    ]
    result_df = find_embedding_duplicates(
        vectors_df.selectExpr("*", "0 AS node", "'x' AS n_links", "0 AS content")
    )
    assert_rows(result_df, [*expected, (40, 1, 40, True), (41, 1, 40, False)])


def test_empty_table(table):
    assert find_embedding_duplicates(table(VECTORS_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_estimates_are_unbiased_and_bound_keeps_duplicates_with_few_false_positives(
    cosine,
):
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (cosine, math.sqrt(1 - cosine**2))
    estimates, meets_bound = [], []
    for seed in range(400):
        quantizer = Quantizer(CosineSettings(seed=seed))
        codes, factors = quantizer.encode(pair[:1])
        estimates.append(
            quantizer.estimate(codes, factors, quantizer.rotate(pair[1:])).item()
        )
        meets_bound.append(
            estimates[-1] >= quantizer.lowest_estimate(factors, 64).item()
        )
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.015)
    assert all(meets_bound) if cosine == 0.98 else np.mean(meets_bound) < 0.01
