"""Detect near-duplicate embeddings, prefiltering with one-bit quantization (RaBitQ; Gao and Long, 2024).

A vector's code is the signs of its randomly rotated coordinates, stored with a correction factor: the
cosine similarity between the vector and its code. The code's dot product with another vector, divided by
that factor, is an unbiased estimate of their similarity with a known error. Only pairs whose confidence
bound reaches the threshold are recomputed exactly.

To avoid quadratic work within a label, vectors are bucketed with random-hyperplane LSH and compared only
if they share a bucket in at least one hyperplane set. The allowed miss rate determines the number of sets.
Codes are compared first; a full vector is shuffled only to the cells where another code is close to its own.
Tasks emit a count and one link per vector rather than every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.cells import compare_within_cells
from tallyhouse.llm.components import UnionFind, connected_components
from tallyhouse.llm.texts import list_array, mix64
from tallyhouse.operators.lookup import join_dimension
from tallyhouse.sources.scratch import briefly_materialized, materialize

_ENCODED_SCHEMA = "node long, copies long, vector {}, code array<tinyint>, factor double, buckets array<long>, width int"
_TILE_ROWS = 512

# Estimates are computed in single precision; this allows for their rounding error.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CosineSettings:
    """Settings for near-duplicate detection by cosine similarity.

    Vectors are linked if their similarity is at least ``threshold``. ``miss_rate`` bounds the probability of
    missing a link. ``cell_rows`` and ``part_rows`` are the typical and maximum number of vectors on one side of
    a comparison.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-4
    cell_rows: int = 1024
    part_rows: int = 4096
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "The threshold and the miss rate must lie between 0 and 1."
            )

    @property
    def parting_chance(self) -> float:
        """The probability that a random hyperplane separates two vectors whose similarity equals the threshold."""
        return math.acos(self.threshold) / math.pi

    @property
    def risk(self) -> float:
        """The miss rate budget for each stage: bucketing, code comparison and similarity estimation."""
        return self.miss_rate / 3

    def most_differing_bits(self, dim: int) -> int:
        """Return the Hamming distance cutoff for the codes of linked vectors, computed as a binomial quantile."""
        flip_prob = self.parting_chance

        def binomial_pmf(bits: int) -> float:
            log_comb = (
                math.lgamma(dim + 1)
                - math.lgamma(bits + 1)
                - math.lgamma(dim - bits + 1)
            )
            return math.exp(
                log_comb
                + bits * math.log(flip_prob)
                + (dim - bits) * math.log1p(-flip_prob)
            )

        return sum(
            cdf < 1 - self.risk for cdf in accumulate(map(binomial_pmf, range(dim)))
        )

    def hyperplanes(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of sets, and of hyperplanes per set, needed to partition ``num_vectors`` into cells."""
        planes = math.ceil(math.log2(max(num_vectors / self.cell_rows, 1)))
        separation_prob = 1 - (1 - self.parting_chance) ** planes
        return (
            math.ceil(math.log(self.risk, separation_prob)) if planes else 1
        ), planes


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors and estimates similarity from their codes. The seed and dimension determine the rotation."""

    settings: CosineSettings
    _rotations: dict[int, np.ndarray] = field(default_factory=dict)

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        dim = unit_vectors.shape[1]
        if dim not in self._rotations:
            q, r = np.linalg.qr(
                np.random.default_rng(self.settings.seed).standard_normal((dim, dim))
            )
            self._rotations[dim] = (q * np.sign(np.diag(r))).astype(np.float32)
        return unit_vectors.astype(np.float32) @ self._rotations[dim]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits and correction factor."""
        rotated = self.rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1, dtype=float
        ) / math.sqrt(unit_vectors.shape[1])

    @staticmethod
    def estimate(
        codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Return unbiased cosine similarity estimates between encoded vectors (rows) and rotated vectors (columns)."""
        dim = rotated.shape[1]
        return (
            _unpack_signs(codes, dim)
            / (factors[:, None] * math.sqrt(dim)).astype(np.float32)
        ) @ rotated.T

    def lowest_estimate(self, factors: np.ndarray, dim: int) -> np.ndarray:
        """Return each code's lower confidence bound on the estimated similarity of a true link."""
        threshold = self.settings.threshold
        z_score = -NormalDist().inv_cdf(self.settings.risk)
        variance = (
            np.maximum(1 / factors**2 - 1, 0) * (1 - threshold**2) / max(dim - 1, 1)
        )
        return threshold - z_score * np.sqrt(variance) - _ROUNDING_TOLERANCE


def _unpack_signs(codes: np.ndarray, dim: int) -> np.ndarray:
    return np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _unit_vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(lists).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encode(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer, sets: int, planes: int
):
    """Add each vector's code, correction factor, and LSH bucket within its label for each hyperplane set."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            unit_vectors = _unit_vectors(rows["vector"])
            codes, factors = quantizer.encode(unit_vectors)
            normals = np.random.default_rng(
                [quantizer.settings.seed, dim]
            ).standard_normal((sets, dim, planes))
            signatures = np.column_stack(
                [
                    (unit_vectors @ normal > 0) @ (1 << np.arange(planes))
                    for normal in normals
                ]
            )
            buckets = (
                mix64(signatures.astype(np.uint64)).view(np.int64)
                ^ rows["peers"].to_numpy()[:, None]
            )
            encoded = {
                "code": _to_list_array(codes.view(np.int8)),
                "factor": factors,
                "buckets": _to_list_array(buckets),
            }
            encoded["width"] = np.full(len(rows), dim, np.int32)
            yield pa.record_batch(
                {name: rows[name] for name in ("node", "copies", "vector")} | encoded
            )


def _find_candidates(
    cell: pa.Table, left: np.ndarray, right: np.ndarray, settings: CosineSettings
) -> pa.Table:
    """Return the ``node`` and ``plane_set`` of each vector whose code is close to another code in its bucket."""
    cell_key = cell["cell"][0].as_py()
    bucket = cell["bucket"].to_numpy()
    signs = _unpack_signs(_to_matrix(cell["code"]).view(np.uint8), cell_key["width"])
    min_dot_product = cell_key["width"] - 2 * settings.most_differing_bits(
        cell_key["width"]
    )
    is_candidate = np.zeros(len(cell), bool)
    right_signs = signs[right].T
    for start in range(0, len(left), _TILE_ROWS):
        tile = left[start : start + _TILE_ROWS]
        is_close = signs[tile] @ right_signs >= min_dot_product
        is_close &= (bucket[tile, None] == bucket[right]) & (tile[:, None] != right)
        is_candidate[tile] |= is_close.any(axis=1)
        is_candidate[right] |= is_close.any(axis=0)
    return pa.table(
        {"node": cell["node"], "plane_set": np.full(len(cell), cell_key["plane_set"])}
    ).filter(is_candidate)


def _count_links(
    cell: pa.Table, left: np.ndarray, right: np.ndarray, quantizer: Quantizer
) -> pa.Table:
    """Return each linked vector's link count in this comparison and the smallest node id in its local component."""
    nodes, copies, factors = (
        cell[name].to_numpy() for name in ("node", "copies", "factor")
    )
    unit_vectors = _unit_vectors(cell["vector"])
    codes = _to_matrix(cell["code"]).view(np.uint8)
    *earlier_buckets, bucket = _to_matrix(cell["buckets"]).T[
        : cell["cell"][0]["plane_set"].as_py() + 1
    ]
    rotated = quantizer.rotate(unit_vectors[right])
    lower_bounds = quantizer.lowest_estimate(factors, unit_vectors.shape[1])
    union_find = UnionFind(nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    for start in range(0, len(left), _TILE_ROWS):
        tile = left[start : start + _TILE_ROWS]
        is_candidate = (
            quantizer.estimate(codes[tile], factors[tile], rotated)
            >= lower_bounds[tile, None]
        )
        is_candidate &= bucket[tile, None] == bucket[right]
        if left is right:
            is_candidate &= nodes[tile, None] < nodes[right]
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        left_idx = tile[rows]
        right_idx = right[columns]
        is_linked = is_candidate[rows][:, columns]
        # Count a pair that shares several buckets only in the first of them.
        for earlier_bucket in earlier_buckets:
            is_linked &= earlier_bucket[left_idx, None] != earlier_bucket[right_idx]
        is_linked &= (
            unit_vectors[left_idx] @ unit_vectors[right_idx].T
            >= quantizer.settings.threshold
        )
        link_counts[left_idx] += is_linked @ copies[right_idx]
        link_counts[right_idx] += copies[left_idx] @ is_linked
        rows, columns = np.nonzero(is_linked)
        union_find.link(left_idx[rows], right_idx[columns])
    return pa.table(
        {"node": nodes, "other": union_find.smallest(), "links": link_counts}
    ).filter(link_counts > 0)


def _assign_cells(
    df: DataFrame, num_vectors: int, settings: CosineSettings
) -> DataFrame:
    """Replace each row's ``plane_set`` with its ``bucket`` and ``cell`` for that hyperplane set.

    Small buckets share a cell to avoid a separate call for every small label.
    """
    slot = F.pmod(
        F.xxhash64("bucket"), F.lit(num_vectors // settings.cell_rows + 1)
    ).alias("slot")
    bucketed = df.withColumn("bucket", F.expr("buckets[int(plane_set)]"))
    return bucketed.withColumn("cell", F.struct("plane_set", "width", slot)).drop(
        "plane_set", "width"
    )


def _build_links(distinct_df: DataFrame, settings: CosineSettings) -> DataFrame:
    """Return partial link counts and spanning links for the distinct vectors."""
    total, max_group_size = (
        distinct_df.groupBy("peers").count().agg(F.sum("count"), F.max("count")).first()
    )
    sets, planes = settings.hyperplanes(max_group_size or 0)
    quantizer = Quantizer(settings)
    schema = _ENCODED_SCHEMA.format(
        distinct_df.schema["vector"].dataType.simpleString()
    )
    encode = partial(_encode, quantizer=quantizer, sets=sets, planes=planes)
    encoded_df = materialize(distinct_df.drop("content").mapInArrow(encode, schema))

    exploded_df = encoded_df.withColumn(
        "plane_set", F.explode(F.sequence(F.lit(0), F.lit(sets - 1)))
    )
    codes = _assign_cells(exploded_df, total or 0, settings).select(
        "cell", "node", "bucket", "code"
    )
    prefilter = partial(_find_candidates, settings=settings)
    code_matches = compare_within_cells(
        codes, prefilter, "node long, plane_set long", settings.part_rows
    )
    candidates = materialize(
        code_matches.groupBy("node").agg(F.collect_set("plane_set").alias("plane_set"))
    )

    candidate_vectors = encoded_df.join(candidates, "node").withColumn(
        "plane_set", F.explode("plane_set")
    )
    vectors = _assign_cells(candidate_vectors, candidates.count(), settings).drop(
        "bucket"
    )
    compare = partial(_count_links, quantizer=quantizer)
    return compare_within_cells(
        vectors, compare, "node long, other long, links long", settings.part_rows
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    settings: CosineSettings = CosineSettings(),
    key: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_links``, ``component_id`` (its component's smallest key) and ``kept``.

    Only vectors with the same label and dimension are compared, and every link meets the threshold in double
    precision. Identical vectors are compared once, but every occurrence is counted, including duplicate rows.
    A row has no links if its key or label is null, or if its vector is null, empty, zero, or contains
    a null or non-finite value. Other columns are ignored, and an empty input produces an empty result.
    """
    input_df = vectors.select(
        column(key).cast("long"), column(embedding), column(label)
    ).toDF("id", "vector", "label")
    is_valid = """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    digest = (
        "struct(xxhash64(label, vector) AS high, xxhash64(1, vector, label) AS low)"
    )
    hashed_df = input_df.selectExpr(
        "*",
        f"IF({is_valid}, {digest}, NULL) AS content",
        "xxhash64(label, size(vector)) AS peers",
    )

    by_content = hashed_df.where("content IS NOT NULL").groupBy(
        "content", "peers", "vector"
    )
    with (
        briefly_materialized(
            by_content.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        ) as distinct_df,
        briefly_materialized(_build_links(distinct_df, settings)) as links,
    ):
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        joined_df = distinct_df.join(link_counts, "node", "left").join(
            connected_components(links), "node", "left"
        )
        duplicate_groups = materialize(
            joined_df.selectExpr(
                "content",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "coalesce(component, node) AS component",
            ).where("n_links > 0")
        )
    component = F.coalesce("component", "id")
    return join_dimension(
        hashed_df.select("id", "content"), duplicate_groups, "content", row_id="id"
    ).select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
