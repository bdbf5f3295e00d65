"""Near-duplicate detection with SimHash: link every pair of fingerprints within a given Hamming distance.

Texts are read once and never shuffled, and identical fingerprints are deduplicated. Two fingerprints
within the radius must match on some bit blocks, so they are bucketed into cells by those blocks. Each
task sorts its cell by popcount and compares it tile by tile using XOR, pruning tile pairs whose
popcounts differ by more than the radius. Neither bucketing nor pruning introduces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.cells import compare_within_cells
from tallyhouse.llm.components import UnionFind, connected_components
from tallyhouse.llm.tables import unused_column_names
from tallyhouse.llm.texts import (
    TokenizedBatch,
    map_texts,
    parent_indices,
    concat_ranges,
)
from tallyhouse.operators.lookup import is_broadcastable, join_dimension
from tallyhouse.operators.ranking import top_rows_per_group
from tallyhouse.sources.scratch import briefly_materialized, materialize

BITS = 64
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)

# Approximate cost of shuffling one fingerprint, measured in fingerprint comparisons.
_SHUFFLE_COST = 2000
_MAX_AGREEING_BLOCKS = 6


@dataclass(frozen=True)
class SimHashSettings:
    """``shingle_words`` and ``radius`` (maximum Hamming distance) affect results. The rest only tune performance."""

    shingle_words: int = 4
    radius: int = 4
    cell_rows: int = 2048
    part_rows: int = 32768
    tile_rows: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < BITS:
            raise ValueError(
                f"A shingle needs a word at least, and the radius must be from 0 to {BITS - 1}."
            )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    tokens = TokenizedBatch.of(texts)
    word_counts = np.diff(tokens.bounds)
    shingle_lengths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_lengths + 1, 0)
    text_indices = parent_indices(shingle_counts)
    hashes = tokens.hash_runs(
        concat_ranges(tokens.bounds[:-1], shingle_counts), shingle_lengths[text_indices]
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view(np.int64).ravel()
    )


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a signed long. A bit is set if more than half of the shingle hashes have it set.

    Every occurrence of a shingle counts. Text that is too short forms one shingle; text with no words hashes to zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def agreement_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one mask.

    Out of ``radius + k`` blocks, at least ``k`` must match exactly. A larger ``k`` gives more masks but
    smaller cells, so it is chosen to minimize the estimated cost for ``num_fingerprints``.
    """

    def estimate_cost(k: int) -> float:
        expected_candidates = num_fingerprints / 2 ** (BITS * k / (radius + k))
        return math.comb(radius + k, k) * (_SHUFFLE_COST + expected_candidates / 2)

    best_k = min(range(1, _MAX_AGREEING_BLOCKS + 1), key=estimate_cost)
    block_masks = [
        int(bits.sum())
        for bits in np.array_split(
            1 << np.arange(BITS, dtype=np.int64), radius + best_k
        )
    ]
    return [sum(subset) for subset in combinations(block_masks, best_k)]


def candidate_tile_pairs(
    fingerprints: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    settings: SimHashSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tile pairs, as indices into ``fingerprints``, whose popcount ranges are at most the radius apart."""
    popcounts = np.bitwise_count(fingerprints).astype(int)

    def split_into_tiles(indices: np.ndarray) -> list[np.ndarray]:
        ordered = indices[np.argsort(popcounts[indices])]
        return [
            ordered[start : start + settings.tile_rows]
            for start in range(0, len(indices), settings.tile_rows)
        ]

    right_tiles = split_into_tiles(right)
    for tile_idx, tile_a in enumerate(split_into_tiles(left)):
        for tile_b in right_tiles[tile_idx if left is right else 0 :]:
            gap = max(
                popcounts[tile_b[0]] - popcounts[tile_a[-1]],
                popcounts[tile_a[0]] - popcounts[tile_b[-1]],
            )
            if gap <= settings.radius:
                yield tile_a, tile_b


def _spanning_links(
    cell: pa.Table, left: np.ndarray, right: np.ndarray, settings: SimHashSettings
) -> pa.Table:
    nodes = cell["node"].to_numpy()
    fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
    union_find = UnionFind(nodes)
    for tile_a, tile_b in candidate_tile_pairs(fingerprints, left, right, settings):
        matches = np.flatnonzero(
            np.bitwise_count(fingerprints[tile_a, None] ^ fingerprints[tile_b])
            <= settings.radius
        )
        union_find.link(tile_a[matches // len(tile_b)], tile_b[matches % len(tile_b)])
    component_ids = union_find.smallest()
    return pa.table({"node": nodes, "other": component_ids}).filter(
        component_ids != nodes
    )


def _build_links(distinct_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build enough edges to connect all distinct fingerprints that are within the radius of each other."""
    num_fingerprints = distinct_df.count()
    masks = agreement_masks(num_fingerprints, settings.radius)
    cells_per_mask = num_fingerprints // settings.cell_rows + 1
    cell_ids = (
        mask_idx * cells_per_mask
        + F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(cells_per_mask)
        )
        for mask_idx, mask in enumerate(masks)
    )
    bucketed_df = distinct_df.select(
        "node", "fingerprint", F.explode(F.array(*cell_ids)).alias("cell")
    )
    compare_fn = partial(_spanning_links, settings=settings)
    return compare_within_cells(
        bucketed_df, compare_fn, "node long, other long", settings.part_rows
    )


def group_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``component_id``, the minimum connected id, to a materialized table of ``id`` and ``fingerprint``."""
    grouped = fingerprints_df.where("id IS NOT NULL").groupBy("fingerprint")
    with briefly_materialized(
        grouped.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    ) as distinct_df:
        components_df = distinct_df.join(
            connected_components(_build_links(distinct_df, settings)), "node", "left"
        )
        duplicates_df = components_df.where("copies > 1 OR component IS NOT NULL")
        groups_df = materialize(
            duplicates_df.selectExpr(
                "fingerprint", "coalesce(component, node) AS component"
            )
        )
    return join_dimension(
        fingerprints_df, groups_df, "fingerprint", row_id="id"
    ).selectExpr(
        "id",
        "fingerprint",
        "IF(id IS NULL, NULL, coalesce(component, id)) AS component_id",
    )


def find_simhash_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``fingerprint``, ``component_id`` (minimum connected key) and ``kept``.

    Null, empty and blank texts have a zero fingerprint and are matched like any other. Texts are never
    truncated. Rows sharing a key are treated as one document, but each produces an output row. Rows with a
    null key are never matched: they are kept with a null component. Other columns are ignored.
    """
    fingerprints_df = docs.select(
        column(key).cast("long").alias("id"),
        fingerprint(text, settings.shingle_words).alias("fingerprint"),
    )
    grouped_df = group_fingerprints(materialize(fingerprints_df), settings)
    return grouped_df.select(
        F.col("id").alias(key),
        "fingerprint",
        "component_id",
        F.expr("id <=> component_id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each ``find_simhash_duplicates`` group, preserving all columns.

    Ties on the key are broken by ascending text order. All rows with a null key are kept.
    """
    id_col, kept_col, rank_col = unused_column_names(docs, "id", "kept", "place")
    groups_df = find_simhash_duplicates(
        docs.select(column(key).alias("doc_id"), column(text).alias("text")), settings
    )
    key_counts_df = (
        groups_df.where("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    )
    duplicates_df = materialize(
        key_counts_df.where("count > 1 OR NOT kept")
        .drop("count")
        .toDF(id_col, kept_col)
    )
    duplicates_df = duplicates_df.hint(
        "broadcast" if is_broadcastable(duplicates_df) else "shuffle_hash"
    )
    unique_df = docs.join(duplicates_df, column(key) == F.col(id_col), "left_anti")
    if duplicates_df.where(kept_col).isEmpty():
        return unique_df
    tied_df = docs.join(
        duplicates_df.where(kept_col), column(key) == F.col(id_col), "left_semi"
    )
    return unique_df.union(
        top_rows_per_group(tied_df, [key], [column(text)], 1, rank_col).drop(rank_col)
    )
