import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.queries import simhash_duplicates
from tallyhouse.llm.simhash import (
    SimHashSettings,
    agreement_masks,
    drop_near_duplicates,
    group_fingerprints,
    find_simhash_duplicates,
    candidate_tile_pairs,
)
from tests.comparing import assert_rows
from tests.extracts import read_rows
from tests.llm.corpus import DOCS_SCHEMA, prose, propagate_min_labels, split_words


def simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], radius: int = 4
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return propagate_min_labels(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_query_matches_brute_force_pairwise_comparison(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min_id, doc_id == min_id)
        for doc_id, min_id in brute_force_components(fingerprints).items()
    ]
    assert_rows(simhash_duplicates(spark, sample_dir), expected)


def test_handles_edge_case_texts_and_keys(table):
    long_text = prose("long", 200_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO three",
        "ÉTÉ été",
        "a b c d e",
        "x " * 600,
    ]
    texts += [long_text, f"{long_text} end"]
    rows = [*enumerate(texts), (3, "One"), (None, "One")]
    fingerprints = dict(enumerate(map(simhash, texts)))
    components = brute_force_components(fingerprints)
    expected = [
        (
            doc_id,
            to_signed_int64(simhash(text)),
            components.get(doc_id),
            components.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]
    assert_rows(
        find_simhash_duplicates(
            table(DOCS_SCHEMA, rows).selectExpr("*", "'x' AS fingerprint", "1 AS id")
        ),
        expected,
    )
    assert components[2] == 0 and components[9] == 8


def test_components_match_brute_force_with_skewed_cells_and_small_tiles(
    table, without_broadcasts
):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        doc_id: centres[doc_id % 30 if doc_id % 3 else 0]
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for doc_id in range(450)
    }
    fingerprints_df = table(
        "id long, fingerprint long",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    components_df = group_fingerprints(
        fingerprints_df, SimHashSettings(cell_rows=50, part_rows=70, tile_rows=8)
    )
    assert dict(
        components_df.select("id", "component_id").collect()
    ) == brute_force_components(fingerprints)


@pytest.mark.parametrize("fingerprints", [10, 10**9, 10**12])
@pytest.mark.parametrize("radius", [0, 4, 7])
def test_fingerprints_within_radius_agree_on_at_least_one_mask(fingerprints, radius):
    masks = agreement_masks(fingerprints, radius)
    rng = random.Random(0)
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not mask & differing_bits for mask in masks)


def test_skips_tile_pairs_with_popcount_gap_above_radius():
    values = np.array([(1 << popcount) - 1 for popcount in (0, 4, 9, 40)], np.uint64)
    indices = np.arange(4)
    tile_pairs = [
        (left[0], right[0])
        for left, right in candidate_tile_pairs(
            values, indices, indices, SimHashSettings(tile_rows=1)
        )
    ]
    assert tile_pairs == [(0, 0), (0, 1), (1, 1), (2, 2), (3, 3)]


def test_dedup_keeps_one_row_per_component_and_preserves_columns(table):
    text, other_text = prose(1, 900), prose(2, 900)
    rows = [
        (5, text, "a"),
        (2, text + " more", None),
        (7, other_text, "c"),
        (7, other_text, "c"),
        (None, other_text, "d"),
    ]
    deduped_df = drop_near_duplicates(table(f"{DOCS_SCHEMA}, _id string", rows))
    assert_rows(deduped_df, [rows[1], rows[2], rows[4]])


def test_empty_input_returns_no_rows(table):
    assert (
        find_simhash_duplicates(table(DOCS_SCHEMA, [])).count()
        == drop_near_duplicates(table(DOCS_SCHEMA, [])).count()
        == 0
    )
