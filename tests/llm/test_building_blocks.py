import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import tallies
from tallyhouse.llm.cells import compare_within_cells
from tallyhouse.llm.components import UnionFind, connected_components
from tallyhouse.llm.tables import bounded_sample
from tallyhouse.llm.texts import TokenizedBatch, chunk_slices
from tests.llm.corpus import propagate_min_labels, split_words

texts = st.lists(st.text(st.sampled_from("aB \t\n\x0b\r\0\x1cÉ\xa0😀")), min_size=1)


@given(texts)
def test_tokenizer_splits_on_ascii_whitespace(batch):
    tokens = TokenizedBatch.of(pa.array(["before", *batch])[1:])
    decoded = [
        tokens.spelling[start:end].tobytes().decode()
        for start, end in pairwise(tokens.starts[tokens.bounds])
    ]
    assert decoded == [
        "".join(f"{word} " for word in split_words(text)) for text in batch
    ]


@given(texts)
def test_chunk_slices_cover_each_text_exactly_once(batch):
    assert [
        text for chunk in chunk_slices(pa.array(batch), 300) for text in batch[chunk]
    ] == batch


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_find_merges_connected_nodes(edges):
    nodes = np.arange(20) * 7 % 20
    union_find = UnionFind(nodes)
    union_find.link(*np.array(edges).T)
    expected = propagate_min_labels(nodes, nodes[np.array(edges)])
    assert union_find.smallest().tolist() == [expected[node] for node in nodes]


def test_merge_partial_counts_preserves_totals_across_flushes(monkeypatch):
    monkeypatch.setattr(tallies, "_HELD_ROWS", 5)
    partial_counts = [
        pa.table({"key": [-1, 0, i], "count": [1, 2, 3]}) for i in range(9)
    ]
    totals = Counter()
    for batch in tallies.merge_partial_counts(partial_counts):
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert totals == {-1: 9, 0: 21, **dict.fromkeys(range(1, 9), 3)}


def test_bounded_sample_returns_distinct_rows_with_lowest_hashes(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    expected = df.distinct().orderBy(F.shiftrightunsigned(F.xxhash64("id"), 1)).take(50)
    assert bounded_sample(df, "id", 50).collect() == expected


def test_connected_components_handles_long_path_hub_and_duplicate_edges(table):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
        (800, 801),
        (801, 800),
    ]
    expected = propagate_min_labels({node for edge in edges for node in edge}, edges)
    components_df = connected_components(table("node long, other long", edges))
    assert sorted(components_df.collect()) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )


def test_oversized_cell_is_split_and_each_pair_compared_once(table):
    def list_pairs(rows, left, right):
        nodes = rows["node"].to_numpy()
        pairs = [
            sorted((a, b))
            for a in nodes[left]
            for b in nodes[right]
            if left is not right or a < b
        ]
        return pa.table(
            {
                "pairs": pa.array([pairs], pa.list_(pa.list_(pa.int64()))),
                "rows": [len(rows)],
            }
        )

    cells = {0: range(90), 1: range(90, 95), 2: [99]}
    df = table(
        "cell int, node long",
        [(cell, node) for cell, nodes in cells.items() for node in nodes],
    )
    task_results = compare_within_cells(
        df, list_pairs, "pairs array<array<long>>, rows long", part_rows=10
    ).collect()
    compared_pairs = sorted(
        tuple(pair) for result in task_results for pair in result.pairs
    )
    assert compared_pairs == [
        pair for nodes in cells.values() for pair in combinations(nodes, 2)
    ]
    assert max(result.rows for result in task_results) < 40
