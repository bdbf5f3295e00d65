import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import (
    ExtremeValueDistribution,
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests import brute_force
from tests.comparing import assert_rows, get_physical_plan
from tests.extracts import read_rows
from tests.llm.corpus import DOCS_SCHEMA, prose, generate_toxic_text

LABELS_SCHEMA = "doc_id long, toxic int"


def brute_force_maximal_segments(scores, low: int, high: int) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    spans = combinations(range(low, high + 1), 2)
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (start, end - 1, sum(scores[start:end]))
    return [
        *brute_force_maximal_segments(scores, low, start),
        best,
        *brute_force_maximal_segments(scores, end, high),
    ]


@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


def test_p_values_are_calibrated_on_clean_texts_of_any_length():
    rng = np.random.default_rng(0)
    word_counts = np.repeat([200, 5000], 4000)
    text_indices = np.repeat(
        np.arange(len(word_counts)), rng.poisson(0.002 * word_counts)
    )
    scores = rng.exponential(3, len(text_indices))
    _, evidence = ExtremeValueDistribution.fit(
        scores, word_counts.sum(), significance=0.05
    ).judge(scores, text_indices, word_counts)
    assert (evidence > 0).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.05, 0.05], abs=0.012
    )


@pytest.fixture(scope="module")
def model(table):
    """Fit a model on data that includes many duplicates of one toxic text containing a rare, harmless word."""
    texts = [
        prose(doc_id, 120) if doc_id % 5 else generate_toxic_text(doc_id, 120)
        for doc_id in range(400)
    ]
    duplicates = [
        (1000 + doc_id, f"{generate_toxic_text('copied', 120)} wobbegong")
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    docs_df = table(
        DOCS_SCHEMA, [*enumerate(texts), *duplicates, (900, None), (None, "x")]
    )
    return fit_toxicity(
        docs_df,
        table(LABELS_SCHEMA, [*labels, (0, 0), (900, 0), (None, 1), (1, None), (2, 7)]),
    )


def test_finds_offsets_of_all_toxic_passages_in_long_text(table, model):
    first = generate_toxic_text("first", 41).upper()
    second = generate_toxic_text("second", 33)
    text = f"😀 İ {prose('a', 100_000)} «{first}» {prose('b', 100_000)}\n{second}"
    result = score_toxicity(table(DOCS_SCHEMA, [(1, text)]), model).first()
    assert result.score > 0.7 and [
        text[passage.start : passage.end] for passage in result.passages
    ] == [first, second]


def test_generalizes_to_unseen_inflections_without_overfitting_duplicates(model):
    texts = ["Zorblats and jubjubbing, quazzled xyqwumpish vraxes!", "wobbegong " * 5]
    inflected_score, harmless_score = (
        model.judge(pa.array(texts)).field("score").to_pylist()
    )
    assert inflected_score > 0.7 and harmless_score < 0.1


def test_handles_edge_case_rows_and_column_name_collisions(table, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, prose("c", 50)),
        (3, prose("c", 50)),
    ]
    toxic_rows = [(4, generate_toxic_text("t", 50))] * 2
    docs_df = table(DOCS_SCHEMA, clean_rows + toxic_rows).selectExpr(
        "*", "'old' AS score", "'mine' AS _verdict"
    )
    scored_df = score_toxicity(docs_df, model)
    expected = [
        (doc_id, "mine", doc_id == 4, int(doc_id == 4))
        for doc_id, _ in clean_rows + toxic_rows
    ]
    assert_rows(
        scored_df.selectExpr("doc_id", "_verdict", "score >= 0.7", "size(passages)"),
        expected,
    )
    assert_rows(
        drop_toxic(docs_df, model), [(*row, "old", "mine") for row in clean_rows]
    )
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and score_toxicity(docs_df.limit(0), model).count() == 0
    )


def test_scores_invalid_utf8(spark, model):
    # Synthetic input that is deliberately invalid UTF-8.
    assert (
        score_toxicity(spark.sql("SELECT string(X'61FF20C3') AS text"), model)
        .first()
        .score
        < 0.1
    )


def test_empty_training_set_gives_score_of_one_half(table):
    untrained_model = fit_toxicity(table(DOCS_SCHEMA, []), table(LABELS_SCHEMA, []))
    assert (
        score_toxicity(
            table(DOCS_SCHEMA, [(1, generate_toxic_text(1, 30))]), untrained_model
        )
        .first()
        .score
        == 0.5
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(read_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows_by_id.values()
    )
    labelled_rows = [
        (label["toxic"], rows_by_id[label["doc_id"]])
        for label in read_rows(sample_dir, "labels")
    ]
    labels, held_out_rows = zip(
        *((label, row) for label, row in labelled_rows if row.held_out)
    )
    assert np.mean(np.equal(labels, [row.predicted for row in held_out_rows])) >= 0.95
    assert brute_force.auc(labels, [row.score for row in held_out_rows]) >= 0.9
