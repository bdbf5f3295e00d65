import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.mixing import MixTarget, choose_exponent, mix_sources
from tallyhouse.llm.queries import TRAINING_MIX, source_mix
from tests.comparing import assert_rows, get_physical_plan
from tests.extracts import read_rows
from tests.llm.corpus import split_words

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
SIZES = [100_000, 10_000, 10_000, 500]


def expected_mixing_weights(sizes, exponent: float):
    return np.power(sizes, exponent) / np.power(sizes, exponent).sum()


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    sources = rng.choices(["hot", "warm", "", None], [30, 6, 3, 1], k=4000)
    return [
        (doc_id, "word " * rng.randrange(20), source)
        for doc_id, source in enumerate(sources)
    ]


def check_mix(rows, mixed_rows, target: MixTarget) -> dict:
    """Assert each source is sampled evenly and meets its token quota to within half a document. Return the weights."""
    sizes = Counter()
    sampled_tokens = Counter()
    sample_counts = Counter(row.doc_id for row in mixed_rows)
    for doc_id, text, source in rows:
        sizes[source] += len(split_words(text)) + 1
        sampled_tokens[source] += (len(split_words(text)) + 1) * sample_counts[doc_id]
    weights = dict(
        zip(
            sizes,
            expected_mixing_weights(
                list(sizes.values()), choose_exponent(Counter(sizes.values()), target)
            ),
        )
    )
    for source, weight in weights.items():
        doc_stats = [
            (sample_counts[doc_id], len(split_words(text)) + 1)
            for doc_id, text, doc_source in rows
            if doc_source == source
        ]
        counts, lengths = zip(*doc_stats)
        assert (
            abs(sampled_tokens[source] - weight * target.budget * sizes.total())
            <= max(lengths) / 2 + 1
        )
        assert max(counts) - min(counts) <= 1 and max(counts) <= math.ceil(
            target.max_epochs
        )
    assert all(
        row.weight == pytest.approx(weights[row.source]) and 0 <= row.position < 1
        for row in mixed_rows
    )
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    return weights


def test_exponent_meets_entropy_target():
    weights = expected_mixing_weights(
        SIZES, choose_exponent(Counter(SIZES), MixTarget(entropy=0.8, max_epochs=1000))
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * math.log(4))


def test_max_epochs_takes_precedence_over_entropy_target():
    weights = expected_mixing_weights(
        SIZES,
        choose_exponent(
            Counter(SIZES), MixTarget(budget=2, entropy=0.99, max_epochs=5)
        ),
    )
    assert (weights * 2 * sum(SIZES) / SIZES).max() == pytest.approx(5)


def test_balanced_corpus_is_not_reweighted_and_infeasible_budget_raises():
    assert choose_exponent({100: 3, 101: 2}, MixTarget(entropy=0.9)) == 1
    with pytest.raises(ValueError, match="budget"):
        MixTarget(budget=3, max_epochs=2)


def test_mix_meets_quotas_and_head_and_tail_match_weights(table):
    rows = generate_skewed_rows()
    target = MixTarget(budget=1.2, entropy=0.9, max_epochs=6)
    mixed_rows = sorted(
        mix_sources(table(SOURCE_DOCS_SCHEMA, rows), target).collect(),
        key=lambda row: row.position,
    )
    weights = check_mix(rows, mixed_rows, target)
    for chunk in (mixed_rows[:1200], mixed_rows[-1200:]):
        for source, weight in weights.items():
            source_tokens = sum(row.n_tokens for row in chunk if row.source == source)
            assert source_tokens / sum(row.n_tokens for row in chunk) == pytest.approx(
                weight, abs=0.02
            )


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(table, request):
    docs_df = table(SOURCE_DOCS_SCHEMA, generate_skewed_rows())
    target = MixTarget(budget=0.3, max_epochs=1)
    baseline = mix_sources(docs_df, target).collect()
    check_mix(generate_skewed_rows(), baseline, target)
    request.getfixturevalue("without_broadcasts")
    assert_rows(mix_sources(docs_df.repartition(7), target), baseline)
    reseeded = mix_sources(
        docs_df, MixTarget(budget=0.3, max_epochs=1, seed=1)
    ).collect()
    assert {row.doc_id for row in reseeded} != {row.doc_id for row in baseline}


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "", "a"),
        (None, "b c", "a"),
        (2, "x " * 300_000, "b"),
    ]
    docs_df = table(SOURCE_DOCS_SCHEMA, rows).selectExpr(
        "*", "'old' AS epoch", "'mine' AS _use", "0 AS block"
    )
    mixed_df = mix_sources(docs_df, MixTarget(budget=2, entropy=0)).select(
        "doc_id", "_use", "n_tokens", "epoch"
    )
    assert_rows(
        mixed_df,
        [
            (doc_id, "mine", len(split_words(text)) + 1, epoch)
            for doc_id, text, _ in rows
            for epoch in (0, 1)
        ],
    )
    assert mix_sources(docs_df.limit(0)).count() == 0


def test_query_meets_mix_target_without_python_udfs(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    mixed_df = source_mix(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)
    check_mix(rows, mixed_df.collect(), TRAINING_MIX)
