import math
import random
import zlib
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import context_mixing, sql
from tallyhouse.llm.context_mixing import fit_context_mixing
from tallyhouse.llm.lm_scoring import score_language
from tallyhouse.llm.queries import language_model_scores
from tallyhouse.llm.texts import TokenizedBatch
from tests.comparing import assert_rows
from tests.extracts import read_rows
from tests.llm.corpus import DOCS_SCHEMA, prose, split_words

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
SPLIT_DOCS_SCHEMA = f"{DOCS_SCHEMA}, held_out boolean"


def unigram_scores(rows) -> list[tuple]:
    documents = pa.table(list(zip(*rows)), ["doc_id", "text", "held_out"])
    return (
        duckdb.connect()
        .register("documents", documents)
        .sql(sql.UNIGRAM_SCORES)
        .fetchall()
    )


@pytest.fixture(scope="module")
def model(table):
    return fit_context_mixing(
        table(DOCS_SCHEMA, [(doc_id, prose(doc_id, 300)) for doc_id in range(150)]),
        table_bits=18,
    )


def reference_code_length(model, text: str) -> float:
    encoded = (
        "\n" * 5 + "".join(f"{word} " for word in split_words(text)) + "\n"
    ).encode()
    ngrams = np.array(
        [int.from_bytes(encoded[i : i + 6], "little") for i in range(len(encoded) - 5)],
        np.uint64,
    )
    weights = np.eye(2)[0]
    weight_delta = np.zeros(2)
    bits = 0.0
    for byte_count, byte_logits in enumerate(model.evidence(ngrams)[:-1], 1):
        for logits in byte_logits:
            probability = 1 / (1 + math.exp(-logits @ weights))
            bits -= math.log2(probability)
            weight_delta += context_mixing.ONLINE_RATE * (1 - probability) * logits
        if byte_count % context_mixing.BLOCK_BYTES == 0:
            weights = np.eye(2)[0] + weight_delta
    return bits


def test_batch_code_lengths_match_per_text_reference(model):
    texts = [
        "",
        "É",
        "a" * 126,
        "a" * 127,
        *(prose(-doc_id, doc_id * 3) for doc_id in range(40)),
    ]
    bits, _ = model.code_lengths(TokenizedBatch.of(pa.array(texts)))
    assert bits == pytest.approx(
        [reference_code_length(model, text) for text in texts], rel=1e-4
    )


@pytest.mark.parametrize("remembered", [1, 1500, 1 << 20])
def test_ngram_cache_does_not_change_scores_across_batches(
    model, monkeypatch, remembered
):
    monkeypatch.setattr(context_mixing, "REMEMBERED_GRAMS", remembered)
    reused_model = replace(model)
    for seed in (1, 2, 1, 3):
        batch = TokenizedBatch.of(pa.array([prose(seed, 300), ""]))
        assert (
            reused_model.code_lengths(batch)[0].tolist()
            == replace(model).code_lengths(batch)[0].tolist()
        )


@pytest.mark.parametrize("history", [b"ta te", b"\n\n\n\n\n", b"#?~!\xc3"])
def test_next_byte_probabilities_sum_to_one(model, history):
    ngrams = np.array(
        [int.from_bytes(history + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert (1 / (1 + np.exp(-model.evidence(ngrams)[:-1, :, 0]))).prod(
        axis=1
    ).sum() == pytest.approx(1, abs=1e-4)


def test_online_learning_reduces_code_length(model, monkeypatch):
    random_batch = TokenizedBatch.of(
        pa.array(["".join(random.Random(0).choices("aeioutnslr ", k=20_000))])
    )
    adaptive_bits = model.code_lengths(random_batch)[0]
    monkeypatch.setattr(context_mixing, "ONLINE_RATE", 0)
    assert adaptive_bits < 0.9 * model.code_lengths(random_batch)[0]


def test_held_out_prose_compresses_better_than_scrambled_text_without_leakage(table):
    train_rows = [(doc_id, prose(doc_id, 200), False) for doc_id in range(100)]
    natural = prose("new", 200)
    scrambled = "".join(random.Random(1).sample(natural, len(natural)))
    test_rows = [(-1, natural, True), (-2, scrambled, True)]

    def get_bits_per_byte(rows):
        scored_df = score_language(
            table(SPLIT_DOCS_SCHEMA, rows), F.col("held_out"), table_bits=16
        )
        return dict(scored_df.select("doc_id", "bits_per_byte").collect())

    baseline = get_bits_per_byte(train_rows + test_rows)
    assert baseline[-1] < 3 and baseline[-2] > 4
    assert get_bits_per_byte(test_rows * 20 + train_rows[::-1]) == pytest.approx(
        baseline, rel=1e-5
    )


def test_handles_edge_case_rows_and_words_outside_broadcast_vocabulary(
    table, as_if_large
):
    texts = [
        None,
        "",
        " \t",
        "The the THE É é",
        "unseen\x0bwords",
        prose("long", 100_000),
        *[prose(1, 50)] * 2,
    ]
    rows = [(doc_id, text, doc_id in (1, 4)) for doc_id, text in enumerate(texts)]
    docs_df = table(SPLIT_DOCS_SCHEMA, rows).selectExpr(
        "*", "if(doc_id < 6, doc_id, NULL) AS key", "0 AS score", "0 AS id"
    )
    scored_df = score_language(
        docs_df,
        F.nullif("held_out", F.lit(True)),
        key="key",
        table_bits=12,
        common_words=3,
    )
    expected = [
        (doc_id if doc_id < 6 else None, *metrics)
        for doc_id, *metrics in unigram_scores(rows)
    ]
    assert_rows(scored_df.select("key", *BASE_COLUMNS[1:]), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_overflowing_counts_are_scaled_proportionally(table):
    model = fit_context_mixing(
        table(DOCS_SCHEMA, [(1, "ab " * 300_000), (2, "ac " * 100_000)]), table_bits=12
    )
    assert [65_535, 21_845] in model.counts.tolist()


def test_empty_training_set_gives_eight_bits_per_byte(table):
    result = score_language(
        table(DOCS_SCHEMA, [(1, "ab")]), F.lit(True), table_bits=8
    ).first()
    assert result == pytest.approx((1, True, 2, 0, 0, 0, -32 * math.log10(2), 32, 8))
    assert (
        score_language(table(DOCS_SCHEMA, []), F.lit(False), table_bits=8).count() == 0
    )


def test_query_matches_unigram_sql_and_compresses_held_out_text(spark, sample_dir):
    documents = read_rows(sample_dir, "documents")
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0)
        for row in documents
    ]
    scored_df = language_model_scores(spark, sample_dir)
    assert_rows(scored_df.select(*BASE_COLUMNS), unigram_scores(rows))
    held_out = "\n".join(
        " ".join(split_words(text)) for _, text, is_held_out in rows if is_held_out
    ).encode()
    assert scored_df.where("held_out").agg(F.sum("total_bits")).first()[
        0
    ] < 0.85 * 8 * len(zlib.compress(held_out, 9))
    assert (
        scored_df.where("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )
