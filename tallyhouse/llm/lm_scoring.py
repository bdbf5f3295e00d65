"""Score documents with the context-mixing model and a full-vocabulary unigram baseline.

The vocabulary grows with the corpus, so it stays in a DataFrame. A fixed number of the most frequent words are
broadcast and looked up during scoring. Only the remaining words are joined, so the join has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.context_mixing import (
    PIECE_BYTES,
    TABLE_BITS,
    ContextMixingModel,
    fit_context_mixing,
)
from tallyhouse.llm.tallies import merge_partial_counts
from tallyhouse.llm.texts import (
    TokenizedBatch,
    list_array,
    map_texts,
    parent_indices,
    chunk_slices,
    struct_array,
    text_or_empty,
)
from tallyhouse.sources.scratch import materialize

SMOOTHING = 0.1

# Sets the minimum word frequency for the broadcast table, leaving at most this many candidates per slot.
_CANDIDATES_PER_SLOT = 64
_SCORES_SCHEMA = "struct<words long, known long, gain double, rare array<long>, bits double, bytes long>"
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(PIECE_BYTES * 7 // 8),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


@contextmanager
def _limit_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Parquet and Arrow batches to about one chunk of text, to leave memory for the model."""
    previous_conf = {name: spark.conf.get(name) for name in _BATCH_SETTINGS}
    try:
        for name, value in _BATCH_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Return partial counts per word hash: ``trained`` over the training texts and ``seen`` over all texts."""

    def count_chunk(rows: pa.RecordBatch) -> pa.Table:
        tokens = TokenizedBatch.of(rows["text"])
        hashes, word_ids = tokens.vocabulary()
        train_mask = np.repeat(
            ~rows["held_out"].to_numpy(zero_copy_only=False), np.diff(tokens.bounds)
        )
        train_counts = np.bincount(word_ids[train_mask], minlength=len(hashes))
        return pa.table(
            {"word": hashes, "trained": train_counts, "seen": np.bincount(word_ids)}
        )

    return merge_partial_counts(
        count_chunk(batch[chunk])
        for batch in batches
        for chunk in chunk_slices(batch["text"], PIECE_BYTES)
    )


def _score_texts(
    texts: pa.Array, model: ContextMixingModel, common: Broadcast
) -> pa.Array:
    """Return each text's code length, the log10 ``gain`` of its common words over unknowns, and its ``rare`` words."""
    tokens = TokenizedBatch.of(texts)
    bits, byte_counts = model.code_lengths(tokens)
    hashes, word_ids = tokens.vocabulary()
    train_counts = (
        common.value["trained"]
        .take(pc.index_in(hashes, common.value["word"]))
        .fill_null(-1)
        .to_numpy()
    )
    text_indices = parent_indices(np.diff(tokens.bounds))
    gains = np.log10(np.maximum(train_counts, 0) / SMOOTHING + 1)
    rare_indices = np.flatnonzero((train_counts < 0)[word_ids])
    return struct_array(
        words=np.diff(tokens.bounds),
        known=np.bincount(
            text_indices[(train_counts > 0)[word_ids]], minlength=len(texts)
        ),
        gain=np.bincount(text_indices, gains[word_ids], len(texts)).astype(float),
        rare=list_array(
            rare_indices.searchsorted(tokens.bounds), hashes[word_ids[rare_indices]]
        ),
        bits=bits,
        bytes=byte_counts,
    )


def score_language(
    docs: DataFrame,
    held_out: Column,
    key: str = "doc_id",
    text: str = "text",
    table_bits: int = TABLE_BITS,
    common_words: int = 1 << 18,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full text of every row.

    Tokens are the words, with ASCII letters lower-cased, plus one end-of-text token. Each output row has ``key``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and:

    - ``base_score``: the tokens' log10 probability under a unigram model with additive smoothing of 0.1 and
      one extra entry for out-of-vocabulary tokens. Words are identified by a 64-bit hash.
    - ``score``: their log10 probability under the context-mixing model.
    - ``total_bits`` and ``bits_per_byte``: ``score`` expressed as a code length.

    A null text is treated as empty and has only the end-of-text token. Rows where ``held_out`` is null are excluded
    from training. Every row is scored and counted, including those with null or duplicate keys. With no training
    data, the base score is 0 and each byte costs eight bits. Other columns are ignored, and an empty input gives
    an empty result.
    """
    input_df = docs.select(
        column(key),
        F.coalesce(held_out, F.lit(True)),
        F.make_valid_utf8(text_or_empty(text)),
    )
    input_df = input_df.toDF("id", "held_out", "text")
    spark = docs.sparkSession
    with _limit_batch_size(spark):
        model = fit_context_mixing(input_df.where("NOT held_out"), table_bits)
        partial_counts_df = input_df.drop("id").mapInArrow(
            _count_words, "word long, trained long, seen long"
        )
        sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("trained", "seen")]
        vocab_df = materialize(partial_counts_df.groupBy("word").agg(*sums))
        train_vocab_size, train_words, total_words = vocab_df.agg(
            F.count_if(F.col("trained") > 0), *sums
        ).first()
        candidates_df = vocab_df.where(
            F.col("seen") >= total_words / (_CANDIDATES_PER_SLOT * common_words)
        )
        top_words = (
            candidates_df.orderBy(F.desc("seen"), "word")
            .limit(common_words)
            .drop("seen")
            .toArrow()
        )
        score_fn = partial(
            _score_texts,
            model=model,
            common=spark.sparkContext.broadcast(top_words.combine_chunks()),
        )
        nested_df = input_df.select(
            "id",
            "held_out",
            map_texts("text", score_fn, _SCORES_SCHEMA, PIECE_BYTES).alias("scores"),
        )
        scored_df = materialize(
            nested_df.select(
                F.monotonically_increasing_id().alias("row"),
                "id",
                "held_out",
                "scores.*",
            )
        )

    end_tokens = scored_df.where("NOT held_out").count()
    train_tokens = train_words + end_tokens
    oov_log_prob = math.log10(
        SMOOTHING
        / (train_tokens + SMOOTHING * (train_vocab_size + (end_tokens > 0) + 1))
    )
    rare_words_df = scored_df.select("row", F.explode("rare").alias("word")).join(
        vocab_df.where("trained > 0"), "word"
    )
    rare_stats_df = rare_words_df.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("trained") / SMOOTHING + 1)).alias("rare_gain"),
    )
    gain = F.expr("gain + coalesce(rare_gain, 0)") + math.log10(
        end_tokens / SMOOTHING + 1
    )
    return scored_df.join(rare_stats_df, "row", "left").select(
        F.col("id").alias(key),
        "held_out",
        (F.col("words") + 1).alias("n_tokens"),
        (F.expr("known + coalesce(rare_known, 0)") + int(end_tokens > 0)).alias(
            "n_known"
        ),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        ((F.col("words") + 1) * oov_log_prob + gain).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        F.col("bits").alias("total_bits"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )
