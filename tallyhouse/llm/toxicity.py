"""Toxic passage detection and document-level toxicity scoring.

Each word is scored by its log-odds of appearing in toxic versus clean text, under a Dirichlet prior. One
linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). In clean text the top segment score
follows an extreme value distribution (Karlin and Altschul, 1990), which is used to normalize scores for
text length. The normalized scores of all significant segments are summed and calibrated to a probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.tables import bounded_sample, unused_column_names
from tallyhouse.llm.texts import (
    sizes_to_offsets,
    list_array,
    lower_code_points,
    map_texts,
    parent_indices,
    chunk_slices,
    mix64,
    struct_array,
    text_or_empty,
)
from tallyhouse.sources.scratch import briefly_materialized

THRESHOLD = 0.7

_FOLDS = 5
# Word prefixes act as stems, covering word forms that may be missing from the training data.
_STEM_CHARS = (4, 6)
# Cap the term frequency per example so that no term is learned from a single text.
_MAX_REPEATS = 3
# Keep the score of background words negative so that every segment terminates.
_MAX_BACKGROUND_SCORE = -0.01
_HASH_BASE = 0x9E3779B97F4A7C15
# Whether each BMP code point is a letter, mark or digit. The last entry covers all higher code points.
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code_point))[0] in "LMN" for code_point in range(0x10000)]
    + [True]
)
_RESULT_SCHEMA = "struct<score double, passages array<struct<start long, end long, log_odds double, p_value double>>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings: use at most ``max_examples`` labeled documents and keep at most ``max_terms`` terms.

    ``prior`` is the Dirichlet pseudo-count per term, split between the classes in proportion to their size.
    Terms with log-odds below ``min_log_odds`` are treated as background. A segment is reported as a passage
    if its p-value, relative to clean text of the same length, is at most ``significance``.
    """

    max_examples: int = 30_000
    max_terms: int = 100_000
    prior: float = 1.0
    min_log_odds: float = 2.5
    significance: float = 0.05


@dataclass(frozen=True)
class _Tokens:
    """Text index and span of each token in a batch. ``terms`` has a row of word hashes plus one per stem length."""

    counts: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> _Tokens:
        chars, offsets = lower_code_points(texts)
        starts, ends = (
            np.flatnonzero(
                np.diff(_IS_WORD_CHAR.take(chars, mode="clip"), prepend=False)
            )
            .reshape(-1, 2)
            .T
        )
        counts = np.diff(np.searchsorted(starts, offsets))
        # A span's polynomial hash is a difference of prefix sums, divided by the power at its start.
        powers = np.cumprod(np.full(len(chars), _HASH_BASE, np.uint64))
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(powers * chars, out=sums[1:])
        inv_powers = powers[-1 - starts] * np.uint64(
            pow(_HASH_BASE, -len(chars), 1 << 64)
        )
        term_ends = [
            ends,
            *(np.minimum(ends, starts + stem_length) for stem_length in _STEM_CHARS),
        ]
        terms = np.array(
            [
                (sums[end] - sums[starts]) * inv_powers + (kind << 32)
                for kind, end in enumerate(term_ends)
            ]
        )
        text_indices = parent_indices(counts)
        return _Tokens(
            counts,
            text_indices,
            starts - offsets[text_indices],
            ends - offsets[text_indices],
            terms,
        )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Find all maximal-scoring segments in linear time and return them in order as (first, last, score)."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    # Each entry: first, last, the prefix sums before and after it, and the nearest entry with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, low, high in zip(
        positive.data,
        prefix_sums[positive].data,
        prefix_sums[positive + 1].data,
        strict=True,
    ):
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            first, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the words and stems that indicate toxicity. The extra last ``log_odds`` entry scores all others."""

    terms: np.ndarray
    log_odds: np.ndarray

    @staticmethod
    def from_counts(
        terms: np.ndarray,
        counts: np.ndarray,
        class_totals: np.ndarray,
        vocab_size: int,
        settings: ToxicitySettings,
    ) -> Lexicon:
        """Select terms whose (clean, toxic) counts are significant after correcting for ``vocab_size`` tests."""
        class_priors = (class_totals + 1) / (class_totals + 1).sum()
        log_counts = np.log(counts / class_priors + settings.prior)
        log_odds = log_counts[:, 1] - log_counts[:, 0]
        expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
        log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=1
        )
        is_selected = (log_odds >= settings.min_log_odds) & (
            log_likelihood_ratio >= math.log(vocab_size + 1)
        )
        background_log_counts = np.log(
            (class_totals - counts[is_selected].sum(axis=0)) / class_priors
            + settings.prior
        )
        background_score = min(
            background_log_counts[1] - background_log_counts[0], _MAX_BACKGROUND_SCORE
        )
        return Lexicon(
            terms[is_selected], np.append(log_odds[is_selected], background_score)
        )

    def segments(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each maximal segment's first token, last token and score. A token takes its highest term score."""
        term_indices = (
            pc.index_in(tokens.terms.ravel(), pa.array(self.terms))
            .fill_null(-1)
            .to_numpy()
        )
        token_scores = (
            self.log_odds[term_indices].reshape(tokens.terms.shape).max(axis=0)
        )
        offsets = sizes_to_offsets(tokens.counts)
        segments = [
            (offsets[text_idx] + first, offsets[text_idx] + last, score)
            for text_idx in np.unique(tokens.text[token_scores > 0])
            for first, last, score in maximal_segments(
                token_scores[offsets[text_idx] : offsets[text_idx + 1]]
            )
        ]
        first_tokens, last_tokens, segment_scores = np.array(segments).reshape(-1, 3).T
        return first_tokens.astype(int), last_tokens.astype(int), segment_scores


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: a clean text of ``n`` words averages ``rate * n * exp(-decay * s)`` segments scoring above ``s``."""

    rate: float
    decay: float
    significance: float

    @staticmethod
    def fit(
        clean_scores: np.ndarray, num_words: int, significance: float
    ) -> ExtremeValueDistribution:
        """Fit by maximum likelihood, adding one pseudo-segment with decay 1 (the value for true log-odds)."""
        num_segments = len(clean_scores) + 1
        return ExtremeValueDistribution(
            num_segments / (num_words + 1),
            num_segments / (math.fsum(clean_scores) + 1),
            significance,
        )

    def judge(
        self, scores: np.ndarray, text_indices: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return segment p-values and per-text evidence: log1p of the sum of significant normalized scores."""
        normalized_scores = self.decay * scores - np.log(
            self.rate * word_counts[text_indices]
        )
        p_values = -np.expm1(-np.exp(-normalized_scores))
        significant_scores = np.where(
            p_values <= self.significance, np.maximum(normalized_scores, 0), 0
        )
        return p_values, np.log1p(
            np.bincount(text_indices, significant_scores, len(word_counts))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that estimates the probability of toxicity as ``sigmoid(intercept + slope * evidence)``."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.Array:
        tokens = _Tokens.of(texts)
        first_tokens, last_tokens, scores = self.lexicon.segments(tokens)
        p_values, evidence = self.law.judge(
            scores, tokens.text[first_tokens], tokens.counts
        )
        is_significant = p_values <= self.law.significance
        spans = struct_array(
            start=tokens.starts[first_tokens],
            end=tokens.ends[last_tokens],
            log_odds=scores,
            p_value=p_values,
        )
        offsets = np.searchsorted(
            tokens.text[first_tokens[is_significant]], np.arange(len(texts) + 1)
        )
        probabilities = _sigmoid(self.intercept + self.slope * evidence)
        return struct_array(
            score=probabilities,
            passages=list_array(offsets, spans.filter(is_significant)),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit intercept and slope by Newton's method. Platt's smoothed targets keep them finite on separable data."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    for _ in range(100):
        predictions = _sigmoid(features @ weights)
        hessian = (features.T * (predictions * (1 - predictions))) @ features
        step = np.linalg.solve(
            hessian + 0.01 * np.eye(2), features.T @ (targets - predictions)
        )
        weights += step / max(1, np.abs(step).max())
    return weights.tolist()


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text over its word trigrams. Near-duplicates usually share the same value."""
    tokens = _Tokens.of(texts)
    word_hashes = tokens.terms[0]
    trigram_hashes = mix64(word_hashes)
    for lag in (1, 2):
        trigram_hashes[lag:] += word_hashes[:-lag] * (
            tokens.text[lag:] == tokens.text[:-lag]
        )
        trigram_hashes = mix64(trigram_hashes)
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, tokens.text, trigram_hashes.view(np.int64))
    return pa.array(minhashes)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Take a bounded sample of labeled texts, keep one per near-duplicate cluster and label, and assign folds."""
    sampled_labels_df = bounded_sample(
        labels.where("id IS NOT NULL AND toxic IN (0, 1)"), "id", max_examples
    )
    sample_df = docs.join(
        F.broadcast(sampled_labels_df.groupBy("id").agg(F.max("toxic").alias("toxic"))),
        "id",
    )
    clusters = sample_df.withColumn(
        "family", map_texts("text", _compute_minhashes, "long")
    ).groupBy("family", "toxic")
    deduplicated_df = clusters.agg(F.min("text").alias("text"))
    return deduplicated_df.selectExpr(
        "make_valid_utf8(text) AS text", "toxic", f"pmod(family, {_FOLDS}) AS fold"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word and stem counts per ``group``, which is encoded as ``2 * fold + label``."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            examples = batch[chunk]
            tokens = _Tokens.of(examples["text"])
            terms = tokens.terms.view(np.int64)
            occurrences = pa.table(
                {"term": terms.ravel(), "text": np.tile(tokens.text, len(terms))}
            )
            term_freqs = occurrences.group_by(
                ["term", "text"], use_threads=False
            ).aggregate([([], "count_all")])
            groups = (2 * examples["fold"].to_numpy() + examples["toxic"].to_numpy())[
                term_freqs["text"].to_numpy()
            ]
            counts = np.minimum(term_freqs["count_all"].to_numpy(), _MAX_REPEATS)
            capped_counts = pa.table(
                {"term": term_freqs["term"], "group": groups, "count": counts}
            )
            group_counts = capped_counts.group_by(
                ["term", "group"], use_threads=False
            ).aggregate([("count", "sum")])
            yield from group_counts.rename_columns({"count_sum": "count"}).to_batches()


def _fit_lexicons(
    examples_df: DataFrame, settings: ToxicitySettings
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on all examples, plus one per fold with that fold held out."""
    group_cols = [f"group{group}" for group in range(2 * _FOLDS)]
    sum_exprs = (
        F.expr(f"sum(IF(group = {group}, count, 0)) AS {name}")
        for group, name in enumerate(group_cols)
    )
    partial_counts_df = examples_df.mapInArrow(
        _count_terms, "term long, group long, count long"
    )
    with briefly_materialized(
        partial_counts_df.groupBy("term").agg(*sum_exprs)
    ) as vocab_df:
        vocab_size, *group_sizes = vocab_df.agg(
            F.count("*"), *map(F.sum, group_cols)
        ).first()
        totals = np.array([size or 0 for size in group_sizes]).reshape(_FOLDS, 2)
        clean, toxic = (F.expr(" + ".join(group_cols[label::2])) for label in (0, 1))
        lift = (toxic / (clean + 1)) * float(
            (totals[:, 0].sum() + 1) / (totals[:, 1].sum() + 1)
        )
        ranked_df = vocab_df.where((toxic > 1) & (lift > 2)).orderBy(
            (toxic * F.log(lift)).desc(), "term"
        )
        terms, *group_counts = (
            values.to_numpy()
            for values in ranked_df.limit(settings.max_terms).toArrow().columns
        )
    counts = np.column_stack(group_counts).reshape(-1, _FOLDS, 2)

    def fit_excluding_fold(fold: int | None) -> Lexicon:
        train = np.arange(_FOLDS) != fold
        return Lexicon.from_counts(
            terms.view(np.uint64),
            counts[:, train].sum(1),
            totals[train].sum(0),
            vocab_size,
            settings,
        )

    return fit_excluding_fold(None), [
        fit_excluding_fold(fold) for fold in range(_FOLDS)
    ]


def _score_out_of_fold_segments(
    batches: Iterator[pa.RecordBatch], lexicons: Sequence[Lexicon]
) -> Iterator[pa.RecordBatch]:
    """Score each example's segments using the lexicon trained with its fold held out."""
    for batch in batches:
        for fold in np.unique(batch["fold"].to_numpy()):
            examples = batch.filter(batch["fold"].to_numpy() == fold)
            for chunk in chunk_slices(examples["text"]):
                tokens = _Tokens.of(examples["text"][chunk])
                first_tokens, _, scores = lexicons[fold].segments(tokens)
                score_lists = list_array(
                    np.searchsorted(first_tokens, sizes_to_offsets(tokens.counts)),
                    scores,
                )
                yield pa.record_batch(
                    {
                        "toxic": examples["toxic"][chunk],
                        "words": tokens.counts,
                        "scores": score_lists,
                    }
                )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on documents labeled 0 or 1 in ``labels``, using only their text as features.

    Other labels and null keys are ignored, and conflicting labels resolve to 1. Calibration uses
    out-of-fold scores. With fewer than two classes, every text is assigned the smoothed fraction of
    toxic examples, which is 0.5 if there are no examples.
    """
    texts_df = docs.select(column(key).alias("id"), text_or_empty(text).alias("text"))
    labels_df = labels.select(
        column(key).alias("id"), column(label).try_cast("int").alias("toxic")
    )
    with briefly_materialized(
        _sample_examples(texts_df, labels_df, settings.max_examples)
    ) as examples_df:
        lexicon, fold_lexicons = _fit_lexicons(examples_df, settings)
        schema = "toxic int, words long, scores array<double>"
        out_of_fold = examples_df.mapInArrow(
            partial(_score_out_of_fold_segments, lexicons=fold_lexicons), schema
        ).toArrow()
    is_toxic = out_of_fold["toxic"].to_numpy() == 1
    word_counts = out_of_fold["words"].to_numpy()
    scores = pc.list_flatten(out_of_fold["scores"]).to_numpy()
    text_indices = parent_indices(
        pc.list_value_length(out_of_fold["scores"]).to_numpy()
    )
    null_model = ExtremeValueDistribution.fit(
        scores[~is_toxic[text_indices]],
        word_counts[~is_toxic].sum(),
        settings.significance,
    )
    _, evidence = null_model.judge(scores, text_indices, word_counts)
    return ToxicityModel(lexicon, null_model, *_fit_logistic(evidence, is_toxic))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score`` (the probability that the text is toxic) and ``passages`` (its significant segments).

    Each passage has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``log_odds`` and
    ``p_value``. Null and empty texts score like any other text with no passages. Identical texts get the
    same score. All rows and other columns are preserved, and no shuffle is required.
    """
    (result_col,) = unused_column_names(docs, "verdict")
    scored_df = docs.withColumn(
        result_col, map_texts(text, model.judge, _RESULT_SCHEMA)
    )
    return scored_df.withColumns(
        {name: F.col(result_col)[name] for name in ("score", "passages")}
    ).drop(result_col)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep the rows whose ``score_toxicity`` score is below the threshold, leaving their columns unchanged."""
    return docs.where(map_texts(text, model.judge, _RESULT_SCHEMA)["score"] < threshold)
