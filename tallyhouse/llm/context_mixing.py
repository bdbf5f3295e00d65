"""A byte-level language model using logistic context mixing (Mahoney, 2005).

Each bit of a text is predicted from the counts of several hashed contexts: the previous one to five bytes.
A logistic mixer combines these predictions using weights selected by a gate, which encodes the bit's position
in its byte and how many of the contexts are frequent. An adaptive probability map (APM) refines the result.
Finally, a second mixer, trained online on the bytes of the text already scored, blends that with the lowest-order
prediction. This lowers the model's confidence on out-of-distribution text.

Before that last step, a prediction depends only on a byte and the five preceding it. Spark therefore counts
these n-grams over the whole corpus, and all further training uses the aggregated counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tallies import merge_partial_counts
from tallyhouse.llm.texts import TokenizedBatch, sizes_to_offsets, chunk_slices, mix64
from tallyhouse.sources.scratch import briefly_materialized

# A text chunk needs about twenty times its size in memory. Larger chunks have more repeated n-grams to pre-aggregate.
PIECE_BYTES = 3_500_000
TABLE_BITS = 19

_ORDERS = (1, 2, 3, 4, 5)
_GRAM_BYTES = max(_ORDERS) + 1
_END = ord("\n")
_PSEUDO_COUNT = 0.2
_MAX_COUNT = np.iinfo(np.uint16).max
_BITS = np.arange(8)

# Count thresholds for gating: a context contributes 1 on reaching the first and 2 on reaching the second.
_KNOWN, _WELL_KNOWN = 1, 24
_GATES = 8 * (2 * len(_ORDERS) + 1)
_MAX_LOGIT = 12
_MAP_KNOTS = 2 * _MAX_LOGIT + 2

_SEGMENT = 1 << 15
_SEGMENTS = "start long, counts binary"
_SHARE = np.dtype([("place", np.uint16), ("count", np.float32)])
_CODEC = "zstd"
_STREAM_GRAMS = 250_000
_STEP_GRAMS = 512
_LEARNING_RATE = 0.05
_PREDICTED_AT_ONCE = 1024

REMEMBERED_GRAMS = 1 << 20
_LOOKED_UP_AT_ONCE = 1 << 15
_INDEX_BITS = 22
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_INDEX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BLOCK_BYTES = 128
_BLOCKS_AT_ONCE = 32
ONLINE_RATE = 2e-4


def _grams(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte (last byte most significant) and the offsets of the texts.

    A text is encoded as its words, each followed by a space, and then an end-of-text marker.
    """
    offsets = words.starts[words.bounds]
    stream = np.insert(words.spelling, np.repeat(offsets, _GRAM_BYTES), _END)
    padded = np.append(stream, np.zeros(8, np.uint8))
    windows = np.ndarray(len(stream) - _GRAM_BYTES + 1, "<u8", padded, strides=1)
    # The first marker after a text terminates it. The rest are padding that resets the next text's context.
    padding_indices = (offsets + _GRAM_BYTES * np.arange(len(offsets)))[
        :, None
    ] - np.arange(_GRAM_BYTES - 1)
    ngrams = np.delete(windows, padding_indices[padding_indices >= 0])
    ngrams &= (1 << 8 * _GRAM_BYTES) - 1
    return ngrams, offsets + np.arange(len(offsets))


def _bit_contexts(
    ngrams: np.ndarray, table_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return bit values and within-byte prefixes per (n-gram, bit), and hash slots per (order, n-gram, bit)."""
    with_sentinel = (ngrams >> 8 * (_GRAM_BYTES - 1)).astype(np.int64)[:, None] | 256
    prefixes = with_sentinel >> (8 - _BITS)
    contexts = np.stack(
        [
            ngrams >> 8 * (_GRAM_BYTES - 1 - order) & (1 << 8 * order) - 1
            for order in _ORDERS
        ]
    )
    widths = table_bits + np.arange(len(_ORDERS), dtype=np.uint64)[:, None]
    base_slots = (mix64(contexts) >> (64 - widths) | 1 << widths).astype(np.int64)
    return with_sentinel >> (7 - _BITS) & 1, prefixes, base_slots[:, :, None] ^ prefixes


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


class _ForwardPass:
    """Forward pass through the mixer and APM for a batch of bits, given each context's counts of zeros and ones."""

    def __init__(
        self,
        n0: np.ndarray,
        n1: np.ndarray,
        prefixes: np.ndarray,
        weights: np.ndarray,
        knots: np.ndarray,
    ):
        totals = n0 + n1
        self.inputs = np.log((n1 + _PSEUDO_COUNT) / (n0 + _PSEUDO_COUNT))
        self.gates = (
            8
            * sum(
                (totals >= cutoff).sum(axis=0, dtype=np.uint8)
                for cutoff in (_KNOWN, _WELL_KNOWN)
            )
            + _BITS
        )
        self.mixed = (
            (weights.take(self.gates, axis=1) * self.inputs)
            .sum(axis=0)
            .clip(-_MAX_LOGIT, _MAX_LOGIT)
        )
        floored = np.floor(self.mixed)
        self.knot, self.beyond = (
            prefixes * _MAP_KNOTS + floored.astype(int) + _MAX_LOGIT,
            self.mixed - floored,
        )
        self.refined = (
            self.mixed
            + knots.take(self.knot) * (1 - self.beyond)
            + knots.take(self.knot + 1) * self.beyond
        )


def _initial_parameters() -> np.ndarray:
    """Return uniform mixer weights followed by all-zero APM knots, which make the APM an identity mapping."""
    return np.append(
        np.full(len(_ORDERS) * _GATES, 1 / len(_ORDERS)), np.zeros(256 * _MAP_KNOTS)
    ).astype(np.float32)


def _split_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        parameters[: len(_ORDERS) * _GATES].reshape(-1, _GATES),
        parameters[len(_ORDERS) * _GATES :],
    )


class _EvidenceCache:
    """Per-task cache of ``evidence`` by n-gram, since most n-grams recur in later texts. The last row is padding.

    An n-gram left out of the index by a hash collision is recomputed. The cache is cleared when full.
    """

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._index = np.zeros(1 << _INDEX_BITS, np.int32)
        # Row 0 is the sentinel for a cache miss.
        self._grams, self.evidence = np.zeros(1, np.uint64), np.zeros(
            (2, 8, 2), np.float32
        )

    @staticmethod
    def _places(ngrams: np.ndarray) -> np.ndarray:
        return (ngrams * _INDEX_MULTIPLIER >> (64 - _INDEX_BITS)).view(np.int64)

    def _known_rows(self, ngrams: np.ndarray) -> np.ndarray:
        rows = self._index.take(self._places(ngrams), mode="wrap")
        return rows * (self._grams.take(rows, mode="wrap") == ngrams)

    def rows_of(
        self, ngrams: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each n-gram's row index in ``evidence``, computing and caching any missing entries."""
        if len(self._grams) > REMEMBERED_GRAMS:
            self._forget()
        chunks = np.array_split(ngrams, len(ngrams) // _LOOKED_UP_AT_ONCE + 1)
        rows = np.concatenate([self._known_rows(chunk) for chunk in chunks])
        cache_size = len(self._grams)
        misses = np.flatnonzero(rows == 0)
        encoded = pa.array(ngrams[misses]).dictionary_encode()
        new_ngrams, rows[misses] = (
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy() + cache_size,
        )
        self._grams = np.append(self._grams, new_ngrams)
        self.evidence.resize((len(self._grams) + 1, 8, 2), refcheck=False)
        self.evidence[cache_size:] = compute(new_ngrams)
        # On a hash collision, keep the n-gram seen first, as it is likely the more frequent.
        slots, first_indices = np.unique(self._places(new_ngrams), return_index=True)
        is_free = self._index[slots] == 0
        self._index[slots[is_free]] = first_indices[is_free] + cache_size
        return rows


@dataclass(frozen=True)
class ContextMixingModel:
    """The context counts, compressed for broadcast, and the mixer and APM parameters.

    The lowest-order context has ``2 ** table_bits`` slots. Cardinality grows with order, so each order doubles that.
    """

    packed_counts: Broadcast
    table_bits: int
    parameters: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The decompressed counts of zeros and ones, at 4 bytes per slot."""
        table = pa.decompress(
            self.packed_counts.value,
            4 << (self.table_bits + len(_ORDERS)),
            _CODEC,
            asbytes=True,
        )
        return np.frombuffer(table, np.uint16).reshape(-1, 2)

    @cached_property
    def _memory(self) -> _EvidenceCache:
        return _EvidenceCache()

    def evidence(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the refined and lowest-order logits of the true bit value for each (n-gram, bit).

        An extra row with zero loss and zero gradient is appended to pad a text's last block.
        """
        evidence = np.zeros((len(ngrams) + 1, 8, 2), np.float32)
        evidence[-1, :, 0] = 4 * _MAX_LOGIT
        for start in range(0, len(ngrams), _PREDICTED_AT_ONCE):
            bits, prefixes, slots = _bit_contexts(
                ngrams[start : start + _PREDICTED_AT_ONCE], self.table_bits
            )
            counts = self.counts.take(slots, axis=0).astype(np.float32)
            forward = _ForwardPass(
                counts[..., 0],
                counts[..., 1],
                prefixes,
                *_split_parameters(self.parameters),
            )
            signs = (2 * bits - 1).astype(np.float32)
            rows = evidence[start : start + len(bits)]
            rows[..., 0], rows[..., 1] = (
                signs * forward.refined,
                signs * forward.inputs[0],
            )
        return evidence

    def _blocks(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's row indices in the evidence cache, padded to whole blocks, and its length in bytes."""
        ngrams, offsets = _grams(words)
        rows = self._memory.rows_of(ngrams, self.evidence)
        sizes = np.diff(offsets)
        return (
            np.insert(rows, np.repeat(offsets[1:], -sizes % BLOCK_BYTES), -1).reshape(
                -1, BLOCK_BYTES
            ),
            sizes,
        )

    def code_lengths(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and size in bytes. Texts are scored independently.

        Texts are processed in batches, one block at a time. Each block is scored before it updates the online mixer.
        """
        blocks, sizes = self._blocks(words)
        evidence = self._memory.evidence
        block_counts = -(-sizes // BLOCK_BYTES)
        block_offsets = sizes_to_offsets(block_counts)
        longest_first = np.argsort(-sizes)
        nats = np.zeros(len(sizes))
        for start in range(0, len(sizes), _BLOCKS_AT_ONCE):
            text_ids = longest_first[start : start + _BLOCKS_AT_ONCE]
            weights = np.tile(np.array([[[1], [0]]], np.float32), (len(text_ids), 1, 1))
            for step in range(block_counts[text_ids[0]]):
                text_ids = text_ids[block_counts[text_ids] > step]
                weights = weights[: len(text_ids)]
                inputs = evidence.take(
                    blocks[block_offsets[text_ids] + step], axis=0
                ).reshape(len(text_ids), -1, 2)
                inputs = np.stack([inputs[..., 0], inputs[..., 1]], axis=1)
                odds_against = np.exp(
                    np.minimum((inputs * -weights).sum(axis=1), 2 * _MAX_LOGIT)
                )
                inverse_probs = odds_against + 1
                nats[text_ids] += np.log(inverse_probs).sum(axis=1)
                weights += ONLINE_RATE * (
                    inputs @ (odds_against / inverse_probs)[..., None]
                )
        return nats / math.log(2), sizes


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk(texts: pa.Array) -> pa.Table:
        ngrams, counts = np.unique(
            _grams(TokenizedBatch.of(texts))[0], return_counts=True
        )
        return pa.table({"gram": ngrams.view(np.int64), "count": counts})

    columns = (batch["text"] for batch in batches)
    return merge_partial_counts(
        count_chunk(col[chunk])
        for col in columns
        for chunk in chunk_slices(col, PIECE_BYTES)
    )


def _segment_batch(start: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "counts": [counts.tobytes()]})


def _count_slots(
    batches: Iterator[pa.RecordBatch], table_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial context counts per table segment, in sparse form."""
    counts = np.zeros(2 << (table_bits + len(_ORDERS)))
    for batch in batches:
        bits, _, slots = _bit_contexts(
            batch["gram"].to_numpy().view(np.uint64), table_bits
        )
        frequencies = np.broadcast_to(
            batch["count"].to_numpy()[:, None].astype(float), slots.shape
        )
        np.add.at(counts, (2 * slots + bits).ravel(), frequencies.ravel())
    for start in range(0, len(counts), _SEGMENT):
        if len(indices := np.flatnonzero(counts[start : start + _SEGMENT] > 0)):
            yield _segment_batch(
                start, np.rec.fromarrays([indices, counts[start + indices]], _SHARE)
            )


def _merge_segment_counts(
    key: tuple[pa.Scalar, ...], shares: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a segment's partial counts. Slots that would overflow are scaled down, preserving their odds."""
    counts = np.zeros(_SEGMENT)
    for entries in (
        np.frombuffer(blob.as_buffer(), _SHARE)
        for batch in shares
        for blob in batch["counts"]
    ):
        counts[entries["place"]] += entries["count"]
    slots = counts.reshape(-1, 2)
    scale = (np.maximum(*slots.T) / _MAX_COUNT).clip(min=1)
    yield _segment_batch(
        key[0].as_py(), np.rint(slots / scale[:, None]).astype(np.uint16)
    )


def _context_counts(ngrams: DataFrame, table_bits: int) -> np.ndarray:
    """Build the global context count table. Spark aggregates it by segment, so it is collected only once."""
    partial_counts = ngrams.mapInArrow(
        partial(_count_slots, table_bits=table_bits), _SEGMENTS
    )
    counts = np.zeros(2 << (table_bits + len(_ORDERS)), np.uint16)
    for start, segment in (
        partial_counts.groupBy("start")
        .applyInArrow(_merge_segment_counts, _SEGMENTS)
        .collect()
    ):
        counts[start : start + _SEGMENT] = np.frombuffer(segment, np.uint16)[
            : len(counts)
        ]
    return counts.reshape(-1, 2)


def _train_on_stream(
    stream: pa.Table, counts: np.ndarray, table_bits: int
) -> np.ndarray:
    """Train the mixer and APM with one AdaGrad pass over the n-gram counts in pseudorandom order.

    Each bit is predicted from leave-one-out counts; otherwise the highest-order context would always appear correct.
    """
    ngrams = stream["gram"].to_numpy().view(np.uint64)
    frequencies = stream["count"].to_numpy()
    permutation = np.argsort(mix64(ngrams))
    parameters = _initial_parameters()
    squared_grad_sum = np.full(len(parameters), 100.0)
    for minibatch in np.split(
        permutation, range(_STEP_GRAMS, len(permutation), _STEP_GRAMS)
    ):
        bits, prefixes, slots = _bit_contexts(ngrams[minibatch], table_bits)
        loo_counts = np.maximum(
            counts.take(slots, axis=0)
            - np.stack([1 - bits, bits], axis=-1).astype(np.float32),
            0,
        )
        forward = _ForwardPass(
            loo_counts[..., 0],
            loo_counts[..., 1],
            prefixes,
            *_split_parameters(parameters),
        )
        mixer_error, apm_error = (
            (frequencies[minibatch, None] * (bits - _sigmoid(logits))).ravel()
            for logits in (forward.mixed, forward.refined)
        )
        knot = forward.knot.ravel()
        fraction = forward.beyond.ravel()
        knot_gradients = np.append(apm_error * (1 - fraction), apm_error * fraction)
        gradient = np.concatenate(
            [
                np.bincount(forward.gates.ravel(), mixer_error * logits.ravel(), _GATES)
                for logits in forward.inputs
            ]
            + [np.bincount(np.append(knot, knot + 1), knot_gradients, 256 * _MAP_KNOTS)]
        )
        squared_grad_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return parameters


def fit_context_mixing(
    training: DataFrame, table_bits: int = TABLE_BITS
) -> ContextMixingModel:
    """Fit on every byte of the ``text`` column, which must not be null. With no data, every bit has probability 0.5.

    The n-grams are hash-partitioned into streams of bounded length. Each stream trains its own mixer and APM,
    and Spark averages their parameters.
    """
    if not 8 <= table_bits <= 22:
        raise ValueError(
            "table_bits must be from 8 to 22, which bounds the broadcast table at 512 MB."
        )
    partial_counts = training.select("text").mapInArrow(
        _count_grams, "gram long, count long"
    )
    with briefly_materialized(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    ) as ngrams:
        packed = pa.compress(_context_counts(ngrams, table_bits), _CODEC, asbytes=True)
        untrained = ContextMixingModel(
            training.sparkSession.sparkContext.broadcast(packed),
            table_bits,
            _initial_parameters(),
        )

        def fit_stream(stream: pa.Table) -> pa.Table:
            return pa.table(
                {"parameters": [_train_on_stream(stream, untrained.counts, table_bits)]}
            )

        streams = ngrams.withColumn(
            "stream",
            F.pmod(F.xxhash64("gram"), F.lit(ngrams.count() // _STREAM_GRAMS + 1)),
        )
        stream_params = streams.groupBy("stream").applyInArrow(
            fit_stream, "parameters array<float>"
        )
        indices, means = (
            stream_params.select(F.posexplode("parameters"))
            .groupBy("pos")
            .avg("col")
            .toArrow()
            .columns
        )
    parameters = _initial_parameters()
    parameters[indices.to_numpy()] = means.to_numpy()
    return replace(untrained, parameters=parameters)
