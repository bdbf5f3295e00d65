"""Vectorized text processing on flat NumPy arrays, avoiding per-character and per-word loops in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.functions.columns import column

CHUNK_BYTES = 1 << 20
HASH_SEED = 42

# Estimated per-row overhead, which caps the number of rows in a chunk of empty texts.
_ROW_BYTES = 128
_SPACE, _TAB, _CARRIAGE_RETURN = b" \t\r"


def text_or_empty(text: str | Column) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(text).cast("string"), F.lit(""))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into chunks of whole texts. A chunk exceeds ``chunk_bytes`` by at most one text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(start, end)
        # Arrow's memory pool would otherwise retain freed memory, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def map_texts(
    text: str | Column,
    fn: Callable[[pa.Array], pa.Array],
    return_type: str | DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``fn`` to chunks of whole texts. Nulls become empty strings and invalid UTF-8 is replaced."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [fn(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(process_batch, return_type)(
        F.make_valid_utf8(text_or_empty(text))
    )


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from field arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array in which each row holds the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, with a space after each text, and the text offsets."""
    padded = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def lower_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points, with a space after each text, and the text offsets."""
    data, _ = _utf8_bytes(pc.utf8_lower(texts))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts tokenized on ASCII whitespace, with ASCII letters lowercased.

    ``spelling`` holds the UTF-8 bytes of all tokens, each followed by one space. Token ``w`` starts at byte
    ``starts[w]``, and text ``t`` contains tokens ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    spelling: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> TokenizedBatch:
        data, text_offsets = _utf8_bytes(pc.ascii_lower(texts))
        token_mask = (data != _SPACE) & ((data < _TAB) | (data > _CARRIAGE_RETURN))
        token_ends = np.flatnonzero(token_mask[:-1] > token_mask[1:]) + 1
        normalized = data.copy()
        normalized[token_ends] = _SPACE
        token_mask[token_ends] = True
        token_bytes = normalized[token_mask]
        token_starts = np.concatenate([[0], np.flatnonzero(token_bytes == _SPACE) + 1])
        return TokenizedBatch(
            token_bytes, token_starts, np.searchsorted(token_ends, text_offsets)
        )

    def hash_runs(
        self, first_tokens: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return the unsigned XXH64 hash of each space-joined n-gram, given its first token index and length."""
        data = self.spelling.tobytes()
        digest = xxhash.xxh64_intdigest
        spans = zip(
            self.starts[first_tokens].data,
            (self.starts[first_tokens + lengths] - 1).data,
            strict=True,
        )
        return np.fromiter(
            (digest(data[start:end], HASH_SEED) for start, end in spans),
            np.uint64,
            len(first_tokens),
        )

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the signed hashes of the distinct tokens and each token's index into that vocabulary."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.spelling)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts) - 1, buffers
        ).dictionary_encode()
        vocab_indices = encoded.indices.to_numpy()
        representative_tokens = np.empty(len(encoded.dictionary), np.int64)
        representative_tokens[vocab_indices] = np.arange(len(vocab_indices))
        return self.hash_runs(representative_tokens, 1).view(np.int64), vocab_indices
