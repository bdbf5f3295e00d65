"""Detect exact and approximate matches of benchmark items in a corpus.

The benchmark is indexed in blocks of bounded size. Each block's hash tables are broadcast, and every task
searches its own documents and verifies its own candidates, so the search never shuffles the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.edit_search import (
    SHORTEST_WINDOW,
    HashTable,
    RandomWalk,
    find_best_match_end,
    build_tables,
    pack_ngrams,
)
from tallyhouse.llm.tables import unused_column_names
from tallyhouse.llm.texts import (
    sizes_to_offsets,
    list_array,
    lower_code_points,
    map_texts,
    struct_array,
    text_or_empty,
)
from tallyhouse.operators.lookup import is_broadcastable
from tallyhouse.operators.ranking import with_running_counts
from tallyhouse.sources.scratch import materialize

_SPACE = ord(" ")
# Whitespace lookup table indexed by code point. The last entry (False) covers all higher code points.
_IS_WHITESPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_PASSAGES_SCHEMA = "array<struct<item_id {}, edits long, start long, end long>>"


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    A passage matches an item if their character edit distance is at most ``edit_share`` times the item's length.
    Exact copies are always found. Passages with the maximum number of edits, at random positions, are found at
    a rate of at least ``recall``. ``block_chars`` is the number of benchmark characters searched for in each
    pass over the corpus; the broadcast index takes on the order of a hundred bytes per character.
    """

    edit_share: float = 0.1
    recall: float = 0.9
    block_chars: int = 1 << 18
    seed: int = 42

    def __post_init__(self):
        if not (
            0 <= self.edit_share < 1
            and 0 < self.recall < 1
            and 0 < self.block_chars <= 1 << 24
        ):
            raise ValueError(
                "The edit share and the recall must lie below 1, and a block within 2^24 characters."
            )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase and collapse whitespace; return the code points, text offsets and positions of removed whitespace."""
    code_points, offsets = lower_code_points(texts)
    is_whitespace = _IS_WHITESPACE.take(code_points, mode="clip")
    redundant = np.flatnonzero(is_whitespace & np.append(True, is_whitespace[:-1]))
    normalised = code_points.copy()
    normalised[np.flatnonzero(is_whitespace & (code_points != _SPACE))] = _SPACE
    return (
        np.delete(normalised, redundant),
        offsets - redundant.searchsorted(offsets),
        redundant - np.arange(len(redundant)),
    )


def _merge_candidate_ranges(
    positions: np.ndarray, radius: int, low: int, high: int
) -> Iterator[tuple[int, int]]:
    """Yield the merged ranges within ``radius`` of the sorted positions, clipped to ``low`` and ``high``."""
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
    ):
        yield max(cluster[0] - radius, low), min(cluster[-1] + radius, high)


@dataclass(frozen=True)
class _BlockSearcher:
    """Searches for one benchmark block. ``index`` holds its ids, its items, and each hash table's walk and entries."""

    index: Broadcast
    edit_share: float

    @cached_property
    def _tables(self) -> list[HashTable]:
        return [
            HashTable(RandomWalk(*walk), entries)
            for walk, entries in self.index.value["tables"]
        ]

    def _candidates(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, item index, positions) for each pair with a hash collision, ordered by text."""
        ngrams = pack_ngrams(code_points)
        collisions = [
            np.empty((0, 2), np.int64),
            *(table.collisions(ngrams, len(code_points)) for table in self._tables),
        ]
        item_idx, positions = np.concatenate(collisions).T
        rows = np.column_stack(
            [offsets[1:-1].searchsorted(positions), item_idx, positions]
        )
        rows = rows[np.lexsort(rows.T[::-1])]
        for pair_rows in np.split(
            rows, np.flatnonzero(np.diff(rows[:, :2], axis=0).any(axis=1)) + 1
        ):
            if len(pair_rows):
                yield pair_rows[0, 0], pair_rows[0, 1], pair_rows[:, 2]

    def _verified(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, exact edit distance, start, end) for each verified pair's best match."""
        for text_idx, item_idx, positions in self._candidates(code_points, offsets):
            item = self.index.value["items"][item_idx].tolist()
            max_edits = int(self.edit_share * len(item))
            ranges = _merge_candidate_ranges(
                positions,
                len(item) + max_edits,
                offsets[text_idx],
                offsets[text_idx + 1] - 1,
            )
            matches = (
                (low, *find_best_match_end(item, code_points[low:high].data))
                for low, high in ranges
            )
            edits, end = min((edits, low + end) for low, edits, end in matches)
            if edits <= max_edits:
                _, length = find_best_match_end(
                    item[::-1],
                    code_points[offsets[text_idx] : end][::-1][
                        : len(item) + edits
                    ].tolist(),
                )
                yield text_idx, item_idx, edits, end - length, end

    def passages(self, texts: pa.Array) -> pa.Array:
        code_points, offsets, removed_positions = _normalise_texts(texts)
        text_idx, item_idx, edits, start, end = (
            np.array(list(self._verified(code_points, offsets)), np.int64)
            .reshape(-1, 5)
            .T
        )
        original_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)

        def map_to_original(positions: np.ndarray) -> np.ndarray:
            return (
                positions
                + removed_positions.searchsorted(positions, "right")
                - original_offsets[text_idx]
            )

        ids = self.index.value["ids"].take(item_idx)
        matches = struct_array(
            item_id=ids,
            edits=edits,
            start=map_to_original(start),
            end=map_to_original(end - 1) + 1,
        )
        return list_array(text_idx.searchsorted(np.arange(len(texts) + 1)), matches)


def _index(block: pa.Table, settings: LeakSettings) -> dict:
    code_points, offsets, _ = _normalise_texts(block["text"].combine_chunks())
    valid_rows = np.flatnonzero(np.diff(offsets) > SHORTEST_WINDOW)
    items = [code_points[offsets[row] : offsets[row + 1] - 1] for row in valid_rows]
    tables = build_tables(items, settings.edit_share, settings.recall, settings.seed)
    return {
        "ids": block["id"].combine_chunks().take(valid_rows),
        "items": items,
        "tables": [(astuple(table.walk), table.entries) for table in tables],
    }


def _build_match_columns(
    benchmark: DataFrame, text: str, settings: LeakSettings
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing the passages in the ``text`` column that match its items."""
    items = benchmark.select(
        F.col("item_id").alias("id"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    running_totals = with_running_counts(
        items.distinct().withColumn("chars", F.length("text") + 1),
        ["text", "id"],
        ["chars"],
    )
    blocks = running_totals.selectExpr(
        "id", "text", f"(chars_so_far - chars) DIV {settings.block_chars} AS block"
    )
    result_schema = _PASSAGES_SCHEMA.format(items.schema["id"].dataType.simpleString())
    for block_id in sorted(blocks.agg(F.collect_set("block")).first()[0]) or [0]:
        index = _index(blocks.where(F.col("block") == block_id).toArrow(), settings)
        searcher = _BlockSearcher(
            benchmark.sparkSession.sparkContext.broadcast(index), settings.edit_share
        )
        yield map_texts(text, searcher.passages, result_schema)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per matching document and benchmark item: ``key``, ``item_id``, ``edits``, ``start``, ``end``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Differences in case or in the type or amount of
    whitespace do not count as edits. The span covers the closest passage, or the first one on a tie, as
    zero-based, end-exclusive code point offsets into the original text. Every reported distance is exact.

    Null and empty texts match nothing, and long texts are not truncated. Items that are null or shorter than
    16 characters are insufficient evidence of a leak and never match. Every row of ``docs`` is searched
    regardless of its key; benchmark rows are deduplicated. Other columns are ignored. An empty input produces
    an empty result.
    """
    match_dfs = (
        docs.select(column(key), F.inline(passages))
        for passages in _build_match_columns(benchmark, text, settings)
    )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, and return the rest unchanged.

    The last benchmark block is applied as a filter during the scan. Earlier blocks materialize only the keys and
    text hashes of their matches, so the corpus is never copied and heavily duplicated text causes no join skew.
    """
    *earlier_cols, last_col = _build_match_columns(benchmark, text, settings)
    filtered_df = docs.where(F.size(last_col) == 0)
    if not earlier_cols:
        return filtered_df
    (leaked_key_col,) = unused_column_names(docs, "leaked")
    join_key = F.struct(
        column(key).alias("id"), F.xxhash64(text_or_empty(text)).alias("version")
    )
    match_dfs = (
        docs.where(F.size(passages) > 0).select(join_key.alias(leaked_key_col))
        for passages in earlier_cols
    )
    leaked_keys_df = materialize(reduce(DataFrame.union, match_dfs).distinct())
    leaked_keys_df = leaked_keys_df.hint(
        "broadcast" if is_broadcastable(leaked_keys_df) else "shuffle_hash"
    )
    return filtered_df.join(
        leaked_keys_df, join_key == F.col(leaked_key_col), "left_anti"
    )
