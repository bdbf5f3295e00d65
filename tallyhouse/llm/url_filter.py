"""URL filtering against lists of any size, using a blocked Bloom filter followed by an exact hash join.

Most URLs match no list. The Bloom filter rules them out map-side, so only candidate matches reach the
join, which eliminates the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, typed_literal
from tallyhouse.llm.texts import sizes_to_offsets, list_array, text_or_empty
from tallyhouse.operators.lookup import join_dimension
from tallyhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query string (without the "?") after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Credentials, a trailing dot and default ports, none of which change the host's identity.
_HOST_NOISE = r"^.*@|\.?(:80|:443)?$"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"^(utm_\w*|gclid|fbclid|msclkid)(=|$)"
# Key prefix for full-URL entries. This character never appears in a host or path.
_FULL_URL_MARKER = "#"

_BLOCK_WORDS = 8
_BLOCK_BYTES = 64
# Odd multipliers below 2^31, one per word in a block, that select the bit a key sets in that word.
_BIT_HASH_MULTIPLIERS = tuple(
    pow(48271, power, 2**31 - 1) | 1 for power in range(3, 3 + _BLOCK_WORDS)
)
_LOW_32_MASK = 2**32 - 1
_BIT_INDEX_SHIFT = 26


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with cache-line-sized blocks. A key sets one bit in each word of a single block."""

    blocks: Broadcast

    @staticmethod
    def build(keys_df: DataFrame, size_bytes: int) -> BlockedBloomFilter:
        """Build the filter from the ``key`` column in Spark, collecting only its blocks to the driver."""
        num_blocks = max(size_bytes // _BLOCK_BYTES, 1)
        hashed_df = keys_df.selectExpr("xxhash64(key) AS hash")
        word_exprs = (
            F.expr(
                f"bit_or(shiftleft(1L, int(shiftright((hash & {_LOW_32_MASK}) * {multiplier}, {_BIT_INDEX_SHIFT}) & 63)))"
            )
            for multiplier in _BIT_HASH_MULTIPLIERS
        )
        block_ids, *words = (
            hashed_df.groupBy(F.shiftrightunsigned("hash", 32) % num_blocks)
            .agg(*word_exprs)
            .toArrow()
            .columns
        )
        blocks = np.zeros((num_blocks, _BLOCK_WORDS), np.int64)
        blocks[block_ids.to_numpy()] = np.column_stack(
            [word.to_numpy() for word in words]
        )
        return BlockedBloomFilter(
            keys_df.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))
        )

    def possible(self, keys: Column) -> Column:
        """Return the elements of the ``keys`` array that the filter might contain."""
        broadcast_blocks = self.blocks

        def probe(hash_lists: pa.Array) -> pa.Array:
            hashes = hash_lists.flatten().to_numpy().view(np.uint64)
            blocks = broadcast_blocks.value
            bits = (
                (hashes[:, None] & _LOW_32_MASK)
                * np.array(_BIT_HASH_MULTIPLIERS, np.uint64)
                >> _BIT_INDEX_SHIFT
            ) & 63
            maybe_present = ((blocks[(hashes >> 32) % len(blocks)] >> bits) & 1).all(
                axis=1
            )
            return list_array(
                sizes_to_offsets(hash_lists.value_lengths().to_numpy()), maybe_present
            )

        hit_mask = F.arrow_udf(probe, "array<boolean>")(
            F.transform(keys, lambda key: F.xxhash64(key))
        )
        return F.array_compact(
            F.zip_with(keys, hit_mask, lambda key, is_hit: F.when(is_hit, key))
        )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(F.regexp_extract(text_or_empty(url), _URL_PARTS, 1))


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(text_or_empty(url), _URL_PARTS, 2)


def canonical_url(url: str | Column) -> Column:
    """Normalize a URL to its host, path and sorted query, or null if it has no host.

    Credentials, default ports and tracking parameters are removed.
    """
    query_params = F.split(F.regexp_extract(text_or_empty(url), _URL_PARTS, 3), "&")
    filtered_params = F.filter(
        query_params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    host = F.nullif(F.regexp_replace(url_host(url), _HOST_NOISE, ""), F.lit(""))
    path = F.regexp_replace(url_path(url), r"\A\z", "/")
    query = F.regexp_replace(
        F.array_join(F.sort_array(filtered_params), "&"), r"\A(?!\z)", "?"
    )
    return F.concat(host, path, query)


def _entries(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Merge rules and blocked URLs into one row per key, with each rule's verdict, host label count and path length."""
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    entries_df = rules.where((host != "") & F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.concat(host, path).alias("key"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("length"),
    )
    if blocked_urls is not None:
        full_urls_df = blocked_urls.select(
            F.concat(F.lit(_FULL_URL_MARKER), canonical_url("url")).alias("key")
        )
        entries_df = entries_df.unionByName(
            full_urls_df.dropna(), allowMissingColumns=True
        )
    return entries_df.groupBy("key").agg(
        *(F.max(name).alias(name) for name in ("blocks", "labels", "length"))
    )


def _rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build join keys from every host suffix and path prefix combination, using only lengths found in the rules."""
    host, path = F.col("host"), F.col("path")
    suffixes = F.transform(
        typed_literal(label_counts, "array<int>"),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    lengths = F.filter(
        typed_literal(path_lengths, "array<int>"),
        lambda length: length <= F.length(path),
    )
    keys = F.transform(
        suffixes,
        lambda suffix: F.transform(
            lengths, lambda length: F.concat(suffix, F.left(path, length))
        ),
    )
    return F.array_distinct(F.flatten(keys))


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    bytes_per_entry: int = 2,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, matched ``rule``, ``verdict``, ``canonical_url`` and ``listed`` per row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties prefer the
    longer host, then block. If no rule matches, a URL is blocked when it is ``listed``, meaning its canonical
    form matches that of a ``url`` in ``blocked_urls``. Rules with no host or an unknown verdict are ignored.

    The Bloom filter is capped at ``max_filter_bytes``. Longer lists send more URLs to the join without
    affecting verdicts. A null URL, or one without ``://``, has an empty host and path and is allowed. Every
    row is evaluated, including those with null or duplicate keys. Other columns are ignored.
    """
    entries_df = materialize(_entries(rules, blocked_urls))
    num_entries, label_counts, path_lengths = entries_df.agg(
        F.count("*"), *map(F.collect_set, ("labels", "length"))
    ).first()
    bloom_filter = BlockedBloomFilter.build(
        entries_df, min(num_entries * bytes_per_entry, max_filter_bytes)
    )

    page_cols = ["id", "host", "path", "canonical_url"]
    parsed_df = pages.select(
        column(key), url_host(url), url_path(url), canonical_url(url)
    ).toDF(*page_cols)
    keys = F.array_append(
        _rule_keys(label_counts, path_lengths),
        F.concat(F.lit(_FULL_URL_MARKER), "canonical_url"),
    )
    probed_df = parsed_df.withColumn("keys", keys).withColumn(
        "keys", bloom_filter.possible(F.col("keys"))
    )
    indexed_df = materialize(
        probed_df.withColumn("row", F.monotonically_increasing_id())
    )

    candidates_df = indexed_df.select("row", *page_cols, F.explode("keys").alias("key"))
    matched_rule = F.when(
        F.col("blocks").isNotNull(),
        F.struct(F.length("key"), "labels", "key", "blocks"),
    )
    best_matches_df = (
        join_dimension(
            candidates_df,
            entries_df.selectExpr("*", "blocks IS NULL AS listed"),
            "key",
            row_id="row",
        )
        .groupBy("row", *page_cols)
        .agg(F.max(matched_rule).alias("best"), F.max("listed").alias("listed"))
    )
    unmatched_df = indexed_df.where("size(keys) = 0").select(*page_cols)
    result_df = best_matches_df.unionByName(
        unmatched_df, allowMissingColumns=True
    ).fillna({"listed": False})
    verdict = (
        F.when(F.coalesce("best.blocks", "listed"), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    return result_df.select(
        F.col("id").alias(key),
        "host",
        "path",
        F.col("best.key").alias("rule"),
        verdict,
        "canonical_url",
        "listed",
    )
