"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.tables import unused_column_names

DEFAULT_SLOTS = 65537
MAX_SLOTS = 1 << 21


def is_prime(number: int) -> bool:
    """Return whether ``number`` is prime."""
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_preferences(shard: int, slot_count: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. ``slot_count`` is prime, so any stride visits every slot."""
    offset = xxhash.xxh64_intdigest(f"first {shard}".encode()) % slot_count
    stride = xxhash.xxh64_intdigest(f"stride {shard}".encode()) % (slot_count - 1) + 1
    return (index % slot_count for index in count(offset, stride))


def build_slot_table(
    shards: int | Iterable[int], slot_count: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the slot-to-shard lookup table. ``shards`` is either a shard count or an iterable of shard IDs.

    Shards take their next preferred free slot in round-robin order, so their slot counts differ by at most one.
    Preferences depend only on the shard ID, so adding or removing a shard reassigns few slots among the others,
    as long as ``slot_count`` stays the same.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not (0 < len(shard_ids) <= slot_count <= MAX_SLOTS and is_prime(slot_count)):
        raise ValueError(
            f"There must be a shard, and slots must be a prime from the shard count up to {MAX_SLOTS}."
        )
    table: list = [None] * slot_count
    round_robin = cycle(
        [(shard, _slot_preferences(shard, slot_count)) for shard in shard_ids]
    )
    for shard, preferences in islice(round_robin, slot_count):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    slot_count: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace ``slot`` and ``shard``, based on the hash of the key cast to a string.

    The lookup table has at most ``MAX_SLOTS`` rows and is broadcast to avoid a shuffle. Equal keys map to the same
    shard, as do null keys. All rows and all other columns are preserved unchanged.
    """
    slot_col, shard_col = unused_column_names(df, "slot", "shard")
    shard_by_slot = pa.array(build_slot_table(shards, slot_count), pa.int32())
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({slot_col: range(slot_count), shard_col: shard_by_slot})
    )
    joined_df = df.join(
        F.broadcast(lookup_df),
        F.pmod(F.xxhash64(column(key).cast("string")), F.lit(slot_count))
        == F.col(slot_col),
    )
    return joined_df.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition by ``shard``, splitting any shard too large for one task across several partitions."""
    return df.hint("rebalance", "shard")


def write_shards(
    df: DataFrame,
    path: str,
    shards: int | Iterable[int],
    key: str = "doc_id",
    slot_count: int = DEFAULT_SLOTS,
) -> None:
    """Write ``df`` to a new directory as Parquet, with one ``shard=<number>`` partition per non-empty shard."""
    repartition_by_shard(assign_shards(df, shards, key, slot_count)).write.partitionBy(
        "shard"
    ).parquet(path)
