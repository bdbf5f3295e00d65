"""Skew-resistant lookup joins against tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, quoted

BROADCAST_BYTES = 32 << 20
_HASH_ENTRY_BYTES = 64

# Assumed ratio of a table's in-memory size to its compressed size on disk.
_DECOMPRESSION_FACTOR = 16

SALTS = 4096


def join_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    output_col: str,
    num_keys: int,
    max_entry_bytes: int,
) -> DataFrame:
    """Look up each row's key in ``table`` and add its ``value`` as ``output_col``, or null if unmatched.

    The table has the columns ``key`` (unique), ``value`` and ``rank``, which numbers its ``num_keys``
    keys from 0 by descending frequency. No entry may exceed ``max_entry_bytes``.

    The most frequent keys are broadcast, up to ``BROADCAST_BYTES``. Any remaining keys are resolved
    with a shuffle join. Rows that already have a value are salted in that join, so only rows with
    infrequent keys are co-located.
    """
    head_size = BROADCAST_BYTES // (max_entry_bytes + _HASH_ENTRY_BYTES)
    head_df = F.broadcast(
        table.where(f"rank < {head_size}").selectExpr(
            "key AS _head_key", f"value AS {quoted(output_col)}"
        )
    )
    head_joined_df = rows.join(head_df, key == F.col("_head_key"), "left").drop(
        "_head_key"
    )
    if num_keys <= head_size:
        return head_joined_df

    # Unlike a random salt, the input partition ID is stable across task retries.
    # The lookup side uses a hash because Spark would fold a constant out of the shuffle key.
    salt = F.when(column(output_col).isNull() & key.isNotNull(), F.hash(key)).otherwise(
        F.spark_partition_id()
    )
    tail_df = table.where(f"rank >= {head_size}").selectExpr(
        "key AS _tail_key", "value AS _tail_value"
    )
    join_condition = (key == F.col("_tail_key")) & (
        F.col("_salt") == F.hash("_tail_key")
    )
    joined_df = head_joined_df.withColumn("_salt", salt).join(
        tail_df, join_condition, "left"
    )
    return joined_df.withColumn(
        output_col, F.coalesce(quoted(output_col), "_tail_value")
    ).drop("_salt", "_tail_key", "_tail_value")


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join a table with unique keys to rows whose hot keys are not known in advance.

    Rows are salted by ``row_id``. Each table entry is replicated only for the salts that occur with
    its key, so a hot key is split up to ``SALTS`` ways without needlessly replicating rare keys.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(quoted(row_id)), F.lit(SALTS)))
    replicated_df = salted_df.select(quoted(key), "_salt").distinct().join(table, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def file_bytes(table: DataFrame) -> int:
    """Return the size of a stored table's files in bytes."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored table is small enough to broadcast."""
    return file_bytes(table) * _DECOMPRESSION_FACTOR <= BROADCAST_BYTES


def join_dimension(
    rows: DataFrame, table: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join a stored table with unique keys, using a broadcast join if it is small and a salted join otherwise."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, "left")
    return salted_left_join(rows, table, key, row_id)
