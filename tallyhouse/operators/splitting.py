"""Train/test splitting. The ``side`` column records which split each row belongs to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, quoted

TRAINING = "training"
TEST = "test"

TRAINING_PERCENT = 70
SPLIT_SEED = 42


def hash_bucket(key: str | Column, seed: int = SPLIT_SEED) -> Column:
    """Map a key to a deterministic bucket from 0 to 99, using a prefix of the MD5 of ``<seed>:<key>``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_by_key(
    df: DataFrame, key: str, percent: float = TRAINING_PERCENT, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``side`` column by hashing the key, deterministically across runs and clusters. Null keys go to test."""
    return df.withColumn(
        "side", F.when(hash_bucket(key, seed) < percent, TRAINING).otherwise(TEST)
    )


def split_at_random(
    df: DataFrame, percent: float = TRAINING_PERCENT, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``side`` column sampled independently per row. Reproducible if partition contents are unchanged.

    Sorting within partitions ensures that a retried task assigns the same random values to the same rows.
    """
    split_label = F.when(F.rand(seed) < percent / 100, TRAINING).otherwise(TEST)
    return df.sortWithinPartitions(*map(quoted, df.columns)).withColumn(
        "side", split_label
    )


@dataclass(frozen=True)
class SplitStrategy:
    """Train/test split settings: hash-based by key, or random per row if ``at_random`` is set."""

    training_percent: float = TRAINING_PERCENT
    split_seed: int = SPLIT_SEED
    at_random: bool = False

    def apply(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``side``. A random split is reproducible given the same rows, seed and shuffle partition count."""
        if not self.at_random:
            return split_by_key(df, key, self.training_percent, self.split_seed)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return split_at_random(
            df.repartition(num_partitions, quoted(key)),
            self.training_percent,
            self.split_seed,
        )


BY_KEY = SplitStrategy()


def sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame with a ``side`` column."""
    return df.where(F.col("side") == TRAINING), df.where(F.col("side") == TEST)


def split_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``training_rows`` and ``test_rows`` counts."""
    return [
        F.count_if(F.col("side") == split).alias(f"{split}_rows")
        for split in (TRAINING, TEST)
    ]
