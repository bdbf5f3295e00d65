"""Helpers for reading and sampling corpus tables and generating collision-free temporary column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import file_bytes
from tallyhouse.sources.tables import table_path

_MAX_SPREAD_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Each table has at least the columns listed below.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, toxic (0 or 1)
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding, label
    """
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small file-backed table with fewer files than cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        file_bytes(df) <= _MAX_SPREAD_BYTES and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by taking those with the lowest hashes of ``key``.

    Prefiltering to about four times the sample size keeps every task from emitting its own top ``max_rows`` rows.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 1)
    candidates_df = df.where(key_hash / 2.0**63 <= 4 * max_rows / max(df.count(), 1))
    return candidates_df.distinct().orderBy(key_hash, *df.columns).limit(max_rows)


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Prefix each base name so that it does not collide with a column of ``df``."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]
