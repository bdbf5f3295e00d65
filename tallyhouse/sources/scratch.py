"""Intermediate results persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import create_temp_dir, short_lived_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PREFIX = "tallyhouse"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return create_temp_dir(spark, get_checkpoint_dir(spark), _PREFIX)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_dir(spark))
    return rows.checkpoint()


def _write_and_read_back(
    rows: DataFrame, directory: str, read_as: StructType
) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(read_as).parquet(f"{directory}/rows")


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write rows to Parquet and read them back, enabling size statistics, column pruning and predicate pushdown."""
    return _write_and_read_back(
        rows, create_scratch_dir(rows.sparkSession), read_as or rows.schema
    )


@contextmanager
def briefly_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit so that a stream does not fill the scratch space."""
    with short_lived_folder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession), _PREFIX
    ) as temp_dir:
        yield _write_and_read_back(rows, temp_dir, rows.schema)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for a named output under ``output_dir``, defaulting to a new scratch directory."""
    return f"{output_dir or create_scratch_dir(spark)}/{name}"
