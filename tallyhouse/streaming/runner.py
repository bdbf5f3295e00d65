"""Helpers for reading an input directory as a file stream and starting a streaming query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.delimited import Dialect, scan_delimited
from tallyhouse.sources.tables import SCHEMAS


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    With an ``interval``, such as ``"5 minutes"``, the query keeps running on a processing-time trigger.
    Without one, it processes the available files and stops, and can be restarted later.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    extract_name: str,
    trigger_config: TriggerConfig,
    dialect: Dialect | None = None,
) -> DataFrame:
    """Stream files from a directory with an extract's schema: delimited if ``dialect`` is given, otherwise Parquet."""
    reader = spark.readStream.option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    schema = SCHEMAS[extract_name]
    return (
        scan_delimited(reader, input_dir, schema, dialect)
        if dialect
        else reader.schema(schema).parquet(input_dir)
    )


def start(
    writer: DataStreamWriter, output_path: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Start a query with its checkpoint under ``output_path``, so checkpoint and output are always reset together."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_path}/_progress")
        .trigger(**trigger_kwargs)
        .start()
    )
