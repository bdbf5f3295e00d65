"""Churn counts by state from a stream of usage files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.profiling import count_by
from tallyhouse.sources.delimited import COMMA, Dialect
from tallyhouse.sources.stored import StoredTable, build_sum_rules
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.runner import TriggerConfig, start, read_file_stream

_GROUP_KEYS = ("state", "churn")


def _counts_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/churn_by_state", _GROUP_KEYS)


def start_churn_by_state(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    dialect: Dialect = COMMA,
) -> StreamingQuery:
    """Seed the counts by state and churn from ``data_dir``, then update them as usage files arrive."""
    counts_table = _counts_table(spark, output_dir)
    initial_counts = count_by(read_table(spark, data_dir, "call_usage"), _GROUP_KEYS)
    counts_table.upsert(initial_counts.selectExpr("*", "0L AS landed_count"), "loaded")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = count_by(batch_df, _GROUP_KEYS).selectExpr(
            "*", "row_count AS landed_count"
        )
        counts_table.upsert(
            batch_counts, str(batch_id), build_sum_rules(["row_count", "landed_count"])
        )

    return start(
        read_file_stream(
            spark, inbox, "call_usage", pace, dialect
        ).writeStream.foreachBatch(upsert_batch),
        counts_table.path,
        pace,
    )


def read_churn_by_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts as of the last completed batch. ``landed_count`` counts only the streamed rows."""
    return _counts_table(spark, output_dir).read()
