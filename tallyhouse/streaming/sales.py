"""Streaming jobs that clean and segment sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.parsing import null_if_empty
from tallyhouse.operators.centres import assign_nearest
from tallyhouse.operators.profiling import union_all
from tallyhouse.plans.sales.ledger import MEASURES, clean_lines, get_rejected_lines
from tallyhouse.plans.sales.segments import ledger_kmeans_warm_start
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.runner import TriggerConfig, start, read_file_stream


def get_cleaning_tables(
    spark: SparkSession, output_dir: str
) -> tuple[StoredTable, StoredTable]:
    """Return the clean and quarantine tables that ``start_ledger_cleaning`` appends to."""
    base_dir = f"{output_dir}/live_ledger"
    return StoredTable(spark, f"{base_dir}/clean"), StoredTable(
        spark, f"{base_dir}/rejected"
    )


def start_ledger_cleaning(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append complete lines to the clean table and quarantine the rest with their rejection reasons.

    If the query stops between the two writes, the replayed batch applies only the missing write.
    """
    clean_table, quarantine_table = get_cleaning_tables(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean_table.append(clean_lines(batch_df), str(batch_id))
        quarantine_table.append(get_rejected_lines(batch_df), str(batch_id))

    writer = read_file_stream(
        spark, inbox, "shoe_ledger", pace
    ).writeStream.foreachBatch(write_batch)
    return start(writer, f"{output_dir}/live_ledger", pace)


def read_cleaning_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return clean and rejected line counts per warehouse, with pair and payment totals for the clean lines."""
    clean_df, quarantine_df = (
        table.read() for table in get_cleaning_tables(spark, output_dir)
    )
    flagged_dfs = [
        clean_df.select("almacen", "pares", "pago", F.lit(True).alias("is_clean")),
        quarantine_df.select(
            null_if_empty("almacen").alias("almacen"), F.lit(False).alias("is_clean")
        ),
    ]
    return (
        union_all(flagged_dfs)
        .groupBy("almacen")
        .agg(
            F.count_if("is_clean").alias("clean_lines"),
            F.count_if(~F.col("is_clean")).alias("rejected_lines"),
            F.sum("pares").alias("total_pairs"),
            F.sum("pago").alias("total_payment"),
        )
    )


def start_ledger_segments(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Assign each incoming clean line to its nearest segment and append the result to a table.

    The first run fits the centroids on the ledger in ``data_dir`` and saves them. Every run loads
    the saved centroids, so segment IDs are stable across restarts.
    """
    centroids_table = StoredTable(spark, f"{output_dir}/live_segments/centres")
    if not centroids_table.exists():
        centroids_table.replace(ledger_kmeans_warm_start(spark, data_dir))
    centroids = [
        centroid
        for _, *centroid in sorted(
            centroids_table.read().select("segment", *MEASURES).collect()
        )
    ]
    assigned_df = assign_nearest(
        clean_lines(read_file_stream(spark, inbox, "shoe_ledger", pace)),
        MEASURES,
        centroids,
    )
    writer = assigned_df.select(
        "line_id", "segment", "squared_distance"
    ).writeStream.format("parquet")
    return start(
        writer.option("path", f"{output_dir}/live_segments/lines"),
        f"{output_dir}/live_segments",
        pace,
    )


def read_ledger_segments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the segment assignments so far. The file sink's metadata log excludes uncommitted batches."""
    reader = spark.read.schema("line_id bigint, segment int, squared_distance double")
    return reader.parquet(f"{output_dir}/live_segments/lines")
