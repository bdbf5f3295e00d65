"""Newly landed files represented as a table of lines: ``file_name``, ``line_no``, ``feed`` and ``raw_line``.

Line 1 of each file is its header. This format preserves line numbers and raw text, which the CSV
reader discards, and lets a large file be partitioned across tasks like any other table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import split_fields
from tallyhouse.sources.delimited import Dialect, split_records
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_small_dataframe

HEADER_LINE = 1
LINES_PER_BLOCK = 1_000_000


def with_block_id(lines: DataFrame) -> DataFrame:
    """Add each line's ``block`` number within its file. Joining on file and block avoids skew from large files."""
    return lines.withColumn("block", F.expr(f"line_no div {LINES_PER_BLOCK}"))


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read all files under ``path`` as numbered lines tagged with ``feed``.

    Spark reads a large file in splits. Lines are numbered within their split, then offset by
    the number of lines in the file's preceding splits.
    """
    text_df = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = materialize(
        text_df.select(
            F.url_decode(
                F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("raw_line"),
        )
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("lines")
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.min("read_order").alias("first"))
        .select(
            "file_name",
            "split",
            (preceding_line_count - F.col("first") + HEADER_LINE).alias("shift"),
        )
    )
    return lines.join(split_offsets, ["file_name", "split"]).select(
        "file_name",
        (F.col("read_order") + F.col("shift")).alias("line_no"),
        F.lit(feed).alias("feed"),
        "raw_line",
    )


def parse_records(
    lines: DataFrame, column_names: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Parse lines into string columns by position, keeping ``file_name`` and skipping headers and blank lines."""
    return split_records(
        lines.where(F.col("line_no") != HEADER_LINE),
        column_names,
        dialect,
        keep=["file_name"],
    )


def get_first_header(lines: DataFrame, dialect: Dialect) -> list[str | None]:
    """Return the raw header fields of the first file by name, or an empty list if no file has a header."""
    header_rows = (
        lines.where(F.col("line_no") == HEADER_LINE)
        .orderBy("file_name")
        .select("raw_line")
        .take(1)
    )
    if not header_rows:
        return []
    fields = split_fields(
        "raw_line", dialect.separator, wanted=len(header_rows[0].raw_line)
    )
    (column_names,) = (
        create_small_dataframe(lines.sparkSession, header_rows, "raw_line string")
        .select(fields)
        .first()
    )
    return [name or None for name in column_names]
