"""Readers for delimited files with a header, using an all-string, explicit or inferred schema.

A path is a single file or a directory of files with the same column order, read recursively regardless of
extension. Values are not trimmed and empty fields become null. Empty and space-only lines are skipped; all
others are kept regardless of field count. Files, streams and landed lines share one parser.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.parsing import is_blank, split_fields
from tallyhouse.operators.cleaning import cast_columns
from tallyhouse.operators.inference import infer_types

# Catalog tables and multiline files need Spark's CSV reader, which fails on a record with more fields than this.
MAX_FIELDS = 1 << 18


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file. Quotes inside a quoted field are escaped by doubling.

    Set ``multiline`` only if quoted fields contain line breaks: such files are not splittable
    across tasks, so a large extract must then be delivered as many files.
    """

    separator: str = ","
    multiline: bool = False

    def file_options(self) -> dict[str, str]:
        """Return the Spark CSV options for this dialect."""
        return {
            "sep": self.separator,
            "escape": '"',
            "mode": "PERMISSIVE",
            "maxColumns": str(MAX_FIELDS),
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "header": "true",
            "multiLine": str(self.multiline).lower(),
            "recursiveFileLookup": "true",
        }


COMMA = Dialect(",")
SEMICOLON = Dialect(";")


def build_string_schema(column_names: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{quoted(name)} string" for name in column_names)


def split_records(
    lines: DataFrame,
    column_names: Sequence[str],
    dialect: Dialect,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split each non-blank ``raw_line`` into string columns by position, passing through the ``keep`` columns."""
    # Exploding stops Spark from inlining the split expression into every downstream filter on a field.
    fields = F.explode(
        F.array(split_fields("raw_line", dialect.separator, len(column_names)))
    ).alias("_fields")
    field_exprs = (
        f"nullif(get(_fields, {index}), '') AS {quoted(name)}"
        for index, name in enumerate(column_names)
    )
    return (
        lines.where(~is_blank("raw_line"))
        .select(*keep, fields)
        .selectExpr(*keep, *field_exprs)
    )


def _skip_headers(text_df: DataFrame) -> DataFrame:
    """Drop each file's first line and return the rest as ``raw_line``. Only one integer per line leaves the JVM."""

    def flag_headers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_file_ids = np.zeros(1, np.int64)
        for batch in batches:
            file_ids = np.append(prev_file_ids[-1:], batch.to_numpy())
            yield pa.array((file_ids[1:] != file_ids[:-1]) & (file_ids[1:] != 0))
            prev_file_ids = file_ids

    first_split_file_id = F.expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0L)"
    )
    is_header = F.arrow_udf(flag_headers, "boolean").asNondeterministic()(
        first_split_file_id
    )
    return text_df.select(
        F.col("value").alias("raw_line"), is_header.alias("is_header")
    ).where("NOT is_header")


def scan_delimited(
    reader: DataFrameReader | DataStreamReader, path: str, schema: str, dialect: Dialect
) -> DataFrame:
    """Read delimited files with a batch or streaming reader and apply a schema by position."""
    parsed_schema = StructType.fromDDL(schema)
    if dialect.multiline:
        raw_df = (
            reader.schema(build_string_schema(parsed_schema.names))
            .options(**dialect.file_options())
            .csv(path)
        )
    else:
        raw_df = split_records(
            _skip_headers(reader.text(path, recursiveFileLookup=True)),
            parsed_schema.names,
            dialect,
        )
    non_string_fields = (
        field for field in parsed_schema if field.dataType != StringType()
    )
    return cast_columns(
        raw_df,
        {field.name: field.dataType.simpleString() for field in non_string_fields},
    )


def read_text(spark: SparkSession, path: str, dialect: Dialect = COMMA) -> DataFrame:
    """Read every column as a string, taking column names from the header."""
    column_names = spark.read.options(**dialect.file_options()).csv(path).columns
    return read_with_schema(spark, path, build_string_schema(column_names), dialect)


def read_with_schema(
    spark: SparkSession, path: str, schema: str, dialect: Dialect = COMMA
) -> DataFrame:
    """Read delimited files and apply a schema by position, ignoring header names.

    Missing fields and unparseable numbers become null and extra fields are ignored; the row is kept.
    """
    return scan_delimited(spark.read, path, schema, dialect)


def read_with_inferred_schema(
    spark: SparkSession, path: str, dialect: Dialect = COMMA
) -> DataFrame:
    """Read delimited files, casting each column to the narrowest type that fits its values across all files."""
    raw_df = read_text(spark, path, dialect)
    return cast_columns(raw_df, infer_types(raw_df))
