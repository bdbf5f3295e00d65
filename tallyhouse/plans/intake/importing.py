"""Conversion of delimited files to Parquet extracts, so that they are parsed once rather than by every report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.cleaning import cast_columns, rename_columns
from tallyhouse.operators.profiling import describe_columns
from tallyhouse.plans.sales.ledger import FILE_HEADERS
from tallyhouse.plans.telecom.extracts import SUBSCRIBER_HEADERS
from tallyhouse.sources.delimited import COMMA, Dialect, read_with_schema, read_text
from tallyhouse.sources.files import drafted
from tallyhouse.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)


def _read_with_extract_schema(
    spark: SparkSession, extract: str, path: str, dialect: Dialect
) -> DataFrame:
    """Read delimited files and conform them to the extract's schema, excluding ``delivery_no``."""
    if extract == "call_usage":
        return read_with_schema(spark, path, SCHEMAS[extract], dialect)
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[extract])
    }
    column_types.pop("delivery_no", None)
    header_mapping = {
        **{name: name for name in column_types},
        **SUBSCRIBER_HEADERS,
        **FILE_HEADERS,
    }
    df = rename_columns(read_text(spark, path, dialect), header_mapping)
    missing_columns = [name for name in column_types if name not in df.columns]
    if len(missing_columns) == len(column_types):
        raise ValueError(
            f"The header of {path} names no column of {extract}. Is the separator right?"
        )
    if missing_columns:
        log.warning("%s lacks the columns %s.", path, ", ".join(missing_columns))
    defaults = {
        name: F.monotonically_increasing_id() if name == "line_id" else F.lit(None)
        for name in missing_columns
    }
    return cast_columns(df.withColumns(defaults).select(*column_types), column_types)


def run_import(
    spark: SparkSession,
    extract: str,
    path: str,
    data_dir: str,
    dialect: Dialect = COMMA,
    delivery_no: int = 1,
) -> DataFrame:
    """Import delimited files as a Parquet extract in ``data_dir`` and report column completeness.

    Columns are matched by position for usage files and by header otherwise. Missing columns are filled
    with nulls, except the ledger's ``line_id``, which is generated. Subscribers and transactions are
    partitioned by delivery, so a merge reads only the new partition. Existing data is never overwritten.
    """
    if extract not in SCHEMAS:
        raise ValueError(
            f"There is no extract {extract}; choose from {', '.join(SCHEMAS)}."
        )
    target_path = table_path(data_dir, extract)
    if "delivery_no" in SCHEMAS[extract]:
        target_path += f"/delivery_no={delivery_no}"
    with drafted(spark, target_path) as staging_path:
        _read_with_extract_schema(spark, extract, path, dialect).write.parquet(
            staging_path
        )
    return describe_columns(spark.read.parquet(target_path))
