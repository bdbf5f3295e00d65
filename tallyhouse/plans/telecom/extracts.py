"""Load the subscriber and usage files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.recoding import value_at
from tallyhouse.operators.cleaning import cast_columns, rename_columns
from tallyhouse.operators.inference import infer_types
from tallyhouse.operators.profiling import describe_columns
from tallyhouse.sources.catalog import register_delimited
from tallyhouse.sources.delimited import (
    COMMA,
    Dialect,
    read_with_schema,
    read_with_inferred_schema,
)
from tallyhouse.sources.landing import get_first_header, parse_records
from tallyhouse.sources.tables import SCHEMAS, read_table, create_small_dataframe

# Maps legacy export headers to the column names the jobs expect.
SUBSCRIBER_HEADERS = {
    "customerID": "customer_id",
    "SeniorCitizen": "senior_citizen",
    "MonthlyCharges": "monthly_charges",
}

USAGE_SCHEMA = SCHEMAS["call_usage"]


def register_subscribers(
    spark: SparkSession, path: str, dialect: Dialect = COMMA
) -> DataFrame:
    """Register the subscriber file as the all-string table ``subscribers`` and return its rows."""
    return rename_columns(
        register_delimited(spark, "subscribers", path, dialect), SUBSCRIBER_HEADERS
    )


def register_usage(
    spark: SparkSession, path: str, dialect: Dialect = COMMA
) -> DataFrame:
    """Register the usage file as the table ``call_usage``, applying the schema by position, and return its rows."""
    return register_delimited(spark, "call_usage", path, dialect, USAGE_SCHEMA)


def load_subscriber_files(
    spark: SparkSession, path: str, dialect: Dialect = COMMA
) -> DataFrame:
    """Read subscriber files, inferring the schema from all values. Columns with any unparseable value stay strings."""
    return rename_columns(
        read_with_inferred_schema(spark, path, dialect), SUBSCRIBER_HEADERS
    )


def load_usage_files(
    spark: SparkSession, path: str, dialect: Dialect = COMMA
) -> DataFrame:
    """Read usage files with the explicit 21-column schema, matching columns by position because headers vary."""
    return read_with_schema(spark, path, USAGE_SCHEMA, dialect)


def read_landed_subscriber_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw subscriber lines awaiting ingestion from the landing table."""
    return read_table(spark, data_dir, "landing_lines").where(
        F.col("feed") == "subscribers"
    )


def subscriber_file_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all values in the landed subscriber files and count populated values after casting."""
    lines_df = read_landed_subscriber_lines(spark, data_dir)
    header = get_first_header(lines_df, COMMA)
    if not header:
        return create_small_dataframe(
            spark,
            [],
            "ordinal int, column_name string, inferred_type string, value_count bigint",
        )
    # Headers may be empty or duplicated, so use positional column names until the final select.
    records_df = parse_records(
        lines_df, [f"field_{index}" for index in range(len(header))], COMMA
    ).drop("file_name")
    return describe_columns(cast_columns(records_df, infer_types(records_df))).select(
        "ordinal",
        value_at(F.col("ordinal") - 1, header).alias("column_name"),
        F.col("data_type").alias("inferred_type"),
        F.col("filled_count").alias("value_count"),
    )
