"""Catalog tables and views in the session's current database.

Every table defined here is external, so replacing a definition never modifies data files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.cleaning import cast_by_position
from tallyhouse.sources.delimited import COMMA, Dialect
from tallyhouse.sources.files import resolve_existing_path, create_unique_dir


def _drop_table(spark: SparkSession, name: str) -> None:
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(quoted(name)):
        return
    if spark.catalog.getTable(quoted(name)).tableType == "MANAGED":
        raise ValueError(
            f"{name} is a managed table; replacing it would delete its data."
        )
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")


def _register_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    schema: str | None,
    **options: str,
) -> DataFrame:
    # The catalog would resolve a relative path against the warehouse and treat a missing path as an empty table.
    location = resolve_existing_path(spark, path)
    _drop_table(spark, name)
    parsed_schema = StructType.fromDDL(schema) if schema else None
    return spark.catalog.createTable(
        quoted(name), location, file_format, parsed_schema, **options
    )


def register_delimited(
    spark: SparkSession,
    name: str,
    path: str,
    dialect: Dialect = COMMA,
    schema: str | None = None,
) -> DataFrame:
    """Register delimited files as a table, replacing any existing definition, and return the table.

    Without a schema, all columns are strings named by the header. A schema is applied by position.
    """
    return _register_table(spark, name, path, "csv", schema, **dialect.file_options())


def register_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register Parquet files as a table using their stored schema, replacing any existing definition."""
    return _register_table(spark, name, path, "parquet", None)


def create_empty_table(
    spark: SparkSession, name: str, schema: str, base_dir: str
) -> DataFrame:
    """Create an empty Parquet table, replacing any existing definition.

    Data is stored in a new subdirectory of ``base_dir``, so a rerun starts empty without deleting anything.
    """
    return _register_table(
        spark, name, create_unique_dir(spark, base_dir, "load"), "parquet", schema
    )


def insert_by_position(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by position. Values that cannot be cast become null."""
    cast_by_position(df, df.sparkSession.table(quoted(name)).dtypes).write.insertInto(
        quoted(name)
    )


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(quoted(name))
    return df.sparkSession.table(quoted(name))


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent view visible to all sessions. The query may reference only tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS {query}")


def list_tables(spark: SparkSession) -> DataFrame:
    """List the available tables and views with columns ``table_name`` and ``is_temporary``."""
    return spark.sql("SHOW TABLES").selectExpr(
        "tableName AS table_name", "isTemporary AS is_temporary"
    )
