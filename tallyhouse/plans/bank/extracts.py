"""Readers for the eight bank extracts, stored as Parquet tables or registered semicolon-separated files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.profiling import profile_text_table, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import list_tables, register_delimited
from tallyhouse.sources.delimited import (
    SEMICOLON,
    Dialect,
    read_with_schema,
    build_string_schema,
)
from tallyhouse.sources.tables import get_file_fields, read_table

PROFILE_TABLES = ("bank_transactions", "bank_accounts", "bank_loans", "bank_districts")
BANK_TABLES = (
    *PROFILE_TABLES,
    "bank_orders",
    "bank_holders",
    "bank_dispositions",
    "bank_cards",
)


class BankExtracts:
    """Lazily loaded bank extracts, accessed by short name, e.g. ``bank["loans"]``."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> BankExtracts:
        """Load the extracts from a directory of Parquet tables."""
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        input_dir: str,
        dialect: Dialect = SEMICOLON,
        file_names: Mapping[str, str] | None = None,
        tables: Sequence[str] = BANK_TABLES,
    ) -> BankExtracts:
        """Register delimited files as all-string tables, replacing existing definitions, and read them by name.

        File names default to ``<table>.asc`` and can be overridden with ``file_names``.
        """

        def register_table(name: str) -> None:
            register_delimited(
                spark,
                name,
                f"{input_dir}/{(file_names or {}).get(name, f'{name}.asc')}",
                dialect,
            )

        run_concurrently(spark, register_table, tables)
        return cls(spark.table)

    def __getitem__(self, extract: str) -> DataFrame:
        return self._open_table(f"bank_{extract}")


def run_registration(
    spark: SparkSession,
    input_dir: str,
    dialect: Dialect = SEMICOLON,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Register the eight bank files as tables and report each one's column, row and null counts and text length."""
    BankExtracts.from_files(spark, input_dir, dialect, file_names)
    tables = (
        list_tables(spark)
        .where(F.col("table_name").isin(*BANK_TABLES))
        .select("table_name")
        .collect()
    )
    return union_all(
        profile_text_table(spark.table(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for (name,) in tables
    )


def load_transaction_files(
    spark: SparkSession, path: str, dialect: Dialect = SEMICOLON
) -> DataFrame:
    """Read raw transaction files as strings by column position, keeping rows with too few or too many fields."""
    return read_with_schema(
        spark, path, build_string_schema(get_file_fields("bank_transactions")), dialect
    )
