"""Profiling and validation of extracts and landing files, to detect silent data loss on load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import field_count
from tallyhouse.operators.profiling import describe_columns, union_all
from tallyhouse.operators.quality import cast_failures, check_line_widths
from tallyhouse.plans.bank.profile import DISTRICT_METRICS
from tallyhouse.plans.sales.ledger import NUMERIC_COLUMN_NAMES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import register_parquet
from tallyhouse.sources.delimited import COMMA, SEMICOLON
from tallyhouse.sources.landing import read_lines
from tallyhouse.sources.scratch import resolve_output_path
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table, table_path

PROFILED_TABLES = ("subscribers", "call_usage", "bank_transactions", "shoe_ledger")

# String columns that the jobs cast to numeric types.
NUMERIC_STRING_COLUMNS = {
    "subscribers": ["monthly_charges"],
    "bank_transactions": ["amount"],
    "bank_districts": list(DISTRICT_METRICS.values()),
    "shoe_ledger": list(NUMERIC_COLUMN_NAMES),
}


def _with_table_name(report_df: DataFrame, table_name: str) -> DataFrame:
    return report_df.select(F.lit(table_name).alias("table_name"), "*")


def catalog_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four main extracts and report each column's position, name, type and non-null count."""

    def describe_table(name: str) -> DataFrame:
        return _with_table_name(
            describe_columns(register_parquet(spark, name, table_path(data_dir, name))),
            name,
        )

    report_df = union_all(run_concurrently(spark, describe_table, PROFILED_TABLES))
    return report_df.withColumn("column_name", F.lower("column_name"))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of failed casts and the most frequent invalid value for each numeric string column."""
    return union_all(
        _with_table_name(
            cast_failures(read_table(spark, data_dir, name), columns), name
        )
        for name, columns in NUMERIC_STRING_COLUMNS.items()
    )


def validate_lines(lines_df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Quarantine lines with the wrong field count in ``misfit_lines`` and return a per-file report."""
    num_fields = F.when(
        F.col("feed") == "transactions", field_count("raw_line", SEMICOLON.separator)
    ).otherwise(field_count("raw_line", COMMA.separator))
    report_df, malformed_df = check_line_widths(lines_df, num_fields)
    StoredTable(
        lines_df.sparkSession,
        resolve_output_path(lines_df.sparkSession, output_dir, "misfit_lines"),
    ).replace(malformed_df)
    return report_df


def landing_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate field counts against each landing file's header and quarantine malformed lines that a scan would hide."""
    return validate_lines(read_table(spark, data_dir, "landing_lines"), output_dir)


def run_file_validation(
    spark: SparkSession, path: str, feed: str, output_dir: str
) -> DataFrame:
    """Validate one feed's files directly from ``path`` and quarantine lines with too few or too many fields."""
    return validate_lines(read_lines(spark, path, feed), output_dir)
