"""Read and clean the sales ledger."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import RequiredFields, cast_columns, rename_columns
from tallyhouse.session import with_cloned_session
from tallyhouse.sources.catalog import register_delimited
from tallyhouse.sources.delimited import (
    COMMA,
    Dialect,
    read_with_schema,
    build_string_schema,
)
from tallyhouse.sources.scratch import resolve_output_path
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import get_file_fields, read_table

log = logging.getLogger(__name__)

# Maps source headers containing spaces or special characters to ledger column names.
FILE_HEADERS = {
    "FECHA DE INGRESO": "fecha_de_ingreso",
    "T.cajas": "t_cajas",
    "Total($)": "total_usd",
    "Desc($)": "desc_usd",
    "Pago($)": "pago_usd",
}

# Maps the ledger's numeric string columns to their names after casting.
NUMERIC_COLUMN_NAMES = {
    "pares": "pares",
    "t_cajas": "total_cajas",
    "total_usd": "total",
    "desc_usd": "descuento",
    "pago_usd": "pago",
}

CATEGORIES = (
    "codigo",
    "material",
    "color",
    "item",
    "marca",
    "almacen",
    "boleta",
    "cliente",
)
MEASURES = ("pares", "total_cajas", "pago")
CLEAN_COLUMNS = ("line_id", *CATEGORIES, *MEASURES)

# Validate only the output columns, so an invalid value in a dropped column does not reject the row.
REQUIRED_FIELDS = RequiredFields(
    texts=CATEGORIES, numbers=("pares", "t_cajas", "pago_usd"), number_type="float"
)


class CleanedLedger(NamedTuple):
    """The saved clean lines and the row counts before and after cleaning."""

    lines: DataFrame
    lines_before: int
    lines_after: int


def cast_numeric_columns(ledger_df: DataFrame) -> DataFrame:
    """Cast the five numeric columns to 32-bit floats and rename them. Unparseable values become null."""
    return rename_columns(
        cast_columns(ledger_df, dict.fromkeys(NUMERIC_COLUMN_NAMES, "float")),
        NUMERIC_COLUMN_NAMES,
    )


def clean_lines(ledger_df: DataFrame) -> DataFrame:
    """Return ``CLEAN_COLUMNS`` for lines with valid required fields. Sales returns and duplicates are retained."""
    return cast_numeric_columns(ledger_df.where(REQUIRED_FIELDS.are_met())).select(
        *CLEAN_COLUMNS
    )


def get_rejected_lines(ledger_df: DataFrame) -> DataFrame:
    """Return lines that fail validation, with all raw columns and their validation errors in ``faults``."""
    return ledger_df.where(~REQUIRED_FIELDS.are_met()).withColumn(
        "faults", REQUIRED_FIELDS.faults()
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ledger table."""
    return read_table(spark, data_dir, "shoe_ledger")


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger table and return its clean lines."""
    return clean_lines(read_ledger(spark, data_dir))


def load_ledger_files(
    spark: SparkSession, path: str, dialect: Dialect = COMMA
) -> DataFrame:
    """Read raw sales files by column position, then cast and rename numeric columns. Retains incomplete rows."""
    return cast_numeric_columns(
        read_with_schema(
            spark, path, build_string_schema(get_file_fields("shoe_ledger")), dialect
        )
    )


def register_ledger(
    spark: SparkSession, ledger_file: str, dialect: Dialect = COMMA
) -> DataFrame:
    """Register the sales file as the all-string table ``shoe_ledger`` and return it with normalised column names.

    If the file has no ``line_id`` column, unique IDs are generated. They are not stable across reads.
    """
    raw_df = rename_columns(
        register_delimited(spark, "shoe_ledger", ledger_file, dialect), FILE_HEADERS
    )
    ledger_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
    if "line_id" not in ledger_df.columns:
        return ledger_df.withColumn("line_id", F.monotonically_increasing_id())
    return cast_columns(ledger_df, {"line_id": "bigint"})


def run_ledger_cleaning(
    spark: SparkSession, ledger_file: str, output_dir: str, dialect: Dialect = COMMA
) -> CleanedLedger:
    """Clean the sales file and write the ``clean_lines`` table, overwriting any previous output.

    Row counts are collected as observed metrics during the write, so the file is scanned only once.
    """
    ledger_df = register_ledger(spark, ledger_file, dialect)
    input_metrics = Observation()
    output_metrics = Observation()
    line_count = F.count("*").alias("lines")
    clean_df = clean_lines(
        with_cloned_session(ledger_df).observe(input_metrics, line_count)
    ).observe(output_metrics, line_count)
    saved_df = StoredTable(spark, f"{output_dir}/clean_lines").replace(clean_df)
    result = CleanedLedger(
        saved_df, input_metrics.get["lines"], output_metrics.get["lines"]
    )
    log.info(
        "The ledger has %d lines before cleaning and %d after.",
        result.lines_before,
        result.lines_after,
    )
    return result


def ledger_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected lines to a quarantine table and return one row per validation error."""
    quarantine_table = StoredTable(
        spark, resolve_output_path(spark, output_dir, "rejected_lines")
    )
    return quarantine_table.replace(
        get_rejected_lines(read_ledger(spark, data_dir))
    ).select("line_id", F.inline("faults"))
