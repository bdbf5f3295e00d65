"""Sales ledger profiling: value frequencies, summary statistics, top products and client aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.profiling import cleaning_report
from tallyhouse.operators.ranking import top_rows, top_rows_per_group
from tallyhouse.operators.rollup import most_frequent
from tallyhouse.operators.sketches import estimate_cardinality, frequent_values
from tallyhouse.plans.sales.ledger import (
    CATEGORIES,
    CLEAN_COLUMNS,
    MEASURES,
    clean_lines,
    read_clean_lines,
    read_ledger,
    cast_numeric_columns,
)

PROFILED_CATEGORIES = (
    "codigo",
    "material",
    "color",
    "almacen",
    "boleta",
    "marca",
    "cliente",
)
HIGH_CARDINALITY_CATEGORIES = ("codigo", "boleta", "cliente")


def sales_totals() -> list[Column]:
    """Build the ``line_count``, ``total_pairs`` and ``total_payment`` aggregates. Totals are net of returns."""
    return [
        F.count("*").alias("line_count"),
        F.sum("pares").alias("total_pairs"),
        F.sum("pago").alias("total_payment"),
    ]


def ledger_preview(spark: SparkSession, data_dir: str, lines: int = 20) -> DataFrame:
    """Return the first clean lines by ``line_id`` as a sanity check before profiling or modelling."""
    return read_clean_lines(spark, data_dir).orderBy("line_id").limit(lines)


def top_ledger_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the rank and modelling columns of the top ``k`` lines by gross amount, including incomplete lines."""
    lines_df = cast_numeric_columns(read_ledger(spark, data_dir))
    return top_rows(lines_df, [F.desc("total"), "line_id"], k).select(
        "place", *CLEAN_COLUMNS
    )


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after cleaning, category frequencies and summary statistics per measure."""
    ledger_df = read_ledger(spark, data_dir)
    return cleaning_report(
        ledger_df, clean_lines(ledger_df), PROFILED_CATEGORIES, MEASURES
    )


def ledger_approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column to size the one-hot features before encoding."""
    estimates_df = estimate_cardinality(read_clean_lines(spark, data_dir), CATEGORIES)
    return estimates_df.withColumnRenamed("row_count", "line_count")


def ledger_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find frequent products, receipts and clients without building a full, high-cardinality frequency table."""
    frequent_df = frequent_values(
        read_clean_lines(spark, data_dir), HIGH_CARDINALITY_CATEGORIES, share, error
    )
    return frequent_df.withColumnRenamed("row_count", "line_count")


def top_products_per_warehouse(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per warehouse by pairs sold."""
    product_totals_df = (
        read_clean_lines(spark, data_dir)
        .groupBy("almacen", "codigo")
        .agg(*sales_totals())
    )
    top_products_df = top_rows_per_group(
        product_totals_df, ["almacen"], [F.desc("total_pairs"), "codigo"], k
    )
    return top_products_df.select(
        "almacen", "place", "codigo", "line_count", "total_pairs", "total_payment"
    )


def client_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's line and receipt counts, total pairs, total payment and most frequent brand.

    Grouping sets pre-aggregate by (client, receipt) and (client, brand) in a single scan. The composite keys
    mitigate data skew from the walk-in client, and the final aggregation only combines partial results.
    """
    partial_totals_df = (
        read_clean_lines(spark, data_dir)
        .groupingSets(
            [["cliente", "boleta"], ["cliente", "marca"]], "cliente", "boleta", "marca"
        )
        .agg(*sales_totals())
    )

    def sum_across_brands(metric: str) -> Column:
        return F.sum(F.when(F.isnotnull("marca"), F.col(metric))).alias(metric)

    return partial_totals_df.groupBy("cliente").agg(
        sum_across_brands("line_count"),
        F.count("boleta").alias("receipt_count"),
        sum_across_brands("total_pairs"),
        sum_across_brands("total_payment"),
        most_frequent("marca", "line_count").alias("top_brand"),
    )
