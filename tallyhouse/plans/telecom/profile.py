"""Subscriber and usage distributions for exploratory churn analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.categories import index_categories
from tallyhouse.operators.cleaning import cast_columns
from tallyhouse.operators.histograms import histogram
from tallyhouse.operators.profiling import (
    count_by,
    frequencies,
    summary_statistics,
    union_all,
    with_share,
)
from tallyhouse.plans.telecom.extracts import register_subscribers, register_usage
from tallyhouse.plans.telecom.staging import stage_subscribers
from tallyhouse.sources.delimited import COMMA, Dialect
from tallyhouse.sources.tables import USAGE_MEASURES, read_table

CHARGE_BINS = 20
USAGE_BINS = 10


def run_churn_profile(
    spark: SparkSession,
    subscriber_file: str,
    usage_file: str,
    output_dir: str,
    dialect: Dialect = COMMA,
) -> DataFrame:
    """Profile both telecom files: a charge histogram and counts by gender, senior flag and (state, churn).

    Also registers the files as ``subscribers`` and ``call_usage`` and populates ``subscriber_staging``.
    """
    subscribers_df = register_subscribers(spark, subscriber_file, dialect)
    usage_df = register_usage(spark, usage_file, dialect)
    charge_histogram_df = histogram(
        stage_subscribers(subscribers_df, output_dir), ["charge"], CHARGE_BINS
    )
    state_counts_df = count_by(usage_df, ["state", "churn"])
    reports = [
        state_counts_df.selectExpr(
            "'state_churn' AS report",
            "state AS category",
            "churn AS subcategory",
            "row_count",
        ),
        frequencies(subscribers_df, ["gender", "senior_citizen"]).withColumnRenamed(
            "column_name", "report"
        ),
        charge_histogram_df.selectExpr(
            "'charge_histogram' AS report", "string(bin) AS category", "row_count"
        ),
    ]
    return union_all(reports)


def monthly_charge_histogram(
    spark: SparkSession, data_dir: str, bins: int = CHARGE_BINS
) -> DataFrame:
    """Compute a histogram of monthly charges, including bin edges and empty bins for plotting."""
    subscribers_df = cast_columns(
        read_table(spark, data_dir, "subscribers"), {"monthly_charges": "float"}
    )
    return histogram(subscribers_df, ["monthly_charges"], bins, keep_empty=True).drop(
        "column_name"
    )


def subscriber_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values of each categorical subscriber column and rank them by descending frequency."""
    category_table = index_categories(
        read_table(spark, data_dir, "subscribers"),
        ["gender", "senior_citizen", "contract_kind"],
    )
    return category_table.table().selectExpr(
        "column_name", "category", "row_count", "category_index + 1 AS place"
    )


def churn_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phone lines by state and churn label, with each group's share of the state total."""
    counts_df = count_by(read_table(spark, data_dir, "call_usage"), ["state", "churn"])
    return with_share(
        counts_df, "row_count", within="state", total="state_rows", share="share"
    )


def usage_summary_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each usage measure by churn label."""
    summary_df = summary_statistics(
        read_table(spark, data_dir, "call_usage"), USAGE_MEASURES, by=["churn"]
    )
    return summary_df.withColumnRenamed("column_name", "measure")


def usage_histograms_by_churn(
    spark: SparkSession, data_dir: str, bins: int = USAGE_BINS
) -> DataFrame:
    """Compute histograms of each usage measure by churn label, with shared bins so the groups are comparable."""
    histograms_df = histogram(
        read_table(spark, data_dir, "call_usage"), USAGE_MEASURES, bins, by=["churn"]
    )
    return histograms_df.withColumnRenamed("column_name", "measure")
