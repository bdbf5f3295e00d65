"""The account profile: each account's activity joined with its loan reliability, usage and district."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of
from tallyhouse.functions.parsing import is_number
from tallyhouse.functions.recoding import recode
from tallyhouse.operators.cleaning import cast_columns, drop_incomplete
from tallyhouse.operators.lookup import join_dimension
from tallyhouse.operators.rollup import count_and_total
from tallyhouse.plans.bank.extracts import PROFILE_TABLES, BankExtracts
from tallyhouse.sources.catalog import create_temp_view
from tallyhouse.sources.delimited import SEMICOLON, Dialect
from tallyhouse.sources.scratch import resolve_output_path
from tallyhouse.sources.stored import StoredTable

# Labels by loan status: A repaid, B closed unpaid, C active and in good standing, D active and in arrears.
RELIABILITY_LABELS = {
    "A": "Excelente candidato",
    "B": "Inconfiable",
    "C": "Confiable",
    "D": "Dudoso",
}
# Default label for accounts without a loan and for loans with an unknown status.
NEVER_BORROWED = "No se presto"

# Labels by statement frequency: monthly, weekly, and after every transaction.
USAGE_LABELS = {
    "POPLATEK MESICNE": "Uso mensual",
    "POPLATEK TYDNE": "Uso semanal",
    "POPLATEK PO OBRATU": "Frecuente",
}

# Maps each district metric in the profile to its source column in the district extract.
DISTRICT_METRICS = {
    "average_salary": "a11",
    "entrepreneurs": "a14",
    "inhabitants": "a4",
    "urbanisation": "a10",
    "unemployment": "a13",
    "crimes": "a16",
}

PROFILE_KEY = ("account_id", "reliability")
ACTIVITY_COLUMNS = ("transaction_count", "total_amount")
MEASURES = (*ACTIVITY_COLUMNS, *DISTRICT_METRICS)
WIDE_COLUMNS = (
    "account_id",
    *ACTIVITY_COLUMNS,
    "reliability",
    "usage",
    "region",
    *DISTRICT_METRICS,
)
NARROW_COLUMNS = WIDE_COLUMNS[:8]


def is_borrower() -> Column:
    """Return a predicate matching profile rows that represent a loan with a known status."""
    return F.col("reliability") != NEVER_BORROWED


def account_activity(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and total amount per account, summing both credits and debits."""
    return count_and_total(transactions, ["account_id"], "amount", *ACTIVITY_COLUMNS)


def count_loans_by_label(bank: BankExtracts) -> DataFrame:
    """Compute ``loan_count`` per account and reliability label."""
    reliability = recode("status", RELIABILITY_LABELS, NEVER_BORROWED).alias(
        "reliability"
    )
    return (
        bank["loans"]
        .groupBy("account_id", reliability)
        .agg(F.count("*").alias("loan_count"))
    )


def filter_known_accounts(totals: DataFrame, bank: BankExtracts) -> DataFrame:
    """Keep the aggregated rows whose account exists in the account extract."""
    return totals.join(bank["accounts"], "account_id", "left_semi")


def with_district(accounts: DataFrame, bank: BankExtracts) -> DataFrame:
    """Add each account's region and district metrics, or nulls if the district is unknown."""
    metric_exprs = (f"{source} AS {name}" for name, source in DISTRICT_METRICS.items())
    districts = bank["districts"].selectExpr(
        "a1 AS district_id", "a3 AS region", *metric_exprs
    )
    return join_dimension(accounts, districts, "district_id", row_id="account_id")


def account_attributes(bank: BankExtracts) -> DataFrame:
    """Build the profile's non-transaction attributes, with one row per account and reliability label.

    ``pairings`` is the number of the account's loans with that label, or 1 if it has no loans.
    """
    labelled_df = bank["accounts"].join(
        count_loans_by_label(bank), "account_id", "left"
    )
    return with_district(labelled_df, bank).select(
        "account_id",
        F.coalesce("loan_count", F.lit(1)).alias("pairings"),
        F.coalesce("reliability", F.lit(NEVER_BORROWED)).alias("reliability"),
        recode("frequency", USAGE_LABELS).alias("usage"),
        "region",
        *DISTRICT_METRICS,
    )


def assemble_profile(activity: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the ``WIDE_COLUMNS`` for known accounts with transactions, one row per account and reliability label.

    The totals match those from joining every transaction to every loan of its account, so two loans
    with the same label double them (``loan_fanout_audit`` reports the excess). That join is never run:
    transactions and loans are pre-aggregated and their counts multiplied, which keeps the
    largest table, and its skewed keys, out of every join.
    """
    scaled_metrics = {
        metric: F.col(metric) * F.col("pairings") for metric in ACTIVITY_COLUMNS
    }
    return (
        activity.join(attributes, "account_id")
        .withColumns(scaled_metrics)
        .select(*WIDE_COLUMNS)
    )


def build_profile(bank: BankExtracts) -> DataFrame:
    """Build the account profile from all transactions."""
    return assemble_profile(
        account_activity(bank["transactions"]), account_attributes(bank)
    )


def cast_profile(profile: DataFrame) -> DataFrame:
    """Add ``account_number`` and cast it and the measures to double. Unparseable values become null."""
    df = profile.selectExpr(
        "account_id", "account_id AS account_number", *WIDE_COLUMNS[1:]
    )
    return cast_columns(df, dict.fromkeys(["account_number", *MEASURES], "double"))


def to_model_input(profile: DataFrame) -> DataFrame:
    """Return the typed profile rows that contain no nulls or NaNs.

    Rows are filtered before casting because Spark would re-evaluate the casts in a downstream filter.
    """
    return cast_profile(
        drop_incomplete(profile).where(
            all_of(map(is_number, ["account_id", *MEASURES]))
        )
    )


def run_account_profile(
    spark: SparkSession,
    input_dir: str,
    dialect: Dialect = SEMICOLON,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create the eight-column ``account_profile`` temp view from the bank files."""
    bank = BankExtracts.from_files(
        spark, input_dir, dialect, file_names, PROFILE_TABLES
    )
    return create_temp_view(
        build_profile(bank).select(*NARROW_COLUMNS), "account_profile"
    )


def account_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the twelve-column ``account_profile_wide`` temp view, the basis of all bank audits and models."""
    return create_temp_view(
        build_profile(BankExtracts.from_parquet(spark, data_dir)),
        "account_profile_wide",
    )


def account_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile as typed, complete rows, ready for modelling."""
    return to_model_input(build_profile(BankExtracts.from_parquet(spark, data_dir)))


def borrower_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profile partitioned by cohort, so borrowers and non-borrowers can be read separately."""
    cohort = F.when(is_borrower(), "borrower").otherwise("non_borrower").alias("cohort")
    df = build_profile(BankExtracts.from_parquet(spark, data_dir)).select(
        cohort, *PROFILE_KEY, *ACTIVITY_COLUMNS, "usage", "region"
    )
    return StoredTable(
        spark, resolve_output_path(spark, output_dir, "cohorts")
    ).replace(df, partition_by=["cohort"])
