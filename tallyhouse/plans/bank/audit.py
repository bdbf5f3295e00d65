"""Data quality checks and summaries for the account profile and its source extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.profiling import cleaning_report, with_share
from tallyhouse.operators.quality import (
    KeyColumn,
    check_referential_integrity,
    count_incomplete_rows,
)
from tallyhouse.operators.ranking import top_rows
from tallyhouse.operators.rollup import money_total
from tallyhouse.plans.bank.extracts import BankExtracts
from tallyhouse.plans.bank.profile import (
    ACTIVITY_COLUMNS,
    MEASURES,
    PROFILE_KEY,
    account_activity,
    build_profile,
    is_borrower,
    count_loans_by_label,
    filter_known_accounts,
    to_model_input,
    cast_profile,
)
from tallyhouse.sources.scratch import checkpoint

FOREIGN_KEYS = (
    (KeyColumn("transactions", "account_id"), KeyColumn("accounts", "account_id")),
    (KeyColumn("loans", "account_id"), KeyColumn("accounts", "account_id")),
    (KeyColumn("orders", "account_id"), KeyColumn("accounts", "account_id")),
    (KeyColumn("dispositions", "account_id"), KeyColumn("accounts", "account_id")),
    (KeyColumn("accounts", "account_id"), KeyColumn("transactions", "account_id")),
    (KeyColumn("accounts", "district_id"), KeyColumn("districts", "a1")),
    (KeyColumn("dispositions", "holder_id"), KeyColumn("holders", "holder_id")),
    (KeyColumn("cards", "disp_id"), KeyColumn("dispositions", "disp_id")),
)


def audit_profile(profile: DataFrame, model_input: DataFrame) -> DataFrame:
    """Report a profile's cohort sizes and dropped rows, plus frequencies and statistics for the cleaned rows."""
    cohorts = {"non_borrowers": ~is_borrower(), "borrowers": is_borrower()}
    return cleaning_report(
        profile, model_input, [*PROFILE_KEY, "usage", "region"], MEASURES, cohorts
    )


def account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the account profile: cohorts, row counts before and after cleaning, frequencies and statistics."""
    profile = checkpoint(build_profile(BankExtracts.from_parquet(spark, data_dir)))
    return audit_profile(profile, to_model_input(profile))


def account_cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which profile columns exclude accounts from modelling, and how often each is the only cause."""
    return count_incomplete_rows(
        cast_profile(build_profile(BankExtracts.from_parquet(spark, data_dir)))
    )


def top_accounts_by_amount(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` profile rows by total amount. NaN totals sort first and nulls last."""
    profile = build_profile(BankExtracts.from_parquet(spark, data_dir)).select(
        *PROFILE_KEY, *ACTIVITY_COLUMNS, "usage", "region"
    )
    return top_rows(profile, [F.desc("total_amount"), *PROFILE_KEY], k)


def region_reliability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account counts, regional shares, transaction counts and amounts by region and reliability."""
    summary = (
        build_profile(BankExtracts.from_parquet(spark, data_dir))
        .groupBy("region", "reliability")
        .agg(
            F.count("*").alias("account_count"),
            F.avg("total_amount").alias("mean_amount"),
            F.sum("transaction_count").alias("transaction_count"),
            money_total("total_amount").alias("total_amount"),
        )
    )
    shares = with_share(
        summary,
        "account_count",
        within="region",
        total="region_accounts",
        share="region_share",
    )
    return shares.select(
        "region",
        "reliability",
        "account_count",
        "region_share",
        *ACTIVITY_COLUMNS,
        "mean_amount",
    )


def loan_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts with multiple loans and how much the fan-out inflates their activity in the profile."""
    bank = BankExtracts.from_parquet(spark, data_dir)
    repeat_borrowers = (
        count_loans_by_label(bank)
        .groupBy("account_id")
        .agg(F.sum("loan_count").alias("loan_count"), F.count("*").alias("label_count"))
        .where(F.col("loan_count") > 1)
    )
    audit_df = filter_known_accounts(repeat_borrowers, bank).join(
        account_activity(bank["transactions"]), "account_id"
    )
    extra_loans = F.col("loan_count") - 1
    return audit_df.withColumns(
        {
            "excess_count": F.col("transaction_count") * extra_loans,
            "excess_amount": F.col("total_amount") * extra_loans,
        }
    )


def bank_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows per foreign key, which the profile would silently drop or fill with nulls."""
    bank = BankExtracts.from_parquet(spark, data_dir)
    tables = {
        key_col.table: bank[key_col.table]
        for foreign_key in FOREIGN_KEYS
        for key_col in foreign_key
    }
    return check_referential_integrity(
        tables,
        {
            f"{source.table}_{target.table}": (source, target)
            for source, target in FOREIGN_KEYS
        },
    )
