"""Account activity reports that supplement the profile: holdings, deduplicated totals, orders and amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import is_finite, parse_iso_date
from tallyhouse.functions.recoding import recode
from tallyhouse.operators.cleaning import cast_columns
from tallyhouse.operators.lookup import salted_left_join
from tallyhouse.operators.ranking import with_global_row_number
from tallyhouse.operators.rollup import count_and_total, max_row_per_key, money_total
from tallyhouse.operators.sketches import estimate_percentiles
from tallyhouse.plans.bank.extracts import BankExtracts
from tallyhouse.plans.bank.profile import (
    NEVER_BORROWED,
    RELIABILITY_LABELS,
    USAGE_LABELS,
    account_activity,
    filter_known_accounts,
    with_district,
)
from tallyhouse.sources.tables import read_table

AMOUNT_PERCENTILES = (1, 25, 50, 75, 90, 99)


def _count_holders_and_cards(bank: BankExtracts) -> DataFrame:
    known_holders = bank["holders"].selectExpr("holder_id", "holder_id AS known_holder")
    card_counts = bank["cards"].groupBy("disp_id").agg(F.count("*").alias("cards"))
    return (
        salted_left_join(
            bank["dispositions"], known_holders, "holder_id", row_id="disp_id"
        )
        .join(card_counts, "disp_id", "left")
        .groupBy("account_id")
        .agg(
            F.count_distinct("known_holder").alias("holder_count"),
            F.sum("cards").alias("card_count"),
        )
    )


def account_holdings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transactions, loans, standing orders, holders and cards in one row per account.

    Each extract is aggregated by account before joining, which avoids fan-out and lets all the
    joins reuse the partitioning from the aggregations.
    """
    bank = BankExtracts.from_parquet(spark, data_dir)
    holdings = with_district(bank["accounts"], bank).select("account_id", "region")
    for entity in ("transaction", "loan", "order"):
        totals = count_and_total(
            bank[f"{entity}s"],
            ["account_id"],
            "amount",
            f"{entity}_count",
            f"{entity}_total",
        )
        holdings = holdings.join(totals, "account_id", "left")
    holdings = holdings.join(_count_holders_and_cards(bank), "account_id", "left")
    return holdings.fillna(
        0, [name for name in holdings.columns if name.endswith("_count")]
    )


def account_totals_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account totals from each transaction's latest version, plus the row count before deduplication.

    Ties within a delivery are broken by highest amount, then by highest account ID.
    """
    bank = BankExtracts.from_parquet(spark, data_dir)
    transactions = cast_columns(bank["transactions"], {"amount": "double"})
    latest_df = max_row_per_key(
        transactions, ["trans_id"], ["delivery_no", "amount", "account_id"]
    )
    raw_counts = (
        bank["transactions"]
        .groupBy("account_id")
        .agg(F.count("*").alias("delivered_rows"))
    )
    return filter_known_accounts(
        account_activity(latest_df).join(raw_counts, "account_id"), bank
    )


def account_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credits, debits and net flow per active account. The profile instead sums both directions.

    ``uncounted_rows`` counts transactions with an unknown direction or an invalid amount.
    """
    bank = BankExtracts.from_parquet(spark, data_dir)
    direction_col = F.col("direction")
    is_valid = is_finite("amount")

    def sum_amounts(direction: str) -> Column:
        return F.zeroifnull(
            money_total(
                F.when(is_valid & (direction_col == direction), F.col("amount"))
            )
        ).alias(f"{direction}_total")

    excluded_count = F.count("*") - F.count_if(
        is_valid & direction_col.isin("credit", "debit")
    )
    flows = (
        cast_columns(bank["transactions"], {"amount": "double"})
        .groupBy("account_id")
        .agg(
            sum_amounts("credit"),
            sum_amounts("debit"),
            excluded_count.alias("uncounted_rows"),
        )
    )
    return filter_known_accounts(flows, bank).withColumn(
        "net_flow", F.col("credit_total") - F.col("debit_total")
    )


def loan_prior_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan of a known account with the activity before its grant date, avoiding data leakage.

    The account's other transactions count as ``later``, or as ``undated`` if either date is missing or invalid.
    Transactions and loans are each reduced to one row per account and day before the join, so high-volume
    accounts do not cause skew.
    """
    bank = BankExtracts.from_parquet(spark, data_dir)
    transactions = bank["transactions"].withColumn(
        "booked", parse_iso_date("booked_on")
    )
    daily_totals = count_and_total(
        transactions, ["account_id", "booked"], "amount", "count", "total"
    )
    loans = bank["loans"].withColumn(
        "grant", F.struct("account_id", parse_iso_date("granted_on").alias("granted"))
    )
    is_prior = F.col("booked") < F.col("granted")

    def count_transactions(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    grants = (
        loans.select("grant.*")
        .distinct()
        .join(with_district(bank["accounts"], bank), "account_id")
    )
    activity = (
        grants.join(daily_totals, "account_id", "left")
        .groupBy(
            "account_id",
            "granted",
            recode("frequency", USAGE_LABELS).alias("usage"),
            "region",
        )
        .agg(
            count_transactions(is_prior).alias("prior_count"),
            money_total(F.when(is_prior, F.col("total"))).alias("prior_amount"),
            count_transactions(~is_prior).alias("later_count"),
            count_transactions(is_prior.isNull()).alias("undated_count"),
        )
    )
    value_cols = activity.columns[2:]
    activity_by_grant = activity.select(
        F.struct("account_id", "granted").alias("grant"), *value_cols
    )
    reliability = recode("status", RELIABILITY_LABELS, NEVER_BORROWED).alias(
        "reliability"
    )
    matched_df = salted_left_join(
        loans, activity_by_grant, "grant", row_id="loan_id"
    ).where(F.isnotnull("prior_count"))
    return matched_df.select(
        "loan_id", "account_id", "granted_on", reliability, *value_cols
    )


def standing_orders_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number all standing orders by account ID (lexicographic: 1, 10, 2; nulls first), then order ID."""
    orders = read_table(spark, data_dir, "bank_orders")
    return with_global_row_number(
        orders, ["account_id", "order_id"], keep_sorted=True
    ).select("place", *orders.columns)


def transaction_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per channel, since the long tail makes the mean misleading."""
    transactions = cast_columns(
        read_table(spark, data_dir, "bank_transactions"), {"amount": "double"}
    )
    return estimate_percentiles(
        transactions, "amount", AMOUNT_PERCENTILES, by=["channel"]
    )
