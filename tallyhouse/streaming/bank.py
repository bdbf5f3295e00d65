"""Account profiles and monthly activity from a stream of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.parsing import parse_year_month, to_number
from tallyhouse.operators.rollup import money_total
from tallyhouse.plans.bank.extracts import BankExtracts
from tallyhouse.plans.bank.profile import (
    ACTIVITY_COLUMNS,
    NARROW_COLUMNS,
    account_attributes,
    assemble_profile,
    with_district,
)
from tallyhouse.plans.bank.refresh import upsert_account_activity
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable, build_sum_rules
from tallyhouse.streaming.runner import TriggerConfig, start, read_file_stream


def _activity_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/live_activity", ["account_id"])


def _monthly_activity_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/monthly_activity", ["booked_month", "region"]
    )


def start_account_profile(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's per-account transaction counts and totals into a stored table."""
    activity_table = _activity_table(spark, output_dir)

    def upsert_batch(transactions: DataFrame, batch_id: int) -> None:
        upsert_account_activity(activity_table, transactions, str(batch_id))

    return start(
        read_file_stream(
            spark, inbox, "bank_transactions", pace
        ).writeStream.foreachBatch(upsert_batch),
        activity_table.path,
        pace,
    )


def read_account_profile(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return the eight-column profile as of the last committed batch, using accounts and loans now in ``data_dir``."""
    attributes = account_attributes(BankExtracts.from_parquet(spark, data_dir))
    return assemble_profile(
        _activity_table(spark, output_dir).read(), attributes
    ).select(*NARROW_COLUMNS)


def aggregate_monthly_activity(
    transactions: DataFrame, account_regions: DataFrame
) -> DataFrame:
    """Aggregate transactions of known accounts by booking month and region, either of which may be null.

    Transactions are pre-aggregated by account and month so that high-volume accounts do not skew the join.
    """
    agg_exprs = [
        F.sum("transaction_count").alias("transaction_count"),
        money_total("total_amount").alias("total_amount"),
        F.max("last_delivery").alias("last_delivery"),
    ]
    parsed_df = transactions.select(
        "account_id",
        parse_year_month("booked_on").alias("booked_month"),
        F.lit(1).alias("transaction_count"),
        to_number("amount").alias("total_amount"),
        F.col("delivery_no").alias("last_delivery"),
    )
    account_month_totals = parsed_df.groupBy("account_id", "booked_month").agg(
        *agg_exprs
    )
    return (
        account_month_totals.join(account_regions, "account_id")
        .groupBy("booked_month", "region")
        .agg(*agg_exprs)
    )


def start_monthly_activity(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a query that maintains monthly counts and totals per region. Late rows update their booking month."""
    bank = BankExtracts.from_parquet(spark, data_dir)
    monthly_table = _monthly_activity_table(spark, output_dir)
    account_regions = materialize(
        with_district(bank["accounts"], bank).select("account_id", "region")
    )
    when_matched = {
        **build_sum_rules(ACTIVITY_COLUMNS),
        "last_delivery": F.greatest("old.last_delivery", "new.last_delivery"),
    }

    def upsert_batch(transactions: DataFrame, batch_id: int) -> None:
        monthly_table.upsert(
            aggregate_monthly_activity(transactions, account_regions),
            str(batch_id),
            when_matched,
        )

    return start(
        read_file_stream(
            spark, inbox, "bank_transactions", pace
        ).writeStream.foreachBatch(upsert_batch),
        monthly_table.path,
        pace,
    )


def read_monthly_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the monthly aggregates as of the last committed batch."""
    return _monthly_activity_table(spark, output_dir).read()
