"""Incremental refresh of the account profile without reprocessing historical transactions.

Only per-account activity is persisted. Labels are derived from the current loans at read time,
so a repaid loan or a late-arriving account does not leave stale rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.bank.extracts import BankExtracts
from tallyhouse.plans.bank.profile import (
    ACTIVITY_COLUMNS,
    PROFILE_KEY,
    account_activity,
    account_attributes,
)
from tallyhouse.sources.deliveries import list_delivery_numbers, iter_missing_deliveries
from tallyhouse.sources.scratch import resolve_output_path
from tallyhouse.sources.stored import StoredTable, build_sum_rules


def upsert_account_activity(
    activity_table: StoredTable,
    transactions: DataFrame,
    merge_label: str,
    covered_labels: Sequence[str] = (),
) -> None:
    """Upsert aggregated transactions into the activity table, unless ``merge_label`` was already applied.

    Each account records the last merge that changed it (``last_merge``) and its prior count (``previous_count``).
    """
    updates_df = account_activity(transactions).withColumns(
        {"previous_count": F.expr("0L"), "last_merge": F.lit(merge_label)}
    )
    activity_table.upsert(
        updates_df,
        merge_label,
        {
            **build_sum_rules(ACTIVITY_COLUMNS),
            "previous_count": F.col("old.transaction_count"),
        },
        covered_labels,
    )


def account_profile_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest delivery into the stored profile and report each row's outcome in the last merge.

    Earlier deliveries are read only if they have not been merged yet: on the first run, or when one arrives late.
    """
    bank = BankExtracts.from_parquet(spark, data_dir)
    transactions = bank["transactions"]
    activity_table = StoredTable(
        spark, resolve_output_path(spark, output_dir, "merged_activity"), ["account_id"]
    )
    for delivery in iter_missing_deliveries(
        activity_table, transactions, list_delivery_numbers(transactions)
    ):
        upsert_account_activity(activity_table, *delivery)
    if not activity_table.exists():
        upsert_account_activity(activity_table, transactions, "nothing delivered")

    is_unchanged = F.col("last_merge") != activity_table.labels()[-1]
    outcome = (
        F.when(is_unchanged, "unchanged")
        .when(F.col("previous_count") == 0, "inserted")
        .otherwise("updated")
    )
    metrics = {name: F.col(name) for name in ACTIVITY_COLUMNS}
    metrics["previous_count"] = F.when(
        is_unchanged, F.col("transaction_count")
    ).otherwise(F.col("previous_count"))
    scaled_metrics = (
        (metric * F.col("pairings")).alias(name) for name, metric in metrics.items()
    )
    labelled_df = activity_table.read().join(account_attributes(bank), "account_id")
    return labelled_df.select(*PROFILE_KEY, *scaled_metrics, outcome.alias("outcome"))
