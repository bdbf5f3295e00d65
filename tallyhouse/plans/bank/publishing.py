"""Publish the account profile as a non-materialized catalog view that other sessions can query by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.profiling import union_all
from tallyhouse.operators.rollup import MONEY_TOTAL_SQL
from tallyhouse.plans.bank.extracts import PROFILE_TABLES
from tallyhouse.plans.bank.profile import (
    DISTRICT_METRICS,
    NARROW_COLUMNS,
    NEVER_BORROWED,
    RELIABILITY_LABELS,
    USAGE_LABELS,
    WIDE_COLUMNS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import create_empty_table, publish_view
from tallyhouse.sources.scratch import resolve_output_path, create_scratch_dir
from tallyhouse.sources.tables import SCHEMAS, read_table

PROFILE_VIEW = "published_account_profile"


def _when_clauses_sql(labels: Mapping[str, str]) -> str:
    return " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in labels.items())


# The catalog stores views as SQL text, so this reimplements ``build_profile``: aggregate first, then join.
_PROFILE_SQL = f"""
WITH amounts AS (
    SELECT account_id, nullif(nullif(try_cast(amount AS double), double('inf')), double('-inf')) AS amount
    FROM published_bank_transactions
), activity AS (
    SELECT account_id, count(*) AS transactions, {MONEY_TOTAL_SQL.format("amount")} AS total
    FROM amounts GROUP BY account_id
), loans AS (
    SELECT account_id, CASE status {_when_clauses_sql(RELIABILITY_LABELS)} END AS label, count(*) AS pairings
    FROM published_bank_loans GROUP BY ALL
)
SELECT account_id,
       transactions * coalesce(pairings, 1) AS transaction_count,
       total * coalesce(pairings, 1) AS total_amount,
       coalesce(label, '{NEVER_BORROWED}') AS reliability,
       CASE frequency {_when_clauses_sql(USAGE_LABELS)} END AS usage,
       a3 AS region,
       {", ".join(f"{source} AS {name}" for name, source in DISTRICT_METRICS.items())}
FROM activity
JOIN published_bank_accounts USING (account_id)
LEFT JOIN loans USING (account_id)
LEFT JOIN published_bank_districts ON district_id = a1"""


def publish_table(df: DataFrame, extract: str, base_dir: str) -> None:
    """Write an extract unchanged to the ``published_<extract>`` table, replacing any existing definition."""
    create_empty_table(
        df.sparkSession,
        f"published_{extract}",
        SCHEMAS[extract],
        f"{base_dir}/{extract}",
    )
    df.write.insertInto(f"published_{extract}")


def publish_profile(spark: SparkSession, columns: Sequence[str] = WIDE_COLUMNS) -> None:
    """Create or replace the profile view over the four published tables."""
    publish_view(
        spark, PROFILE_VIEW, f"SELECT {', '.join(columns)} FROM ({_PROFILE_SQL})"
    )


def append_transactions(transactions: DataFrame) -> None:
    """Append transactions to the published table. The view reflects them without being redefined."""
    transactions.write.insertInto("published_bank_transactions")


def read_published_profile(spark: SparkSession) -> DataFrame:
    """Read the current view from any session, refreshing it first because sessions cache file listings."""
    spark.catalog.refreshTable(PROFILE_VIEW)
    return spark.table(PROFILE_VIEW)


def account_profile_publishing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the profile as a catalog view and snapshot it from another session after each release step.

    The ``reading`` column names the snapshot: ``defined`` has eight columns, ``redefined`` has all twelve, and
    ``delivered`` includes the latest transaction delivery, which is appended last. A rerun recreates the tables.
    """
    tables = {
        extract: read_table(spark, data_dir, extract) for extract in PROFILE_TABLES
    }
    transactions = tables["bank_transactions"]
    base_dir = resolve_output_path(spark, output_dir, "published")
    is_latest_delivery = (
        F.col("delivery_no") == transactions.agg(F.max("delivery_no")).first()[0]
    )
    tables["bank_transactions"] = transactions.where(~is_latest_delivery)
    run_concurrently(
        spark, lambda extract: publish_table(tables[extract], extract, base_dir), tables
    )

    reader_session = spark.newSession()
    snapshot_dir = create_scratch_dir(spark)

    def take_snapshot(name: str) -> DataFrame:
        snapshot = read_published_profile(reader_session).select(
            F.lit(name).alias("reading"), "*"
        )
        snapshot.write.parquet(f"{snapshot_dir}/{name}")
        return spark.read.schema(snapshot.schema).parquet(f"{snapshot_dir}/{name}")

    publish_profile(spark, NARROW_COLUMNS)
    narrow_snapshot = take_snapshot("defined")
    publish_profile(spark)
    wide_snapshot = take_snapshot("redefined")
    append_transactions(transactions.where(is_latest_delivery))
    return union_all([narrow_snapshot, wide_snapshot, take_snapshot("delivered")])
