"""The typed subscriber staging table, maintained by full load, append or upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import null_if_empty, to_number
from tallyhouse.operators.cleaning import cast_by_position
from tallyhouse.plans.telecom.extracts import (
    read_landed_subscriber_lines,
    register_subscribers,
)
from tallyhouse.sources.catalog import create_empty_table, insert_by_position
from tallyhouse.sources.delimited import COMMA, Dialect
from tallyhouse.sources.deliveries import list_delivery_numbers, iter_missing_deliveries
from tallyhouse.sources.landing import parse_records, with_block_id
from tallyhouse.sources.scratch import materialize, resolve_output_path
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import get_file_fields, read_table

STAGING_TABLE = "subscriber_staging"
STAGING_SCHEMA = "customer_id string, gender string, charge float"
STAGED_FIELDS = ("customer_id", "gender", "monthly_charges")


def stage_subscribers(subscribers: DataFrame, output_dir: str) -> DataFrame:
    """Recreate the staging table, insert the string-typed subscriber rows, and return the table."""
    spark = subscribers.sparkSession
    create_empty_table(
        spark, STAGING_TABLE, STAGING_SCHEMA, f"{output_dir}/{STAGING_TABLE}"
    )
    insert_by_position(subscribers.select(*STAGED_FIELDS), STAGING_TABLE)
    return spark.table(STAGING_TABLE)


def run_subscriber_staging(
    spark: SparkSession, subscriber_file: str, output_dir: str, dialect: Dialect = COMMA
) -> DataFrame:
    """Load the subscriber file into ``subscriber_staging``. Unparseable charges become null; their rows are kept."""
    return stage_subscribers(
        register_subscribers(spark, subscriber_file, dialect), output_dir
    )


def append_landed_files(staging: StoredTable, lines: DataFrame) -> None:
    """Append records from landed files that have not been loaded yet.

    The table's ``source_file`` column tracks loaded files. All new files are committed in a single
    write, so an interrupted job cannot leave a file partially loaded.
    """
    staged_df = staging.read()
    lines_with_block = with_block_id(lines)
    loaded_files = staged_df.selectExpr("source_file AS file_name").distinct()
    new_blocks = materialize(
        lines_with_block.select("file_name", "block")
        .distinct()
        .join(loaded_files, "file_name", "left_anti")
    )
    if not new_blocks.isEmpty():
        new_lines = lines_with_block.join(
            new_blocks, ["file_name", "block"], "left_semi"
        )
        records = parse_records(new_lines, get_file_fields("subscribers"), COMMA)
        staging.append(
            cast_by_position(
                records.select(*STAGED_FIELDS, "file_name"), staged_df.dtypes
            )
        )


def subscriber_staging_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append landed subscriber files to the staging table and return it. Each file is loaded only once."""
    staging = StoredTable(
        spark, resolve_output_path(spark, output_dir, "subscriber_history")
    )
    if not staging.exists():
        initial_df = read_table(spark, data_dir, "subscribers").select(
            null_if_empty("customer_id").alias("customer_id"),
            null_if_empty("gender").alias("gender"),
            to_number("monthly_charges", "float").alias("charge"),
            F.lit(None).cast("string").alias("source_file"),
        )
        staging.append(initial_df)
    append_landed_files(staging, read_landed_subscriber_lines(spark, data_dir))
    return staging.read()


def _deduplicate_subscribers(subscribers: DataFrame) -> DataFrame:
    """Keep each customer's row from their latest delivery, breaking ties by highest charge, then by greatest gender."""
    valid_df = subscribers.where(F.isnotnull("customer_id")).withColumn(
        "charge", to_number("monthly_charges", "float")
    )
    latest_record = F.max(F.struct("delivery_no", "charge", "gender")).alias("last")
    return (
        valid_df.groupBy("customer_id")
        .agg(latest_record, F.min("delivery_no").alias("first_delivery"))
        .selectExpr(
            "customer_id",
            "last.gender",
            "last.charge",
            "first_delivery",
            "last.delivery_no AS last_delivery",
        )
    )


def subscriber_staging_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each delivery into a stored table once and return the current row for each subscriber.

    A late-arriving delivery never overwrites a newer one. Rows with a null ``customer_id`` are quarantined.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    delivery_numbers = list_delivery_numbers(subscribers)
    current = StoredTable(
        spark,
        resolve_output_path(spark, output_dir, "current_subscribers"),
        key=["customer_id"],
    )
    quarantine = StoredTable(
        spark, resolve_output_path(spark, output_dir, "unidentified_subscribers")
    )
    for batch_df, label, covered_labels in iter_missing_deliveries(
        quarantine, subscribers.where(F.isnull("customer_id")), delivery_numbers
    ):
        quarantine.append(batch_df, label, covered_labels)

    latest_record = F.expr("if(new.last_delivery > old.last_delivery, new, old)")
    when_matched = {
        "gender": latest_record["gender"],
        "charge": latest_record["charge"],
        "first_delivery": F.least("old.first_delivery", "new.first_delivery"),
        "last_delivery": F.greatest("old.last_delivery", "new.last_delivery"),
    }
    for batch_df, label, covered_labels in iter_missing_deliveries(
        current, subscribers, delivery_numbers
    ):
        current.upsert(
            _deduplicate_subscribers(batch_df), label, when_matched, covered_labels
        )
    return current.read() if current.exists() else _deduplicate_subscribers(subscribers)
