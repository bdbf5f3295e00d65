"""Check that each stream matches its batch job's result after a mid-batch crash and restart."""

import re
from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import streaming
from tallyhouse.plans.bank.profile import NARROW_COLUMNS
from tallyhouse.plans.bank.sql import ACCOUNT_PROFILE_WIDE
from tallyhouse.plans.sales.sql import CLEAN_LINES, WARM_START_STEPS
from tallyhouse.plans.sql import number
from tallyhouse.streaming.runner import TriggerConfig
from tallyhouse.streaming.sales import get_cleaning_tables
from tests.comparing import assert_matches_sql, assert_rows, sql_rows
from tests.extracts import (
    read_rows,
    generate_dirty_extracts,
    with_loans_repaid,
    write_extracts,
    write_lines,
    write_parquet,
)
from tests.stopping import crash_after_commit, crash_before_commit

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "in box")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def write_input_files(
    inbox: str, data_dir: str, extract: str, *part_indices: int
) -> None:
    for index in part_indices:
        write_parquet(
            f"{inbox}/part {index}.parquet",
            extract,
            read_rows(data_dir, extract)[index::3],
        )


def run_with_crash_and_restart(start_query, table_name: str) -> None:
    with crash_before_commit("1", table_name), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


def parse_month(text: str | None) -> str | None:
    try:
        return (
            f"{date.fromisoformat(text):%Y-%m}"
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def test_streaming_profile_matches_batch_before_and_after_loan_updates(
    spark, rough_dir, tmp_path, inbox, output
):
    start_query = partial(
        streaming.start_account_profile, spark, inbox, output, ONE_FILE_PER_BATCH
    )
    write_input_files(inbox, rough_dir, "bank_transactions", 0, 1)
    run_with_crash_and_restart(start_query, "live_activity")
    repaid_dir = write_extracts(
        tmp_path / "repaid", **with_loans_repaid(generate_dirty_extracts())
    )
    write_input_files(inbox, rough_dir, "bank_transactions", 2)
    start_query().awaitTermination()
    expected_sql = f"SELECT {', '.join(NARROW_COLUMNS)} FROM ({ACCOUNT_PROFILE_WIDE})"
    for data_dir in (rough_dir, repaid_dir):
        assert_matches_sql(
            streaming.read_account_profile(spark, data_dir, output),
            expected_sql,
            data_dir,
        )


def test_late_rows_update_monthly_totals_and_batch_replay_is_idempotent(
    spark, rough_dir, inbox, output
):
    start_query = partial(
        streaming.start_monthly_activity,
        spark,
        inbox,
        rough_dir,
        output,
        ONE_FILE_PER_BATCH,
    )
    write_input_files(inbox, rough_dir, "bank_transactions", 0, 1)
    with crash_after_commit("1"), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    write_input_files(inbox, rough_dir, "bank_transactions", 2)
    start_query().awaitTermination()

    groups = {}
    from_clause = "bank_transactions JOIN bank_accounts USING (account_id) LEFT JOIN bank_districts ON a1 = district_id"
    for row in sql_rows(
        f"SELECT booked_on, a3, {number('amount')} AS amount, delivery_no FROM {from_clause}",
        rough_dir,
    ):
        groups.setdefault((parse_month(row["booked_on"]), row["a3"]), []).append(row)
    expected = []
    for key, rows in groups.items():
        amounts = [row["amount"] for row in rows if row["amount"] is not None]
        expected.append(
            (
                *key,
                len(rows),
                sum(amounts) if amounts else None,
                max(row["delivery_no"] for row in rows),
            )
        )
    assert_rows(streaming.read_monthly_activity(spark, output), expected)


def test_streamed_usage_is_added_to_initial_counts_exactly_once(
    spark, rough_dir, tmp_path, inbox, output
):
    empty_fields = "," * 20
    write_lines(
        tmp_path / "in box" / "usage 1.csv",
        "state,churn",
        f"QA{empty_fields}yes",
        "  ",
        f"{empty_fields}no",
    )
    write_lines(
        tmp_path / "in box" / "usage 2.txt",
        "State,Churn",
        f'"QA"{empty_fields}yes' + ",x" * 300_000,
        "NEW",
        "\t",
    )
    start_query = partial(
        streaming.start_churn_by_state,
        spark,
        inbox,
        rough_dir,
        output,
        ONE_FILE_PER_BATCH,
    )
    run_with_crash_and_restart(start_query, "churn_by_state")
    streamed_counts = Counter(
        {("QA", "yes"): 2, (None, "no"): 1, ("NEW", None): 1, ("\t", None): 1}
    )
    total_counts = streamed_counts + Counter(
        (row["state"], row["churn"]) for row in read_rows(rough_dir, "call_usage")
    )
    expected = [
        (*key, count, streamed_counts[key]) for key, count in total_counts.items()
    ]
    assert_rows(streaming.read_churn_by_state(spark, output), expected)


def test_crash_between_clean_and_quarantine_commits_causes_no_loss_or_duplicates(
    spark, rough_dir, inbox, output
):
    write_input_files(inbox, rough_dir, "shoe_ledger", 0, 1, 2)
    run_with_crash_and_restart(
        partial(
            streaming.start_ledger_cleaning, spark, inbox, output, ONE_FILE_PER_BATCH
        ),
        "rejected",
    )
    clean_df, rejected_df = (
        table.read() for table in get_cleaning_tables(spark, output)
    )
    ledger = read_rows(rough_dir, "shoe_ledger")
    assert_matches_sql(clean_df, CLEAN_LINES, rough_dir)
    assert_rows(
        clean_df.select("line_id").union(rejected_df.select("line_id")),
        [[line["line_id"]] for line in ledger],
    )
    summary_df = streaming.read_cleaning_summary(spark, output).selectExpr(
        "almacen", "clean_lines + rejected_lines"
    )
    assert_rows(summary_df, Counter(line["almacen"] or None for line in ledger).items())


def test_restarted_stream_reuses_stored_centroids(
    spark, rough_dir, empty_dir, inbox, output
):
    write_input_files(inbox, rough_dir, "shoe_ledger", 0)
    streaming.start_ledger_segments(
        spark, inbox, rough_dir, output, ONE_FILE_PER_BATCH
    ).awaitTermination()
    write_input_files(inbox, rough_dir, "shoe_ledger", 1, 2)
    query = streaming.start_ledger_segments(
        spark, inbox, empty_dir, output, TriggerConfig(1, interval="100 milliseconds")
    )
    query.processAllAvailable()
    query.stop()
    expected_sql = (
        f"{WARM_START_STEPS} SELECT line_id, segment, squared_distance FROM nearest_20"
    )
    assert_matches_sql(
        streaming.read_ledger_segments(spark, output), expected_sql, rough_dir
    )
