import math
from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.plans import bank
from tallyhouse.plans.bank import publishing, sql
from tallyhouse.plans.bank.extracts import BANK_TABLES
from tallyhouse.plans.bank.modelling import STAGES
from tallyhouse.plans.sql import number
from tallyhouse.sources.stored import StoredTable
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, sql_rows
from tests.extracts import (
    arrow_schema,
    read_rows,
    generate_dirty_extracts,
    with_loans_repaid,
    write_delimited,
    write_extracts,
    write_lines,
)
from tests.stopping import SimulatedCrash, crash_before_commit


def write_bank_files(data_dir, output_dir) -> str:
    for name in BANK_TABLES:
        rows = (row.values() for row in read_rows(data_dir, name))
        write_delimited(output_dir / f"{name}.asc", arrow_schema(name).names, rows, ";")
    return str(output_dir)


def test_account_profile_matches_hand_computed_values(spark, tmp_path):
    amounts = ["1;10", "1;20", "2;5", "2;", "3;7", "4;9", "6;?", "7;3", "01;8", ";8"]
    write_lines(tmp_path / "movements.txt", "account_id;amount", *amounts)
    accounts = [f"{account_id};1;POPLATEK TYDNE" for account_id in range(1, 6)]
    write_lines(
        tmp_path / "bank_accounts.asc",
        "account_id;district_id;frequency",
        *accounts,
        "6;01;OTHER",
    )
    write_lines(
        tmp_path / "bank_loans.asc",
        "account_id;status",
        "1;A",
        "3;B",
        "3;B",
        "4;C",
        "4;D",
        "5;A",
        "6;Z",
    )
    write_lines(
        tmp_path / "bank_districts.asc",
        "A1;A3;A4;A10;A11;A13;A14;A16",
        "1;north;4;10;011;13;?;16",
    )
    shared_attributes = ("Uso semanal", "north", "011", "?")
    expected = [
        ("1", 2, 30.0, "Excelente candidato", *shared_attributes),
        ("2", 2, 5.0, "No se presto", *shared_attributes),
        ("3", 2, 14.0, "Inconfiable", *shared_attributes),
        ("4", 1, 9.0, "Confiable", *shared_attributes),
        ("4", 1, 9.0, "Dudoso", *shared_attributes),
        ("6", 1, None, "No se presto", None, None, None, None),
    ]
    for _ in range(2):
        profile_df = bank.run_account_profile(
            spark, str(tmp_path), file_names={"bank_transactions": "movements.txt"}
        )
        assert_rows(profile_df, expected)
    assert_rows(spark.table("account_profile"), expected)


def test_registration_profiles_every_raw_table(spark, rough_dir, tmp_path):
    expected = []
    for name in BANK_TABLES:
        rows = read_rows(rough_dir, name)
        cells = [
            "" if value is None else str(value)
            for row in rows
            for value in row.values()
        ]
        expected.append(
            (name, len(rows[0]), len(rows), cells.count(""), sum(map(len, cells)))
        )
    assert_rows(
        bank.run_registration(
            spark, write_bank_files(rough_dir, tmp_path / "bank files")
        ),
        expected,
    )


def test_keeps_transaction_rows_with_missing_or_extra_fields(spark, tmp_path):
    write_lines(
        tmp_path / "day 1.asc",
        '"trans_id";"x"',
        '1;041;?;debit;; 5 ;"a;b";surplus',
        "",
        "2",
    )
    expected = [("1", "041", "?", "debit", None, " 5 ", "a;b"), ("2", *[None] * 6)]
    assert_rows(bank.load_transaction_files(spark, str(tmp_path)), expected)


def test_cohort_partition_can_be_read_directly(spark, rough_dir, tmp_path):
    borrowers_df = (
        bank.borrower_cohorts(spark, rough_dir, str(tmp_path))
        .where("cohort = 'borrower'")
        .drop("cohort")
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/cohorts/table_version=1/cohort=borrower"),
        borrowers_df.collect(),
    )


def test_merge_is_idempotent_and_resumes_after_crash_without_old_deliveries(
    spark, rough_dir, tmp_path
):
    output = str(tmp_path / "output")
    with crash_before_commit("9"), pytest.raises(SimulatedCrash):
        bank.account_profile_merge(spark, rough_dir, output)
    tables = generate_dirty_extracts()
    tables["bank_transactions"] = [
        row for row in tables["bank_transactions"] if row["delivery_no"] == 9
    ]
    latest_dir = write_extracts(tmp_path / "newest", **tables)
    for _ in range(2):
        assert_matches_sql(
            bank.account_profile_merge(spark, latest_dir, output),
            sql.ACCOUNT_PROFILE_MERGE,
            rough_dir,
        )


def test_merge_applies_late_arriving_delivery_and_loan_status_updates(
    spark, rough_dir, tmp_path
):
    tables = generate_dirty_extracts()
    output = str(tmp_path / "output")
    late_delivery_no = sorted(
        {row["delivery_no"] for row in tables["bank_transactions"]}
    )[-2]
    on_time_rows = [
        row
        for row in tables["bank_transactions"]
        if row["delivery_no"] != late_delivery_no
    ]
    columns = "account_id", "reliability", "transaction_count", "total_amount"
    profile_sql = f"SELECT {', '.join(columns)} FROM ({sql.ACCOUNT_PROFILE_WIDE})"
    initial_dir = write_extracts(
        tmp_path / "before", **{**tables, "bank_transactions": on_time_rows}
    )
    repaid_dir = write_extracts(tmp_path / "repaid", **with_loans_repaid(tables))
    for data_dir in (initial_dir, rough_dir, repaid_dir):
        assert_matches_sql(
            bank.account_profile_merge(spark, data_dir, output).select(*columns),
            profile_sql,
            data_dir,
        )


def test_publishing_is_idempotent_and_view_is_visible_to_other_sessions(
    spark, rough_dir, tmp_path
):
    for _ in range(2):
        bank.account_profile_publishing(spark, rough_dir, str(tmp_path))
    other_session = spark.newSession()
    assert other_session.catalog.getTable(publishing.PROFILE_VIEW).tableType == "VIEW"
    assert_matches_sql(
        other_session.table(publishing.PROFILE_VIEW),
        sql.ACCOUNT_PROFILE_WIDE,
        rough_dir,
    )


def test_net_flow_matches_hand_computed_values(spark, tmp_path):
    rows = [
        ("1", "credit", "10.10"),
        ("1", "credit", "-0.10"),
        ("1", "debit", "2.50"),
        ("1", "debit", "?"),
    ]
    rows += [
        ("1", "Credit", "7"),
        ("2", "debit", "NaN"),
        ("2", "debit", "4"),
        ("unknown", "credit", "1"),
    ]
    transactions = [
        dict(zip(("account_id", "direction", "amount"), row)) for row in rows
    ]
    accounts = [{"account_id": account_id} for account_id in "123"]
    data_dir = write_extracts(
        tmp_path, bank_transactions=transactions, bank_accounts=accounts
    )
    assert_rows(
        bank.account_net_flow(spark, data_dir),
        [("1", 10.0, 2.5, 2, 7.5), ("2", 0.0, 4.0, 1, -4.0)],
    )


def test_prior_activity_matches_hand_computed_values(spark, tmp_path):
    txns = [
        ("2024-01-01", "5"),
        ("2024-01-01", "?"),
        ("2024-02-01", "7"),
        ("2024-03-01", "NaN"),
        ("2024-02-30", "1"),
    ]
    loans = [
        ("1", "2024-02-01"),
        ("1", "2024-02-01"),
        ("1", "2024-12-31"),
        ("1", "?"),
        ("2", None),
        ("9", None),
    ]
    data_dir = write_extracts(
        tmp_path,
        bank_accounts=[{"account_id": "1"}, {"account_id": "2"}],
        bank_transactions=[
            {"account_id": "1", "booked_on": day, "amount": amount}
            for day, amount in txns
        ],
        bank_loans=[
            {"loan_id": i, "account_id": account_id, "granted_on": day}
            for i, (account_id, day) in enumerate(loans)
        ],
    )
    activity_df = bank.loan_prior_activity(spark, data_dir)
    expected = [
        (0, 2, 5.0, 2, 1),
        (1, 2, 5.0, 2, 1),
        (2, 4, math.nan, 0, 1),
        (3, 0, None, 0, 5),
        (4, 0, None, 0, 0),
    ]
    assert_rows(activity_df.select("loan_id", *activity_df.columns[-4:]), expected)


def test_amount_quantiles_are_within_rank_tolerance(spark, any_dir):
    query = f"SELECT channel, {number('amount')} AS x FROM bank_transactions"
    channels = sql_rows(
        f"SELECT channel, list(x ORDER BY x) xs FROM ({query}) WHERE isfinite(x) GROUP BY 1",
        any_dir,
    )
    amounts = {row["channel"]: row["xs"] for row in channels}
    estimates = bank.transaction_amount_quantiles(spark, any_dir).collect()
    assert len(estimates) == 6 * len(amounts)
    for channel, percentile, count, estimate in estimates:
        min_rank = bisect_left(amounts[channel], estimate) + 1
        max_rank = bisect_right(amounts[channel], estimate)
        assert count == len(amounts[channel]) and min_rank <= max_rank
        assert (
            min_rank - (0.001 * count + 1)
            <= percentile * count / 100
            <= max_rank + (0.001 * count + 1)
        )


def test_modelling_pipeline_resumes_after_crash_and_skips_committed_stages(
    spark, sample_dir, tmp_path
):
    input_dir = write_bank_files(sample_dir, tmp_path / "bank files")
    output = tmp_path / "output"
    for failing_stage in ("test", "forest"):
        with crash_before_commit(table=failing_stage), pytest.raises(SimulatedCrash):
            bank.run_modelling(spark, input_dir, str(output))
    summary = {
        stage: stats
        for stage, *stats in bank.run_modelling(spark, input_dir, str(output)).collect()
    }

    write_counts = {
        stage: len(list((output / stage).glob("table_version=*"))) for stage in STAGES
    }
    assert write_counts == {**dict.fromkeys(STAGES, 1), "test": 2, "forest": 2}
    tables = {stage: StoredTable(spark, str(output / stage)).read() for stage in STAGES}
    assert_matches_sql(tables["profile"], sql.ACCOUNT_PROFILE_WIDE, sample_dir)
    assert_matches_sql(tables["model_input"], sql.ACCOUNT_MODEL_INPUT, sample_dir)
    assert_matches_sql(tables["audit"], sql.ACCOUNT_AUDIT, sample_dir)
    assert {stage: count for stage, (count, _) in summary.items()} == {
        stage: tables[stage].count() for stage in STAGES
    }

    test_labels = [
        row["reliability"]
        for row in sql_rows(sql.ACCOUNT_SPLIT, sample_dir)
        if row["side"] == "test"
    ]
    assert summary["test"] == [len(test_labels), None]
    assert (
        summary["segments"][0] == test_labels.count("No se presto")
        and summary["segments"][1] >= 0.35
    )
    for model in ("logistic", "forest"):
        rows = tables[model].collect()
        auc = brute_force.auc(
            [row.label_index > 0 for row in rows], [row.predicted_index for row in rows]
        )
        assert summary[model] == [len(test_labels), pytest.approx(auc)]


def test_modelling_pipeline_row_counts_reconcile_on_dirty_input(
    spark, rough_dir, tmp_path
):
    summary_df = bank.run_modelling(
        spark, write_bank_files(rough_dir, tmp_path / "files"), str(tmp_path / "output")
    )
    ingested_tables = {
        name: [
            {column: value for column, value in row.items() if value != ""}
            for row in rows
        ]
        for name, rows in generate_dirty_extracts().items()
    }
    data_dir = write_extracts(tmp_path / "as delivered", **ingested_tables)
    split = sql_rows(sql.ACCOUNT_SPLIT, data_dir)
    training, test = (
        [row["reliability"] for row in split if row["side"] == side]
        for side in ("training", "test")
    )
    expected = {
        "profile": len(sql_rows(sql.ACCOUNT_PROFILE_WIDE, data_dir)),
        "model_input": len(split),
        "audit": len(sql_rows(sql.ACCOUNT_AUDIT, data_dir)),
        "training": len(training),
        "test": len(test),
        **dict.fromkeys(
            ["logistic", "forest"], sum(label in training for label in test)
        ),
        "segments": test.count("No se presto"),
    }
    assert_rows(summary_df.drop("metric"), expected.items())
    assert_rows(
        summary_df.dropna().select("stage"), [("logistic",), ("forest",), ("segments",)]
    )
