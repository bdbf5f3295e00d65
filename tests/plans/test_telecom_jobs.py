import math

import numpy as np
import pytest

from tallyhouse.plans import telecom
from tallyhouse.plans.telecom import sql
from tallyhouse.plans.telecom.churn import ODDS_RATIO_FEATURES
from tallyhouse.sources.stored import StoredTable
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows
from tests.extracts import (
    read_rows,
    generate_dirty_extracts,
    write_extracts,
    write_lines,
)
from tests.stopping import SimulatedCrash, crash_before_commit

CHURN_LABELS = ("no", "yes")


def is_known(value) -> bool:
    return value is not None and value == value


@pytest.fixture
def subscriber_file(tmp_path):
    lines = [
        "a,Female,0, 10 ",
        "a,Female,0,10",
        "b,male ,1,30",
        ",,0,?",
        "c,Female,,NaN",
    ]
    return write_lines(
        tmp_path / "old export.csv",
        "customerID,gender,SeniorCitizen,MonthlyCharges",
        *lines,
    )


def test_subscriber_staging_is_idempotent(spark, subscriber_file, tmp_path):
    expected = [
        *[("a", "Female", 10.0)] * 2,
        ("b", "male ", 30.0),
        (None, None, None),
        ("c", "Female", math.nan),
    ]
    for _ in range(2):
        assert_rows(
            telecom.run_subscriber_staging(
                spark, subscriber_file, str(tmp_path / "output")
            ),
            expected,
        )


def test_churn_profile_matches_hand_computed_counts(spark, subscriber_file, tmp_path):
    empty_fields = "," * 20
    lines = [f"QA{empty_fields}yes", f"QA{empty_fields}yes", f"{empty_fields}no", "QB"]
    usage_file = write_lines(tmp_path / "usage.csv", "any header", *lines)
    expected = [
        *(
            ("gender", value, None, count)
            for value, count in [("Female", 3), ("male ", 1), (None, 1)]
        ),
        *(
            ("senior_citizen", value, None, count)
            for value, count in [("0", 3), ("1", 1), (None, 1)]
        ),
        *(
            ("charge_histogram", value, None, count)
            for value, count in [("1", 2), ("20", 1)]
        ),
        *(
            ("state_churn", *row)
            for row in [("QA", "yes", 2), (None, "no", 1), ("QB", None, 1)]
        ),
    ]
    for _ in range(2):
        assert_rows(
            telecom.run_churn_profile(
                spark, subscriber_file, usage_file, str(tmp_path / "output")
            ),
            expected,
        )


def test_subscriber_files_load_with_inferred_types(spark, subscriber_file):
    types = dict(telecom.load_subscriber_files(spark, subscriber_file).dtypes)
    assert types == {
        "customer_id": "string",
        "gender": "string",
        "senior_citizen": "int",
        "monthly_charges": "string",
    }


def test_load_usage_files_maps_columns_by_position(spark, tmp_path):
    write_lines(
        tmp_path / "usage 1.csv",
        "churn,state",
        ' QA,T1,020,,no,"",?, 2 ,16777217' + ",1" * 11 + ",yes",
    )
    expected = (
        " QA",
        "T1",
        "020",
        None,
        "no",
        None,
        None,
        2.0,
        16777216.0,
        *[1.0] * 11,
        "yes",
    )
    assert_rows(telecom.load_usage_files(spark, str(tmp_path)), [expected])


def test_each_landed_file_is_appended_once_across_crashes_and_reruns(
    spark, rough_dir, tmp_path
):
    tables = generate_dirty_extracts()
    output_dir = tmp_path / "output"
    tables["landing_lines"] = [
        line for line in tables["landing_lines"] if "a whole" in line["file_name"]
    ]
    initial_dir = write_extracts(tmp_path / "earlier", **tables)
    telecom.subscriber_staging_append(spark, initial_dir, str(output_dir))
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        telecom.subscriber_staging_append(spark, rough_dir, str(output_dir))
    after_crash_df = StoredTable(spark, str(output_dir / "subscriber_history")).read()
    assert_matches_sql(after_crash_df, sql.SUBSCRIBER_STAGING_APPEND, initial_dir)
    for _ in range(2):
        staged_df = telecom.subscriber_staging_append(spark, rough_dir, str(output_dir))
        assert_matches_sql(staged_df, sql.SUBSCRIBER_STAGING_APPEND, rough_dir)


def test_upsert_handles_crash_late_delivery_and_rerun(spark, rough_dir, tmp_path):
    subscribers = read_rows(rough_dir, "subscribers")
    output_dir = str(tmp_path / "output")
    on_time_rows = [row for row in subscribers if row["delivery_no"] != 2]
    initial_dir = write_extracts(tmp_path / "earlier", subscribers=on_time_rows)
    telecom.subscriber_staging_upsert(spark, initial_dir, output_dir)
    with crash_before_commit("2", "current_subscribers"), pytest.raises(SimulatedCrash):
        telecom.subscriber_staging_upsert(spark, rough_dir, output_dir)
    after_crash_df = StoredTable(
        spark, f"{output_dir}/current_subscribers", key=["customer_id"]
    ).read()
    assert_matches_sql(after_crash_df, sql.SUBSCRIBER_STAGING_UPSERT, initial_dir)
    for _ in range(2):
        current_df = telecom.subscriber_staging_upsert(spark, rough_dir, output_dir)
        assert_matches_sql(current_df, sql.SUBSCRIBER_STAGING_UPSERT, rough_dir)
    quarantine_df = StoredTable(spark, f"{output_dir}/unidentified_subscribers").read()
    assert_rows(
        quarantine_df,
        [row.values() for row in subscribers if row["customer_id"] is None],
    )


def test_log_likelihood_gradient_is_zero_at_fitted_coefficients(spark, any_dir):
    valid_rows = [
        {**row, "international_plan": row["international_plan"] == "yes"}
        for row in read_rows(any_dir, "call_usage")
        if {row["churn"], row["international_plan"]} <= set(CHURN_LABELS)
        and all(is_known(row[term]) for term in ODDS_RATIO_FEATURES)
    ]
    report = {
        row.term: row
        for row in telecom.churn_logistic_coefficients(spark, any_dir).collect()
    }
    assert [row.row_count for row in report.values()] == [len(valid_rows)] * 7
    if valid_rows:
        design_matrix = np.array(
            [[1, *(row[term] for term in ODDS_RATIO_FEATURES)] for row in valid_rows],
            float,
        )
        probabilities = 1 / (
            1
            + np.exp(
                -design_matrix
                @ [
                    report[term].coefficient
                    for term in ("intercept", *ODDS_RATIO_FEATURES)
                ]
            )
        )
        assert design_matrix.T @ (
            [row["churn"] == "yes" for row in valid_rows] - probabilities
        ) == pytest.approx([0] * 7, abs=1e-6)


def test_both_models_score_every_test_row(spark, any_dir):
    complete_rows = [
        row
        for row in read_rows(any_dir, "call_usage")
        if all(map(is_known, row.values()))
    ]
    labelled_rows = [
        (row["account"], row["churn"] == "yes")
        for row in complete_rows
        if row["churn"] in CHURN_LABELS
    ]
    test_rows = sorted(
        (account, churned)
        for account, churned in labelled_rows
        if brute_force.hash_bucket(account) >= 70
    )
    scores = telecom.churn_classification(spark, any_dir).collect()
    for model in ("logistic", "forest"):
        rows = [row for row in scores if row.model == model]
        assert sorted((row.account, row.churned) for row in rows) == test_rows
        auc = brute_force.auc(
            [row.churned for row in rows], [row.probability for row in rows]
        )
        assert all(
            0 <= row.probability <= 1
            and row.auc == pytest.approx(auc)
            and row.auc >= 0.7
            for row in rows
        )


def test_infinite_feature_values_do_not_drop_test_rows(spark, rough_dir, tmp_path):
    usage = [
        row
        for row in read_rows(rough_dir, "call_usage")
        if all(map(is_known, row.values()))
    ]
    for row in usage[::10]:
        row["total_eve_minutes"], row["total_day_calls"] = math.inf, -math.inf
    test_rows = [
        row
        for row in usage
        if row["churn"] in CHURN_LABELS
        and brute_force.hash_bucket(row["account"]) >= 70
    ]
    scores = telecom.churn_classification(
        spark, write_extracts(tmp_path, call_usage=usage)
    ).collect()
    assert len(scores) == 2 * len(test_rows) and all(
        0 <= row.probability <= 1 for row in scores
    )
