import math
from collections import Counter
from itertools import product
from typing import NamedTuple

import numpy as np
import pytest

from tallyhouse.operators.splitting import SplitStrategy
from tallyhouse.plans import bank
from tallyhouse.plans.bank import sql
from tallyhouse.plans.bank.features import ACCOUNT_FEATURES
from tallyhouse.plans.bank.profile import MEASURES, NEVER_BORROWED
from tallyhouse.plans.bank.segments import SEGMENT_MEAN_COLUMNS
from tests import brute_force
from tests.comparing import sql_rows
from tests.extracts import generate_bank_model_extracts, write_extracts
from tests.running import run_in_thread_pool

MODELS = ("logistic", "forest")
RISKY_LABELS = ("Inconfiable", "Dudoso")

# Every model report, mapped to its expected row count on empty extracts.
EMPTY_INPUT_ROW_COUNTS = {
    bank.reliability_cross_validation: 10,
    bank.reliability_classification: 0,
    bank.borrower_reliability_classification: 0,
    bank.reliability_logistic_scores: 0,
    bank.reliability_forest_scores: 0,
    bank.reliability_confusion_counts: 0,
    bank.reliability_class_metrics: 0,
    bank.reliability_feature_importance: 11,
    bank.borrower_risk_scores: 0,
    bank.non_borrower_risk_scoring: 0,
    bank.non_borrower_segmentation: 0,
    bank.non_borrower_segment_profiles: 5,
    bank.non_borrower_standardized_segments: 0,
    bank.segment_count_sweep: 7,
    bank.random_split_models: 0,
}


class ReferenceAccounts(NamedTuple):
    """Reference model input computed without Spark and sorted by key."""

    rows: list[dict]

    @classmethod
    def read(cls, data_dir):
        return cls(
            sql_rows(
                f"{sql.ACCOUNT_MODEL_INPUT} ORDER BY account_id, reliability", data_dir
            )
        )

    def where(self, predicate):
        return ReferenceAccounts([row for row in self.rows if predicate(row)])

    def cohort(self, borrowers: bool):
        return self.where(
            lambda row: (row["reliability"] != NEVER_BORROWED) == borrowers
        )

    def sides(self):
        return [
            self.where(
                lambda row: (brute_force.hash_bucket(row["account_id"]) < 70)
                == is_training
            )
            for is_training in (True, False)
        ]

    def values(self, column):
        return [row[column] for row in self.rows]

    def keys(self):
        return list(zip(self.values("account_id"), self.values("reliability")))

    def labels(self):
        return brute_force.sort_by_frequency_desc(self.values("reliability"))

    def design(self, training, numeric_columns=ACCOUNT_FEATURES.numeric):
        return brute_force.design(
            self.rows, training.rows, ["usage", "region"], numeric_columns
        )


def risk_by_maximum_likelihood(
    training: ReferenceAccounts, scoring_set: ReferenceAccounts
):
    y_train = [int(label in RISKY_LABELS) for label in training.values("reliability")]
    x_train = training.design(training, MEASURES)
    x_scoring = scoring_set.design(training, MEASURES)
    return brute_force.maximum_likelihood_probabilities(x_train, y_train, x_scoring)[
        :, 1
    ]


@pytest.fixture(scope="module")
def built_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("learnable"), **generate_bank_model_extracts()
    )


@pytest.fixture(scope="module", params=["sample_dir", "built_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def accounts(data_dir):
    return ReferenceAccounts.read(data_dir)


@pytest.fixture(scope="module")
def rows_of(spark, data_dir):
    """Run every model report and return a function that looks up a report's sorted rows."""
    futures = run_in_thread_pool(
        lambda report: sorted(report(spark, data_dir).collect()), EMPTY_INPUT_ROW_COUNTS
    )
    return lambda report: futures[report].result()


def check_predictions(predictions, accounts: ReferenceAccounts) -> None:
    training, test = accounts.sides()
    labels = training.labels()
    evaluation_set = test.where(lambda row: row["reliability"] in labels)
    for model in MODELS:
        rows = [row for row in predictions if row.model == model]
        assert [
            (row.account_id, row.reliability) for row in rows
        ] == evaluation_set.keys()
        assert [row.label_index for row in rows] == list(
            map(labels.index, evaluation_set.values("reliability"))
        )
        auc = brute_force.auc(
            [row.label_index > 0 for row in rows], [row.predicted_index for row in rows]
        )
        assert [row.auc for row in rows] == pytest.approx([auc] * len(rows))


def check_forest_scores(rows, accounts: ReferenceAccounts) -> None:
    training, test = accounts.sides()
    assert [(row.account_id, row.reliability) for row in rows] == test.keys()
    labels = training.labels()
    probabilities_by_leaves = {}
    for row in rows:
        assert len(row.leaves) == 10 and set(row.leaves) <= set(range(64))
        assert sum(row.probabilities) == pytest.approx(1)
        assert row.predicted == labels[np.argmax(row.probabilities)]
        assert (
            probabilities_by_leaves.setdefault(tuple(row.leaves), row.probabilities)
            == row.probabilities
        )


def check_segments(rows, accounts: ReferenceAccounts) -> None:
    training, test = accounts.cohort(borrowers=False).sides()
    assert [row.account_id for row in rows] == test.values("account_id")
    silhouette = brute_force.silhouette(
        test.design(training), [row.segment for row in rows]
    )
    assert silhouette >= 0.35 and [row.silhouette for row in rows] == pytest.approx(
        [silhouette] * len(rows)
    )


def mean_error(
    actual, expected, scoring_set: ReferenceAccounts, training: ReferenceAccounts
) -> float:
    """Return the mean absolute error over rows whose region appears in the training set.

    Unseen regions are excluded because the training data does not determine their maximum-likelihood probability.
    """
    seen_region_mask = np.isin(scoring_set.values("region"), training.values("region"))
    return np.abs(actual - expected)[seen_region_mask].mean()


def test_both_models_score_every_test_account_with_known_label(rows_of, accounts):
    predictions = rows_of(bank.reliability_classification)
    check_predictions(predictions, accounts)
    assert min(row.auc for row in predictions) >= 0.6


def test_classifies_borrower_cohort_separately(rows_of, accounts):
    check_predictions(
        rows_of(bank.borrower_reliability_classification),
        accounts.cohort(borrowers=True),
    )


def test_logs_count_of_test_rows_with_unseen_labels(spark, tmp_path, caplog):
    tables = generate_bank_model_extracts()
    for loan in tables["bank_loans"]:
        loan["status"] = (
            "A" if brute_force.hash_bucket(loan["account_id"]) < 90 else "B"
        )
    data_dir = write_extracts(tmp_path, **tables)
    unseen_count = (
        ReferenceAccounts.read(data_dir).values("reliability").count("Inconfiable")
    )
    bank.reliability_classification(spark, data_dir)
    expected_messages = [
        f"{model}: left out {unseen_count} test rows whose label training lacks."
        for model in MODELS
    ]
    assert unseen_count and sorted(caplog.messages) == sorted(expected_messages)


def test_random_split_models_are_evaluated_on_their_own_test_sets(rows_of, accounts):
    rows_by_model = {model: [] for model in (*MODELS, "segments")}
    for row in rows_of(bank.random_split_models):
        rows_by_model[row.model].append(row)
    assert [row.side for row in rows_by_model["logistic"]] == [
        row.side for row in rows_by_model["forest"]
    ]
    for model, rows in rows_by_model.items():
        cohort = accounts if model in MODELS else accounts.cohort(borrowers=False)
        assert [(row.account_id, row.reliability) for row in rows] == cohort.keys()
        training, test = (
            ReferenceAccounts(
                [account for account, row in zip(cohort.rows, rows) if row.side == side]
            )
            for side in ("training", "test")
        )
        assert abs(len(training.rows) - 0.7 * len(rows)) <= 5 * math.sqrt(
            0.21 * len(rows)
        )
        assert len(set(training.keys()) ^ set(cohort.sides()[0].keys())) > 0.3 * len(
            rows
        )
        labels, scored = training.labels(), [
            row for row in rows if row.prediction is not None
        ]
        assert [row[1:3] for row in scored] == test.where(
            lambda row: row["reliability"] in labels
        ).keys()
        predictions = [row.prediction for row in scored]
        if model in MODELS:
            metric = brute_force.auc(
                [row.reliability != labels[0] for row in scored], predictions
            )
        else:
            metric = brute_force.silhouette(test.design(training), predictions)
        assert metric >= 0.55 and [row.metric for row in rows] == pytest.approx(
            [metric] * len(rows)
        )


def test_random_split_respects_seed_and_training_percentage(spark, built_dir):
    def get_test_ids(seed: int) -> set[str]:
        segments_df = bank.non_borrower_segmentation(
            spark, built_dir, split=SplitStrategy(20, seed, at_random=True)
        )
        return {row.account_id for row in segments_df.collect()}

    test_ids = get_test_ids(1)
    assert test_ids == get_test_ids(1) != get_test_ids(2)
    assert len(test_ids) == pytest.approx(
        0.8 * len(ReferenceAccounts.read(built_dir).cohort(borrowers=False).rows),
        rel=0.1,
    )


def test_confusion_counts_and_class_metrics_match_predictions(rows_of, accounts):
    training, test = accounts.sides()
    labels = training.labels()
    label_counts = Counter(test.values("reliability"))
    predictions = rows_of(bank.reliability_classification)
    confusion = Counter(
        (row.model, row.reliability, labels[row.predicted_index]) for row in predictions
    )
    counts = [
        (model, a, b, confusion[model, a, b], label_counts[a])
        for model, a, b in product(MODELS, labels, labels)
    ]
    assert rows_of(bank.reliability_confusion_counts) == sorted(counts)

    metrics = []
    for model, label in product(MODELS, labels):
        tp = confusion[model, label, label]
        support = label_counts[label]
        num_predicted = sum(
            confusion[model, true_label, label] for true_label in labels
        )
        precision = tp / num_predicted if num_predicted else None
        metrics.append(
            (
                model,
                label,
                support,
                num_predicted,
                precision,
                tp / support,
                2 * tp / (support + num_predicted),
            )
        )
    assert rows_of(bank.reliability_class_metrics) == sorted(metrics)


def test_logistic_probabilities_match_maximum_likelihood_reference(rows_of, accounts):
    training, test = accounts.sides()
    rows = rows_of(bank.reliability_logistic_scores)
    labels = training.labels()
    y_train = list(map(labels.index, training.values("reliability")))
    expected = brute_force.maximum_likelihood_probabilities(
        training.design(training), y_train, test.design(training)
    )
    assert (
        mean_error([row.probabilities for row in rows], expected, test, training)
        < 0.002
    )
    assert [row.predicted for row in rows] == [
        labels[np.argmax(row.probabilities)] for row in rows
    ]


def test_forest_scores_include_one_leaf_per_tree(rows_of, accounts):
    check_forest_scores(rows_of(bank.reliability_forest_scores), accounts)


def test_cross_validation_mean_accuracy_exceeds_baseline(rows_of, accounts):
    report = rows_of(bank.reliability_cross_validation)
    assert [row[:2] for row in report] == sorted(product(MODELS, range(5)))
    for row in report:
        test = accounts.where(
            lambda account: brute_force.hash_bucket(account["account_id"]) % 5
            == row.fold
        )
        assert (row.training_rows, row.test_rows) == (
            len(accounts.rows) - len(test.rows),
            len(test.rows),
        )
        assert row.baseline == pytest.approx(
            test.values("reliability").count(NEVER_BORROWED) / len(test.rows)
        )
    for model in MODELS:
        baseline, accuracy, auc = np.mean(
            [row[4:] for row in report if row.model == model], axis=0
        )
        assert accuracy > baseline and auc >= 0.63


def test_feature_importance_ranks_activity_above_account_id(rows_of):
    ranking = rows_of(bank.reliability_feature_importance)
    assert sorted(row.feature for row in ranking) == sorted(ACCOUNT_FEATURES.columns)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert ranking[0].feature in ("transaction_count", "total_amount")
    (identifier,) = [row for row in ranking if row.is_identifier]
    assert identifier.changed_share < ranking[0].changed_share


def test_risk_model_is_fitted_on_training_borrowers(rows_of, accounts):
    training, test = accounts.cohort(borrowers=True).sides()
    rows = rows_of(bank.borrower_risk_scores)
    assert [row.risky for row in rows] == [
        label in RISKY_LABELS for label in test.values("reliability")
    ]
    assert (
        mean_error(
            [row.risk for row in rows],
            risk_by_maximum_likelihood(training, test),
            test,
            training,
        )
        < 0.002
    )
    auc = brute_force.auc([row.risky for row in rows], [row.risk for row in rows])
    assert auc >= 0.7 and [row.auc for row in rows] == pytest.approx([auc] * len(rows))


def test_saved_risk_model_scores_every_non_borrower(rows_of, accounts):
    training, _ = accounts.cohort(borrowers=True).sides()
    non_borrowers = accounts.cohort(borrowers=False)
    rows = rows_of(bank.non_borrower_risk_scoring)
    assert [row.account_id for row in rows] == non_borrowers.values("account_id")
    expected = risk_by_maximum_likelihood(training, non_borrowers)
    assert (
        mean_error([row.risk for row in rows], expected, non_borrowers, training)
        < 0.002
    )
    assert all(row.flagged == (row.risk > 0.5) for row in rows)


def test_segments_held_out_non_borrowers_with_exact_silhouette(rows_of, accounts):
    check_segments(rows_of(bank.non_borrower_segmentation), accounts)


def test_segment_profiles_match_cohort_totals_and_explain_variance(rows_of, accounts):
    points = np.array(
        [
            accounts.cohort(borrowers=False).values(name)
            for name in SEGMENT_MEAN_COLUMNS.values()
        ]
    ).T
    rows = rows_of(bank.non_borrower_segment_profiles)
    sizes = np.array([row.account_count for row in rows])
    means = np.array([[row[name] for name in SEGMENT_MEAN_COLUMNS] for row in rows])
    assert [(row.segment, row.all_accounts) for row in rows] == [
        (segment, len(points)) for segment in range(5)
    ]
    assert sizes @ means == pytest.approx(points.sum(axis=0))
    assert sizes @ ((means - points.mean(axis=0)) ** 2).sum(
        axis=1
    ) >= 0.7 * brute_force.sum_of_squares(points)


def test_standardised_segments_have_low_within_cluster_variance(rows_of, accounts):
    non_borrowers = accounts.cohort(borrowers=False)
    points = brute_force.standardize(
        np.transpose([non_borrowers.values(name) for name in MEASURES])
    )
    rows = rows_of(bank.non_borrower_standardized_segments)
    unexplained_ratio = brute_force.unexplained_variance_ratio(
        points, [row.segment for row in rows]
    )
    assert unexplained_ratio <= 0.6
    cost = sum(row.squared_distance for row in rows)
    assert cost == pytest.approx(
        unexplained_ratio * brute_force.sum_of_squares(points), rel=0.01
    )


def test_segment_count_sweep_flags_highest_silhouette(rows_of, accounts):
    training, test = accounts.cohort(borrowers=False).sides()
    rows = rows_of(bank.segment_count_sweep)
    total_cost = pytest.approx(brute_force.sum_of_squares(training.design(training)))
    assert [row[:4] for row in rows] == [
        (k, len(training.rows), len(test.rows), total_cost) for k in range(2, 9)
    ]
    assert all(row.cost < (0.3 if row.k >= 5 else 1) * row.total_cost for row in rows)
    (best,) = [row for row in rows if row.best]
    assert best.silhouette == max(row.silhouette for row in rows) >= 0.6


def test_models_return_complete_results_without_predictive_signal(
    spark, rough_dir, tmp_path
):
    accounts = ReferenceAccounts.read(rough_dir)
    borrower_predictions = sorted(
        bank.borrower_reliability_classification(spark, rough_dir).collect()
    )
    check_predictions(borrower_predictions, accounts.cohort(borrowers=True))
    check_forest_scores(
        sorted(bank.reliability_forest_scores(spark, rough_dir).collect()), accounts
    )
    check_segments(
        sorted(bank.non_borrower_segmentation(spark, rough_dir).collect()), accounts
    )
    scores_df = bank.non_borrower_risk_scoring(spark, rough_dir, str(tmp_path))
    assert scores_df.count() == len(accounts.cohort(borrowers=False).rows)
    assert len(list(tmp_path.glob("risk_models/*/classifier.json"))) == 1


def test_saved_risk_model_scores_new_extracts_without_refitting(
    spark, built_dir, tmp_path
):
    original_scores = bank.non_borrower_risk_scoring(
        spark, built_dir, str(tmp_path)
    ).collect()
    (model_dir,) = tmp_path.glob("risk_models/*")
    no_loans_dir = write_extracts(
        tmp_path / "later", **{**generate_bank_model_extracts(), "bank_loans": []}
    )
    new_scores = bank.non_borrower_risk_scoring(
        spark, no_loans_dir, model_dir=str(model_dir)
    ).collect()
    risks = {(row.account_id, row.total_amount): row.risk for row in new_scores}
    unchanged = [
        row for row in original_scores if (row.account_id, row.total_amount) in risks
    ]
    assert len(unchanged) > 500 and all(
        risks[row.account_id, row.total_amount] == row.risk for row in unchanged
    )


def test_all_models_handle_empty_extracts(spark, empty_dir):
    futures = run_in_thread_pool(
        lambda report: len(report(spark, empty_dir).collect()), EMPTY_INPUT_ROW_COUNTS
    )
    assert {
        report: future.result() for report, future in futures.items()
    } == EMPTY_INPUT_ROW_COUNTS
