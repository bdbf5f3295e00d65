import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.operators import features
from tallyhouse.operators.classification import (
    ESTIMATORS,
    Classifier,
    TrainingSet,
    random_forest,
)
from tallyhouse.operators.explanation import (
    feature_ablation,
    impurity_importance,
    logistic_coefficients,
)
from tallyhouse.operators.features import FeatureSpec
from tests.comparing import assert_rows

CASES_SCHEMA = "kind string, x double, noise double, outcome string"
SPEC = FeatureSpec(one_hot=["kind"], numeric=["x", "noise"])

parametrize_estimators = pytest.mark.parametrize(
    "estimator", ESTIMATORS.values(), ids=ESTIMATORS
)


def generate_separable_rows(seed: int, n_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    points = [
        (rng.choice(["", " ", " ", "c"]), rng.choice([-2.0, -1.0, 1.0]), rng.random())
        for _ in range(n_rows)
    ]
    return [
        (kind, x, noise, "blank" if kind == "" else "low" if x < 0 else "high")
        for kind, x, noise in points
    ]


@pytest.fixture(scope="module")
def training(table):
    return TrainingSet.prepare(
        table(CASES_SCHEMA, generate_separable_rows(1, 300)), SPEC, "outcome"
    )


@parametrize_estimators
def test_fit_on_multiple_partitions_predicts_separable_classes(
    table, monkeypatch, estimator
):
    monkeypatch.setattr(features, "MAX_ROWS_PER_TASK", 75)
    training_set = TrainingSet.prepare(
        table(CASES_SCHEMA, generate_separable_rows(1, 300)), SPEC, "outcome"
    )
    assert training_set.examples.select(F.spark_partition_id()).distinct().count() == 4
    assert (
        training_set.fit(estimator())
        .score(table(CASES_SCHEMA, generate_separable_rows(2, 100)))
        .where("predicted = outcome")
        .count()
        >= 98
    )


@parametrize_estimators
def test_predicts_separable_classes_before_and_after_save_load(
    spark, table, training, estimator, tmp_path
):
    classifier = training.fit(estimator())
    test_df = table(
        CASES_SCHEMA, [*generate_separable_rows(2, 100), ("unseen", 1.0, 0.5, "novel")]
    )
    scored_rows = classifier.score(test_df).collect()
    assert classifier.labels[0] == "low"
    assert sum(row.predicted == row.outcome for row in scored_rows) >= 98
    assert [row.outcome for row in scored_rows if row.label_index is None] == ["novel"]
    for row in scored_rows:
        assert len(row.probabilities) == 3 and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.predicted_index == row.probabilities.index(max(row.probabilities))
    classifier.save(spark, str(tmp_path))
    assert_rows(Classifier.load(spark, str(tmp_path)).score(test_df), scored_rows)


@parametrize_estimators
def test_single_training_class_is_always_predicted(table, estimator):
    df = table(CASES_SCHEMA, [("a", 1.0, 0.0, "only"), ("a", 2.0, 0.0, "only")])
    for labels, probabilities in (
        (None, [1.0]),
        (["only", "other"], [1.0, 0.0]),
        (["other", "only"], [0.0, 1.0]),
    ):
        scored_df = (
            TrainingSet.prepare(df, SPEC, "outcome", labels).fit(estimator()).score(df)
        )
        assert_rows(
            scored_df.select("predicted", "probabilities"),
            [("only", probabilities)] * 2,
        )


def test_supports_special_characters_in_column_names_and_non_string_types(table):
    df = table(
        "`T.kind` int, `Pago($)` int, label boolean",
        [(i % 2, i, i % 2 == 0) for i in range(21)],
    )
    spec = FeatureSpec(one_hot=["T.kind"], numeric=["Pago($)"])
    scored_df = TrainingSet.prepare(df, spec, "label").fit(random_forest()).score(df)
    assert_rows(
        scored_df.select("label", "predicted", "label_index").distinct(),
        [(True, "true", 0), (False, "false", 1)],
    )


def test_empty_training_set_predicts_null_and_preserves_rows(table):
    classifier = TrainingSet.prepare(table(CASES_SCHEMA, []), SPEC, "outcome").fit(
        random_forest()
    )
    assert_rows(
        classifier.score(table(CASES_SCHEMA, generate_separable_rows(3, 1))).select(
            "predicted", "probabilities"
        ),
        [(None, [])],
    )


def test_features_too_wide_to_broadcast_require_cap(table, monkeypatch):
    monkeypatch.setattr(features, "MAX_BROADCAST_WIDTH", 4)
    df = table(CASES_SCHEMA, generate_separable_rows(1, 40))
    with pytest.raises(ValueError, match="cap"):
        TrainingSet.prepare(df, SPEC, "outcome")
    capped = TrainingSet.prepare(df, replace(SPEC, cap=2), "outcome")
    assert (capped.encoder.layout.width, len(capped.labels)) == (4, 3)


def test_binary_scoring_works_after_session_uses_observation(spark, table):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    df = table(CASES_SCHEMA, generate_separable_rows(1, 40)).repartition(2)
    classifier = TrainingSet.prepare(df, SPEC, "outcome", ["low", "high"]).fit(
        random_forest()
    )
    assert len(classifier.score(df).collect()) == 40


def test_noise_feature_has_lowest_importance_and_small_ablation_effect(table, training):
    forest = training.fit(random_forest())
    importance = impurity_importance(forest)
    assert (
        sum(importance.values()) == pytest.approx(1)
        and min(importance, key=importance.get) == "noise"
    )
    ablation_rows = feature_ablation(
        forest,
        table(CASES_SCHEMA, generate_separable_rows(1, 300)),
        table(CASES_SCHEMA, generate_separable_rows(2, 100)),
    ).collect()
    assert {row.feature: row.changed_share > 0.1 for row in ablation_rows} == {
        "kind": True,
        "x": True,
        "noise": False,
    }
    assert {row.feature: row.accuracy_drop > 0.1 for row in ablation_rows} == {
        "kind": True,
        "x": True,
        "noise": False,
    }


def test_coefficients_match_contingency_table_log_odds(table):
    df = table(
        "x int, outcome string",
        [(0, "no")] * 8 + [(0, "yes")] * 2 + [(1, "no")] * 3 + [(1, "yes")] * 6,
    )
    expected = [("intercept", math.log(2 / 8), None, 19), ("x", math.log(8), 8.0, 19)]
    assert_rows(logistic_coefficients(df, ["x"], "outcome", ("no", "yes")), expected)
    single_class_df = logistic_coefficients(
        df.where("outcome = 'no'"), ["x"], "outcome", ("no", "yes")
    )
    assert_rows(single_class_df, [("intercept", None, None, 11), ("x", None, None, 11)])


@pytest.mark.parametrize("second", ["x", "1", "0", "int(outcome = 'yes')"])
def test_coefficients_handle_collinearity_and_perfect_separation(table, second):
    df = table(
        "x int, outcome string", [(i % 5, "yes" if i % 3 else "no") for i in range(30)]
    )
    report_df = logistic_coefficients(
        df.withColumn("y", F.expr(second)), ["x", "y"], "outcome", ("no", "yes")
    )
    assert report_df.count() == 3
