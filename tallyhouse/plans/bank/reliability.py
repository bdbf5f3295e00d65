"""Loan reliability classification of accounts using logistic regression and a random forest.

Non-borrowers are treated as a regular class and are by far the majority. The ``auc`` in this
module uses the predicted class index as its score, so it measures how well a model separates
borrowers from non-borrowers. See ``risk`` for credit risk modelling.
"""

from __future__ import annotations

import logging
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.recoding import index_in
from tallyhouse.operators.categories import index_categories
from tallyhouse.operators.classification import ESTIMATORS, Classifier, TrainingSet
from tallyhouse.operators.explanation import feature_ablation, impurity_importance
from tallyhouse.operators.metrics import ConfusionMatrix, safe_ratio
from tallyhouse.operators.profiling import union_all
from tallyhouse.operators.splitting import (
    BY_KEY,
    SplitStrategy,
    hash_bucket,
    split_count_aggregates,
    sides,
)
from tallyhouse.plans.bank.features import (
    ACCOUNT_CATEGORIES,
    ACCOUNT_FEATURES,
    prepare_modelling_data,
)
from tallyhouse.plans.bank.profile import PROFILE_KEY, is_borrower
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)


class ModelEvaluation(NamedTuple):
    """A fitted model with its test set predictions and confusion matrix."""

    model: str
    classifier: Classifier
    scored: DataFrame
    confusion: ConfusionMatrix

    def predictions(self) -> DataFrame:
        """Return actual and predicted test classes with the model's ``auc``, excluding labels unseen in training."""
        auc = F.lit(self.confusion.class_number_auc()).cast("double")
        return self.scored.where(F.isnotnull("label_index")).select(
            F.lit(self.model).alias("model"),
            *PROFILE_KEY,
            "label_index",
            "predicted_index",
            auc.alias("auc"),
        )


def prepare_training(train_df: DataFrame) -> TrainingSet:
    """Fit the category and label indexes on the training data and encode it."""
    return TrainingSet.prepare(train_df, ACCOUNT_FEATURES, "reliability")


def evaluate_model(
    model: str, training_set: TrainingSet, test_df: DataFrame
) -> ModelEvaluation:
    """Fit the ``logistic`` or ``forest`` model and evaluate it on the test set."""
    classifier = training_set.fit(ESTIMATORS[model]())
    scored_df = classifier.score(test_df)
    confusion = ConfusionMatrix.of(scored_df)
    level = logging.WARNING if confusion.skipped else logging.INFO
    log.log(
        level,
        "%s: left out %d test rows whose label training lacks.",
        model,
        confusion.skipped,
    )
    return ModelEvaluation(model, classifier, scored_df, confusion)


def evaluate_both_models(
    train_df: DataFrame, test_df: DataFrame
) -> list[ModelEvaluation]:
    """Fit and evaluate both models concurrently, using the same encoded training set."""
    training_set = prepare_training(train_df)
    return run_concurrently(
        train_df.sparkSession,
        lambda model: evaluate_model(model, training_set, test_df),
        ESTIMATORS,
    )


def _score_test_set(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    train_df, test_df = sides(prepare_modelling_data(spark, data_dir))
    return prepare_training(train_df).fit(ESTIMATORS[model]()).score(test_df)


def reliability_classification(
    spark: SparkSession, data_dir: str, split: SplitStrategy = BY_KEY
) -> DataFrame:
    """Compare both models on one split, returning each test account's actual and predicted class and the AUC."""
    evaluations = evaluate_both_models(
        *sides(prepare_modelling_data(spark, data_dir, split))
    )
    return union_all(evaluation.predictions() for evaluation in evaluations)


def borrower_reliability_classification(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare both models on borrowers only, so that they must distinguish the four loan outcomes."""
    evaluations = evaluate_both_models(
        *sides(prepare_modelling_data(spark, data_dir).where(is_borrower()))
    )
    return union_all(evaluation.predictions() for evaluation in evaluations)


def reliability_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression class probabilities and predicted label for each test account."""
    return _score_test_set(spark, data_dir, "logistic").select(
        *PROFILE_KEY, "probabilities", "predicted"
    )


def reliability_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest class probabilities, predicted label and leaf per tree for each test account."""
    return _score_test_set(spark, data_dir, "forest").select(
        *PROFILE_KEY, "probabilities", "predicted", "leaves"
    )


def reliability_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix on the test set, including zero-count cells."""
    cells = [
        (
            model,
            actual,
            predicted,
            confusion.cells[row, column],
            confusion.actual_rows(row),
        )
        for model, classifier, _, confusion in evaluate_both_models(
            *sides(prepare_modelling_data(spark, data_dir))
        )
        for (row, actual), (column, predicted) in product(
            enumerate(classifier.labels), repeat=2
        )
    ]
    return create_small_dataframe(
        spark,
        cells,
        "model string, actual string, predicted string, row_count long, actual_rows long",
    )


def reliability_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test precision, recall and F1 per label, to expose rare classes that it always misses."""
    report_rows = []
    for model, classifier, _, confusion in evaluate_both_models(
        *sides(prepare_modelling_data(spark, data_dir))
    ):
        for label_index, label in enumerate(classifier.labels):
            actual = confusion.actual_rows(label_index)
            predicted = confusion.predicted_rows(label_index)
            true_positives = confusion.cells[label_index, label_index]
            metrics = (
                safe_ratio(true_positives, predicted),
                safe_ratio(true_positives, actual),
                safe_ratio(2 * true_positives, actual + predicted),
            )
            report_rows.append((model, label, actual, predicted, *metrics))
    counts_schema = (
        "model string, reliability string, actual_rows long, predicted_rows long"
    )
    return create_small_dataframe(
        spark,
        report_rows,
        f"{counts_schema}, precision double, recall double, f1 double",
    )


def reliability_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate both models, refitting every stage per fold, so model selection does not depend on one split.

    ``baseline`` is the accuracy of always predicting the training set's majority class.
    """
    df = prepare_modelling_data(spark, data_dir)
    fold_col = hash_bucket("account_id") % folds

    def evaluate_fold(fold: int) -> list[ModelEvaluation]:
        return evaluate_both_models(
            df.where(fold_col != fold), df.where(fold_col == fold)
        )

    total_count = df.count()
    report_rows = []
    for fold, evaluations in enumerate(
        run_concurrently(spark, evaluate_fold, range(folds))
    ):
        for model, _, _, confusion in evaluations:
            test_count = confusion.scored + confusion.skipped
            baseline = safe_ratio(confusion.actual_rows(0), test_count)
            accuracy = safe_ratio(confusion.correct, test_count)
            auc = confusion.class_number_auc()
            report_rows.append(
                (
                    model,
                    fold,
                    total_count - test_count,
                    test_count,
                    baseline,
                    accuracy,
                    auc,
                )
            )
    schema = "model string, fold int, training_rows long, test_rows long, baseline double, accuracy double, auc double"
    return create_small_dataframe(spark, report_rows, schema)


def reliability_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts the majority training class for each combination of usage and region."""
    df = prepare_modelling_data(spark, data_dir)
    train_df, _ = sides(df)
    labels = list(index_categories(train_df, ["reliability"]).counts("reliability"))
    indexed_df = df.withColumn("label_index", index_in("reliability", labels))
    counts_df = indexed_df.groupBy(*ACCOUNT_CATEGORIES, "label_index").agg(
        *split_count_aggregates()
    )
    majority_class = F.expr(
        "min(if(training_rows > 0, struct(-training_rows, label_index), NULL))"
    )
    prediction = F.zeroifnull(
        majority_class.over(Window.partitionBy(*ACCOUNT_CATEGORIES))["label_index"]
    )
    confusion = ConfusionMatrix.of(
        counts_df.withColumn("predicted_index", prediction), weight="test_rows"
    )
    accuracy = safe_ratio(confusion.correct, confusion.scored)
    metrics = (
        confusion.scored,
        confusion.skipped,
        accuracy,
        confusion.class_number_auc(),
    )
    return create_small_dataframe(
        spark,
        [metrics],
        "scored_rows long, skipped_rows long, accuracy double, auc double",
    )


def reliability_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest importance, to check whether the account number drives predictions.

    ``importance`` is a feature's share of the impurity decrease on the training set. Because this is biased
    towards high-cardinality columns, ``changed_share`` and ``accuracy_drop`` report the fraction of test
    predictions that change and the accuracy lost when the feature is ablated.
    """
    train_df, test_df = sides(prepare_modelling_data(spark, data_dir))
    forest = prepare_training(train_df).fit(ESTIMATORS["forest"]())
    ablation_metrics = {
        feature: metrics
        for feature, *metrics in feature_ablation(forest, train_df, test_df).collect()
    }
    ranked_features = sorted(
        impurity_importance(forest).items(), key=lambda entry: (-entry[1], entry[0])
    )
    report_rows = [
        (
            rank,
            feature,
            importance,
            *ablation_metrics.get(feature, (None, None)),
            feature == "account_number",
        )
        for rank, (feature, importance) in enumerate(ranked_features, start=1)
    ]
    metrics_schema = "importance double, changed_share double, accuracy_drop double"
    return create_small_dataframe(
        spark,
        report_rows,
        f"place int, feature string, {metrics_schema}, is_identifier boolean",
    )
