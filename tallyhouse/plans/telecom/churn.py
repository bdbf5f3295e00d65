"""Churn prediction: univariate analysis, an interpretable logistic regression and two classifiers."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of
from tallyhouse.functions.parsing import is_finite
from tallyhouse.functions.recoding import index_in
from tallyhouse.operators.classification import ESTIMATORS, TrainingSet
from tallyhouse.operators.cleaning import drop_incomplete
from tallyhouse.operators.correlation import pairwise_correlations
from tallyhouse.operators.explanation import logistic_coefficients
from tallyhouse.operators.features import FeatureSpec
from tallyhouse.operators.metrics import area_under_roc, roc_curve, with_auc
from tallyhouse.operators.profiling import unpivot_columns, union_all
from tallyhouse.operators.splitting import sides, split_by_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import USAGE_MEASURES, create_key_dataframe, read_table

log = logging.getLogger(__name__)

CHURN_LABELS = ("no", "yes")
_FLOAT_MAX = 3.4028235e38

CHURN_FEATURES = FeatureSpec(
    one_hot=("state", "international_plan", "voice_mail_plan"), numeric=USAGE_MEASURES
)

# Charges are excluded: they are nearly collinear with minutes, so the coefficients would not be identifiable.
ODDS_RATIO_FEATURES = (
    "international_plan",
    "total_day_minutes",
    "total_eve_minutes",
    "total_night_minutes",
    "total_intl_minutes",
    "number_customer_service_calls",
)


def _read_labelled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_usage").where(
        F.col("churn").isin(*CHURN_LABELS)
    )


def _is_churned() -> Column:
    return F.col("churn") == "yes"


def churn_measure_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each usage measure as a univariate churn predictor."""
    scores_df = unpivot_columns(
        _read_labelled_usage(spark, data_dir),
        USAGE_MEASURES,
        "score",
        "float",
        keep=["churn"],
    )
    auc_df = area_under_roc(
        scores_df, _is_churned(), "score", by=["column_name"]
    ).withColumnRenamed("column_name", "measure")
    # Safe to broadcast: there is only one row per measure.
    all_measures_df = create_key_dataframe(spark, "measure", USAGE_MEASURES).join(
        F.broadcast(auc_df), "measure", "left"
    )
    return all_measures_df.fillna(0, ["positives", "negatives"])


def churn_roc_curve(
    spark: SparkSession,
    data_dir: str,
    score_col: str = "total_day_minutes",
    steps: int = 100,
) -> DataFrame:
    """Compute the ROC curve of a churn score (daytime minutes by default) to choose a retention call threshold."""
    return roc_curve(
        _read_labelled_usage(spark, data_dir), _is_churned(), score_col, steps
    )


def usage_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between usage measures to identify redundant features."""
    correlations_df = pairwise_correlations(
        read_table(spark, data_dir, "call_usage"), USAGE_MEASURES
    )
    return correlations_df.withColumnsRenamed(
        {"column_a": "measure_a", "column_b": "measure_b"}
    )


def churn_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression to estimate how minutes, service calls and the international plan affect churn odds."""
    usage_df = _read_labelled_usage(spark, data_dir).withColumn(
        "international_plan", index_in("international_plan", CHURN_LABELS)
    )
    return logistic_coefficients(
        usage_df.where(all_of(map(is_finite, ODDS_RATIO_FEATURES))),
        ODDS_RATIO_FEATURES,
        "churn",
        CHURN_LABELS,
    )


def churn_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-set churn probabilities and AUCs for logistic regression and random forest models.

    The models cannot be fitted on infinite values, so training rows containing them are dropped and the count
    is logged. Infinite values in the test set are clamped to the finite float range before scoring.
    """
    split_df = split_by_key(
        drop_incomplete(_read_labelled_usage(spark, data_dir)), "account"
    )
    train_df, test_df = sides(
        materialize(
            split_df.select("account", "side", "churn", *CHURN_FEATURES.columns)
        )
    )
    finite_train_df = train_df.where(all_of(map(is_finite, USAGE_MEASURES)))
    training_set = TrainingSet.prepare(
        finite_train_df, CHURN_FEATURES, "churn", CHURN_LABELS
    )
    dropped_count = train_df.count() - training_set.row_count
    log_level = logging.WARNING if dropped_count else logging.INFO
    log.log(
        log_level, "Left out %d training rows with an infinite measure.", dropped_count
    )
    clamp_exprs = {
        name: F.expr(f"least(greatest({name}, -{_FLOAT_MAX}), {_FLOAT_MAX})")
        for name in USAGE_MEASURES
    }

    def fit_and_evaluate(model_name: str) -> DataFrame:
        predictions_df = training_set.fit(ESTIMATORS[model_name]()).score(
            test_df.withColumns(clamp_exprs)
        )
        probability = F.get("probabilities", CHURN_LABELS.index("yes")).alias(
            "probability"
        )
        scores_df = predictions_df.select(
            F.lit(model_name).alias("model"),
            "account",
            _is_churned().alias("churned"),
            probability,
        )
        return with_auc(scores_df, "churned", "probability")

    return union_all(run_concurrently(spark, fit_and_evaluate, ESTIMATORS))
