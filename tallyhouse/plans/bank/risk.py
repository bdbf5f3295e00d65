"""Loan default risk model, trained on borrowers and applied to non-borrowers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.classification import (
    Classifier,
    TrainingSet,
    logistic_regression,
)
from tallyhouse.operators.features import FeatureSpec
from tallyhouse.operators.metrics import with_auc
from tallyhouse.operators.splitting import sides
from tallyhouse.plans.bank.features import ACCOUNT_CATEGORIES, prepare_modelling_data
from tallyhouse.plans.bank.profile import (
    MEASURES,
    PROFILE_KEY,
    RELIABILITY_LABELS,
    is_borrower,
)
from tallyhouse.sources.files import generate_unique_path
from tallyhouse.sources.scratch import resolve_output_path
from tallyhouse.sources.stored import StoredTable

log = logging.getLogger(__name__)

RISKY_LABELS = (RELIABILITY_LABELS["B"], RELIABILITY_LABELS["D"])
RISK_FEATURES = FeatureSpec(one_hot=ACCOUNT_CATEGORIES, numeric=MEASURES)
RISK_THRESHOLD = 0.5


def split_borrowers(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test borrowers from an existing split, with a boolean ``risky`` label."""
    return sides(
        df.where(is_borrower()).withColumn(
            "risky", F.col("reliability").isin(*RISKY_LABELS)
        )
    )


def fit_risk_model(train_df: DataFrame) -> Classifier:
    """Fit a logistic regression model to predict ``risky``."""
    return TrainingSet.prepare(
        train_df, RISK_FEATURES, "risky", labels=("false", "true")
    ).fit(logistic_regression())


def with_risk(df: DataFrame, model: Classifier) -> DataFrame:
    """Add a ``risk`` column with the predicted probability of default."""
    return model.score(df).select(*df.columns, F.get("probabilities", 1).alias("risk"))


def score_prospects(df: DataFrame, model_dir: str) -> DataFrame:
    """Score non-borrowers with a saved risk model."""
    scored_df = with_risk(
        df.where(~is_borrower()), Classifier.load(df.sparkSession, model_dir)
    )
    return scored_df.select(
        "account_id",
        "region",
        "total_amount",
        "risk",
        (F.col("risk") > RISK_THRESHOLD).alias("flagged"),
    )


def borrower_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test borrower's probability of default, with the AUC of those probabilities."""
    train_df, test_df = split_borrowers(prepare_modelling_data(spark, data_dir))
    return with_auc(
        with_risk(test_df, fit_risk_model(train_df)).select(
            *PROFILE_KEY, "risky", "risk"
        ),
        "risky",
        "risk",
    )


def non_borrower_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every lending prospect with a saved risk model and persist the results.

    If ``model_dir`` is not provided, a new model is first fitted and saved under ``risk_models``.
    """
    df = prepare_modelling_data(spark, data_dir)
    if model_dir is None:
        train_df, _ = split_borrowers(df)
        model_dir = generate_unique_path(
            resolve_output_path(spark, output_dir, "risk_models"), "model"
        )
        fit_risk_model(train_df).save(spark, model_dir)
        log.info("Saved the risk model in %s.", model_dir)
    scores_table = StoredTable(
        spark, resolve_output_path(spark, output_dir, "prospect_scores")
    )
    return scores_table.replace(score_prospects(df, model_dir))
