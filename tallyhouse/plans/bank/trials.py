"""Evaluation of the bank models on random splits, to measure how much splitting by account affects their metrics."""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.profiling import union_all
from tallyhouse.operators.segmentation import SegmentationTrainingSet
from tallyhouse.operators.splitting import (
    SPLIT_SEED,
    TRAINING_PERCENT,
    SplitStrategy,
    sides,
)
from tallyhouse.plans.bank.features import ACCOUNT_FEATURES
from tallyhouse.plans.bank.profile import PROFILE_KEY, account_model_input, is_borrower
from tallyhouse.plans.bank.reliability import evaluate_both_models
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint


def _build_model_report(
    model: str, train_df: DataFrame, predictions_df: DataFrame, metric: float | None
) -> DataFrame:
    combined_df = union_all(
        [
            train_df.select(*PROFILE_KEY, "side"),
            predictions_df.select(*PROFILE_KEY, "side", "prediction"),
        ]
    )
    return combined_df.select(
        F.lit(model).alias("model"), "*", F.lit(metric).cast("double").alias("metric")
    )


def random_split_models(
    spark: SparkSession,
    data_dir: str,
    training_percent: float = TRAINING_PERCENT,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Fit and evaluate both reliability classifiers and the non-borrower segmentation on seeded random splits.

    Return one row per model and account row, with its ``side``, its ``prediction`` (evaluable test rows only)
    and the model's AUC or silhouette score as ``metric``. The classifiers share a split; segmentation uses its own.
    """
    df = checkpoint(account_model_input(spark, data_dir))
    split = SplitStrategy(training_percent, seed, at_random=True)

    def run_classification() -> DataFrame:
        train_df, test_df = sides(checkpoint(split.apply(df, "account_id")))
        prediction = F.when(F.isnotnull("label_index"), F.col("predicted_index"))
        return union_all(
            _build_model_report(
                model,
                train_df,
                scored_df.withColumn("prediction", prediction),
                confusion.class_number_auc(),
            )
            for model, _, scored_df, confusion in evaluate_both_models(
                train_df, test_df
            )
        )

    def run_segmentation() -> DataFrame:
        train_df, test_df = sides(
            checkpoint(split.apply(df.where(~is_borrower()), "account_id"))
        )
        segmenter = SegmentationTrainingSet.prepare(train_df, ACCOUNT_FEATURES).fit()
        assigned_df = segmenter.assign(test_df).withColumn(
            "prediction", F.col("segment")
        )
        return _build_model_report(
            "segments", train_df, assigned_df, segmenter.silhouette(assigned_df)
        )

    return union_all(
        run_concurrently(spark, call, [run_classification, run_segmentation])
    )
