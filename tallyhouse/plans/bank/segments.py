"""K-means segmentation of non-borrower accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.centres import assign_nearest
from tallyhouse.operators.features import standardize
from tallyhouse.operators.segmentation import (
    FIVE_SEGMENTS,
    KMeansSettings,
    SegmentationTrainingSet,
    fit_centres,
)
from tallyhouse.operators.splitting import BY_KEY, SplitStrategy, sides
from tallyhouse.plans.bank.features import ACCOUNT_FEATURES, prepare_modelling_data
from tallyhouse.plans.bank.profile import MEASURES, is_borrower
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import create_small_dataframe

SEGMENT_MEAN_COLUMNS = {
    "mean_account_number": "account_number",
    "mean_transactions": "transaction_count",
    "mean_amount": "total_amount",
    "mean_salary": "average_salary",
    "mean_inhabitants": "inhabitants",
}


def _read_non_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_modelling_data(spark, data_dir).where(~is_borrower())


def segment_non_borrowers(
    train_df: DataFrame, test_df: DataFrame, settings: KMeansSettings = FIVE_SEGMENTS
) -> DataFrame:
    """Fit k-means on the training non-borrowers, then assign test non-borrowers to segments and evaluate the result."""
    segmenter = SegmentationTrainingSet.prepare(
        train_df.where(~is_borrower()), ACCOUNT_FEATURES
    ).fit(settings)
    return segmenter.assign_and_rate(test_df.where(~is_borrower()), ["account_id"])


def non_borrower_segmentation(
    spark: SparkSession,
    data_dir: str,
    settings: KMeansSettings = FIVE_SEGMENTS,
    split: SplitStrategy = BY_KEY,
) -> DataFrame:
    """Return each test non-borrower's segment, with the overall silhouette score.

    The features are unscaled, so total transaction amount and district population dominate the clustering.
    """
    return segment_non_borrowers(
        *sides(prepare_modelling_data(spark, data_dir, split)), settings
    )


def non_borrower_segment_profiles(
    spark: SparkSession, data_dir: str, settings: KMeansSettings = FIVE_SEGMENTS
) -> DataFrame:
    """Summarise all non-borrowers by segment: size and mean activity, amount, district salary and population."""
    df = _read_non_borrowers(spark, data_dir)
    train_df, _ = sides(df)
    assigned_df = (
        SegmentationTrainingSet.prepare(train_df, ACCOUNT_FEATURES)
        .fit(settings)
        .assign(df)
    )
    summaries = (
        assigned_df.groupBy("segment")
        .agg(F.count("*"), *map(F.avg, SEGMENT_MEAN_COLUMNS.values()))
        .collect()
    )
    segment_stats = {segment: values for segment, *values in summaries}
    total_accounts = sum(values[0] for values in segment_stats.values())
    empty_stats = [0, *[None] * len(SEGMENT_MEAN_COLUMNS)]
    report_rows = [
        (segment, *segment_stats.get(segment, empty_stats), total_accounts)
        for segment in range(settings.k)
    ]
    means_schema = ", ".join(f"{name} double" for name in SEGMENT_MEAN_COLUMNS)
    return create_small_dataframe(
        spark,
        report_rows,
        f"segment int, account_count long, {means_schema}, all_accounts long",
    )


def non_borrower_standardized_segments(
    spark: SparkSession, data_dir: str, settings: KMeansSettings = FIVE_SEGMENTS
) -> DataFrame:
    """Segment all non-borrowers on standardised measures, so that no feature dominates because of its scale."""
    scaled_df = standardize(_read_non_borrowers(spark, data_dir), MEASURES)
    assigned_df = assign_nearest(
        scaled_df, MEASURES, fit_centres(scaled_df, MEASURES, settings)
    )
    return assigned_df.select("account_id", "segment", "squared_distance")


def segment_count_sweep(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Fit k-means on non-borrowers for each k in ``counts`` and flag the k with the best test silhouette score."""
    train_df, test_df = sides(_read_non_borrowers(spark, data_dir))
    training_set = SegmentationTrainingSet.prepare(train_df, ACCOUNT_FEATURES)

    def evaluate_k(k: int) -> tuple[int, float, float | None]:
        segmenter = training_set.fit(KMeansSettings(k=k))
        return (
            k,
            segmenter.cost(train_df),
            segmenter.silhouette(segmenter.assign(test_df)),
        )

    evaluations = run_concurrently(spark, evaluate_k, counts)
    _, best_k = min(
        (
            (-silhouette, k)
            for k, _, silhouette in evaluations
            if silhouette is not None
        ),
        default=(None, None),
    )
    dataset_stats = (training_set.row_count, test_df.count(), training_set.total_cost())
    report_rows = [
        (k, *dataset_stats, cost, silhouette, k == best_k)
        for k, cost, silhouette in evaluations
    ]
    metrics_schema = "total_cost double, cost double, silhouette double"
    return create_small_dataframe(
        spark,
        report_rows,
        f"k int, training_rows long, test_rows long, {metrics_schema}, best boolean",
    )
