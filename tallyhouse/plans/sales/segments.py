"""K-means segmentation of sales lines and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.centres import Centres, assign_nearest, refine_centres
from tallyhouse.operators.features import FeatureSpec, standardize
from tallyhouse.operators.profiling import unpivot_columns
from tallyhouse.operators.segmentation import (
    FIVE_SEGMENTS,
    KMeansSettings,
    SegmentationTrainingSet,
    fit_centres,
)
from tallyhouse.operators.silhouette import grouping_silhouette
from tallyhouse.operators.splitting import BY_KEY, SplitStrategy, sides
from tallyhouse.plans.sales.features import (
    FEATURE_CATEGORIES,
    LINE_FEATURES,
    split_lines,
)
from tallyhouse.plans.sales.ledger import (
    MEASURES,
    read_clean_lines,
    run_ledger_cleaning,
)
from tallyhouse.plans.sales.profile import client_purchase_profile
from tallyhouse.sources.delimited import COMMA, Dialect
from tallyhouse.sources.scratch import checkpoint, materialize

# (pairs, boxes, payment) for five typical sales, from a single cheap pair to a wholesale order.
INITIAL_CENTROIDS = (
    (1, 0.1, 20),
    (2, 0.2, 100),
    (6, 0.5, 300),
    (24, 2, 1000),
    (60, 5, 3000),
)

DESCRIPTIVE_CATEGORIES = ("material", "color", "item", "marca", "almacen")
BASELINE_GROUPINGS = ("almacen", "marca", "item", "material")
CLIENT_MEASURES = ("line_count", "receipt_count", "total_pairs", "total_payment")


def segment_lines(
    lines_df: DataFrame,
    spec: FeatureSpec,
    settings: KMeansSettings,
    split: SplitStrategy = BY_KEY,
) -> DataFrame:
    """Split clean lines, fit encoders and k-means on the training set, then predict and evaluate on the test set."""
    train_df, test_df = sides(split_lines(lines_df, split))
    return (
        SegmentationTrainingSet.prepare(train_df, spec)
        .fit(settings)
        .assign_and_rate(test_df, ["line_id"])
    )


def run_ledger_segmentation(
    spark: SparkSession,
    ledger_file: str,
    output_dir: str,
    dialect: Dialect = COMMA,
    settings: KMeansSettings = FIVE_SEGMENTS,
    split: SplitStrategy = BY_KEY,
) -> DataFrame:
    """Clean and cluster the sales file, returning each test line's segment and the overall silhouette score."""
    lines_df = run_ledger_cleaning(spark, ledger_file, output_dir, dialect).lines
    return segment_lines(lines_df, LINE_FEATURES, settings, split)


def ledger_capped_segmentation(
    spark: SparkSession,
    data_dir: str,
    cap: int = 100,
    settings: KMeansSettings = FIVE_SEGMENTS,
) -> DataFrame:
    """Cluster sales lines using feature vectors of bounded size, then predict and evaluate on the test set.

    Each categorical feature, including the client, is one-hot encoded on its ``cap`` most frequent values.
    Without the client's ordinal code, which dominates the distances, segments reflect products and payments.
    """
    spec = FeatureSpec(one_hot=FEATURE_CATEGORIES, numeric=MEASURES, cap=cap)
    return segment_lines(materialize(read_clean_lines(spark, data_dir)), spec, settings)


def ledger_segment_profiles(
    spark: SparkSession, data_dir: str, settings: KMeansSettings = FIVE_SEGMENTS
) -> DataFrame:
    """Aggregate each segment's line count and payments by material, colour, item, brand and warehouse."""
    lines_df = materialize(split_lines(read_clean_lines(spark, data_dir)))
    train_df, _ = sides(lines_df)
    segmented_df = (
        SegmentationTrainingSet.prepare(train_df, LINE_FEATURES)
        .fit(settings)
        .assign(lines_df)
    )
    segment_aggs_sql = ", ".join(
        f"""struct({segment} AS segment, count_if(segment = {segment}) AS line_count,
                   sum(if(segment = {segment}, double(pago), 0)) AS total_payment)"""
        for segment in range(settings.k)
    )
    return (
        unpivot_columns(
            segmented_df, DESCRIPTIVE_CATEGORIES, "category", keep=["segment", "pago"]
        )
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("category_lines"),
            F.expr(f"array({segment_aggs_sql}) AS cells"),
        )
        .select("*", F.inline("cells"))
        .select(
            "segment",
            "column_name",
            "category",
            "line_count",
            "total_payment",
            "category_lines",
        )
    )


def ledger_kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    initial_centroids: Centres = INITIAL_CENTROIDS,
    iterations: int = 20,
) -> DataFrame:
    """Warm-start k-means from the given centroids so that segment IDs stay consistent across runs."""
    centroids_df = refine_centres(
        read_clean_lines(spark, data_dir), MEASURES, initial_centroids, iterations
    )
    return centroids_df.withColumnRenamed("row_count", "line_count")


def ledger_grouping_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for warehouse, brand, item and material groupings as a segmentation baseline."""
    scores_df = grouping_silhouette(
        read_clean_lines(spark, data_dir), BASELINE_GROUPINGS, MEASURES
    )
    return scores_df.withColumnRenamed("row_count", "line_count")


def client_segments(
    spark: SparkSession, data_dir: str, settings: KMeansSettings = FIVE_SEGMENTS
) -> DataFrame:
    """Cluster clients by purchase frequency and volume.

    Measures are log-transformed and standardised so the walk-in client, an outlier, does not dominate the scale.
    """
    log_exprs = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in CLIENT_MEASURES
    }
    feature_cols = list(log_exprs)
    profiles_df = checkpoint(
        client_purchase_profile(spark, data_dir).select("cliente", *CLIENT_MEASURES)
    )
    scaled_df = standardize(profiles_df.withColumns(log_exprs), feature_cols)
    segmented_df = assign_nearest(
        scaled_df, feature_cols, fit_centres(scaled_df, feature_cols, settings)
    )
    return segmented_df.select("cliente", "line_count", "total_payment", "segment")
