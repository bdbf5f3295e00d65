"""Train/test splitting and categorical encoding for sales lines, including high-cardinality columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.categories import (
    CategoryTable,
    count_categories_by_split,
    index_categories,
    count_unseen_categories,
)
from tallyhouse.operators.features import FeatureEncoder, FeatureSpec
from tallyhouse.operators.splitting import BY_KEY, SplitStrategy, sides, split_at_random
from tallyhouse.plans.sales.ledger import MEASURES, read_clean_lines
from tallyhouse.plans.sales.profile import HIGH_CARDINALITY_CATEGORIES
from tallyhouse.sources.scratch import checkpoint

LINE_FEATURES = FeatureSpec(
    one_hot=("codigo", "material", "color", "item", "boleta", "marca"),
    ordinal=("cliente",),
    numeric=MEASURES,
    growing="boleta",
)
FEATURE_CATEGORIES = (*LINE_FEATURES.one_hot, *LINE_FEATURES.ordinal)


def split_lines(lines_df: DataFrame, split: SplitStrategy = BY_KEY) -> DataFrame:
    """Add the train/test ``side`` column. Defaults to a 70/30 split on ``line_id``."""
    return split.apply(lines_df, "line_id")


def ledger_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a seeded random 70/30 split to the clean lines. No split key is required."""
    return split_at_random(read_clean_lines(spark, data_dir).select("line_id"))


def ledger_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test lines with categories absent from the training set, without fitting a model."""
    report_df = count_unseen_categories(
        split_lines(read_clean_lines(spark, data_dir)), FEATURE_CATEGORIES
    )
    return report_df.withColumnsRenamed(
        {"test_rows": "test_lines", "unseen_rows": "unseen_lines"}
    )


def ledger_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the seven categorical features by descending frequency in the training set."""
    train_df, _ = sides(split_lines(read_clean_lines(spark, data_dir)))
    return (
        CategoryTable.fit(train_df, FEATURE_CATEGORIES)
        .table()
        .withColumnRenamed("row_count", "training_count")
    )


def client_ordinal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's frequency index and the ordinal code used in the feature vector.

    For clients absent from the training set, both values equal the number of training clients.
    """
    counts_df = checkpoint(
        count_categories_by_split(
            split_lines(read_clean_lines(spark, data_dir)), ["cliente"]
        )
    )
    train_counts_df = counts_df.where("training_rows > 0").selectExpr(
        "column_name", "category", "training_rows AS row_count"
    )
    codes = CategoryTable.from_counts(train_counts_df, ["cliente"]).ordinal_codes(
        "cliente"
    )
    seen_df = codes.table().select(
        "category", "row_count", "frequency_index", "category_index"
    )
    unseen_index = F.lit(codes.sizes["cliente"])
    unseen_df = counts_df.where("training_rows = 0").select(
        "category", "training_rows", unseen_index, unseen_index
    )
    return seen_df.union(unseen_df).toDF(
        "cliente", "training_count", "client_index", "client_code"
    )


def ledger_capped_encoding(
    spark: SparkSession, data_dir: str, cap: int = 100
) -> DataFrame:
    """Encode products, receipts and clients using their ``cap`` most frequent values to bound dimensionality.

    No rows are dropped. Rare and unseen values map to an index equal to the number of retained categories.
    """
    lines_df = split_lines(read_clean_lines(spark, data_dir))
    train_df, _ = sides(lines_df)
    encoded_df = index_categories(train_df, HIGH_CARDINALITY_CATEGORIES, cap).encode(
        lines_df, HIGH_CARDINALITY_CATEGORIES
    )
    return encoded_df.select(
        "line_id",
        "side",
        *(F.col(f"{name}_index").cast("int") for name in HIGH_CARDINALITY_CATEGORIES),
    )


def ledger_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse, high-dimensional vector per line: six one-hot blocks, the client code and three measures."""
    lines_df = split_lines(read_clean_lines(spark, data_dir))
    train_df, _ = sides(lines_df)
    encoder = FeatureEncoder.fit(train_df, LINE_FEATURES)
    vector_size = F.lit(encoder.layout.width).cast("bigint").alias("width")
    return encoder.encode(lines_df).select(
        "line_id", "side", vector_size, *encoder.layout.sparse()
    )
