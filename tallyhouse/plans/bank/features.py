"""The train/test split, labels and feature vectors shared by the account models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.vectors import one_hot
from tallyhouse.operators.categories import count_categories_by_split, index_categories
from tallyhouse.operators.features import FeatureEncoder, FeatureSpec
from tallyhouse.operators.ranking import top_rows
from tallyhouse.operators.splitting import BY_KEY, SplitStrategy, hash_bucket, sides
from tallyhouse.plans.bank.profile import (
    MEASURES,
    PROFILE_KEY,
    RELIABILITY_LABELS,
    account_model_input,
)
from tallyhouse.sources.scratch import checkpoint

ACCOUNT_CATEGORIES = ("usage", "region")

# The account number is an uninformative feature; reliability_feature_importance shows its effect on a model.
ACCOUNT_FEATURES = FeatureSpec(
    one_hot=ACCOUNT_CATEGORIES, numeric=("account_number", *MEASURES)
)


def split_accounts(model_input: DataFrame, split: SplitStrategy = BY_KEY) -> DataFrame:
    """Add the ``side`` column. Defaults to a 70/30 split that keeps all rows of an account together."""
    return split.apply(model_input, "account_id")


def prepare_modelling_data(
    spark: SparkSession, data_dir: str, split: SplitStrategy = BY_KEY
) -> DataFrame:
    """Split and checkpoint the model input so that later passes do not rescan the transactions."""
    return checkpoint(split_accounts(account_model_input(spark, data_dir), split))


def account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model input row's hash bucket and 70/30 split assignment, deterministic across runs and clusters."""
    df = split_accounts(account_model_input(spark, data_dir))
    return df.select(*PROFILE_KEY, hash_bucket("account_id").alias("bucket"), "side")


def reliability_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index reliability labels by training frequency: 0 for the most frequent, null if unseen in training."""
    label_counts = count_categories_by_split(
        split_accounts(account_model_input(spark, data_dir)), ["reliability"]
    )
    max_labels = len(RELIABILITY_LABELS) + 1
    return top_rows(
        label_counts, [F.desc("training_rows"), "category"], max_labels
    ).selectExpr(
        "category AS reliability",
        "training_rows",
        "test_rows",
        "if(training_rows > 0, place - 1, NULL) AS label_index",
    )


def account_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode usage and region. The least frequent category is encoded as all zeros."""
    df = checkpoint(
        account_model_input(spark, data_dir).select(*PROFILE_KEY, *ACCOUNT_CATEGORIES)
    )
    categories = index_categories(df, ACCOUNT_CATEGORIES)
    encoded_cols = []
    for name in ACCOUNT_CATEGORIES:
        vector = one_hot(f"{name}_index", max(categories.sizes[name] - 1, 0))
        encoded_cols += [
            F.col(f"{name}_index").cast("int"),
            vector.alias(f"{name}_vector"),
        ]
    return categories.encode(df, ACCOUNT_CATEGORIES).select(*PROFILE_KEY, *encoded_cols)


def account_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors from one-hot usage and region (fitted on training data) and nine unscaled numerics."""
    df = prepare_modelling_data(spark, data_dir)
    training, _ = sides(df)
    encoder = FeatureEncoder.fit(training, ACCOUNT_FEATURES)
    return encoder.encode(df).select(
        *PROFILE_KEY, "side", encoder.layout.dense().alias("features")
    )
