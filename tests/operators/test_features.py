import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tallyhouse.operators import features
from tallyhouse.operators.features import (
    OneHotBlock,
    FeatureEncoder,
    FeatureSpec,
    VectorLayout,
    repartition_for_training,
    standardize,
)
from tests.comparing import assert_rows

SALES_SCHEMA = "id int, product string, client string, pairs float"
SPEC = FeatureSpec(one_hot=["product"], ordinal=["client"], numeric=["pairs"])


def encode_vectors(encoder, df):
    return encoder.layout.with_vector(encoder.encode(df)).select(
        "id", vector_to_array("features")
    )


@pytest.mark.parametrize("products", [4, 300])
def test_vectors_match_mllib_pipeline(table, products):
    sales = [(i, f"p{i % products}", f"c{i % 23}", i % 3) for i in range(330)]
    train_df = table(SALES_SCHEMA, sales)
    df = train_df.union(table(SALES_SCHEMA, [(-1, "unseen", "unseen", 0.5)]))
    stages = [
        StringIndexer(
            inputCols=["product", "client"],
            outputCols=["product_no", "client_no"],
            handleInvalid="keep",
        ),
        StringIndexer(
            inputCol="client_no", outputCol="client_code", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="product_no", outputCol="product_block"),
        VectorAssembler(
            inputCols=["product_block", "client_code", "pairs"], outputCol="features"
        ),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(train_df)
        .transform(df)
        .select("id", vector_to_array("features"))
    )
    assert_rows(
        encode_vectors(FeatureEncoder.fit(train_df, SPEC), df), expected_df.collect()
    )


def test_sparse_representation_contains_only_non_zero_entries(table):
    train_df = table(
        SALES_SCHEMA, [(1, "", "x", 2.0), (2, "", "x", 0.0), (3, "b", "y", -1.0)]
    )
    encoder = FeatureEncoder.fit(train_df, SPEC)
    encoded_df = encoder.encode(
        train_df.union(table(SALES_SCHEMA, [(4, "new", "x", 0.0)]))
    )
    expected = [
        (1, [0, 3], [1.0, 2.0]),
        (2, [0], [1.0]),
        (3, [1, 2, 3], [1.0, 1.0, -1.0]),
        (4, [], []),
    ]
    assert_rows(encoded_df.select("id", *encoder.layout.sparse()), expected)


def test_sparse_vector_preserves_full_precision(table):
    layout = VectorLayout([OneHotBlock("place", 1000)], ["x", "y"])
    df = table(
        "place bigint, x double, y double", [(7, 0.1 + 0.2, -1e-300), (1000, 0.0, -0.0)]
    )
    expected = {
        7: SparseVector(1002, [7, 1000, 1001], [1.0, 0.1 + 0.2, -1e-300]),
        1000: SparseVector(1002, [], []),
    }
    assert (
        dict(layout.with_vector(df).select("place", "features").collect()) == expected
    )


@pytest.mark.parametrize(
    "width", [features.MAX_DENSE_WIDTH, features.MAX_DENSE_WIDTH + 1]
)
def test_dense_and_sparse_vectors_support_streaming(spark, width):
    stream_df = spark.readStream.format("rate").load()
    assert (
        VectorLayout([OneHotBlock("value", width)], [])
        .with_vector(stream_df)
        .isStreaming
    )


def test_cap_treats_rare_categories_as_unseen(table):
    df = table(
        SALES_SCHEMA, [(1, "a", "x", 1.0), (2, "a", "x", 2.0), (3, "b", "x", 3.0)]
    )
    encoder = FeatureEncoder.fit(
        df, FeatureSpec(one_hot=["product"], numeric=["pairs"], cap=1)
    )
    assert_rows(
        encode_vectors(encoder, df), [(1, [1.0, 1.0]), (2, [1.0, 2.0]), (3, [0.0, 3.0])]
    )


def test_encoder_produces_same_vectors_after_save_load(spark, table, tmp_path):
    df = table(SALES_SCHEMA, [(i, f"p{i % 3}", f"c{i}", 1.0) for i in range(15)])
    encoder = FeatureEncoder.fit(df.where("id > 1"), SPEC)
    encoder.save(str(tmp_path))
    assert_rows(
        encode_vectors(FeatureEncoder.load(spark, str(tmp_path)), df),
        encode_vectors(encoder, df).collect(),
    )


def test_duplicate_rows_are_distributed_across_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_ROWS_PER_TASK", 100)
    repartitioned_df = repartition_for_training(
        spark.range(1200).selectExpr("int(id < 0) AS same"), 1200
    )
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 12 and max(partition_sizes) < 150


def test_standardize_zeroes_constant_column(table):
    df = table("x int, same double", [(1, 0.1), (2, 0.1), (3, 0.1)])
    assert_rows(standardize(df, ["x", "same"]), [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)])
    assert_rows(standardize(df.limit(1), ["x", "same"]), [(0.0, 0.0)])
