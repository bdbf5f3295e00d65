import math

from tallyhouse.operators.splitting import sides, split_at_random, split_by_key
from tests.brute_force import hash_bucket
from tests.comparing import assert_rows


def test_split_by_key_is_independent_of_partitioning(table):
    keys = [*map(str, range(300)), "41 ", "", "café", "7", "7"]
    expected = [(key, "training" if hash_bucket(key) < 70 else "test") for key in keys]
    for num_partitions in (1, 6):
        assert_rows(
            split_by_key(
                table("key string", zip(keys)).repartition(num_partitions), "key"
            ),
            expected,
        )


def test_random_split_is_lossless_deterministic_and_splits_duplicates(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS content").repartition(5)
    training_df, test_df = sides(split_at_random(df))
    assert_rows(training_df.union(test_df).drop("side"), df.collect())
    assert_rows(split_at_random(df), training_df.union(test_df).collect())
    for condition, row_count in (("true", 9000), ("content = 0", 3000)):
        assert abs(
            training_df.where(condition).count() - 0.7 * row_count
        ) < 5 * math.sqrt(0.21 * row_count)
