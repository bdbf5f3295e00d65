from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import lookup
from tallyhouse.operators.lookup import salted_left_join
from tallyhouse.plans.bank import account_profile_wide
from tallyhouse.plans.bank.sql import ACCOUNT_PROFILE_WIDE
from tests.comparing import assert_matches_sql, assert_rows, get_physical_plan


def test_salted_join_matches_left_join_and_avoids_skew_without_aqe_skew_join(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    skewed_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "string(id) AS name")
    joined_df = salted_left_join(skewed_df, lookup_df, "key", row_id="id")
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", "left").collect())
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined_df.select(
            F.spark_partition_id(), "name"
        ).collect()
    )
    assert max(partition_sizes.values()) < 1.2 * 6000 / 8


@pytest.mark.parametrize(
    ("budget", "broadcast"), [(lookup.BROADCAST_BYTES, True), (100, False)]
)
def test_dimension_is_broadcast_only_within_size_threshold(
    spark, rough_dir, as_if_large, monkeypatch, budget, broadcast
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", budget)
    profile_df = account_profile_wide(spark, rough_dir)
    plan = get_physical_plan(profile_df)
    assert ("BroadcastHashJoin" in plan, "_salt" in plan) == (broadcast, not broadcast)
    assert_matches_sql(profile_df, ACCOUNT_PROFILE_WIDE, rough_dir)
