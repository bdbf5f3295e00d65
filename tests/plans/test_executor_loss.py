"""Test that job results are unchanged when cached blocks and shuffle output are lost between actions."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.operators import lookup
from tests.comparing import assert_matches_sql
from tests.plans.test_reports_match_sql import REPORTS_WITH_SQL


def simulate_executor_loss(spark) -> None:
    """Remove all cached blocks and unregister shuffle output, as Spark does when an executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    block_manager = spark_env.blockManager()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )


@pytest.mark.parametrize(
    "name",
    [
        "standing_orders_sorted",
        "churn_measure_auc",
        "churn_roc_curve",
        "ledger_feature_vectors",
        "ledger_kmeans_warm_start",
        "account_profile_merge",
    ],
)
def test_results_are_unchanged_by_executor_loss_after_each_action(
    spark, rough_dir, as_if_large, monkeypatch, name
):
    def with_executor_loss(action):
        def wrapper(df):
            result = action(df)
            simulate_executor_loss(spark)
            return result

        return wrapper

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr(DataFrame, "collect", with_executor_loss(DataFrame.collect))
    monkeypatch.setattr(DataFrame, "count", with_executor_loss(DataFrame.count))
    report, sql = REPORTS_WITH_SQL[name]
    result_df = report(spark, rough_dir)
    for _ in range(2):
        assert_matches_sql(result_df, sql, rough_dir)
