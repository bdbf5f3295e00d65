"""The CLI's Spark session, plus helpers to clone sessions, ship code to executors and run jobs concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this project's jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_cloned_session(df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to a clone of its session with the same configuration, tables and listeners.

    Observe metrics only on DataFrames returned by this function. Spark 4.1 cannot serialise a session that has
    observed a metric, which would break the caller's binary MLlib classifiers for the rest of that session.
    """
    spark = df.sparkSession
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(
            spark._jsparkSession.cloneSession(), df._jdf.logicalPlan()
        ),
        spark,
    )


def register_pickle_by_value(module_name: str) -> None:
    """Register a module or package for pickling by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Iterative model fits leave the cluster idle between iterations, so running several at once improves
    utilisation. The threads inherit the caller's job group, so cancelling the group cancels all their jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
