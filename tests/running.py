"""Test helpers for overriding Spark settings and running small jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Disable automatic broadcast joins and shuffle partition coalescing so small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes a local-mode application has read from files so far."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def run_in_thread_pool(func: Callable, items: Iterable) -> dict[object, Future]:
    """Run ``func`` on all items concurrently and return completed futures. Errors are raised only by ``result()``."""
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(func, item) for item in items}
