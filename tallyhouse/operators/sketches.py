"""Approximate profiling in a single scan. Tasks shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, typed_literal, quoted
from tallyhouse.functions.parsing import is_finite
from tallyhouse.operators.profiling import aggregate_columns, union_all
from tallyhouse.sources.tables import create_key_dataframe

# Sketches are pre-merged in this many groups, so no single task merges a sketch from every input split.
MERGE_GROUPS = 256

# The count error of a frequent-items sketch tracking m values is at most this factor times rows / m.
_FREQUENT_ITEMS_ERROR = 3.5


def _merge_group() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS


def _sketch_columns(rows: DataFrame, columns: Sequence[str], sketch: str) -> DataFrame:
    aggregations = {"row_count": "count(*)", "sketch": sketch}
    return aggregate_columns(
        rows.withColumn("_group", _merge_group()), columns, aggregations, by=["_group"]
    )


def estimate_cardinality(
    rows: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return each column's exact ``row_count`` and approximate non-null distinct count (``category_estimate``).

    The HyperLogLog sketch has 2 ** ``precision`` registers; the default gives about 0.8% relative error.
    """
    sketches_df = _sketch_columns(
        rows,
        columns,
        f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {precision})",
    )
    return (
        union_all(
            [
                sketches_df,
                create_key_dataframe(rows.sparkSession, "column_name", columns),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("category_estimate"),
        )
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find non-null values of string columns that occur in at least ``share`` of the rows, with a ``count_estimate``.

    Every such value is returned, and none with a frequency below ``share - error``. Estimates are off
    by less than ``error`` times the exact ``row_count``. These bounds hold for any input.
    """
    if not 0 < error < share:
        raise ValueError("The error must be positive and smaller than the share.")
    items_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / error)
    max_results = math.ceil(1 / (share - error))
    sketches_df = _sketch_columns(
        rows,
        columns,
        f"approx_top_k_accumulate({{0}}, {max(items_tracked, max_results)})",
    )
    return (
        sketches_df.groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr("approx_top_k_combine(sketch) AS sketch"),
        )
        .selectExpr(
            "column_name",
            "row_count",
            f"inline(approx_top_k_estimate(sketch, {max_results}))",
        )
        .where(
            F.isnotnull("item")
            & (F.col("count") >= F.col("row_count") * (share - error / 2))
        )
        .selectExpr(
            "column_name", "item AS category", "count AS count_estimate", "row_count"
        )
    )


def _quantile_summaries(
    values_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: list[float],
    error: float,
) -> DataFrame:
    """Compute each group's ``value_count`` and approximate quantiles (``_marks``) at the given probabilities."""
    quantiles = F.percentile_approx(
        "_value", typed_literal(probabilities, "array<double>"), math.ceil(10 / error)
    )
    return values_df.groupBy(*group_cols).agg(
        F.count("_value").alias("value_count"), quantiles.alias("_marks")
    )


def _two_stage_quantile_summaries(
    values_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: list[float],
    error: float,
) -> DataFrame:
    """Compute quantile summaries in two stages, so no task merges a group's summaries from every input split.

    Each merge group emits evenly spaced quantiles, each representing an equal fraction of its values.
    Their spacing uses half of the error budget, and their number does not depend on the data.
    """
    num_steps = math.ceil(2 / error)
    probability_grid = [step / num_steps for step in range(1, num_steps + 1)]
    weighted_df = (
        _quantile_summaries(
            values_df.withColumn("_group", _merge_group()),
            [*group_cols, "_group"],
            probability_grid,
            error,
        )
        .withColumn("_value", F.explode("_marks"))
        .groupBy(*group_cols, "_value")
        .agg(F.sum("value_count").alias("_weight"))
    )
    group_window = Window.partitionBy(*group_cols)
    cdf = F.sum("_weight").over(group_window.orderBy("_value")) / F.sum("_weight").over(
        group_window
    )
    quantiles = F.array(
        *(F.min(F.when(F.col("_reach") >= p, F.col("_value"))) for p in probabilities)
    )
    value_count = F.expr(f"sum(_weight) div {num_steps} AS value_count")
    return (
        weighted_df.withColumn("_reach", cdf)
        .groupBy(*group_cols)
        .agg(value_count, quantiles.alias("_marks"))
    )


def estimate_percentiles(
    rows: DataFrame,
    value: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of finite values: one row per group and ``percentile``, with the exact ``value_count``.

    Each estimate is one of the group's values, with a rank error of at most ``error * value_count``.
    """
    group_cols = [quoted(name) for name in by]
    values_df = rows.select(
        *group_cols, F.when(is_finite(value), column(value)).alias("_value")
    )
    percentile = F.get(typed_literal(list(percentiles), "array<int>"), "_place")
    return (
        _two_stage_quantile_summaries(
            values_df, group_cols, [percent / 100 for percent in percentiles], error
        )
        .where("value_count > 0")
        .select(
            *group_cols, "value_count", F.posexplode("_marks").alias("_place", value)
        )
        .select(
            *group_cols, percentile.alias("percentile"), "value_count", quoted(value)
        )
    )
