"""Exact mean silhouette using squared Euclidean distance, without pairwise row comparisons.

The mean squared distance from a point to a group's rows equals its squared distance to the group's
centroid plus the within-group variance (``spread``), the mean squared distance of those rows to the centroid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.lookup import join_dimension
from tallyhouse.operators.ranking import top_rows_per_group
from tallyhouse.sources.scratch import briefly_materialized
from tallyhouse.sources.tables import create_small_dataframe

# Points are binned into slabs along the highest-variance axis, with this many per standard deviation at the mean.
# Slabs widen away from the mean, so even 10^15 points occupy fewer than 1,200 of them.
SLABS_PER_DEVIATION = 32


def silhouette_score(own: Column, other: Column) -> Column:
    """Compute a row's silhouette coefficient.

    ``own`` is its mean squared distance to the rest of its group, and ``other`` to the nearest other group.
    The score is 0 if the two are equal, or if ``own`` is null because the group is a singleton.
    """
    return F.when(own != other, (other - own) / F.greatest(own, other)).otherwise(0.0)


def _sum_over_axes_sql(term: str, axes: Sequence[str]) -> str:
    return " + ".join(term.format(axis) for axis in axes)


def _with_slab(points_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    axis_stats = points_df.agg(
        *(F.struct(F.stddev_pop(axis), F.avg(axis)) for axis in axes)
    ).first()
    stddev, mean, axis = max(
        (stddev or 0, mean or 0, axis) for (stddev, mean), axis in zip(axis_stats, axes)
    )
    slab_index = F.floor(
        F.asinh((F.col(axis) - mean) / (stddev or 1)) * SLABS_PER_DEVIATION
    )
    return points_df.withColumn(
        "slab",
        F.struct(F.col("group.grouping").alias("grouping"), slab_index.alias("number")),
    )


def _candidate_groups(
    points_df: DataFrame, groups_df: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Find each slab's candidate nearest groups, pruning those farther than two others across its bounding box."""
    bound_exprs = (
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in axes
        for bound in ("min", "max")
    )
    # Both broadcasts hold one row per slab.
    bounding_boxes_df = F.broadcast(points_df.groupBy("slab").agg(*bound_exprs))
    distance_bounds_df = groups_df.join(
        bounding_boxes_df, F.col("group.grouping") == F.col("slab.grouping")
    ).selectExpr(
        "slab",
        "group AS rival",
        "spread",
        *(f"mean_{axis}" for axis in axes),
        f"spread + {_sum_over_axes_sql('pow(greatest(min_{0} - mean_{0}, mean_{0} - max_{0}, 0), 2)', axes)} AS at_least",
        f"spread + {_sum_over_axes_sql('pow(greatest(mean_{0} - min_{0}, max_{0} - mean_{0}), 2)', axes)} AS at_most",
    )
    nearest_two_df = top_rows_per_group(
        distance_bounds_df.select("slab", "at_most"), ["slab"], ["at_most"], 2
    )
    thresholds_df = F.broadcast(
        nearest_two_df.groupBy("slab").agg(F.max("at_most").alias("bar"))
    )
    return (
        distance_bounds_df.join(thresholds_df, "slab")
        .where("at_least <= bar")
        .drop("at_least", "at_most", "bar")
    )


def _mean_scores(
    points_df: DataFrame,
    groups_df: DataFrame,
    candidates_df: DataFrame,
    axes: Sequence[str],
) -> dict[int, float]:
    distance = F.expr(f"spread + {_sum_over_axes_sql('pow({0} - mean_{0}, 2)', axes)}")
    own_group_df = join_dimension(
        points_df.withColumn("position", F.xxhash64(*axes)),
        groups_df,
        "group",
        row_id="position",
    )
    own_distance = F.try_divide(distance * F.col("size"), F.col("size") - 1).alias(
        "own"
    )
    distances_df = (
        join_dimension(
            own_group_df.select(*points_df.columns, "position", own_distance),
            candidates_df,
            "slab",
            row_id="position",
        )
        .where("rival != group")
        .groupBy("group", *axes, "weight", "own")
        .agg(F.min(distance).alias("other"))
    )
    weighted_mean = F.sum(
        silhouette_score(F.col("own"), F.col("other")) * F.col("weight")
    ) / F.sum("weight")
    return dict(distances_df.groupBy("group.grouping").agg(weighted_mean).collect())


def grouping_silhouette(
    rows: DataFrame, group_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean silhouette for each grouping column. Rows must have no missing values.

    Returns ``column_name``, ``group_count``, ``row_count`` and ``silhouette``, which is null with
    fewer than two groups. Duplicate points within a group are merged into one weighted point. Groups
    stay in a DataFrame, so their number is unbounded, and each point is compared only with the
    candidate nearest groups for its slab.
    """
    axes = [f"x{index}" for index in range(len(feature_cols))]
    group_structs_sql = ", ".join(
        f"struct({index} AS grouping, string({quoted(name)}) AS category)"
        for index, name in enumerate(group_cols)
    )
    feature_exprs = (
        f"double({quoted(name)}) AS {axis}" for name, axis in zip(feature_cols, axes)
    )
    exploded_df = rows.selectExpr(
        f"explode(array({group_structs_sql})) AS group", *feature_exprs
    )
    group_stats_df = exploded_df.groupBy("group").agg(
        F.count("*").alias("size"),
        F.expr(_sum_over_axes_sql("var_pop({0})", axes)).alias("spread"),
        *(F.avg(axis).alias(f"mean_{axis}") for axis in axes),
    )
    weighted_df = exploded_df.groupBy("group", *axes).agg(F.count("*").alias("weight"))
    with briefly_materialized(group_stats_df) as groups_df, briefly_materialized(
        weighted_df
    ) as distinct_df:
        points_df = _with_slab(distinct_df, axes)
        with briefly_materialized(
            _candidate_groups(points_df, groups_df, axes)
        ) as candidates_df:
            scores = _mean_scores(points_df, groups_df, candidates_df, axes)
        count_rows = (
            groups_df.groupBy("group.grouping")
            .agg(F.count("*"), F.sum("size"))
            .collect()
        )
    counts = {index: sizes for index, *sizes in count_rows}
    report_rows = [
        (name, *counts.get(index, (0, 0)), scores.get(index))
        for index, name in enumerate(group_cols)
    ]
    schema = (
        "column_name string, group_count bigint, row_count bigint, silhouette double"
    )
    return create_small_dataframe(rows.sparkSession, report_rows, schema)
