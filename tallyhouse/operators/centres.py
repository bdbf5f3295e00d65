"""K-means with explicit initial centres, which MLlib's DataFrame API does not support.

This keeps segment IDs stable across runs and makes the result independent of a random seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.vectors import squared_distance
from tallyhouse.operators.profiling import count_by
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.tables import create_small_dataframe

Centres = Sequence[Sequence[float]]


def pick_nearest(df: DataFrame, distances_col: str) -> DataFrame:
    """Replace a distance array with its minimum (``squared_distance``) and that value's index (``segment``).

    Ties resolve to the lowest index.
    """
    min_distance = F.array_min(distances_col)
    segment = (F.array_position(distances_col, min_distance) - 1).cast("int")
    return df.withColumns({"segment": segment, "squared_distance": min_distance}).drop(
        distances_col
    )


def assign_nearest(
    df: DataFrame, feature_cols: Sequence[str], centres: Centres
) -> DataFrame:
    """Add each row's nearest centre as ``segment``, and the ``squared_distance`` to it. Supports streaming input."""
    distances = F.array(
        *(squared_distance(feature_cols, centre) for centre in centres)
    ).cast("array<double>")
    return pick_nearest(df.withColumn("_distances", distances), "_distances")


def refine_centres(
    df: DataFrame,
    feature_cols: Sequence[str],
    initial_centres: Centres,
    iterations: int,
) -> DataFrame:
    """Run up to ``iterations`` steps of Lloyd's algorithm. An empty cluster keeps its previous centre.

    Returns one row per ``segment`` with its final coordinates, the ``row_count`` assigned to that centre
    and the ``cost`` (sum of squared distances). Duplicate points are first aggregated into weighted
    points, and the loop stops early once the centres converge.
    """
    points_df = checkpoint(count_by(df, feature_cols))
    weighted_mean = F.array(
        *(
            F.expr(f"sum(double({quoted(name)}) * row_count) / sum(row_count)")
            for name in feature_cols
        )
    )
    agg_exprs = [
        weighted_mean,
        F.sum("row_count"),
        F.expr("sum(squared_distance * row_count)"),
    ]

    def compute_segment_stats(centres: Centres) -> list[tuple[list[float], int, float]]:
        stats_rows = (
            assign_nearest(points_df, feature_cols, centres)
            .groupBy("segment")
            .agg(*agg_exprs)
            .collect()
        )
        stats_by_segment = {segment: tuple(stats) for segment, *stats in stats_rows}
        return [
            stats_by_segment.get(segment, (centre, 0, 0.0))
            for segment, centre in enumerate(centres)
        ]

    centres = [[float(value) for value in centre] for centre in initial_centres]
    segment_stats = compute_segment_stats(centres)
    for _ in range(iterations):
        means = [mean for mean, _, _ in segment_stats]
        if means == centres:
            break
        centres, segment_stats = means, compute_segment_stats(means)

    result_rows = [
        (segment, *centres[segment], count, cost)
        for segment, (_, count, cost) in enumerate(segment_stats)
    ]
    feature_schema = ", ".join(f"{quoted(name)} double" for name in feature_cols)
    return create_small_dataframe(
        df.sparkSession,
        result_rows,
        f"segment int, {feature_schema}, row_count bigint, cost double",
    )
