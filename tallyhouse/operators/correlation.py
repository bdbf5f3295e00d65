"""Pairwise Pearson correlations, computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import typed_literal, quoted
from tallyhouse.functions.parsing import is_finite
from tallyhouse.sources.tables import create_small_dataframe


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are finite.

    Returns ``column_a`` and ``column_b`` in lexicographic order, ``row_count`` and ``correlation``.
    The correlation is null if either column is constant over those rows.
    """
    sorted_columns = sorted(columns)
    index_pairs = list(combinations(range(len(sorted_columns)), 2))
    exploded_df = df.selectExpr(
        f"array({', '.join(f'double({quoted(name)})' for name in sorted_columns)}) AS values",
    ).selectExpr("values", f"explode(sequence(0, {len(index_pairs) - 1})) AS pair")
    a, b = (
        F.get("values", F.get(typed_literal(list(indices), "array<int>"), "pair"))
        for indices in zip(*index_pairs)
    )
    # Min and max detect constant columns exactly, whereas merged variances may carry rounding error.
    correlation_sql = """if(min(a) < max(a) AND min(b) < max(b),
        greatest(-1D, least(1D, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)))), NULL)"""
    stats_df = (
        exploded_df.select("pair", a.alias("a"), b.alias("b"))
        .where(is_finite("a") & is_finite("b"))
        .groupBy("pair")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(correlation_sql).alias("correlation"),
        )
    )
    pair_rows = [
        (pair_id, sorted_columns[i], sorted_columns[j])
        for pair_id, (i, j) in enumerate(index_pairs)
    ]
    all_pairs_df = create_small_dataframe(
        df.sparkSession, pair_rows, "pair int, column_a string, column_b string"
    )
    # Safe to broadcast: one row per pair.
    return (
        all_pairs_df.join(F.broadcast(stats_df), "pair", "left")
        .fillna(0, ["row_count"])
        .drop("pair")
    )
