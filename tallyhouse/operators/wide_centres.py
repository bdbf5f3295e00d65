"""K-means for high-dimensional vectors whose centres do not fit on a single machine.

With one dimension per receipt, the vector size grows with the data. The one-hot part of a centre is
the proportion of the cluster's rows in each category, so it is stored as a table. Computing a row's
distances only requires the proportions for its own categories, which are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, typed_literal, quoted
from tallyhouse.functions.vectors import squared_distance
from tallyhouse.operators.centres import pick_nearest
from tallyhouse.operators.features import VectorLayout
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.silhouette import silhouette_score
from tallyhouse.sources.scratch import briefly_materialized, materialize

# Every row is also added to this block, which aggregates each cluster's numeric moments in a single group.
_NUMERIC_BLOCK = 0


def sample_initial_centres(
    points: DataFrame, layout: VectorLayout, k: int, seed: int
) -> list[list[float]]:
    """Sample up to ``k`` distinct points, weighted by squared distance to the nearest chosen centre (k-means++).

    Weighted sampling uses exponential keys derived from a hash of each point, so it is independent of partitioning.
    """
    point = F.array(*(F.col(name).cast("double") for name in layout.columns))

    def squared_distance_to(centre: Sequence[float]) -> Column:
        mismatches = sum(
            (column(name) != index).cast("int")
            for (name, _), index in zip(layout.blocks, centre)
        )
        return 2 * mismatches + squared_distance(
            layout.numbers, centre[len(layout.blocks) :]
        )

    centres: list[list[float]] = []
    min_distance = F.lit(1.0)
    for step in range(k):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(step), point), 12) + 0.5
        ) / 2.0**52
        (sampled,) = points.agg(
            F.min_by(point, F.try_divide(-F.log(uniform), min_distance))
        ).first()
        if sampled is None:
            break
        min_distance = (
            F.least(min_distance, squared_distance_to(sampled))
            if centres
            else squared_distance_to(sampled)
        )
        centres.append(sampled)
    return centres


class Centre(NamedTuple):
    """The fixed-size summary statistics of a cluster centre."""

    row_count: int
    numbers: Sequence[float]
    squared_shares: float
    spread: float

    def is_close_to(self, other: Centre) -> bool:
        """Return whether two centres are equal up to floating-point error from summation order."""
        pairs = zip(
            [*self.numbers, self.squared_shares], [*other.numbers, other.squared_shares]
        )
        return self.row_count == other.row_count and all(
            math.isclose(*pair, abs_tol=1e-12) for pair in pairs
        )


@dataclass(frozen=True)
class WideCentres:
    """The centres of the non-empty clusters. ``cells`` holds row counts by segment, block and category."""

    layout: VectorLayout
    centres: Mapping[int, Centre]
    cells: DataFrame

    @classmethod
    def of(
        cls,
        assigned_df: DataFrame,
        layout: VectorLayout,
        materialize_fn: Callable = materialize,
    ) -> WideCentres:
        """Compute the centre of each ``segment`` in a single pass over the encoded rows."""
        index_exprs = [
            f"if({quoted(name)} < {size}, {quoted(name)}, NULL)"
            for name, size in layout.blocks
        ]
        numeric_exprs = [
            f"if(_block = {_NUMERIC_BLOCK}, double({quoted(name)}), NULL)"
            for name in layout.numbers
        ]
        cells = materialize_fn(
            assigned_df.selectExpr(
                "*",
                f"posexplode(array({', '.join(['0L', *index_exprs])})) AS (_block, _index)",
            )
            .where(F.isnotnull("_index"))
            .groupBy("segment", "_block", "_index")
            .agg(
                F.count("*").alias("members"),
                F.array(*(F.expr(f"avg({expr})") for expr in numeric_exprs))
                .cast("array<double>")
                .alias("means"),
                F.expr(
                    " + ".join(["0D", *(f"var_pop({expr})" for expr in numeric_exprs)])
                ).alias("variance"),
            )
            .sortWithinPartitions("_block", "_index")
        )
        numeric_filter, category_filter = (
            f"FILTER (WHERE _block {op} {_NUMERIC_BLOCK})" for op in ("=", "!=")
        )
        summaries = cells.groupBy("segment").agg(
            F.expr(f"first(struct(members, means, variance)) {numeric_filter}"),
            F.expr(f"coalesce(sum(members) {category_filter}, 0)"),
            F.expr(f"coalesce(sum(pow(members, 2)) {category_filter}, 0)"),
        )
        centres = {}
        for (
            segment,
            (row_count, means, variance),
            nnz,
            squared_counts,
        ) in summaries.collect():
            squared_shares = squared_counts / row_count**2
            centres[segment] = Centre(
                row_count,
                means,
                squared_shares,
                variance + (nnz / row_count - squared_shares),
            )
        return cls(layout, centres, cells)

    def refined(self, points: DataFrame, iterations: int) -> WideCentres:
        """Run join-based k-means starting from these centres. A cluster that becomes empty keeps its last centre."""
        current = self
        with ExitStack() as stack:

            def materialize_temp(cells: DataFrame) -> DataFrame:
                return stack.enter_context(briefly_materialized(cells))

            for _ in range(iterations):
                with stack.pop_all():
                    previous, current = current, WideCentres.of(
                        current.assign(points), self.layout, materialize_temp
                    )
                    if (
                        empty_segments := previous.centres.keys()
                        - current.centres.keys()
                    ):
                        cells = current.cells.union(
                            previous.cells.where(F.col("segment").isin(empty_segments))
                        )
                        current = WideCentres(
                            self.layout,
                            {**previous.centres, **current.centres},
                            materialize_temp(cells),
                        )
                if all(
                    centre.is_close_to(previous.centres[segment])
                    for segment, centre in current.centres.items()
                ):
                    break
            return replace(current, cells=materialize(current.cells))

    def assign(self, encoded_df: DataFrame) -> DataFrame:
        """Add each row's nearest centre as ``segment``, and the ``squared_distance`` to it."""
        return pick_nearest(self._with_distances(encoded_df), "_distances")

    def silhouette(self, assigned_df: DataFrame) -> float | None:
        """Return the mean silhouette score, or None if there are fewer than two clusters.

        ``assigned_df`` must hold the rows that these centres were computed from.
        """
        if len(self.centres) < 2:
            return None
        spreads = self._as_array()["spread"]
        cluster_size = F.get(self._as_array(), "segment")["row_count"]
        intra_distance = F.try_divide(
            F.get("_to_members", "segment") * cluster_size, cluster_size - 1
        )
        neighbour_distance = F.array_min(
            F.filter("_to_members", lambda _, segment: segment != F.col("segment"))
        )
        return (
            self._with_distances(assigned_df)
            .withColumn(
                "_to_members",
                F.zip_with(
                    "_distances", spreads, lambda distance, spread: distance + spread
                ),
            )
            .agg(F.avg(silhouette_score(intra_distance, neighbour_distance)))
            .first()[0]
        )

    def _segments(self) -> range:
        return range(max(self.centres) + 1)

    def _as_array(self) -> Column:
        """Return the centres as an array literal indexed by segment, with null for empty segments."""
        fields = {segment: centre._asdict() for segment, centre in self.centres.items()}
        struct_type = "struct<row_count bigint, numbers array<double>, squared_shares double, spread double>"
        return typed_literal(
            [fields.get(segment) for segment in self._segments()],
            f"array<{struct_type}>",
        )

    def _with_distances(self, df: DataFrame) -> DataFrame:
        counts = F.array(
            *(
                F.expr(f"sum(if(segment = {segment}, members, 0))")
                for segment in self._segments()
            )
        )
        count_cols = []
        for block, (name, size) in enumerate(
            self.layout.blocks, start=_NUMERIC_BLOCK + 1
        ):
            lookup_df = (
                self.cells.where(F.col("_block") == block)
                .groupBy("_index")
                .agg(counts.alias("value"))
                .selectExpr("_index AS key", "_index AS rank", "value")
            )
            count_cols.append(f"_members_{block}")
            known_index = F.when(column(name) < size, column(name))
            df = join_lookup(
                df,
                known_index,
                lookup_df,
                count_cols[-1],
                size,
                8 * len(self._segments()),
            )
        return df.withColumn(
            "_distances", F.transform(self._as_array(), self._distance(count_cols))
        ).drop(*count_cols)

    def _distance(
        self, count_cols: Sequence[str]
    ) -> Callable[[Column, Column], Column]:
        """Build a function that computes the squared distance from a row to a centre.

        For the one-hot dimensions, |x - c|^2 is the row's non-zero count, plus |c|^2, minus twice the summed
        proportions of its categories. The function is mapped over the centres because unrolling it generates
        a method that exceeds the JVM size limit.
        """
        nnz = sum(
            (column(name) < size).cast("int") for name, size in self.layout.blocks
        )

        def squared_distance_to(centre: Column, segment: Column) -> Column:
            match_count = sum(
                F.coalesce(F.get(name, segment), F.lit(0)) for name in count_cols
            )
            one_hot_distance = F.abs(
                nnz + centre["squared_shares"] - 2 * match_count / centre["row_count"]
            )
            diffs = (
                column(name) - centre["numbers"][i]
                for i, name in enumerate(self.layout.numbers)
            )
            return one_hot_distance + sum(diff**2 for diff in diffs)

        return squared_distance_to
