"""K-means on full vectors with one one-hot block that grows with the data, shuffling each point at most once.

Points are grouped once by that block's category, such as their receipt. Each group then has everything
needed to compute its category's slot in every centre. The remaining slots, for the other blocks and for
categories too frequent to group, are few enough to aggregate and broadcast.

Tasks are stateless across iterations. Each replays the earlier iterations on its own groups, which is cheaper
than persisting the groups again, and a failed task can simply be retried.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import register_pickle_by_value
from tallyhouse.sources.scratch import checkpoint

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# The summary matrix has one row per centre: newly assigned row count, total row count, sum of squared counts
# over the grouped categories, numeric feature sums, and finally the counts for the shared slots.
_MOVED, _ROWS, _SQUARES, _NUMBERS = range(4)


@dataclass(frozen=True)
class GroupedKMeans:
    """K-means initialised from the points in ``start``.

    A point holds its category index for each block, followed by its numeric features. ``shared`` gives the
    number of leading categories to broadcast per block: all of them, except in block ``growing``.
    """

    start: np.ndarray
    shared: Sequence[int]
    growing: int

    def group(self, points_df: DataFrame) -> DataFrame:
        """Aggregate the points of each rare category into one row. Hot keys keep one row per point to avoid skew."""
        renamed_df = points_df.toDF(*(f"x{i}" for i in range(len(points_df.columns))))
        category = F.col(f"x{self.growing}")
        point = F.array(*(F.col(name).cast("double") for name in renamed_df.columns))
        is_rare = category >= self.shared[self.growing]
        rare_df = (
            renamed_df.where(is_rare)
            .groupBy(category)
            .agg(F.flatten(F.collect_list(point)).alias("points"))
        )
        return rare_df.select("points").union(renamed_df.where(~is_rare).select(point))

    def fit(self, groups_df: DataFrame, iterations: int) -> DataFrame:
        """Run k-means and return each ``point`` with every ``segment`` whose final centre it contributes to.

        A cluster that becomes empty keeps its previous members.
        """
        groups_df, history = checkpoint(groups_df), []
        while len(history) <= iterations:
            summary = np.zeros((len(self.start), self._slot_starts[-1]))
            partial_sums_df = groups_df.mapInArrow(
                partial(self._summarize, history=history), "place long, value double"
            )
            flat_indices, sums = (
                partial_sums_df.groupBy("place").sum("value").toArrow().columns
            )
            summary.flat[flat_indices.to_numpy()] = sums.to_numpy()
            if not summary[:, _MOVED].any():
                break
            history = [*history, groups_df.sparkSession.sparkContext.broadcast(summary)]
        return groups_df.mapInArrow(
            partial(self._list_members, history=history),
            "point array<double>, segment int",
        )

    @property
    def _slot_starts(self) -> np.ndarray:
        """The offset of each block's counts in a summary row. A block's last slot covers all unshared categories."""
        return np.cumsum(
            [
                _NUMBERS + self.start.shape[1] - len(self.shared),
                *(size + 1 for size in self.shared),
            ]
        )

    def _replay(
        self, groups: pa.ListArray, history: Sequence[Broadcast]
    ) -> tuple[np.ndarray, ...]:
        """Replay the iterations in ``history`` on a batch of groups.

        Returns the points, their slots, the group offsets, and cluster membership masks before and after the last step.
        """
        num_blocks = len(self.shared)
        slot_offsets = self._slot_starts
        points = groups.flatten().to_numpy().reshape(-1, self.start.shape[1])
        group_sizes = groups.value_lengths().to_numpy() // points.shape[1]
        group_offsets = np.cumsum(group_sizes) - group_sizes
        numeric_values = points[:, num_blocks:].T.copy()
        slots = (
            np.minimum(points[:, :num_blocks], self.shared) + slot_offsets[:-1]
        ).T.astype(int, order="C")
        is_grouped = points[:, self.growing] >= self.shared[self.growing]

        assignments = (points == self.start[:, None]).all(axis=2)
        members = np.zeros_like(assignments)
        distances = np.empty(assignments.shape)
        for summary in history:
            for centre, sums in enumerate(summary.value):
                if row_count := sums[_ROWS]:
                    members[centre], means = assignments[centre], sums / row_count
                    dot_products = (
                        np.repeat(
                            np.add.reduceat(
                                members[centre] & is_grouped, group_offsets
                            ),
                            group_sizes,
                        )
                        / row_count
                    )
                    dot_products += means[slots].sum(axis=0)
                    one_hot_squared_norm = (
                        means[_SQUARES] / row_count
                        + (means[slot_offsets[0] :] ** 2).sum()
                    )
                    deltas = numeric_values - means[_NUMBERS : slot_offsets[0], None]
                    distances[centre] = (
                        (deltas**2).sum(axis=0)
                        + one_hot_squared_norm
                        - 2 * dot_products
                    )
            assignments = (
                distances.argmin(axis=0) == np.arange(len(self.start))[:, None]
            )
        return points, slots, group_offsets, members, assignments

    def _summarize(self, batches: Batches, history: Sequence[Broadcast]) -> Batches:
        summary = np.zeros((len(self.start), self._slot_starts[-1]))
        for batch in batches:
            points, slots, group_offsets, members, assignments = self._replay(
                batch["points"], history
            )
            is_grouped = points[:, self.growing] >= self.shared[self.growing]
            for sums, was_member, is_member in zip(
                summary, members, assignments, strict=True
            ):
                squared_counts = (
                    np.add.reduceat(is_member & is_grouped, group_offsets) ** 2.0
                ).sum()
                sums[[_MOVED, _ROWS, _SQUARES]] += (
                    (is_member & ~was_member).sum(),
                    is_member.sum(),
                    squared_counts,
                )
                sums[_NUMBERS : self._slot_starts[0]] += points[
                    is_member, len(self.shared) :
                ].sum(axis=0)
                sums += np.bincount(slots[:, is_member].ravel(), minlength=len(sums))
        summary[:, self._slot_starts[1:] - 1] = 0
        flat_indices = np.flatnonzero(summary)
        yield pa.record_batch(
            {"place": flat_indices, "value": summary.flat[flat_indices]}
        )

    def _list_members(self, batches: Batches, history: Sequence[Broadcast]) -> Batches:
        for batch in batches:
            points, _, _, members, _ = self._replay(batch["points"], history)
            segments, row_indices = np.nonzero(members)
            member_points = pa.ListArray.from_arrays(
                np.arange(len(row_indices) + 1) * points.shape[1],
                points[row_indices].ravel(),
            )
            yield pa.record_batch(
                {"point": member_points, "segment": segments.astype(np.int32)}
            )
