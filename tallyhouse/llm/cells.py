"""Pairwise comparison of rows that share a blocking key (``cell``), with bounded task size regardless of skew."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import join_dimension
from tallyhouse.sources.scratch import materialize

Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def compare_within_cells(
    df: DataFrame, compare: Comparison, schema: str, part_rows: int
) -> DataFrame:
    """Compare each pair of rows with the same ``cell`` in exactly one call to ``compare(table, left, right)``.

    ``left`` and ``right`` are the indices in ``table`` of the rows to compare. A cell with more than
    ``part_rows`` rows is hash-partitioned on ``node``, and each pair of partitions gets a separate
    call. When a partition is compared with itself, ``left is right``.
    """
    counts = df.groupBy("cell").agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    joined = join_dimension(
        df, materialize(counts.where("parts > 1")), "cell", row_id="node"
    ).fillna({"parts": 1})
    salted = joined.selectExpr(
        "*",
        "pmod(xxhash64(node), parts) AS part",
        "explode(sequence(0, parts - 1)) AS partner",
    )
    paired = salted.selectExpr(
        *df.columns,
        "part",
        "least(part, partner) AS low",
        "greatest(part, partner) AS high",
    )

    def compare_partitions(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = (value.as_py() for value in key)
        part_ids = table["part"].to_numpy()
        left = np.flatnonzero(part_ids == low)
        return compare(
            table, left, left if low == high else np.flatnonzero(part_ids == high)
        )

    return paired.groupBy("cell", "low", "high").applyInArrow(
        compare_partitions, schema
    )
