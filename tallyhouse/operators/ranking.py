"""Row numbers, running totals and top-k queries that avoid sorting a whole table in one task.

Every ``order_by`` should order the rows uniquely. This makes results deterministic and lets the
range partitioner split a hot leading key across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import typed_literal, quoted
from tallyhouse.sources.scratch import checkpoint, materialize

Order = Sequence[str | Column]

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID above them.
_PARTITION_ID_SHIFT = 33


def _partition_offset(
    partition_id: Column, partition_totals: Mapping[int, int]
) -> Column:
    """Return the sum of the totals of all preceding partitions."""
    offsets = accumulate(
        (
            partition_totals.get(index) or 0
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return F.get(
        typed_literal(list(offsets), "array<bigint>"), partition_id.cast("int")
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str = "place", keep_sorted: bool = False
) -> DataFrame:
    """Add a global row number, starting at 1.

    Rows are sorted into range partitions and numbered within each. Only one count per partition is
    collected, to compute the offsets. The sorted rows are materialized first because range boundaries
    are sampled and would change on recomputation. They are written to Parquet, which supports partial
    reads, or checkpointed if ``keep_sorted`` is set.
    """
    persist_fn = checkpoint if keep_sorted else materialize
    numbered_df = persist_fn(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _PARTITION_ID_SHIFT)
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    local_index = F.col(output_col).bitwiseAND((1 << _PARTITION_ID_SHIFT) - 1)
    return numbered_df.withColumn(
        output_col, _partition_offset(partition_id, partition_sizes) + local_index + 1
    )


def with_running_counts(
    df: DataFrame, order_by: Order, count_cols: Sequence[str]
) -> DataFrame:
    """Add inclusive running totals (``<name>_so_far``) and grand totals (``<name>_overall``) of integer ``count_cols``."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(quoted(name)).alias(name) for name in count_cols))
        .collect()
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_cols = {}
    for name in count_cols:
        partition_totals = {
            subtotal["_range"]: subtotal[name] or 0 for subtotal in subtotals
        }
        new_cols[f"{name}_so_far"] = _partition_offset(
            F.col("_range"), partition_totals
        ) + F.sum(quoted(name)).over(running_window)
        new_cols[f"{name}_overall"] = F.lit(sum(partition_totals.values())).cast(
            "bigint"
        )
    return partitioned_df.withColumns(new_cols).drop("_range")


def top_rows(
    df: DataFrame, order_by: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows with their rank as the first column. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*")
    )


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank within the group.

    Each group is limited to ``k`` rows per input partition before it is shuffled to a single task.
    Spark does this automatically up to ``windowGroupLimitThreshold``; above that, it is done explicitly.
    """

    def select_top_k(candidates_df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
        )
        return candidates_df.withColumn(output_col, row_number).where(
            F.col(output_col) <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_k(
            df.withColumn("_part", F.spark_partition_id()), *by, "_part"
        ).drop("_part")
    return select_top_k(df, *by)
