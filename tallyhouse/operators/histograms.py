"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.parsing import is_finite
from tallyhouse.operators.profiling import count_by, unpivot_columns


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    by: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Count each column's finite values in bins 1 to ``num_bins`` between its minimum and maximum.

    Returns ``column_name``, ``bin``, the ``by`` columns, the edges ``low`` and ``high``, and
    ``row_count``. All groups share a column's edges, so they can be compared. Bins include their lower
    edge, and the last also includes its upper edge; if all values are equal they fall in bin 1. With
    ``keep_empty``, each empty bin gets one row with a count of 0.
    """
    if num_bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    values_df = unpivot_columns(df, columns, "value", "double", keep=by).where(
        is_finite("value")
    )
    ranges_df = values_df.groupBy("column_name").agg(
        F.min("value").alias("least"), (F.max("value") - F.min("value")).alias("span")
    )
    bin_number = F.expr(
        f"CAST(if(span = 0, 1, least(floor(1 + {num_bins} * (value - least) / span), {num_bins})) AS int)"
    )
    # Safe to broadcast: one row per column.
    binned_df = values_df.join(F.broadcast(ranges_df), "column_name").withColumn(
        "bin", bin_number
    )
    bin_keys = ["column_name", "least", "span", "bin"]
    counts_df = count_by(binned_df, [*bin_keys, *by])
    if keep_empty:
        all_bins_df = ranges_df.withColumn(
            "bin", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
        )
        counts_df = all_bins_df.join(counts_df, bin_keys, "left").fillna(
            {"row_count": 0}
        )
    return counts_df.selectExpr(
        "column_name",
        "bin",
        *map(quoted, by),
        f"least + (bin - 1) * span / {num_bins} AS low",
        f"least + bin * span / {num_bins} AS high",
        "row_count",
    )
