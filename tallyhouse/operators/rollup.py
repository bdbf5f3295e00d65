"""Aggregations that roll detail rows up to one row per key.

All of them use partial (map-side) aggregation, so each task emits a single row even for a hot key,
and downstream joins see each key once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, quoted
from tallyhouse.functions.parsing import to_number

# SQL template equivalent to ``money_total``, with ``{0}`` as the column placeholder.
MONEY_TOTAL_SQL = """zeroifnull(sum(if(rint({0} * 100) / 100 = {0}, rint({0} * 100), NULL))) / 100
    + sum(if(rint({0} * 100) / 100 = {0}, 0D, {0}))"""


def money_total(amount: str | Column) -> Column:
    """Sum doubles, adding whole-cent amounts as whole numbers of cents, which is exact below 2^53 cents.

    A plain floating-point sum depends on row order, so equal totals would not tie and reruns would
    differ. Unlike a decimal sum, this also accepts NaN and amounts of any magnitude or precision.
    """
    amount = column(amount)
    cents = F.rint(amount * 100)
    is_whole_cents = cents / 100 == amount
    return F.zeroifnull(F.sum(F.when(is_whole_cents, cents))) / 100 + F.sum(
        F.when(is_whole_cents, 0.0).otherwise(amount)
    )


def count_and_total(
    df: DataFrame, keys: Sequence[str], amount_col: str, count_col: str, total_col: str
) -> DataFrame:
    """Compute the row count (``count_col``) and total amount (``total_col``) per key.

    Null and unparseable amounts are counted but not summed. The total is null if no amount is parseable.
    """
    parsed_df = df.withColumn(amount_col, to_number(amount_col))
    return parsed_df.groupBy(*map(quoted, keys)).agg(
        F.count("*").alias(count_col), money_total(amount_col).alias(total_col)
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest tuple of ``order_cols``. Null sorts lowest and NaN highest."""
    group_cols = [quoted(name) for name in keys]
    max_struct = F.max(F.struct(*map(quoted, order_cols))).alias("_winner")
    return df.groupBy(*group_cols).agg(max_struct).select(*group_cols, "_winner.*")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their mode, ignoring nulls and breaking ties by the smallest value."""
    sort_key = F.struct(
        (-column(count_col)).alias("rarity"), column(value_col).alias("value")
    )
    return F.min(F.when(column(value_col).isNotNull(), sort_key))["value"]
