"""One-hot encoding and distance expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted


def one_hot(index_col: str, size: int) -> Column:
    """One-hot encode an index as an array of ``size`` doubles. An index of ``size`` or more gives all zeros."""
    leading_zeros = f"array_repeat(0D, int(least({quoted(index_col)}, {size})))"
    return F.expr(
        f"slice(concat({leading_zeros}, array(1D), array_repeat(0D, {size})), 1, {size})"
    )


def squared_distance(feature_cols: Sequence[str], point: Sequence[float]) -> Column:
    """Compute the squared Euclidean distance from each row to a fixed point, in double precision."""
    terms = [
        f"pow({quoted(name)} - ({float(value)!r}D), 2)"
        for name, value in zip(feature_cols, point, strict=True)
    ]
    return F.expr(" + ".join(terms) or "0D")
