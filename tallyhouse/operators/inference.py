"""Schema inference for string columns, based on a full scan."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = (
    r"\A\s*+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\s*+\z"
)


def _narrowest_type(value: Column) -> Column:
    """Return the index in ``WIDENING_TYPES`` of the narrowest type that fits the value.

    Regex checks run first because a failed cast is far more expensive.
    """
    is_integer = value.rlike(_INTEGER_PATTERN)
    return (
        F.when(is_integer & value.try_cast("double").between(-(2**31), 2**31 - 1), 0)
        .when(is_integer & value.try_cast("bigint").isNotNull(), 1)
        .when(
            value.rlike(_NUMBER_PATTERN)
            & (F.abs(value.try_cast("double")) != math.inf),
            2,
        )
        .when(value.isNotNull(), 3)
    )


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits every value of each column, in one pass over all rows.

    A column falls back to ``string`` if any value is unparseable or it has no non-null values.
    """
    type_indices = raw_df.agg(
        *(F.max(_narrowest_type(column(name))) for name in raw_df.columns)
    ).first()
    return {
        name: "string" if index is None else WIDENING_TYPES[index]
        for name, index in zip(raw_df.columns, type_indices)
    }
