"""Expressions for mapping codes to labels and converting between labels and class indices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, typed_literal


def recode(
    code: str | Column, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map a code to its label by exact string match. Null and unknown codes map to ``default``."""
    label = F.try_element_at(
        typed_literal(dict(labels), "map<string,string>"), column(code)
    )
    return label if default is None else F.coalesce(label, F.lit(default))


def index_in(value: str | Column, values: Sequence[str]) -> Column:
    """Return the zero-based index of a value in a short list, or null if it is not found."""
    position = F.array_position(
        typed_literal(list(values), "array<string>"), column(value).cast("string")
    )
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def value_at(index: str | Column, values: Sequence[str]) -> Column:
    """Return the value at a zero-based index, or null if it is out of range. Inverse of ``index_in``."""
    return F.get(typed_literal(list(values), "array<string>"), column(index))
