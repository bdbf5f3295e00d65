"""Column renaming, type casting and row validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of, column, quoted
from tallyhouse.functions.parsing import (
    try_cast,
    is_number,
    null_if_empty,
    numeric_parse_status,
)


def rename_columns(df: DataFrame, name_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, matching old names case-insensitively. Missing columns are ignored."""
    casefolded_mapping = {old.casefold(): new for old, new in name_mapping.items()}
    return df.toDF(
        *(casefolded_mapping.get(name.casefold(), name) for name in df.columns)
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null; no rows are dropped."""
    return df.withColumns(
        {name: try_cast(name, data_type) for name, data_type in column_types.items()}
    )


def cast_by_position(
    df: DataFrame, target_dtypes: Sequence[tuple[str, str]]
) -> DataFrame:
    """Rename and cast columns by position to match ``target_dtypes``, using ``cast_columns`` semantics."""
    if len(target_dtypes) != len(df.columns):
        raise ValueError(
            f"The target has {len(target_dtypes)} columns, but the rows have {len(df.columns)}."
        )
    return cast_columns(
        df.toDF(*(name for name, _ in target_dtypes)), dict(target_dtypes)
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Empty and blank strings do not count as missing."""
    return df.dropna(subset=[quoted(name) for name in df.columns])


@dataclass(frozen=True)
class RequiredFields:
    """Validation rules for raw string rows: ``texts`` must be non-empty and ``numbers`` must be parseable.

    ``are_met`` is true exactly when ``faults`` is empty, so every input row ends up in either the
    clean table or its quarantine table.
    """

    texts: tuple[str, ...]
    numbers: tuple[str, ...]
    number_type: str = "double"

    def are_met(self) -> Column:
        """Return a predicate that is true for valid rows and never null."""
        non_empty_checks = (
            F.expr(f"{name} IS NOT NULL AND {name} != ''")
            for name in map(quoted, self.texts)
        )
        return all_of(
            [
                *non_empty_checks,
                *(is_number(name, self.number_type) for name in self.numbers),
            ]
        )

    def faults(self) -> Column:
        """Return validation errors as an array of (``column_name``, ``reason``, ``raw_value``) structs.

        The reason is ``missing``, ``nan`` or ``unreadable``.
        """
        reasons = {
            name: F.when(F.isnull(null_if_empty(name)), "missing")
            for name in self.texts
        }
        for name in self.numbers:
            reasons[name] = F.nullif(
                numeric_parse_status(null_if_empty(name), self.number_type),
                F.lit("number"),
            )
        check_results = [
            F.struct(
                F.lit(name).alias("column_name"),
                reason.alias("reason"),
                column(name).alias("raw_value"),
            )
            for name, reason in reasons.items()
        ]
        return F.filter(
            F.array(*check_results), lambda result: result["reason"].isNotNull()
        )
