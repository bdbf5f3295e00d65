"""Expressions for parsing numbers, dates and delimited fields from raw text.

None of these expressions fails on malformed input, whether or not the session is in ANSI mode.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_if_empty(text: str | Column) -> Column:
    """Convert empty strings to null, as when reading a delimited file. Whitespace-only strings are preserved."""
    return F.nullif(column(text), F.lit(""))


def is_finite(number: str | Column) -> Column:
    """Check whether a number is finite: false for NaN and infinities, null for null input."""
    return F.abs(column(number)) < math.inf


def to_number(text: str | Column, data_type: str = "double") -> Column:
    """Parse text as a ``double`` or ``float``, ignoring surrounding whitespace. Return null if it is invalid.

    ``NaN`` is preserved. Infinite and overflowing values are treated as invalid, because a single one
    would corrupt every downstream aggregate and model.
    """
    number = column(text).try_cast(data_type)
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def is_number(text: str | Column, data_type: str = "double") -> Column:
    """Check whether ``to_number`` returns neither null nor NaN. The result is never null."""
    return F.coalesce(is_finite(column(text).try_cast(data_type)), F.lit(False))


def numeric_parse_status(text: str | Column, data_type: str = "double") -> Column:
    """Classify the result of numeric parsing as ``missing``, ``number``, ``nan`` or ``unreadable``."""
    text = column(text)
    return (
        F.when(text.isNull(), "missing")
        .when(is_number(text, data_type), "number")
        .when(F.isnan(text.try_cast(data_type)), "nan")
        .otherwise("unreadable")
    )


def try_cast(value: str | Column, data_type: str) -> Column:
    """Cast a value to ``data_type``, returning null if it cannot be converted."""
    if data_type in ("float", "double"):
        return to_number(value, data_type)
    return column(value).try_cast(data_type)


def parse_iso_date(text: str | Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. Return null for any other text."""
    return F.when(column(text).rlike(_ISO_DATE_PATTERN), column(text).try_cast("date"))


def parse_year_month(text: str | Column) -> Column:
    """Extract ``yyyy-MM`` from a valid ``yyyy-MM-dd`` date. Return null for any other text."""
    return F.when(parse_iso_date(text).isNotNull(), F.substring(column(text), 1, 7))


def is_blank(line: str | Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(column(line)) == ""


def _quoted_field_pattern(separator: str) -> str:
    """Build a regex matching a fully quoted field. Possessive quantifiers avoid recursing once per character."""
    non_separator = f"[^{re.escape(separator)}]"
    return f'"(?<!{non_separator}")[^"]*+(?:""[^"]*+)*+"(?!{non_separator})'


def field_count(line: str | Column, separator: str) -> Column:
    """Count the fields in a line. The separator must be a single character and is ignored inside quotes."""
    line = column(line)
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _quoted_field_pattern(separator), "")
    ).otherwise(line)
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(separator))) + 1


def split_fields(line: str | Column, separator: str, wanted: int) -> Column:
    """Split a line into an array that starts with its first ``wanted`` fields (or all, if fewer), unquoted."""
    line = column(line)
    sep = re.escape(separator)
    quoted_pattern = _quoted_field_pattern(separator)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.rlike(rf"\A{quoted_pattern}"), unescaped
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(f"{sep}({quoted_pattern}|[^{sep}]*+)")
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, sep, wanted + 1)
    )
