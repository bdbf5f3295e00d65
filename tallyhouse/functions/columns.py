"""Helpers for referencing columns safely and embedding small literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier so that a column name such as ``T.cajas`` is not parsed as a struct field."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the column with exactly this name. A ``Column`` is returned unchanged."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed literal from a list or dict, sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))
