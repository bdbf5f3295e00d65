"""Incremental loading of a stored table from numbered deliveries that may arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.stored import StoredTable


class Delivery(NamedTuple):
    """A batch to write: its rows, its label, and the other delivery numbers it includes."""

    rows: DataFrame
    label: str
    covers: list[str]


def list_delivery_numbers(extract_df: DataFrame) -> list[int]:
    """Return the extract's distinct ``delivery_no`` values in ascending order."""
    return sorted(extract_df.agg(F.collect_set("delivery_no")).first()[0])


def iter_missing_deliveries(
    table: StoredTable, extract_df: DataFrame, delivery_numbers: Sequence[int]
) -> Iterator[Delivery]:
    """Yield unloaded deliveries in batches: first the whole backlog, including late arrivals, then the latest.

    The extract and the table are therefore read at most twice, however many deliveries are missing.
    """
    for candidates in (delivery_numbers[:-1], delivery_numbers[-1:]):
        if missing := [number for number in candidates if not table.holds(str(number))]:
            *covered_labels, label = map(str, missing)
            yield Delivery(
                extract_df.where(F.col("delivery_no").isin(missing)),
                label,
                covered_labels,
            )
