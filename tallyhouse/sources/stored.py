"""Versioned Parquet tables with atomic, idempotent writes that are safe against job failures and reruns."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhouse.functions.columns import all_of, quoted
from tallyhouse.operators.lookup import is_broadcastable
from tallyhouse.sources.files import (
    list_names,
    read_text_file,
    get_size_bytes,
    write_note,
)
from tallyhouse.sources.scratch import briefly_materialized

_VERSION = "table_version"

# Compaction rewrites the whole table only once its deltas reach this fraction of the base snapshot's size.
REWRITE_SHARE = 0.25


def build_sum_rules(column_names: Sequence[str]) -> dict[str, Column]:
    """Build upsert rules that add incoming sums to stored ones. Like ``sum``, the result is null only if both are."""
    return {
        name: F.expr(
            "coalesce(old.{0} + new.{0}, old.{0}, new.{0})".format(quoted(name))
        )
        for name in column_names
    }


class _Version(NamedTuple):
    """A committed write: a full snapshot (``whole``), a delta (``changes``) or compacted deltas (``folded``)."""

    number: int
    kind: str
    label: str

    @classmethod
    def from_marker(cls, marker_name: str) -> _Version:
        number, kind, label = marker_name.split("-", 2)
        return cls(int(number), kind, unquote(label))

    @property
    def marker(self) -> str:
        return f"{self.number:010d}-{self.kind}-{quote(self.label, safe='')}"


class StoredTable:
    """A versioned Parquet table in a directory. Supports one writer at a time.

    Each write goes to a new subdirectory and is committed by a marker file in ``_versions`` that records
    the schema and key. Readers therefore always see the last committed state. A write with a label, such as
    a delivery or batch number, is idempotent: it is skipped if that label has already been committed.
    Nothing is ever deleted; ``superseded`` lists the directories that a retention policy may remove.

    With a ``key``, the table supports merge-on-read upserts, which write only changed rows as deltas. Reads sort
    only the deltas and anti-join the base snapshot on their keys. Every ``compact_after`` upserts, the deltas are
    compacted into one, or into a new snapshot if they have reached ``REWRITE_SHARE`` of the base snapshot's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self._key = list(key)
        self._schema = StructType()
        self._covered: list[str] = []
        self._compact_after = compact_after
        self._versions = [
            _Version.from_marker(name)
            for name in list_names(spark, f"{path}/_versions")
        ]
        self._free_numbers = count(max(self._begun(), default=0) + 1)
        if self._versions:
            metadata = json.loads(
                read_text_file(spark, self._marker_path(self._versions[-1]))
            )
            self._key = metadata["key"] or self._key
            self._schema = StructType.fromJson(metadata["schema"])
            self._covered = metadata.get("covered", [])

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions)

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return [version.label for version in self._versions if version.label]

    def holds(self, label: str) -> bool:
        """Return whether this label has been committed, either directly or through ``covers``."""
        return label in self._covered or label in self.labels()

    def superseded(self) -> list[str]:
        """Return the directories of superseded and aborted writes, which new readers do not need."""
        live_numbers = {version.number for version in self._live()}
        latest_number = max(live_numbers, default=0)
        return [
            self._folder(number)
            for number in self._begun()
            if number < latest_number and number not in live_numbers
        ]

    def read(self) -> DataFrame:
        """Read the table as of this instance's creation or its most recent write."""
        if not self.exists():
            raise FileNotFoundError(f"No finished write in {self.path}.")
        base, *deltas = self._live()
        if not (self._key and deltas):
            return self._scan(self._live()).drop(_VERSION)
        unchanged_df = self._with_keys_of(
            self._scan([base]), self._scan(deltas), "left_anti"
        )
        return unchanged_df.drop(_VERSION).union(self._latest(deltas))

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._write(rows, "whole", "", partition_by)
        return self.read()

    def append(
        self, rows: DataFrame, label: str = "", covers: Sequence[str] = ()
    ) -> None:
        """Append rows to the table. ``covers`` lists additional labels whose rows are included in this write."""
        if not self.holds(label):
            self._write(rows, "changes", label, covers=covers)

    def upsert(
        self,
        rows: DataFrame,
        label: str,
        when_matched: Mapping[str, Column] | None = None,
        covers: Sequence[str] = (),
    ) -> None:
        """Insert rows with new keys and update existing ones. Keys must be unique in ``rows``; matching is null-safe.

        ``when_matched`` maps column names to update expressions over the ``old`` and ``new`` structs.
        Unlisted columns take the incoming value. See ``append`` for ``covers``.
        """
        if not self._key:
            raise ValueError("An upsert needs a table with a key.")
        if self.holds(label):
            return
        if not self.exists():
            self._write(rows, "whole", label, covers=covers)
            return
        # Materialize for accurate size statistics, so a small set of keys is broadcast instead of shuffling the table.
        with briefly_materialized(rows) as changes_df:
            self._write(
                self._merged(changes_df, when_matched or {}),
                "changes",
                label,
                covers=covers,
            )
        if len(self._live()) > self._compact_after:
            self._compact()

    def _compact(self) -> None:
        base_bytes, *delta_bytes = (
            get_size_bytes(self.spark, self._folder(version.number))
            for version in self._live()
        )
        if sum(delta_bytes) >= REWRITE_SHARE * base_bytes:
            self.replace(self.read())
        else:
            self._write(self._latest(self._live()[1:]), "folded", "")

    def _with_keys_of(
        self, rows: DataFrame, other_df: DataFrame, how: str
    ) -> DataFrame:
        keys_df = other_df.select(F.struct(*map(quoted, self._key)).alias("_key"))
        join_condition = all_of(
            F.col(quoted(name)).eqNullSafe(F.col("_key")[name]) for name in self._key
        )
        return rows.join(
            F.broadcast(keys_df) if is_broadcastable(other_df) else keys_df,
            join_condition,
            how,
        )

    def _latest(self, versions: Sequence[_Version]) -> DataFrame:
        rows = self._scan(versions)
        if len(versions) > 1:
            rows = rows.withColumn(
                _VERSION, F.row_number().over(self._newest_first())
            ).where(f"{_VERSION} = 1")
        return rows.drop(_VERSION)

    def _merged(self, rows: DataFrame, when_matched: Mapping[str, Column]) -> DataFrame:
        matched_df = self._with_keys_of(self._scan(self._live()), rows, "left_semi")
        incoming_version = self._versions[-1].number + 1
        record = F.struct(*map(quoted, rows.columns))
        paired_df = (
            matched_df.unionByName(rows.withColumn(_VERSION, F.lit(incoming_version)))
            .select(
                _VERSION,
                record.alias("new"),
                F.lead(record).over(self._newest_first()).alias("old"),
            )
            .where(f"{_VERSION} = {incoming_version}")
        )
        column_exprs = {name: F.col("new")[name] for name in rows.columns}
        for name, update_expr in when_matched.items():
            column_exprs[name] = F.when(F.isnull("old"), column_exprs[name]).otherwise(
                update_expr
            )
        return paired_df.select(
            [expr.alias(name) for name, expr in column_exprs.items()]
        )

    def _newest_first(self) -> WindowSpec:
        return Window.partitionBy(*map(quoted, self._key)).orderBy(F.desc(_VERSION))

    def _live(self) -> list[_Version]:
        live_versions: list[_Version] = []
        for version in self._versions:
            del live_versions[
                {"whole": 0, "folded": 1, "changes": len(live_versions)}[version.kind] :
            ]
            live_versions.append(version)
        return live_versions

    def _begun(self) -> list[int]:
        names = list_names(self.spark, self.path)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_VERSION}=")
        )

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/{_VERSION}={version_number}"

    def _marker_path(self, version: _Version) -> str:
        return f"{self.path}/_versions/{version.marker}"

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        schema = StructType([*self._schema, StructField(_VERSION, IntegerType())])
        version_dirs = (self._folder(version.number) for version in versions)
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*version_dirs)
        )
        return rows.select(*map(quoted, schema.names))

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        partition_by: Sequence[str] = (),
        covers: Sequence[str] = (),
    ) -> None:
        if (
            kind == "changes"
            and self.exists()
            and rows.schema.simpleString() != self._schema.simpleString()
        ):
            raise ValueError(
                f"{self.path} holds {self._schema.simpleString()}, not {rows.schema.simpleString()}."
            )
        version = _Version(next(self._free_numbers), kind, label)
        output_df = (
            rows.sortWithinPartitions(*map(quoted, self._key)) if self._key else rows
        )
        output_df.write.partitionBy(*partition_by).parquet(self._folder(version.number))
        covered_labels = [*self._covered, *covers]
        metadata = {
            "key": self._key,
            "schema": rows.schema.jsonValue(),
            "covered": covered_labels,
        }
        write_note(self.spark, self._marker_path(version), json.dumps(metadata))
        self._versions.append(version)
        self._schema, self._covered = rows.schema, covered_labels
