"""Data quality reports that expose silent data loss in permissive reads, casts and joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.parsing import is_blank, numeric_parse_status
from tallyhouse.functions.recoding import value_at
from tallyhouse.operators.profiling import (
    aggregate_columns,
    count_by,
    unpivot_columns,
    union_all,
)
from tallyhouse.operators.rollup import most_frequent
from tallyhouse.sources.landing import HEADER_LINE, with_block_id
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_key_dataframe


def cast_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, NaN, numeric and unparseable values per string column, with the most frequent unparseable one."""
    values_df = unpivot_columns(df, columns, "text").withColumn(
        "kind", numeric_parse_status("text")
    )
    masked_df = values_df.withColumn(
        "text", F.when(F.col("kind") == "unreadable", F.col("text"))
    )
    counts_df = count_by(masked_df, ["column_name", "kind", "text"])
    status_by_metric = {
        "null_count": "missing",
        "nan_count": "nan",
        "number_count": "number",
        "unreadable_count": "unreadable",
    }
    return (
        union_all(
            [counts_df, create_key_dataframe(df.sparkSession, "column_name", columns)]
        )
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(if(kind = '{status}', row_count, 0)) AS {metric}")
                for metric, status in status_by_metric.items()
            ),
            most_frequent("text", "row_count").alias("commonest_unreadable"),
        )
    )


def count_incomplete_rows(df: DataFrame) -> DataFrame:
    """Count the rows that would be dropped because of missing values in each column.

    Of ``row_count`` rows, ``missing_rows`` have a null or NaN in the column. ``sole_cause_rows``
    have no other missing value, so fixing or excluding this column alone would recover them.
    """
    missing_predicates = {
        quoted(name): (
            "{0} IS NULL OR isnan({0})"
            if data_type in ("float", "double")
            else "{0} IS NULL"
        )
        for name, data_type in df.dtypes
    }
    flags_df = df.selectExpr(
        *(
            f"{predicate.format(name)} AS {name}"
            for name, predicate in missing_predicates.items()
        )
    )
    aggregations = {
        "row_count": "count(*)",
        "missing_rows": "count_if({0})",
        "sole_cause_rows": "count_if({0} AND _gaps = 1)",
    }
    missing_counts_df = flags_df.withColumn(
        "_gaps", F.expr(" + ".join(f"int({name})" for name in missing_predicates))
    )
    return aggregate_columns(missing_counts_df, df.columns, aggregations).drop(
        "ordinal"
    )


class KeyColumn(NamedTuple):
    """The table and column on one side of a foreign key relationship."""

    table: str
    column: str


def check_referential_integrity(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, tuple[KeyColumn, KeyColumn]],
) -> DataFrame:
    """Count source rows with null, matched and orphan keys for each foreign key (``link``).

    Keys are compared as exact strings. All key columns are counted in a single aggregation, so no
    join is needed and each column is scanned once, however many relationships use it.
    """
    key_cols = list(
        dict.fromkeys(
            key_col for foreign_key in foreign_keys.values() for key_col in foreign_key
        )
    )
    keys_df = union_all(
        tables[key_col.table].selectExpr(
            f"CAST({quoted(key_col.column)} AS string) AS key", f"{index} AS origin"
        )
        for index, key_col in enumerate(key_cols)
    )
    key_counts_df = keys_df.groupBy("key").agg(
        *(
            F.expr(f"count_if(origin = {index}) AS rows_{index}")
            for index in range(len(key_cols))
        )
    )

    def build_metrics(source: KeyColumn, target: KeyColumn) -> Column:
        source_count = f"rows_{key_cols.index(source)}"
        target_count = f"rows_{key_cols.index(target)}"
        return F.expr(
            f"""struct(
            sum({source_count}) AS source_rows,
            sum({source_count}) FILTER (WHERE key IS NULL) AS null_rows,
            sum({source_count}) FILTER (WHERE key IS NOT NULL AND {target_count} > 0) AS matched_rows,
            sum({source_count}) FILTER (WHERE key IS NOT NULL AND {target_count} = 0) AS orphan_rows,
            count_if(key IS NOT NULL AND {target_count} = 0 AND {source_count} > 0) AS orphan_keys)"""
        )

    return (
        key_counts_df.agg(
            F.array(
                *(build_metrics(*foreign_key) for foreign_key in foreign_keys.values())
            ).alias("findings")
        )
        .select(F.posexplode("findings").alias("place", "finding"))
        .select(value_at("place", list(foreign_keys)).alias("link"), "finding.*")
        .fillna(0)
    )


class WidthCheckResult(NamedTuple):
    """A per-file ``report``, plus the lines with too few or too many fields (``misfits``) and their ``reason``."""

    report: DataFrame
    misfits: DataFrame


def check_line_widths(lines_df: DataFrame, field_count: Column) -> WidthCheckResult:
    """Validate the ``field_count`` of each ingested line against its file's header."""
    file_keys = ["file_name", "feed"]
    group_keys = [*file_keys, "block", "role", "fields"]
    line_type = (
        F.when(F.col("line_no") == HEADER_LINE, "header")
        .when(is_blank("raw_line"), "blank")
        .otherwise("record")
    )
    annotated_df = with_block_id(lines_df).withColumns(
        {"role": line_type, "fields": field_count}
    )
    reason = F.expr("""CASE WHEN role != 'record' THEN role
                            WHEN fields < header_fields THEN 'short'
                            WHEN fields > header_fields THEN 'long' ELSE 'good' END""")
    validation_df = materialize(
        count_by(annotated_df, group_keys)
        .withColumn(
            "header_fields",
            F.expr("max(if(role = 'header', fields, NULL))").over(
                Window.partitionBy(*file_keys)
            ),
        )
        .withColumn("reason", reason)
    )
    count_exprs = [
        F.expr(f"sum(if(reason = '{status}', row_count, 0)) AS {status}_lines")
        for status in ("good", "short", "long", "blank")
    ]
    report_df = (
        validation_df.groupBy(*file_keys, "header_fields")
        .agg(*count_exprs)
        .withColumn(
            "passed",
            F.expr("header_fields IS NOT NULL AND short_lines + long_lines = 0"),
        )
    )
    malformed_df = annotated_df.join(
        validation_df.where("reason IN ('short', 'long')"), group_keys
    )
    return WidthCheckResult(
        report_df,
        malformed_df.select(
            *file_keys, "line_no", "reason", "fields", "header_fields", "raw_line"
        ),
    )
