"""Counts, frequencies and summary statistics. Each operator covers all its columns in one scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import typed_literal, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    data_type: str = "string",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format, returning the ``keep`` columns, ``column_name`` and ``value_col``."""
    cast_exprs = [
        F.expr(f"CAST({name} AS {data_type}) AS {name}")
        for name in map(quoted, columns)
    ]
    return df.unpivot(
        [quoted(name) for name in keep], cast_exprs, "column_name", value_col
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregations: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregations to each column: one row per group and ``column_name``, with its ``ordinal``.

    ``aggregations`` maps output names to SQL aggregates with ``{0}`` as the column placeholder. Only
    the result is unpivoted, never the input. Without grouping columns, every column gets a row even
    if the input is empty.
    """
    struct_template = (
        "struct("
        + ", ".join(
            f"{aggregate} AS {name}" for name, aggregate in aggregations.items()
        )
        + ")"
    )
    struct_array = F.expr(
        "array("
        + ", ".join(struct_template.format(quoted(name)) for name in columns)
        + ")"
    )
    group_cols = [quoted(name) for name in by]
    return (
        df.groupBy(*group_cols)
        .agg(struct_array.alias("_records"))
        .select(*group_cols, F.posexplode("_records").alias("_place", "_record"))
        .select(
            *group_cols,
            (F.col("_place") + 1).alias("ordinal"),
            F.get(typed_literal(list(columns), "array<string>"), "_place").alias(
                "column_name"
            ),
            "_record.*",
        )
    )


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct key combination. Null is treated as a distinct value."""
    return df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("row_count"))


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``category``. Null is treated as a distinct category."""
    return count_by(
        unpivot_columns(df, columns, "category"), ["column_name", "category"]
    )


def with_share(
    counts_df: DataFrame, count_col: str, within: str, total: str, share: str
) -> DataFrame:
    """Add the ``within`` group's ``total``, and each cell's ``share`` of it, to a contingency table."""
    with_total_df = counts_df.withColumn(
        total, F.sum(count_col).over(Window.partitionBy(quoted(within)))
    )
    return with_total_df.withColumn(share, F.col(count_col) / F.col(total))


def summary_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min and max in double precision.

    Null and NaN count as missing and do not affect the statistics of other columns.
    """
    numeric_exprs = [
        f"nanvl(CAST({name} AS double), NULL) AS {name}"
        for name in map(quoted, columns)
    ]
    aggregations = {
        "value_count": "count({0})",
        "missing_count": "count(*) - count({0})",
        "mean": "avg({0})",
        "stddev": "stddev_samp({0})",
        "min_value": "min({0})",
        "max_value": "max({0})",
    }
    return aggregate_columns(
        df.selectExpr(*map(quoted, by), *numeric_exprs), columns, aggregations, by
    ).drop("ordinal")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame with each column's position, name, type, row count and non-null count."""
    counts_df = aggregate_columns(
        df, df.columns, {"row_count": "count(*)", "filled_count": "count({0})"}
    )
    data_type = F.element_at(
        typed_literal([data_type for _, data_type in df.dtypes], "array<string>"),
        F.col("ordinal"),
    )
    return counts_df.select(
        "ordinal",
        "column_name",
        data_type.alias("data_type"),
        "row_count",
        "filled_count",
    )


def profile_text_table(df: DataFrame) -> DataFrame:
    """Return one row with the column, row, null and character counts of an all-string DataFrame."""
    columns = [quoted(name) for name in df.columns]
    return df.selectExpr(
        f"{len(columns)} AS column_count",
        "count(*) AS row_count",
        " + ".join(f"count_if({name} IS NULL)" for name in columns) + " AS null_cells",
        " + ".join(f"coalesce(sum(length({name})), 0)" for name in columns)
        + " AS text_length",
    )


def cleaning_report(
    raw_df: DataFrame,
    clean_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    cohorts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Profile a table before and after cleaning, as (``section``, ``column_name``, ``item``, ``figure``).

    Section ``rows`` counts all raw rows, those in each cohort, and the clean rows. Sections
    ``frequency`` and ``statistics`` describe the categorical and numeric columns after cleaning.
    """

    def build_section(
        df: DataFrame, section: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        return df.unpivot(list(keep), None, "item", "figure").withColumn(
            "section", F.lit(section)
        )

    cohort_counts = [
        F.count_if(condition).alias(name) for name, condition in (cohorts or {}).items()
    ]
    stats_df = summary_statistics(clean_df, numeric_cols)
    # value_count + missing_count equals the clean row count for any column, which avoids a separate count.
    clean_count_df = stats_df.selectExpr("max(value_count + missing_count) AS clean")
    summary_df = stats_df.selectExpr(
        "column_name",
        "value_count AS count",
        "mean",
        "stddev",
        "min_value AS min",
        "max_value AS max",
    )
    sections = [
        build_section(raw_df.agg(F.count("*").alias("all"), *cohort_counts), "rows"),
        build_section(clean_count_df, "rows"),
        frequencies(clean_df, categorical_cols)
        .toDF("column_name", "item", "figure")
        .withColumn("section", F.lit("frequency")),
        build_section(summary_df, "statistics", keep=["column_name"]),
    ]
    return union_all(sections).selectExpr(
        "section", "column_name", "item", "CAST(figure AS double) AS figure"
    )
