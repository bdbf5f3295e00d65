"""Zero-based category indexing by descending frequency, with ties broken in code point order.

Low-cardinality indexes are stored as lists and looked up inline. Receipt and client cardinality grows
with the data, so their index is a table that is sorted and joined by Spark and never collected.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, typed_literal, quoted
from tallyhouse.functions.recoding import index_in
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.profiling import frequencies, unpivot_columns, union_all
from tallyhouse.operators.ranking import top_rows_per_group, with_global_row_number
from tallyhouse.operators.splitting import split_count_aggregates
from tallyhouse.sources.tables import create_key_dataframe, create_small_dataframe

MAX_LISTED_CATEGORIES = 256

# A per-row linear search is faster than a hash join only up to this many categories.
_MAX_SEARCHED_CATEGORIES = 16

INDEX_SCHEMA = (
    "column_name string, category string, row_count bigint, category_index bigint"
)


def _frequency_order() -> list[Column]:
    return [F.desc("row_count"), F.asc("category")]


def _category_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return frequencies(rows, columns).where(F.isnotnull("category"))


class CategoryIndex(ABC):
    """A category-to-index mapping for a set of columns. ``sizes`` holds each column's cardinality."""

    sizes: Mapping[str, int]

    @abstractmethod
    def table(self) -> DataFrame:
        """Return one row per category, with the columns of ``INDEX_SCHEMA``."""

    @abstractmethod
    def counts(self, column_name: str) -> Mapping[str, int]:
        """Return the category counts of a low-cardinality column, such as a label, in index order."""

    @abstractmethod
    def _find(self, rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add each row's category index, or null if there is no match."""

    def encode(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_index`` for each column. Null and unseen values map to the column's cardinality."""
        index_exprs = {}
        for input_col in columns:
            output_col = f"{input_col}_index"
            rows = self._find(rows, input_col, output_col)
            index_exprs[output_col] = F.expr(
                f"coalesce({quoted(output_col)}, {self.sizes[input_col]}L)"
            )
        return rows.withColumns(index_exprs)


class CategoryList(CategoryIndex):
    """An in-memory index of up to ``MAX_LISTED_CATEGORIES`` ordered categories per column, with their counts."""

    def __init__(self, spark: SparkSession, counts: Mapping[str, Mapping[str, int]]):
        self._spark = spark
        self._counts = counts
        self.sizes = {name: len(categories) for name, categories in counts.items()}

    def table(self) -> DataFrame:
        entries = (
            (name, category, count, index)
            for name, categories in self._counts.items()
            for index, (category, count) in enumerate(categories.items())
        )
        return create_small_dataframe(self._spark, entries, INDEX_SCHEMA)

    def counts(self, column_name: str) -> Mapping[str, int]:
        return self._counts[column_name]

    def _find(self, rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
        categories = list(self._counts[input_col])
        if len(categories) <= _MAX_SEARCHED_CATEGORIES:
            return rows.withColumn(output_col, index_in(input_col, categories))
        max_bytes = {input_col: max(len(category.encode()) for category in categories)}
        return CategoryTable(self.table(), self.sizes, max_bytes)._find(
            rows, input_col, output_col
        )


class CategoryTable(CategoryIndex):
    """A DataFrame-backed index of any cardinality.

    ``max_bytes`` holds the byte length of each column's longest category, used to estimate broadcast size.
    """

    def __init__(
        self, table: DataFrame, sizes: Mapping[str, int], max_bytes: Mapping[str, int]
    ):
        self._table = table
        self.sizes = sizes
        self._longest = max_bytes

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> CategoryTable:
        """Count and index the categories of all columns with one scan and one sort."""
        return cls.from_counts(_category_counts(rows, columns), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> CategoryTable:
        """Build an index from precomputed counts with ``column_name``, ``category`` and ``row_count``."""
        ranked_df = with_global_row_number(counts, ["column_name", *_frequency_order()])
        sizes, max_bytes = cls._measure(ranked_df, columns)
        sorted_columns = sorted(sizes)
        offsets = dict(
            zip(
                sorted_columns,
                accumulate((sizes[name] for name in sorted_columns), initial=1),
            )
        )
        index_expr = (
            F.col("place")
            - typed_literal(offsets, "map<string,bigint>")[F.col("column_name")]
        )
        return cls(
            ranked_df.withColumn("category_index", index_expr).drop("place"),
            sizes,
            max_bytes,
        )

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> CategoryTable:
        """Restore an index from the saved output of ``table()``."""
        return cls(table, *cls._measure(table, columns))

    @staticmethod
    def _measure(
        table: DataFrame, columns: Sequence[str]
    ) -> tuple[dict[str, int], dict[str, int]]:
        sizes = dict.fromkeys(columns, 0)
        max_bytes = dict.fromkeys(columns, 0)
        stats_df = table.groupBy("column_name").agg(
            F.count("*"), F.max(F.octet_length("category"))
        )
        for name, size, length in stats_df.collect():
            sizes[name], max_bytes[name] = size, length
        return sizes, max_bytes

    def table(self) -> DataFrame:
        return self._table

    def counts(self, column_name: str) -> Mapping[str, int]:
        if self.sizes[column_name] > MAX_LISTED_CATEGORIES:
            raise ValueError(
                f"{column_name} has {self.sizes[column_name]} categories, too many to list."
            )
        entries = (
            self._entries(column_name)
            .select("category_index", "category", "row_count")
            .collect()
        )
        return {category: count for _, category, count in sorted(entries)}

    def capped(self, cap: int) -> CategoryTable:
        """Keep each column's ``cap`` most frequent categories; the rest are treated as unseen."""
        sizes = {name: min(size, cap) for name, size in self.sizes.items()}
        return CategoryTable(
            self._table.where(F.col("category_index") < cap), sizes, self._longest
        )

    def ordinal_codes(self, column_name: str) -> CategoryTable:
        """Compute a column's ordinal codes by reindexing its category indices as strings.

        Equally frequent categories therefore sort lexicographically: 0, 1, 10, 11, 2. The original
        index is kept as ``frequency_index``.
        """
        entries_df = self._entries(column_name).withColumnRenamed(
            "category_index", "frequency_index"
        )
        ranked_df = with_global_row_number(
            entries_df, [F.desc("row_count"), F.col("frequency_index").cast("string")]
        )
        codes_df = ranked_df.withColumn("category_index", F.col("place") - 1).drop(
            "place"
        )
        return CategoryTable(
            codes_df, {column_name: self.sizes[column_name]}, self._longest
        )

    def with_ordinal_codes(self, column_names: Sequence[str]) -> CategoryTable:
        """Return a copy with the indices of the given columns replaced by their ``ordinal_codes``."""
        unchanged_df = self._table.where(~F.col("column_name").isin(list(column_names)))
        recoded_dfs = (
            self.ordinal_codes(name).table().drop("frequency_index")
            for name in column_names
        )
        return CategoryTable(
            union_all([unchanged_df, *recoded_dfs]), self.sizes, self._longest
        )

    def _entries(self, column_name: str) -> DataFrame:
        return self._table.where(F.col("column_name") == column_name)

    def _find(self, rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
        lookup_df = self._entries(input_col).selectExpr(
            "category key", "category_index rank", "category_index value"
        )
        return join_lookup(
            rows,
            column(input_col).cast("string"),
            lookup_df,
            output_col,
            self.sizes[input_col],
            self._longest[input_col],
        )


def index_categories(
    rows: DataFrame, columns: Sequence[str], cap: int | None = None
) -> CategoryIndex:
    """Index the non-null values of each column, or only its ``cap`` most frequent values.

    Returns a ``CategoryList`` if cardinality is low and a ``CategoryTable`` otherwise. For known
    high-cardinality columns, call ``CategoryTable.fit`` to skip the scan that checks cardinality.
    """
    if not columns:
        return CategoryList(rows.sparkSession, {})
    overflow_rank = MAX_LISTED_CATEGORIES + 1
    fetch_limit = overflow_rank if cap is None else min(cap, overflow_rank)
    top_entries = top_rows_per_group(
        _category_counts(rows, columns),
        ["column_name"],
        _frequency_order(),
        fetch_limit,
    ).collect()
    if any(entry.place == overflow_rank for entry in top_entries):
        table = CategoryTable.fit(rows, columns)
        return table if cap is None else table.capped(cap)
    counts: dict[str, dict[str, int]] = {name: {} for name in columns}
    for entry in sorted(top_entries, key=lambda entry: entry.place):
        counts[entry.column_name][entry.category] = entry.row_count
    return CategoryList(rows.sparkSession, counts)


def count_categories_by_split(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``training_rows`` and ``test_rows`` per ``column_name`` and ``category`` in a train/test split."""
    return (
        unpivot_columns(rows, columns, "category", keep=["side"])
        .groupBy("column_name", "category")
        .agg(*split_count_aggregates())
    )


def count_unseen_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column of a train/test split, count the categories unseen in training and their test rows."""
    return (
        union_all(
            [
                count_categories_by_split(rows, columns),
                create_key_dataframe(rows.sparkSession, "column_name", columns),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.expr("count_if(training_rows > 0) AS training_categories"),
            F.expr("coalesce(sum(test_rows), 0) AS test_rows"),
            F.expr("sum(if(training_rows = 0, test_rows, 0)) AS unseen_rows"),
            F.expr("count_if(training_rows = 0) AS unseen_categories"),
        )
        .withColumn("unseen_share", F.try_divide("unseen_rows", "test_rows"))
    )
