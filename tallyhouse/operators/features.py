"""Feature vector encoding, with category indexes fitted on training data only."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import column, quoted
from tallyhouse.functions.vectors import one_hot
from tallyhouse.operators.categories import (
    INDEX_SCHEMA,
    CategoryIndex,
    CategoryTable,
    index_categories,
)
from tallyhouse.operators.profiling import summary_statistics
from tallyhouse.sources.files import read_text_file, write_note
from tallyhouse.sources.scratch import checkpoint

# Wider vectors are passed to MLlib in sparse form.
MAX_DENSE_WIDTH = 256

# MLlib broadcasts a dense vector per centre or class. A vector of this width takes 4 MB.
MAX_BROADCAST_WIDTH = 500_000

# An iterative fit relaunches all its tasks on every pass, so partitions should be neither too small nor too large.
MIN_ROWS_PER_TASK = 15_000
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class FeatureSpec:
    """The input columns of a feature vector and their encodings, in vector order.

    ``one_hot`` columns get a slot per training category, or only for the ``cap`` most frequent; any
    other value encodes as all zeros. An ``ordinal`` column is encoded as a single category code.
    ``numeric`` columns are unscaled and must be finite. ``growing`` optionally names the one-hot column
    whose cardinality grows with the row count.
    """

    one_hot: Sequence[str] = ()
    ordinal: Sequence[str] = ()
    numeric: Sequence[str] = ()
    cap: int | None = None
    growing: str | None = None

    def __post_init__(self):
        if self.growing and (self.growing not in self.one_hot or self.cap is not None):
            raise ValueError(
                f"Only a one-hot column without a cap can grow, which {self.growing} is not."
            )

    @property
    def columns(self) -> list[str]:
        """All input columns."""
        return [*self.one_hot, *self.ordinal, *self.numeric]


class OneHotBlock(NamedTuple):
    """A contiguous range of one-hot slots, defined by its category index column and size."""

    index_column: str
    size: int


@dataclass(frozen=True)
class VectorLayout:
    """The positions of encoded columns in the feature vector: one-hot blocks first, then numeric features."""

    blocks: Sequence[OneHotBlock]
    numbers: Sequence[str]

    @property
    def width(self) -> int:
        """The length of the vector."""
        return sum(block.size for block in self.blocks) + len(self.numbers)

    @property
    def can_broadcast(self) -> bool:
        """Whether a model with one weight per slot is small enough for MLlib to broadcast."""
        return self.width <= MAX_BROADCAST_WIDTH

    @property
    def columns(self) -> list[str]:
        """The quoted names of the encoded columns that make up the vector."""
        return [
            quoted(name)
            for name in (*(block.index_column for block in self.blocks), *self.numbers)
        ]

    def capped(self, cap: int) -> VectorLayout:
        """Return a layout with each block limited to its ``cap`` most frequent categories."""
        return replace(
            self,
            blocks=[OneHotBlock(name, min(size, cap)) for name, size in self.blocks],
        )

    def dense(self) -> Column:
        """Return the vector as an array of doubles."""
        numeric_values = F.expr(
            "array("
            + ", ".join(f"double({quoted(name)})" for name in self.numbers)
            + ")"
        )
        return F.concat(
            *(one_hot(name, size) for name, size in self.blocks), numeric_values
        )

    def sparse(self) -> tuple[Column, Column]:
        """Return the ascending zero-based indices (``slots``) and values (``entries``) of the non-zero elements."""
        indices, values, offset = [], [], 0
        for name, size in self.blocks:
            indices.append(f"{offset}L + {quoted(name)}")
            values.append(f"double({quoted(name)} < {size})")
            offset += size
        indices += [f"{offset + i}L" for i in range(len(self.numbers))]
        values += [f"double({quoted(name)})" for name in self.numbers]
        indices_sql = ", ".join(
            f"if({value} = 0, -1L, {index})" for index, value in zip(indices, values)
        )
        return (
            F.expr(f"array_remove(array({indices_sql}), -1L) AS slots"),
            F.expr(f"array_remove(array({', '.join(values)}), 0D) AS entries"),
        )

    def with_vector(self, encoded_df: DataFrame, reused: bool = False) -> DataFrame:
        """Add the MLlib vector column ``features`` as a projection at any width, checkpointing only if ``reused``.

        Wide vectors are sparse. Spark only creates sparse vectors on deserialisation, so they are built with an
        inline JSON round trip; ``VectorAssembler`` would add schema metadata for every slot.
        """
        if self.width <= MAX_DENSE_WIDTH:
            vector = array_to_vector(self.dense())
        else:
            vector_struct = F.struct(F.lit(0), F.lit(self.width), *self.sparse()).cast(
                VectorUDT.sqlType().simpleString()
            )
            wrapper_schema = StructType([StructField("vector", VectorUDT())])
            vector = F.from_json(
                F.to_json(F.struct(vector_struct.alias("vector"))), wrapper_schema
            )["vector"]
        rows = encoded_df.select(
            "*",
            vector.alias("features", metadata={"ml_attr": {"num_attrs": self.width}}),
        )
        return checkpoint(rows) if reused else rows


@dataclass(frozen=True)
class FeatureEncoder:
    """A ``FeatureSpec`` with its fitted category index."""

    spec: FeatureSpec
    categories: CategoryIndex

    @classmethod
    def fit(
        cls, training: DataFrame, spec: FeatureSpec, also_index: Sequence[str] = ()
    ) -> FeatureEncoder:
        """Fit the category index. Columns in ``also_index``, such as a label, are indexed in the same scan."""
        columns = [*spec.one_hot, *spec.ordinal, *also_index]
        if spec.ordinal:
            return cls(
                spec,
                CategoryTable.fit(training, columns).with_ordinal_codes(spec.ordinal),
            )
        # The layout always applies the cap. Applying it here too saves work, but must not drop any label classes.
        return cls(
            spec, index_categories(training, columns, None if also_index else spec.cap)
        )

    @property
    def layout(self) -> VectorLayout:
        """The vector layout for the output of ``encode``."""
        layout = VectorLayout(
            [
                OneHotBlock(f"{name}_index", self.categories.sizes[name])
                for name in self.spec.one_hot
            ],
            [*(f"{name}_index" for name in self.spec.ordinal), *self.spec.numeric],
        )
        return layout if self.spec.cap is None else layout.capped(self.spec.cap)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for each categorical column. Rows with unseen categories are kept."""
        return self.categories.encode(rows, [*self.spec.one_hot, *self.spec.ordinal])

    def save(self, folder: str) -> None:
        """Save the encoder to a new folder."""
        index_df = self.categories.table()
        index_df.write.parquet(f"{folder}/categories")
        write_note(
            index_df.sparkSession, f"{folder}/spec.json", json.dumps(asdict(self.spec))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoder:
        """Load an encoder written by ``save``."""
        spec = FeatureSpec(**json.loads(read_text_file(spark, f"{folder}/spec.json")))
        index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/categories")
        return cls(
            spec, CategoryTable.from_table(index_df, [*spec.one_hot, *spec.ordinal])
        )


def num_training_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions to use for an iterative fit on ``row_count`` rows."""
    parallelism = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(parallelism, row_count // MIN_ROWS_PER_TASK),
        -(-row_count // MAX_ROWS_PER_TASK),
    )


def repartition_for_training(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition training rows evenly and sort within each partition.

    Round-robin partitioning avoids skew from duplicate rows. Sorting makes MLlib's seeded sampling
    reproducible.
    """
    num_partitions = num_training_partitions(rows.sparkSession, row_count)
    return rows.repartition(num_partitions).sortWithinPartitions(
        *map(quoted, rows.columns)
    )


def standardize(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with its z-score, using the sample standard deviation. Constant columns become 0."""
    stats = (
        summary_statistics(rows, columns)
        .select("column_name", "mean", "stddev")
        .collect()
    )
    z_scores = {
        name: (column(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in stats
    }
    return rows.withColumns(z_scores)
