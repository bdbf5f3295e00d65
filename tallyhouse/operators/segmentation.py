"""K-means segmentation of rows by their feature vectors.

The implementation depends on the feature spec, never on data volume. If no one-hot block grows with the
data, MLlib fits and broadcasts the centres. Otherwise they are kept in a table (``WideCentres``). Both
use every feature dimension, at initialization and in every iteration.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.centres import Centres
from tallyhouse.operators.features import (
    FeatureEncoder,
    FeatureSpec,
    VectorLayout,
    repartition_for_training,
    num_training_partitions,
)
from tallyhouse.operators.grouped_kmeans import GroupedKMeans
from tallyhouse.operators.wide_centres import WideCentres, sample_initial_centres
from tallyhouse.sources.scratch import checkpoint, materialize
from tallyhouse.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# A ``growing`` category with more rows than this is a hot key: its vector slot is broadcast instead of grouping its rows.
MAX_GROUPED_ROWS = 256
# Maximum number of vector slots broadcast per centre in each iteration.
MAX_SHARED_SLOTS = 100_000


@dataclass(frozen=True)
class KMeansSettings:
    """Hyperparameters for Euclidean k-means with k-means++ initialization."""

    k: int = 5
    seed: int = 1
    iterations: int = 20

    def estimator(self) -> KMeans:
        """Build the MLlib estimator, avoiding the block solver, which fails on fewer than ``k`` distinct points."""
        return KMeans(
            k=self.k,
            seed=self.seed,
            maxIter=self.iterations,
            solver="row",
            predictionCol="segment",
        )


FIVE_SEGMENTS = KMeansSettings()


@dataclass(frozen=True)
class Segmenter(ABC):
    """Fitted cluster centres and their feature encoder."""

    encoder: FeatureEncoder

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the encoded features and ``segment``, the nearest centre's index. Unseen categories are allowed."""
        return self._assign(self.encoder.encode(rows))

    def assign_and_rate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each row's keys and ``segment``, with the overall mean ``silhouette`` as a constant column."""
        required_cols = dict.fromkeys(map(quoted, [*keys, *self.encoder.spec.columns]))
        assigned_df = checkpoint(self.assign(rows.select(*required_cols)))
        silhouette = F.lit(self.silhouette(assigned_df)).cast("double")
        return assigned_df.select(
            *map(quoted, keys), "segment", silhouette.alias("silhouette")
        )

    @abstractmethod
    def _assign(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``segment`` to encoded rows."""

    @abstractmethod
    def silhouette(self, assigned_df: DataFrame) -> float | None:
        """Return the mean silhouette using squared distance, or None with fewer than two segments."""

    @abstractmethod
    def cost(self, rows: DataFrame) -> float:
        """Return the sum of squared distances from each row to its nearest centre."""


@dataclass(frozen=True)
class _BroadcastSegmenter(Segmenter):
    model: KMeansModel

    def _assign(self, encoded_df: DataFrame) -> DataFrame:
        return self.model.transform(self.encoder.layout.with_vector(encoded_df))

    def silhouette(self, assigned_df: DataFrame) -> float | None:
        min_segment, max_segment = assigned_df.agg(
            F.min("segment"), F.max("segment")
        ).first()
        if min_segment == max_segment:
            return None
        return ClusteringEvaluator(predictionCol="segment").evaluate(assigned_df)

    def cost(self, rows: DataFrame) -> float:
        vectors_df = self.encoder.layout.with_vector(self.encoder.encode(rows))
        moments = Summarizer.metrics("count", "mean", "variance").summary(
            F.col("features")
        )
        centres = self.model.clusterCenters()
        cost = 0.0
        for segment, (count, mean, variance) in (
            self.model.transform(vectors_df).groupBy("segment").agg(moments).collect()
        ):
            cost += (
                count - 1
            ) * variance.toArray().sum() + count * mean.squared_distance(
                centres[segment]
            )
        return float(cost)


@dataclass(frozen=True)
class _JoinSegmenter(Segmenter):
    centres: WideCentres

    def _assign(self, encoded_df: DataFrame) -> DataFrame:
        return self.centres.assign(encoded_df).drop("squared_distance")

    def silhouette(self, assigned_df: DataFrame) -> float | None:
        return WideCentres.of(assigned_df, self.encoder.layout).silhouette(assigned_df)

    def cost(self, rows: DataFrame) -> float:
        return (
            self.centres.assign(self.encoder.encode(rows))
            .agg(F.sum("squared_distance"))
            .first()[0]
            or 0.0
        )


class _UnfittedSegmenter(Segmenter):
    def _assign(self, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.withColumn("segment", F.lit(None).cast("int"))

    def silhouette(self, assigned_df: DataFrame) -> float | None:
        return None

    def cost(self, rows: DataFrame) -> float:
        return 0.0


@dataclass(frozen=True)
class SegmentationTrainingSet:
    """Training data, encoded once for reuse across multiple k-means fits."""

    encoder: FeatureEncoder
    row_count: int
    points: DataFrame

    @classmethod
    def prepare(cls, training: DataFrame, spec: FeatureSpec) -> SegmentationTrainingSet:
        """Fit the feature encoder and encode the training data."""
        encoder = FeatureEncoder.fit(training, spec)
        row_count = training.count()
        layout = encoder.layout
        points_df = encoder.encode(training).select(*layout.columns)
        if spec.growing:
            return cls(encoder, row_count, materialize(points_df))
        if not layout.can_broadcast:
            raise ValueError(
                f"{layout.width} slots are too many to broadcast; name the growing column."
            )
        return cls(
            encoder,
            row_count,
            layout.with_vector(
                repartition_for_training(points_df, row_count), reused=True
            ),
        )

    def fit(self, settings: KMeansSettings = FIVE_SEGMENTS) -> Segmenter:
        """Fit ``k`` cluster centres, or fewer if there are fewer than ``k`` distinct points."""
        if not self.row_count:
            log.warning("No training rows; no row will get a segment.")
            return _UnfittedSegmenter(self.encoder)
        if not self.encoder.spec.growing:
            return _BroadcastSegmenter(
                self.encoder, settings.estimator().fit(self.points)
            )
        initial_centres = sample_initial_centres(
            self.points, self.encoder.layout, settings.k, settings.seed
        )
        return self.fit_from(initial_centres, settings.iterations)

    def fit_from(self, start: Sequence[Sequence[float]], iterations: int) -> Segmenter:
        """Fit k-means on features with an unbounded-cardinality (``growing``) column.

        ``start`` holds distinct training points to use as initial centres. An empty cluster keeps its centre.
        The points are shuffled once. If the other one-hot blocks are also too large to broadcast, the same
        iterations run as joins.
        """
        spec = self.encoder.spec
        layout = self.encoder.layout
        spark = self.points.sparkSession
        growing_index = spec.one_hot.index(spec.growing)
        broadcast_sizes = [block.size for block in layout.blocks]
        available_slots = (
            MAX_SHARED_SLOTS - sum(broadcast_sizes) + broadcast_sizes[growing_index]
        )

        def compute_centres(assigned_df: DataFrame) -> WideCentres:
            feature_exprs = (
                F.col("point")[i].cast(dtype).alias(name)
                for i, (name, dtype) in enumerate(self.points.dtypes)
            )
            return WideCentres.of(assigned_df.select("segment", *feature_exprs), layout)

        if available_slots < 0:
            initial_centres = compute_centres(
                create_small_dataframe(
                    spark, enumerate(start), "segment int, point array<double>"
                )
            )
            return _JoinSegmenter(
                self.encoder, initial_centres.refined(self.points, iterations)
            )
        is_hot_key = (F.col("column_name") == spec.growing) & (
            F.col("row_count") > MAX_GROUPED_ROWS
        )
        broadcast_sizes[growing_index] = min(
            self.encoder.categories.table().where(is_hot_key).count(), available_slots
        )
        kmeans = GroupedKMeans(np.array(start, float), broadcast_sizes, growing_index)
        groups_df = kmeans.group(self.points).repartition(
            num_training_partitions(spark, self.row_count)
        )
        return _JoinSegmenter(
            self.encoder, compute_centres(kmeans.fit(groups_df, iterations))
        )

    def total_cost(self) -> float:
        """Return the total sum of squares about the mean, which is the cost of a single segment."""
        single_cluster = WideCentres.of(
            self.points.withColumn("segment", F.lit(0)), self.encoder.layout
        )
        return float(
            sum(
                centre.row_count * centre.spread
                for centre in single_cluster.centres.values()
            )
        )


def fit_centres(
    rows: DataFrame,
    feature_cols: Sequence[str],
    settings: KMeansSettings = FIVE_SEGMENTS,
) -> Centres:
    """Fit k-means on numeric features and return the centres for ``assign_nearest``, or ``[]`` for empty input."""
    layout = VectorLayout(blocks=(), numbers=feature_cols)
    row_count = rows.count()
    if not row_count:
        return []
    points_df = layout.with_vector(
        repartition_for_training(rows.select(*layout.columns), row_count), reused=True
    )
    return [
        centre.tolist()
        for centre in settings.estimator().fit(points_df).clusterCenters()
    ]
