"""Training, scoring and saving MLlib classifiers."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.recoding import index_in, value_at
from tallyhouse.operators.features import (
    FeatureEncoder,
    FeatureSpec,
    repartition_for_training,
)
from tallyhouse.sources.files import read_text_file, write_note

log = logging.getLogger(__name__)


def logistic_regression() -> Estimator:
    """Create an unregularised logistic regression with an intercept; multinomial for more than two classes."""
    return LogisticRegression(regParam=0.0, maxIter=100, tol=1e-6)


def random_forest() -> Estimator:
    """Create a random forest of ten bootstrapped trees with maximum depth six that also outputs leaf indices."""
    return RandomForestClassifier(
        numTrees=10, maxDepth=6, impurity="gini", seed=42, leafCol="leaves"
    )


ESTIMATORS: dict[str, Callable[[], Estimator]] = {
    "logistic": logistic_regression,
    "forest": random_forest,
}


def _without_summary(model: Model, spark: SparkSession) -> Model:
    """Remove the training summary, which would otherwise be serialised with every scoring task.

    A binary classification summary references the session, and Spark 4.1 cannot serialise a session
    that has ever observed a metric.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its encoder and class labels. ``model`` is None if the training set was empty."""

    encoder: FeatureEncoder
    label: str
    labels: Sequence[str]
    model: Model | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` in ``labels`` order, and the top class as ``predicted_index`` and ``predicted``.

        A random forest also adds ``leaves``. Labelled rows get a ``label_index``, which is null for
        any label not in ``labels``.
        """
        if self.model is None:
            empty_outputs = {
                "probabilities": F.array().cast("array<double>"),
                "leaves": F.array().cast("array<int>"),
            }
            scored_df = df.withColumns(empty_outputs)
        else:
            predictions_df = self.model.transform(
                self.encoder.layout.with_vector(self.encoder.encode(df))
            )
            padded_probs = F.concat(
                vector_to_array("probability"),
                F.array_repeat(F.lit(0.0), len(self.labels)),
            )
            output_cols = [
                F.slice(padded_probs, 1, len(self.labels)).alias("probabilities")
            ]
            if "leaves" in predictions_df.columns:
                output_cols.append(
                    vector_to_array("leaves").cast("array<int>").alias("leaves")
                )
            scored_df = predictions_df.select(*map(quoted, df.columns), *output_cols)
        predicted_index = F.expr(
            "int(array_position(probabilities, array_max(probabilities))) - 1"
        )
        class_exprs = {
            "predicted_index": predicted_index,
            "predicted": value_at(predicted_index, self.labels),
        }
        if self.label in df.columns:
            class_exprs["label_index"] = index_in(self.label, self.labels)
        return scored_df.withColumns(class_exprs)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoder and model to a new folder. Metadata is written last, so a partial save cannot be loaded."""
        self.encoder.save(f"{folder}/encoder")
        PipelineModel([] if self.model is None else [self.model]).save(
            f"{folder}/model"
        )
        write_note(
            spark,
            f"{folder}/classifier.json",
            json.dumps({"label": self.label, "labels": list(self.labels)}),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        """Load a classifier written by ``save``."""
        metadata = json.loads(read_text_file(spark, f"{folder}/classifier.json"))
        model = next(iter(PipelineModel.load(f"{folder}/model").stages), None)
        return cls(
            encoder=FeatureEncoder.load(spark, f"{folder}/encoder"),
            model=model,
            **metadata,
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, encoded once so that any number of models can be fitted on them."""

    encoder: FeatureEncoder
    label: str
    labels: Sequence[str]
    row_count: int
    examples: DataFrame

    @classmethod
    def prepare(
        cls,
        training_df: DataFrame,
        spec: FeatureSpec,
        label_col: str,
        labels: Sequence[str] | None = None,
    ) -> TrainingSet:
        """Fit the category and class indexes and encode the training data, dropping rows without a known class.

        Classes are indexed by descending frequency, unless ``labels`` specifies them and their order.
        """
        encoder = FeatureEncoder.fit(training_df, spec, also_index=[label_col])
        if not encoder.layout.can_broadcast:
            raise ValueError(
                f"{encoder.layout.width} slots are too many for a classifier; give the features a cap."
            )
        label_counts = encoder.categories.counts(label_col)
        labels = list(label_counts if labels is None else labels)
        row_count = sum(label_counts.get(name, 0) for name in labels)
        # Class count metadata saves MLlib a pass. MLlib assumes the last class is present, so it must occur in the data.
        max_class_index = max(
            (index for index, name in enumerate(labels) if name in label_counts),
            default=0,
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max_class_index + 1}
        }
        encoded_df = (
            encoder.encode(training_df)
            .select(
                *encoder.layout.columns,
                index_in(label_col, labels)
                .cast("double")
                .alias("label", metadata=label_metadata),
            )
            .where(F.isnotnull("label"))
        )
        examples_df = encoder.layout.with_vector(
            repartition_for_training(encoded_df, row_count), reused=True
        )
        return cls(encoder, label_col, labels, row_count, examples_df)

    def fit(self, estimator: Estimator) -> Classifier:
        """Fit a probabilistic MLlib classifier."""
        if not self.row_count:
            log.warning(
                "No training rows for %s; the classifier will predict nothing.",
                self.label,
            )
            return Classifier(self.encoder, self.label, self.labels, None)
        model = _without_summary(
            estimator.fit(self.examples), self.examples.sparkSession
        )
        return Classifier(self.encoder, self.label, self.labels, model)
