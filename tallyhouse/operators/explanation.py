"""Model explainability: logistic regression coefficients and feature importance."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, typed_literal, quoted
from tallyhouse.operators.classification import Classifier, TrainingSet
from tallyhouse.operators.features import FeatureSpec
from tallyhouse.sources.tables import create_small_dataframe


def logistic_coefficients(
    df: DataFrame, terms: Sequence[str], label_col: str, labels: tuple[str, str]
) -> DataFrame:
    """Fit the log odds of the second label by maximum likelihood, with an intercept and a weight per numeric term.

    Returns ``term``, ``coefficient``, ``odds_ratio`` and ``row_count``. Iteratively reweighted least squares
    converges to full precision in a few passes, whereas the classifier's solver stops near the optimum.
    Coefficients are null if either label is absent or there are no more rows than coefficients.
    """
    training_set = TrainingSet.prepare(
        df, FeatureSpec(numeric=terms), label_col, labels
    )
    coefficients = [None] * (len(terms) + 1)
    if set(labels) <= set(
        training_set.encoder.categories.counts(label_col)
    ) and training_set.row_count > len(coefficients):
        model = GeneralizedLinearRegression(
            family="binomial", link="logit", tol=1e-8
        ).fit(training_set.examples)
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    result_df = create_small_dataframe(
        df.sparkSession,
        zip(["intercept", *terms], coefficients),
        "term string, coefficient double",
    )
    odds_ratio = F.when(F.col("term") != "intercept", F.exp("coefficient"))
    return result_df.withColumns(
        {
            "odds_ratio": odds_ratio,
            "row_count": F.lit(training_set.row_count).cast("bigint"),
        }
    )


def impurity_importance(forest: Classifier) -> dict[str, float]:
    """Return each input column's share of the forest's impurity decrease, summed over its one-hot slots."""
    layout = forest.encoder.layout
    importances = iter(
        [] if forest.model is None else forest.model.featureImportances.toArray()
    )
    widths = [*(block.size for block in layout.blocks), *[1] * len(layout.numbers)]
    return {
        name: float(sum(islice(importances, width)))
        for name, width in zip(forest.encoder.spec.columns, widths)
    }


def feature_ablation(
    classifier: Classifier, training_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Measure how test predictions change when one ``feature`` at a time is masked.

    Numeric features are replaced with their training mean and categorical features with null (unseen).
    ``changed_share`` is the fraction of predictions that change and ``accuracy_drop`` is the loss in accuracy.
    Unlike impurity importance, this gives no credit to features the model only used to overfit.
    """
    spec = classifier.encoder.spec
    means = (
        training_df.agg(
            F.struct(*(F.avg(quoted(name)).alias(name) for name in spec.numeric))
        )
        .first()[0]
        .asDict()
    )
    variants_df = classifier.score(test_df).select(
        *map(quoted, [*spec.columns, classifier.label]),
        F.col("predicted_index").alias("_original"),
        F.explode(typed_literal(spec.columns, "array<string>")).alias("feature"),
    )
    mask_exprs = {
        name: F.when(F.col("feature") == name, means.get(name)).otherwise(column(name))
        for name in spec.columns
    }
    return (
        classifier.score(variants_df.withColumns(mask_exprs))
        .groupBy("feature")
        .agg(
            F.expr("avg(int(predicted_index != _original)) AS changed_share"),
            F.expr(
                "avg(int(_original <=> label_index) - int(predicted_index <=> label_index)) AS accuracy_drop"
            ),
        )
    )
