"""Exact evaluation metrics for classifier scores and predicted classes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, quoted
from tallyhouse.operators.ranking import with_running_counts
from tallyhouse.sources.scratch import checkpoint


def _label_counts_by_score(
    df: DataFrame,
    is_positive: str | Column,
    score_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count positives and negatives per distinct score, so tied scores cannot skew a later sort."""
    return (
        df.select(
            *group_cols,
            column(is_positive).alias("positive"),
            column(score_col).alias("score"),
        )
        .where("positive IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)")
        .groupBy(*group_cols, "score")
        .agg(
            F.expr("count_if(positive) AS positives"),
            F.expr("count_if(NOT positive) AS negatives"),
        )
    )


def _merge_score_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's ascending score ranges. A range's positives outrank all negatives in lower ranges."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn(
            "beaten", F.zeroifnull(F.sum("negatives").over(preceding_window))
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("coalesce(sum(positives), 0) AS positives"),
            F.expr("coalesce(sum(negatives), 0) AS negatives"),
            F.expr("sum(wins + double(positives) * beaten) AS wins"),
        )
    )


def area_under_roc(
    df: DataFrame, is_positive: str | Column, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` (null if either class is absent) per group.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. Pairs are never materialized: distinct scores are range-partitioned, and pairs
    are counted within each partition, then across partitions using one summary row each. Rows with
    a missing score or label are excluded.
    """
    group_cols = [quoted(name) for name in by]
    score_counts_df = (
        _label_counts_by_score(df, is_positive, score_col, group_cols)
        .repartitionByRange(*group_cols, "score")
        .withColumns(
            {
                "range": F.spark_partition_id(),
                "wins": F.expr("0.5D * positives * negatives"),
            }
        )
    )
    totals_df = _merge_score_ranges(
        _merge_score_ranges(score_counts_df, [*group_cols, "range"], "score"),
        group_cols,
        "range",
    )
    return totals_df.withColumn(
        "auc", F.expr("try_divide(wins, double(positives) * negatives)")
    ).drop("wins")


def with_auc(df: DataFrame, is_positive: str | Column, score_col: str) -> DataFrame:
    """Add the overall ``auc`` to every row. The input is checkpointed first so model scoring runs only once."""
    scored_df = checkpoint(df)
    return scored_df.withColumn(
        "auc",
        F.lit(area_under_roc(scored_df, is_positive, score_col).first().auc).cast(
            "double"
        ),
    )


def roc_curve(
    df: DataFrame, is_positive: str | Column, score_col: str, num_steps: int
) -> DataFrame:
    """Compute the ROC curve at ``num_steps`` evenly spaced score quantiles.

    Each step's ``threshold`` is the exact score at that quantile, in descending order. The true and
    false positive rates are the fractions of positives and negatives scoring at or above it.
    """
    score_counts_df = _label_counts_by_score(df, is_positive, score_col)
    return (
        with_running_counts(
            score_counts_df, [F.desc("score")], ["positives", "negatives"]
        )
        .withColumn("row_count", F.expr("positives_overall + negatives_overall"))
        .withColumn("seen", F.expr("positives_so_far + negatives_so_far"))
        .withColumn(
            "first_step",
            F.expr(
                f"int({num_steps} * (seen - positives - negatives) div row_count) + 1"
            ),
        )
        .withColumn("last_step", F.expr(f"int({num_steps} * seen div row_count)"))
        .where("first_step <= last_step")
        .selectExpr(
            "explode(sequence(first_step, last_step)) AS step",
            "row_count",
            "score AS threshold",
            "try_divide(positives_so_far, positives_overall) AS true_positive_rate",
            "try_divide(negatives_so_far, negatives_overall) AS false_positive_rate",
        )
    )


def safe_ratio(numerator: float, denominator: float) -> float | None:
    """Return the ratio, or None if the denominator is zero."""
    return numerator / denominator if denominator else None


@dataclass(frozen=True)
class ConfusionMatrix:
    """Row counts by (actual, predicted) class index. Unlabelled rows are counted in ``skipped``."""

    cells: Counter[tuple[int, int]]
    skipped: int

    @classmethod
    def of(
        cls, predictions_df: DataFrame, weight: str | None = None
    ) -> ConfusionMatrix:
        """Count rows by ``label_index`` and ``predicted_index``. Only one row per pair of classes is collected."""
        count_expr = F.sum(weight) if weight else F.count("*")
        counts = (
            predictions_df.groupBy("label_index", "predicted_index")
            .agg(count_expr)
            .collect()
        )
        cells = Counter(
            {
                (actual, predicted): count
                for actual, predicted, count in counts
                if actual is not None
            }
        )
        return cls(cells, sum(count for actual, _, count in counts if actual is None))

    @property
    def scored(self) -> int:
        """The number of labelled rows."""
        return self.cells.total()

    @property
    def correct(self) -> int:
        """The number of correctly classified rows."""
        return sum(
            count
            for (actual, predicted), count in self.cells.items()
            if actual == predicted
        )

    def actual_rows(self, class_index: int) -> int:
        """Return the number of rows labelled with this class."""
        return sum(
            count for (actual, _), count in self.cells.items() if actual == class_index
        )

    def predicted_rows(self, class_index: int) -> int:
        """Return the number of rows predicted as this class."""
        return sum(
            count
            for (_, predicted), count in self.cells.items()
            if predicted == class_index
        )

    def class_number_auc(self) -> float | None:
        """Compute ROC AUC with class 0 as the negative class and the predicted class index as the score.

        This only measures how well the most frequent class is separated from all other classes.
        """
        concordant_pairs, cumulative_negatives = 0.0, 0
        for class_index in sorted({predicted for _, predicted in self.cells}):
            negatives = self.cells[0, class_index]
            concordant_pairs += (self.predicted_rows(class_index) - negatives) * (
                cumulative_negatives + negatives / 2
            )
            cumulative_negatives += negatives
        return safe_ratio(
            concordant_pairs,
            (self.scored - cumulative_negatives) * cumulative_negatives,
        )
