"""Classification and regression metrics. Rows with a missing label or prediction are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import record, total
from sparksift.plans.projection import union_with_labels
from sparksift.plans.ranking import with_preceding_aggregates


def confusion_matrix(rows: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return the `doc_count` for each observed pair of `actual` and `predicted` classes."""
    pairs_df = rows.select(
        F.col(actual).alias("actual"), F.col(predicted).alias("predicted")
    ).dropna()
    return pairs_df.groupBy("actual", "predicted").agg(F.count("*").alias("doc_count"))


def evaluate_classes(rows: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Compute per-class precision and recall for a multiclass classifier."""
    confusion_df = confusion_matrix(rows, actual, predicted).selectExpr(
        "*", "explode(array_distinct(array(actual, predicted))) AS label"
    )
    conditions = {
        "doc_count": "actual = label",
        "predicted_count": "predicted = label",
        "correct": "actual = predicted",
    }
    counts_df = confusion_df.groupBy("label").agg(
        *(
            F.expr(f"sum(if({condition}, doc_count, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(correct, predicted_count) AS precision_score",
        "try_divide(correct, doc_count) AS recall_score",
    )


def evaluate_classifier(
    rows: DataFrame, actual: str, probability: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute binary classification metrics per `threshold` for a boolean label. Each row includes the exact ROC AUC.

    The AUC counts positive-negative pairs using a running sum over the distinct probabilities.
    """
    is_positive = F.col(actual)
    score = F.col(probability)
    score_counts_df = (
        rows.dropna(subset=[actual, probability])
        .groupBy(probability)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )

    def build_confusion_counts(threshold: float) -> Column:
        cells = {
            "tp": ("positives", True),
            "fp": ("negatives", True),
            "tn": ("negatives", False),
            "fn": ("positives", False),
        }
        counts = {
            name: total(F.when((score >= threshold) == prediction, F.col(count_column)))
            for name, (count_column, prediction) in cells.items()
        }
        return record(threshold=F.lit(threshold), **counts)

    summary_df = with_preceding_aggregates(
        score_counts_df, [], [probability], sums={"lower": F.col("negatives")}
    ).agg(
        F.array(*map(build_confusion_counts, thresholds)).alias("_cells"),
        F.expr(
            "try_divide(sum(positives * (lower + negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc_roc"
        ),
    )
    return summary_df.select(F.inline("_cells"), "auc_roc").selectExpr(
        "* EXCEPT (auc_roc)",
        "try_divide(tp, tp + fp) AS precision_score",
        "try_divide(tp, tp + fn) AS recall_score",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        "auc_roc",
    )


def evaluate_regression(
    rows: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `doc_count`, the mean squared error `mse` and `r_squared`, which is null if all labels are equal."""
    mse = F.avg(F.pow(F.col(actual) - F.col(predicted), 2))
    r_squared = F.when(
        F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
    )
    grouped = rows.dropna(subset=[actual, predicted]).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("doc_count"), mse.alias("mse"), r_squared.alias("r_squared")
    )


def evaluate_regression_by(
    rows: DataFrame, actual: str, predicted: str, segment: str
) -> DataFrame:
    """Run `evaluate_regression` per `segment` value and overall. `scope` is the segment column's name or 'all'."""
    scopes = {segment: [segment], "all": []}
    return union_with_labels(
        "scope",
        {
            scope: evaluate_regression(rows, actual, predicted, by)
            for scope, by in scopes.items()
        },
    )
