"""Exact binary classification metrics against a 0/1 target. Rows with a null score are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    stack,
    try_divide,
)

from holdfast.operators.joins import join_group_summary
from holdfast.operators.quantiles import with_cumulative_counts, value_counts


def _cumulative_class_counts(
    scored: DataFrame, score: str, target: str, by: Sequence[str]
) -> DataFrame:
    class_counts = {
        "pos": count_if(col(target) == 1),
        "neg": count_if(col(target) == 0),
    }
    return with_cumulative_counts(
        value_counts(scored.where(isnotnull(score)), score, by, **class_counts),
        by,
        list(class_counts),
    )


def _roc_auc_column() -> Column:
    u_statistic = F.sum(col("pos") * (col("neg_upto") - col("neg") / 2))
    return try_divide(u_statistic, F.sum("pos").cast("double") * F.sum("neg")).alias(
        "roc_auc"
    )


def roc_auc(
    scored: DataFrame, score: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC per group, counting tied scores as half. The result is null unless both classes are present."""
    return (
        _cumulative_class_counts(scored, score, target, by)
        .groupBy(*by)
        .agg(_roc_auc_column())
    )


def threshold_curves(scored: DataFrame, score: str, target: str) -> DataFrame:
    """Compute ROC and precision-recall curves, one row per distinct score, predicting 1 for scores >= `threshold`."""
    cumulative_counts = _cumulative_class_counts(scored, score, target, [])
    tp = col("pos_total") - col("pos_upto") + col("pos")
    fp = col("neg_total") - col("neg_upto") + col("neg")
    curves = cumulative_counts.select(
        col("value").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "pos_total").alias("recall"),
        try_divide(fp, "neg_total").alias("fpr"),
        try_divide(tp, tp + fp).alias("precision"),
    )
    return join_group_summary(
        curves, cumulative_counts.agg(_roc_auc_column()), [], ["threshold"]
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _divide_or_zero(tp, tp + fp),
        "recall": _divide_or_zero(tp, tp + fn),
        "f1": _divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion_metrics(
    predictions: DataFrame, prediction: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `tp`, `fp`, `fn`, `tn`, accuracy, and the positive class's precision, recall and F1 per group.

    A ratio with a zero denominator is 0.
    """
    outcomes = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    counts = [
        count_if((col(prediction) == predicted) & (col(target) == actual)).alias(name)
        for name, (predicted, actual) in outcomes.items()
    ]
    tp, fp, fn, tn = map(col, outcomes)
    rates = {
        "accuracy": _divide_or_zero(tp + tn, tp + fp + fn + tn),
        **_precision_recall_f1(tp, fp, fn),
    }
    return predictions.groupBy(*by).agg(*counts).withColumns(rates)


def classification_report(
    predictions: DataFrame, prediction: str, target: str
) -> DataFrame:
    """Return four rows of metrics: one per class, followed by their `macro` and `weighted` averages."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    negatives = tn + fp
    positives = tp + fn
    null_counts = [lit(None).cast("long")] * 3
    total = negatives + positives
    neg_metrics = _precision_recall_f1(tn, fn, fp)
    pos_metrics = _precision_recall_f1(tp, fp, fn)
    report_rows = {
        "0": [tn, fn, fp, negatives, *neg_metrics.values()],
        "1": [tp, fp, fn, positives, *pos_metrics.values()],
        "macro": [
            *null_counts,
            total,
            *[(neg_metrics[m] + pos_metrics[m]) / 2 for m in pos_metrics],
        ],
        "weighted": [
            *null_counts,
            total,
            *[
                _divide_or_zero(
                    neg_metrics[m] * negatives + pos_metrics[m] * positives, total
                )
                for m in pos_metrics
            ],
        ],
    }
    cells = [
        cell
        for label, row in report_rows.items()
        for cell in (lit(label), *row, col("accuracy"))
    ]
    report = confusion_metrics(predictions, prediction, target).select(
        stack(lit(len(report_rows)), *cells)
    )
    return report.toDF("label", "tp", "fp", "fn", "support", *pos_metrics, "accuracy")
