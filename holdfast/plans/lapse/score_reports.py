"""Evaluate how well `prior_prob`, the score supplied with the extracts, predicts lapses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    try_divide,
)

from holdfast.operators.metrics import classification_report, roc_auc, threshold_curves
from holdfast.operators.quantiles import (
    approximate_deciles,
    decile_edges,
    decile_label,
    decile_table,
)
from holdfast.plans.lapse.cases import read_cases
from holdfast.sources.storage import materialize
from holdfast.sources.tables import Inputs, read_deduplicated

SCORE_COLUMN = "prior_prob"


def lapse_decile_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the lapse rate for each exact score decile."""
    return decile_table(read_cases(spark, inputs), SCORE_COLUMN, "target")


def lapse_deciles_by_group(
    spark: SparkSession, inputs: Inputs, group: str = "prod_grp"
) -> DataFrame:
    """Build a decile table per product group. Each top bin extends to 1 so that it covers any future score."""
    cases = read_cases(spark, inputs).where(isnotnull(group))
    return decile_table(cases, SCORE_COLUMN, "target", [group], ceiling=1.0)


def lapse_deciles_approx(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each snapshot a decile using approximate quantiles, for panels where a full sort is too expensive."""
    scores = read_deduplicated(spark, inputs, "policy_snapshots").select(
        "snapshot_id", SCORE_COLUMN
    )
    return approximate_deciles(materialize(scores), SCORE_COLUMN)


def score_threshold_curves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the score's ROC and precision-recall curves at every threshold, along with the ROC AUC."""
    return threshold_curves(read_cases(spark, inputs), SCORE_COLUMN, "target")


def score_classification_report(
    spark: SparkSession, inputs: Inputs, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and accuracy of the score at the given threshold."""
    predictions = read_cases(spark, inputs).withColumn(
        "predict", (col(SCORE_COLUMN) > threshold).cast("int")
    )
    return classification_report(predictions, "predict", "target")


def lapse_score_monitoring(
    spark: SparkSession, inputs: Inputs, smallest_share: float = 0.0001
) -> DataFrame:
    """Report the score's monthly ROC AUC, top-decile capture rate and lift, and distribution drift.

    Decile edges are computed across all months. `drift` is the population stability index (PSI) of a month's decile
    shares against the overall shares, with each share floored at `smallest_share`.
    """
    cases = materialize(
        read_cases(spark, inputs)
        .where(isnotnull(SCORE_COLUMN))
        .select("month", SCORE_COLUMN, "target")
    )
    cases = cases.withColumn(
        "decile", decile_label(SCORE_COLUMN, decile_edges(cases, SCORE_COLUMN))
    )
    decile_counts = dict(cases.groupBy("decile").count().collect())

    def psi_term(decile: str) -> Column:
        actual_share = greatest(
            count_if(col("decile") == decile) / count("*"), lit(smallest_share)
        )
        expected_share = max(
            decile_counts[decile] / sum(decile_counts.values()), smallest_share
        )
        return (actual_share - expected_share) * log(actual_share / expected_share)

    is_lapse = col("target") == 1
    is_top_decile = col("decile") == max(
        decile_counts, key=lambda decile: int(decile[1:]), default=""
    )
    capture_rate = try_divide(count_if(is_top_decile & is_lapse), count_if(is_lapse))
    stats = {
        "cases": count("*"),
        "lapses": count_if(is_lapse),
        "mean_score": avg(SCORE_COLUMN),
    }
    metrics = {
        "top_cases": count_if(is_top_decile),
        "top_capture": capture_rate,
        "top_lift": try_divide(capture_rate * count("*"), count_if(is_top_decile)),
        "drift": sum(map(psi_term, sorted(decile_counts)), lit(0.0)),
    }
    monthly = cases.groupBy("month").agg(
        *[expr.alias(name) for name, expr in (stats | metrics).items()]
    )
    return monthly.join(
        roc_auc(cases, SCORE_COLUMN, "target", ["month"]), "month"
    ).select("month", *stats, "roc_auc", *metrics)
