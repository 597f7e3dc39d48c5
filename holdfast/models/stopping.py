"""Early stopping for gradient-boosted trees, based on per-iteration validation metrics."""

import re
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    get,
    lit,
    posexplode,
    size,
)

from holdfast.functions.arithmetic import constant_array
from holdfast.operators.metrics import roc_auc


def validation_curve(
    model: GBTClassificationModel, valid_df: DataFrame, metric: str
) -> list[float | None]:
    """Return the validation `loss` or `roc_auc` after each boosting iteration. ROC AUC requires both classes."""
    if metric == "loss":
        return list(model.evaluateEachIteration(valid_df))
    if metric != "roc_auc":
        raise ValueError(f"Unknown measure {metric!r}; use loss or roc_auc")
    auc_by_tree = dict(
        roc_auc(
            _margins_by_tree(model, valid_df), "margin", "target", ["tree"]
        ).collect()
    )
    return [auc_by_tree.get(tree) for tree in range(1, model.getNumTrees + 1)]


def find_early_stopping_point(
    curve: Sequence[float | None], patience: int, lower_is_better: bool
) -> tuple[int, int]:
    """Return the earliest best iteration and the iteration where `patience` or the curve runs out, both 1-based."""
    if None in curve:
        return len(curve), len(curve)
    scores = [-value if lower_is_better else value for value in curve]
    best_idx = 0
    for idx, score in enumerate(scores):
        if score > scores[best_idx]:
            best_idx = idx
        elif idx - best_idx >= patience:
            return best_idx + 1, idx + 1
    return best_idx + 1, len(curve)


def first_trees(
    model: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Truncate the model to its first `num_trees` trees. MLlib only exposes the required constructor in Scala."""
    java_class = getattr(
        SparkContext._jvm, "org.apache.spark.ml.classification.GBTClassificationModel"
    )
    jmodel = model._java_obj
    return GBTClassificationModel(
        java_class(
            model.uid, jmodel.trees()[:num_trees], jmodel.treeWeights()[:num_trees]
        )
    )


def _margins_by_tree(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Return each row's `target` and cumulative `margin` after each `tree`, using leaf indices from a single pass."""
    # `toDebugString` lists each tree's leaves in the same order as the `leafCol` indices.
    tree_dumps = re.split(r"Tree \d+ \(weight", model.toDebugString)[1:]
    leaf_values, tree_offsets = [], []
    for tree_dump, weight in zip(tree_dumps, model.treeWeights):
        tree_offsets.append(len(leaf_values))
        leaf_values += [
            weight * float(value) for value in re.findall(r"Predict: (\S+)", tree_dump)
        ]

    def append_margin(acc: Column, leaf: Column) -> Column:
        leaf_idx = get(constant_array(tree_offsets), size(acc) - 1) + leaf
        return array_append(
            acc,
            element_at(acc, -1)
            + get(constant_array(leaf_values), leaf_idx.cast("int")),
        )

    margins = aggregate(
        vector_to_array(col("leaves")),
        array(lit(0.0)).cast("array<double>"),
        append_margin,
    )
    leaves_df = model.transform(df, {model.leafCol: "leaves"})
    return leaves_df.select("target", posexplode(margins).alias("tree", "margin"))
