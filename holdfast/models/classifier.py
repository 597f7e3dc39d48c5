"""A fitted model bundled with its feature preprocessor."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import zip_longest
from typing import Any, Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from holdfast.functions.arithmetic import flag
from holdfast.models.preparation import Preparation
from holdfast.operators.metrics import confusion_metrics, roc_auc
from holdfast.session import run_concurrently
from holdfast.sources.storage import exists, read_json_document, write_json_document

log = logging.getLogger(__name__)

Model = (
    GBTClassificationModel | LogisticRegressionModel | RandomForestClassificationModel
)
_MODEL_TYPES = {model_type.__name__: model_type for model_type in Model.__args__}


@dataclass(frozen=True)
class Classifier:
    """Preprocesses and scores raw rows. `parameters` and `metrics` record training settings and evaluation results."""

    preparation: Preparation
    model: Model
    parameters: Mapping[str, Any] = field(default_factory=dict)
    metrics: Mapping[str, Any] = field(default_factory=dict)

    def score(
        self, df: DataFrame, key: Sequence[str], threshold: float = 0.5
    ) -> DataFrame:
        """Add `prob`, the positive-class probability, and `predict`, which is 1 where `prob` exceeds the threshold."""
        return self.score_vectors(self.preparation.vectors(df, key), threshold).drop(
            "features"
        )

    def score_vectors(self, vectors_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Like `score`, for rows that already have a `features` vector."""
        output_cols = {
            self.model.probabilityCol: "_chances",
            self.model.rawPredictionCol: "",
            self.model.predictionCol: "",
        }
        return (
            self.model.transform(vectors_df, output_cols)
            .select(
                *vectors_df.columns, vector_to_array(col("_chances"))[1].alias("prob")
            )
            .withColumn("predict", flag(col("prob") > threshold))
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances in descending order, breaking ties by name.

        These are the normalized impurity reduction for tree models, and absolute coefficients for linear models.
        """
        is_linear = isinstance(self.model, LogisticRegressionModel)
        weights = abs(
            (
                self.model.coefficients if is_linear else self.model.featureImportances
            ).toArray()
        )
        named_weights = zip_longest(
            self.preparation.names, weights.tolist(), fillvalue=0.0
        )
        return dict(sorted(named_weights, key=lambda item: (-item[1], item[0])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model and its preparation, with parameters, metrics and importances in `metadata.json`."""
        run_concurrently(
            spark,
            [
                lambda: self.model.write().overwrite().save(f"{path}/model"),
                lambda: self.preparation.save(spark, f"{path}/preparation"),
            ],
        )
        write_json_document(spark, f"{path}/model_type.json", type(self.model).__name__)
        metadata = {
            "parameters": self.parameters,
            "metrics": self.metrics,
            "importances": self.importances(),
        }
        write_json_document(spark, f"{path}/metadata.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read what `save` stored. Scoring doesn't need `metadata.json`, so it may be missing."""
        model = _MODEL_TYPES[read_json_document(spark, f"{path}/model_type.json")].load(
            f"{path}/model"
        )
        metadata_path = f"{path}/metadata.json"
        metadata = (
            read_json_document(spark, metadata_path)
            if exists(spark, metadata_path)
            else {}
        )
        preprocessor = Preparation.load(spark, f"{path}/preparation")
        return cls(
            preprocessor,
            model,
            metadata.get("parameters", {}),
            metadata.get("metrics", {}),
        )


def metrics_by_split(scored_df: DataFrame) -> dict[str, dict[str, float | None]]:
    """Compute confusion matrix counts, accuracy, precision, recall, F1 and ROC AUC for each `split`."""
    confusion_rows, auc_by_split = run_concurrently(
        scored_df.sparkSession,
        [
            lambda: confusion_metrics(
                scored_df, "predict", "target", ["split"]
            ).collect(),
            lambda: dict(roc_auc(scored_df, "prob", "target", ["split"]).collect()),
        ],
    )
    split_metrics = [
        row.asDict() | {"roc_auc": auc_by_split[row.split]}
        for row in sorted(confusion_rows)
    ]
    return {metrics.pop("split"): metrics for metrics in split_metrics}


def evaluate_and_save(classifier: Classifier, scores_df: DataFrame, path: str) -> None:
    """Evaluate persisted scores by split, log the metrics, and save them with the model."""
    metrics = {
        **classifier.metrics,
        **metrics_by_split(scores_df.where(isnotnull("target"))),
    }
    log.info(
        "Model quality: %s",
        {name: value for name, value in metrics.items() if name != "valid_by_tree"},
    )
    log.info("Most important features: %s", list(classifier.importances().items())[:15])
    replace(classifier, metrics=metrics).save(scores_df.sparkSession, path)
