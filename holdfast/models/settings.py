"""Hyperparameters for gradient-boosted trees."""

from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for gradient-boosted trees.

    All `trees` are fitted unless early stopping is enabled, which requires validation rows and a `patience`. Training
    then stops after `patience` consecutive trees without improvement in the `stop_on` validation metric (`loss` or
    `roc_auc`), and the model is truncated to the best iteration. Ties go to the earliest iteration.
    """

    learning_rate: float = 0.05
    trees: int = 100
    max_depth: int = 5
    min_leaf_rows: int = 20
    row_share: float = 0.8
    feature_share: float = 0.9
    positive_weight: float = 1.0
    min_gain: float = 0.0
    patience: int | None = None
    stop_on: str = "loss"
    seed: int = 42

    def mllib_parameters(self) -> dict[str, Any]:
        """Return the settings as keyword arguments for MLlib's `GBTClassifier`."""
        return {
            "labelCol": "target",
            "weightCol": "weight",
            "stepSize": float(self.learning_rate),
            "maxIter": self.trees,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "subsamplingRate": float(self.row_share),
            "featureSubsetStrategy": str(float(self.feature_share)),
            "minInfoGain": float(self.min_gain),
            "seed": self.seed,
        }
