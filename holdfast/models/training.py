"""Fitting boosted trees, forests and logistic regressions."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from threading import Lock
from typing import Self

from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from holdfast.models.blocks import BinnedRows, UnpartitionedRows
from holdfast.models.boosting import fit_boosted_trees
from holdfast.models.classifier import Classifier, Model
from holdfast.models.forest import forest_importances
from holdfast.models.preparation import Preparation
from holdfast.models.settings import BoostSettings
from holdfast.models.stopping import (
    first_trees,
    find_early_stopping_point,
    validation_curve,
)
from holdfast.operators.sampling import sample_rows
from holdfast.session import tune_for_wide_rows
from holdfast.sources.storage import checkpoint

# MLlib can't grow a tree deeper than this.
MAX_TREE_DEPTH = 30

_MAX_ROWS_PER_TASK = 1_000_000
_ROWS_WORTH_A_TASK = 2_500
# On fewer rows a fit's time goes into starting jobs, which MLlib does faster than Python tasks do.
_ROWS_WORTH_BLOCKS = 30_000


@dataclass(frozen=True)
class TrainingSet:
    """The prepared `train` and `valid` rows of a table with `target` and `split`, ready for any number of fits.

    MLlib samples rows by their position, so the rows are laid out by their key, in a number of partitions
    that follows from their count alone. The same rows then always give the same model. `sets_at_once` says how many
    such sets share the cores, which changes no model either.

    Trees on a large set need only its bins, which are made from the `unsorted` rows. Its `vectors` aren't stored, so
    the table that it was made from must outlast it.
    """

    preparation: Preparation
    vectors: DataFrame
    class_sizes: tuple[int, int]
    has_validation: bool
    sets_at_once: int = 1
    unsorted: UnpartitionedRows | None = None
    _binning: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        preparation: Preparation,
        max_training_rows: int | None = None,
    ) -> Self:
        """Prepare every `valid` row, and every `train` row or, if given, at most so many at random."""
        rows = rows.where(col("split").isin("train", "valid"))
        sizes = {
            (split, target): n
            for split, target, n in rows.groupBy("split", "target").count().collect()
        }
        population = sum(n for (split, _), n in sizes.items() if split == "train")
        if max_training_rows is not None and population > max_training_rows:
            drawn = sample_rows(
                rows.where("split = 'train'"),
                key,
                max_training_rows,
                seed=0,
                population=population,
            )
            return cls.of(
                drawn.unionByName(rows.where("split = 'valid'")),
                key,
                preparation,
                max_training_rows,
            )
        class_sizes = (sizes.get(("train", 0), 0), sizes.get(("train", 1), 0))
        total = sum(sizes.values())
        if not any(class_sizes):
            raise ValueError("There are no training rows")
        # Every tree level is a job, so on small sets many tiny tasks cost more than they save.
        tasks = math.ceil(
            max(math.sqrt(total / _ROWS_WORTH_A_TASK), total / _MAX_ROWS_PER_TASK)
        )
        is_valid = (col("split") == "valid").alias("is_valid")
        unsorted = UnpartitionedRows(
            preparation.arrays(rows, key).select(*key, "features", "target", is_valid),
            key,
            tasks,
        )
        features = array_to_vector(col("features")).alias("features")
        vectors = unsorted.laid_out(unsorted.rows).select(
            features, "target", "is_valid"
        )
        if sum(class_sizes) < _ROWS_WORTH_BLOCKS:
            return cls(
                preparation, checkpoint(vectors), class_sizes, total > sum(class_sizes)
            )
        tune_for_wide_rows(rows.sparkSession)
        return cls(
            preparation,
            vectors,
            class_sizes,
            total > sum(class_sizes),
            unsorted=unsorted,
        )

    def validation_scores(self, classifier: Classifier) -> DataFrame:
        """`target`, `prob` and `predict` of the validation rows."""
        return classifier.score_vectors(self.vectors.where("is_valid")).select(
            "target", "prob", "predict"
        )

    def fit_boosted(
        self, settings: BoostSettings, expected_trees: int = 0
    ) -> Classifier:
        """Boosted trees. The parameters record `trees_kept`, and as `trees_fitted` the round that ended it.

        `expected_trees`, such as those that a trial kept, spares a fit with patience some restarts and changes nothing.
        Large sets are boosted on binned blocks, which needs no restarts.
        """
        if sum(self.class_sizes) >= _ROWS_WORTH_BLOCKS:
            return self._boost_blocks(settings)
        if not (self.has_validation and settings.patience):
            counts = dict.fromkeys(["trees_fitted", "trees_kept"], settings.trees)
            return Classifier(
                self.preparation,
                self._grow(settings, settings.trees),
                asdict(settings) | counts,
            )

        # MLlib can't continue a fit, but with one seed a longer fit begins with the same trees.
        # So the fit is doubled until patience runs out within it. That grows under four times the trees needed.
        trees = kept = fitted = 0
        while trees < settings.trees and fitted - kept < settings.patience:
            trees = min(
                2 * trees or expected_trees + 2 * settings.patience, settings.trees
            )
            model = self._grow(settings, trees)
            valid = self._weighted(1.0, settings.positive_weight).where("is_valid")
            curve = validation_curve(model, valid, settings.stop_on)
            kept, fitted = find_early_stopping_point(
                curve, settings.patience, lower_is_better=settings.stop_on == "loss"
            )
        return Classifier(
            self.preparation,
            first_trees(model, kept),
            asdict(settings) | {"trees_fitted": fitted, "trees_kept": kept},
            {"valid_by_tree": {settings.stop_on: curve[:fitted]}},
        )

    def fit_forest(
        self, trees: int = 100, max_depth: int = MAX_TREE_DEPTH, seed: int = 42
    ) -> Classifier:
        """A random forest, by default of fully grown trees."""
        estimator = RandomForestClassifier(
            labelCol="target", numTrees=trees, maxDepth=max_depth, seed=seed
        )
        model = _without_summary(estimator.fit(self.vectors.where("NOT is_valid")))
        return Classifier(
            self.preparation,
            model,
            {"trees": trees, "max_depth": max_depth, "seed": seed},
        )

    def forest_importances(
        self, trees: int = 100, max_depth: int = MAX_TREE_DEPTH, seed: int = 42
    ) -> dict[str, float]:
        """The importances of a random forest. That of a large set is grown in tasks and never put together."""
        if sum(self.class_sizes) < _ROWS_WORTH_BLOCKS:
            return self.fit_forest(trees, max_depth, seed).importances()
        shares = forest_importances(self._binned, trees, max_depth, seed).tolist()
        return dict(
            sorted(
                zip(self.preparation.names, shares),
                key=lambda item: (-item[1], item[0]),
            )
        )

    def fit_logistic(self, loss_weight: float = 1.0) -> Classifier:
        """Logistic regression in which both classes weigh the same.

        It minimises half the sum of squared coefficients plus `loss_weight` times the summed loss.
        """
        total = sum(self.class_sizes)
        estimator = LogisticRegression(
            labelCol="target",
            weightCol="weight",
            regParam=1 / (loss_weight * total),
            standardization=False,
        )
        balanced = self._weighted(
            *[total / (2 * max(size, 1)) for size in self.class_sizes]
        )
        model = _without_summary(
            estimator.setTol(1e-7).setMaxIter(500).fit(balanced.where("NOT is_valid"))
        )
        return Classifier(self.preparation, model, {"loss_weight": loss_weight})

    @cached_property
    def _binned(self) -> BinnedRows:
        if self.unsorted:
            return BinnedRows.of_unsorted(
                self.unsorted, sum(self.class_sizes), self.sets_at_once
            )
        return BinnedRows.of(self.vectors, sum(self.class_sizes), self.sets_at_once)

    def _boost_blocks(self, settings: BoostSettings) -> Classifier:
        with self._binning:
            rows = self._binned
        patience = settings.patience if self.has_validation else None
        model, curve = fit_boosted_trees(
            self.vectors.sparkSession, rows, replace(settings, patience=patience)
        )
        counts = {
            "trees_fitted": len(curve) or settings.trees,
            "trees_kept": model.getNumTrees,
        }
        metrics = {"valid_by_tree": {settings.stop_on: curve}} if patience else {}
        return Classifier(self.preparation, model, asdict(settings) | counts, metrics)

    def _grow(self, settings: BoostSettings, trees: int) -> GBTClassificationModel:
        estimator = GBTClassifier(**replace(settings, trees=trees).mllib_parameters())
        return estimator.fit(
            self._weighted(1.0, settings.positive_weight).where("NOT is_valid")
        )

    def _weighted(self, negative: float, positive: float) -> DataFrame:
        return self.vectors.withColumn(
            "weight", when(col("target") == 1, positive).otherwise(negative)
        )


def _without_summary(model: Model) -> Model:
    """Drop MLlib's training summary.

    It holds the session and travels with the model into every scoring task. A session that has used an
    `Observation` can't be serialised, so scoring would fail.
    """
    model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return model
