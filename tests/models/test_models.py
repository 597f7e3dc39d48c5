import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from holdfast.models.classifier import Classifier, metrics_by_split
from holdfast.models.preparation import Preparation
from holdfast.models.stopping import find_early_stopping_point
from holdfast.models.training import BoostSettings, TrainingSet
from holdfast.sources.storage import materialize
from tests.support import pairwise_roc_auc, assert_same_rows, read_json, to_tuples

NUMERIC_FEATURES = ["a", "b", "c", "unused"]
SETTINGS = BoostSettings(learning_rate=0.3, trees=5, max_depth=4, min_leaf_rows=5)


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic data with a known signal and nulls, plus an unseen category and an outlier in the test split."""
    rng = np.random.default_rng(0)
    data = pd.DataFrame(rng.normal(size=(1200, 3)), columns=["a", "b", "c"])
    data = data.assign(
        id=data.index, unused=1.0, kind=rng.choice(["x", "y"], len(data))
    )
    data["target"] = (
        2 * data.a + data.b * data.c + (data.kind == "x") + rng.normal(size=len(data))
        > 2
    ) * 1
    data["split"] = np.where(data.id < 900, "train", "test")
    data.loc[1199, ["kind", "a"]] = ["unseen", 99.0]
    return materialize(
        spark.createDataFrame(data).withColumn("c", when(col("id") % 9 > 0, col("c")))
    )


@pytest.fixture(scope="module")
def classifier(rows):
    preprocessor = Preparation.unit_scaled(
        rows.where("split = 'train'"), NUMERIC_FEATURES, ["kind"]
    )
    return TrainingSet.of(rows, ["id"], preprocessor).fit_boosted(SETTINGS)


def scores(classifier, rows):
    return classifier.score(rows, ["id"]).select("id", "prob")


def test_boosting_learns_signal_without_test_data_leakage(classifier, rows):
    scored = materialize(classifier.score(rows, ["id"]))
    test_pdf = scored.where("split = 'test'").toPandas()
    assert (
        test_pdf.prob.between(0, 1).all()
        and (test_pdf.predict == (test_pdf.prob > 0.5)).all()
    )
    assert (
        0.85
        < pairwise_roc_auc(test_pdf)
        == pytest.approx(metrics_by_split(scored)["test"]["roc_auc"])
    )
    assert next(iter(classifier.importances())) == "a"
    features = classifier.preparation.inputs(rows.where("id = 1199"), ["id"]).first()
    assert features.kind == -1 and features.a > 10


def test_model_is_independent_of_partitioning(classifier, rows):
    refitted = TrainingSet.of(
        rows.repartition(5, "b"), ["id"], classifier.preparation
    ).fit_boosted(SETTINGS)
    assert_same_rows(
        scores(refitted, rows), to_tuples(scores(classifier, rows)), tolerance=0
    )


def test_reloaded_model_scores_identically_even_without_metadata(
    spark, classifier, rows, tmp_path
):
    classifier.save(spark, str(tmp_path))
    assert (
        read_json(tmp_path / "metadata.json")["importances"] == classifier.importances()
    )
    assert Classifier.load(spark, str(tmp_path)).parameters == classifier.parameters
    (tmp_path / "metadata.json").unlink()
    reloaded = Classifier.load(spark, str(tmp_path))
    assert_same_rows(
        scores(reloaded, rows.drop("target")),
        to_tuples(scores(classifier, rows)),
        tolerance=0,
    )


def test_fits_all_trees_when_early_stopping_is_disabled(rows):
    training = TrainingSet.of(
        rows.replace("test", "valid"), ["id"], Preparation.zero_filled(NUMERIC_FEATURES)
    )
    assert (
        training.fit_boosted(
            replace(SETTINGS, learning_rate=0.0001, trees=8, max_depth=1)
        ).model.getNumTrees
        == 8
    )


def test_early_stopping_tolerates_plateaus_and_keeps_first_best_round():
    curve = [0.5, 0.5, 0.4, 0.7, 0.7, 0.6, 0.7, 0.9]
    assert [
        find_early_stopping_point(curve, patience, False) for patience in (2, 3, 4)
    ] == [(1, 3), (4, 7), (8, 8)]
    assert find_early_stopping_point(curve, 3, True) == (
        3,
        6,
    ) and find_early_stopping_point([None] * 5, 2, False) == (5, 5)


def test_max_training_rows_limits_training_set(rows):
    assert (
        sum(
            TrainingSet.of(
                rows,
                ["id"],
                Preparation.zero_filled(NUMERIC_FEATURES),
                max_training_rows=100,
            ).class_sizes
        )
        == 100
    )


@pytest.mark.parametrize(
    ("expected_trees", "grown"), [(0, [100, 200, 400]), (140, [240])]
)
def test_early_stopping_doubles_tree_count_instead_of_fitting_the_maximum(
    rows, monkeypatch, expected_trees, grown
):
    """Stub each model as its tree count, with a synthetic validation loss that is lowest at tree 151."""
    tree_counts = []
    monkeypatch.setattr(
        TrainingSet,
        "_grow",
        lambda _, settings, trees: tree_counts.append(trees) or trees,
    )
    monkeypatch.setattr(
        "holdfast.models.training.validation_curve",
        lambda n, *_: [abs(t - 150) for t in range(n)],
    )
    monkeypatch.setattr("holdfast.models.training.first_trees", min)
    training = TrainingSet(
        Preparation.zero_filled(NUMERIC_FEATURES),
        rows.selectExpr("*", "true AS is_valid"),
        (1, 1),
        True,
    )
    fitted = training.fit_boosted(
        BoostSettings(trees=1_000, patience=50), expected_trees
    )
    assert (tree_counts, fitted.model, fitted.parameters["trees_fitted"]) == (
        grown,
        151,
        201,
    )


def test_logistic_regression_converges_to_regularised_optimum(rows):
    preprocessor = Preparation.unit_scaled(
        rows.where("split = 'train'"), NUMERIC_FEATURES
    )
    data = (
        TrainingSet.of(rows, ["id"], preprocessor)
        .fit_logistic()
        .score(rows, ["id"])
        .toPandas()
        .fillna(0)
    )
    values = data[["a", "b", "c"]]
    is_train = (data.split == "train").to_numpy()
    x = np.column_stack(
        [
            (values - values[is_train].min())
            / (values[is_train].max() - values[is_train].min()),
            data.unused,
        ]
    )
    y = data.target[is_train].to_numpy()
    penalty = np.diag([1.0, 1, 1, 0])
    beta = np.zeros(4)
    weights = len(y) / (2 * np.bincount(y)[y])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x[is_train] @ beta))
        hessian = x[is_train].T * (weights * p * (1 - p)) @ x[is_train] + penalty
        beta -= np.linalg.solve(
            hessian, x[is_train].T @ (weights * (p - y)) + penalty @ beta
        )
    assert np.allclose(data.prob, 1 / (1 + np.exp(-x @ beta)), atol=1e-3)


def test_scoring_works_after_session_has_used_an_observation(spark, rows):
    spark.range(1).observe(Observation(), count("*")).collect()
    training = TrainingSet.of(rows, ["id"], Preparation.zero_filled(NUMERIC_FEATURES))
    for classifier in (training.fit_logistic(), training.fit_forest(trees=2)):
        assert len(to_tuples(scores(classifier, rows))) == 1200
