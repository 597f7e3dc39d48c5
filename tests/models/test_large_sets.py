"""Tests for tree training on blocks of binned rows, the code path used for large training sets."""

import platform
import resource
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from holdfast.models import boosting, forest
from holdfast.models.blocks import BinnedRows
from holdfast.models.classifier import Classifier
from holdfast.models.preparation import Preparation
from holdfast.models.training import BoostSettings, TrainingSet
from holdfast.sources.storage import materialize
from tests.support import pairwise_roc_auc

PREPARATION = Preparation.zero_filled(["a", "b", "few", "unused"])
NO_SUBSAMPLING_SETTINGS = BoostSettings(
    learning_rate=0.3,
    trees=3,
    max_depth=3,
    min_leaf_rows=40,
    row_share=1.0,
    feature_share=1.0,
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    data = pd.DataFrame(rng.normal(size=(3000, 2)), columns=["a", "b"])
    data = data.assign(id=data.index, few=rng.integers(4, size=len(data)), unused=1.0)
    data["target"] = (
        data.a + data.b * data.few / 3 + rng.normal(size=len(data)) > 0.5
    ) * 1
    data["split"] = np.where(data.id < 2400, "train", "valid")
    return materialize(spark.createDataFrame(data))


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.of(rows, ["id"], PREPARATION)


def force_large_set_path(monkeypatch):
    monkeypatch.setattr("holdfast.models.training._ROWS_WORTH_BLOCKS", 0)
    monkeypatch.delattr(TrainingSet, "_grow")


def predict_probabilities(classifier, rows):
    return classifier.score(rows, ["id"]).toPandas().sort_values("id").prob.to_numpy()


@pytest.mark.parametrize(
    "changes",
    [{"patience": 3}, {"max_depth": 8, "min_gain": 1e-3}, {"positive_weight": 2.7}],
)
def test_block_training_matches_mllib_without_subsampling(
    rows, training, monkeypatch, changes
):
    if "positive_weight" in changes:
        # MLlib's bin edges depend on the sample weights, unless every distinct value has its own bin.
        rows = rows.withColumns({name: F.round(col(name) * 3) for name in ("a", "b")})
        training = TrainingSet.of(rows, ["id"], PREPARATION)
    expected = training.fit_boosted(replace(NO_SUBSAMPLING_SETTINGS, **changes))
    force_large_set_path(monkeypatch)
    actual = training.fit_boosted(replace(NO_SUBSAMPLING_SETTINGS, **changes))
    assert predict_probabilities(actual, rows) == pytest.approx(
        predict_probabilities(expected, rows), abs=1e-12
    )
    assert (
        actual.importances() == pytest.approx(expected.importances())
        and actual.parameters == expected.parameters
    )
    if "patience" in changes:
        assert actual.metrics["valid_by_tree"]["loss"] == pytest.approx(
            expected.metrics["valid_by_tree"]["loss"]
        )


def test_subsampled_model_is_independent_of_partitioning_and_aggregation_strategy(
    rows, training, monkeypatch
):
    force_large_set_path(monkeypatch)
    settings = replace(
        NO_SUBSAMPLING_SETTINGS, trees=2, max_depth=2, row_share=0.7, feature_share=0.6
    )
    expected = predict_probabilities(training.fit_boosted(settings), rows)
    monkeypatch.setattr("holdfast.models.blocks._MOST_BYTES_COLLECTED", 1)
    monkeypatch.setattr("holdfast.models.boosting._LONGEST_LINEAGE", 1)
    repartitioned = TrainingSet.of(rows.repartition(5, "b"), ["id"], PREPARATION)
    assert (
        predict_probabilities(repartitioned.fit_boosted(settings), rows) == expected
    ).all()


def test_large_fit_stops_early_on_exact_roc_auc_without_refitting(
    spark, training, monkeypatch, tmp_path
):
    force_large_set_path(monkeypatch)
    fitted = training.fit_boosted(
        replace(
            NO_SUBSAMPLING_SETTINGS,
            learning_rate=0.6,
            trees=1000,
            patience=2,
            stop_on="roc_auc",
        )
    )
    curve = fitted.metrics["valid_by_tree"]["roc_auc"]
    num_trees = fitted.model.getNumTrees
    assert num_trees == fitted.parameters["trees_kept"] == np.argmax(curve) + 1
    assert len(curve) == fitted.parameters["trees_fitted"] == num_trees + 2
    fitted.save(spark, str(tmp_path))
    scored = training.validation_scores(
        Classifier.load(spark, str(tmp_path))
    ).toPandas()
    assert pairwise_roc_auc(scored) == pytest.approx(max(curve), abs=1e-12)


def test_large_fit_keeps_all_trees_when_validation_set_has_one_class(rows, monkeypatch):
    force_large_set_path(monkeypatch)
    training = TrainingSet.of(
        rows.where("split = 'train' OR target = 0"), ["id"], PREPARATION
    )
    fitted = training.fit_boosted(
        replace(NO_SUBSAMPLING_SETTINGS, max_depth=1, patience=1, stop_on="roc_auc")
    )
    assert (
        fitted.model.getNumTrees == 3
        and fitted.metrics["valid_by_tree"]["roc_auc"] == [None] * 3
    )


def test_uses_all_training_rows_by_default(spark, monkeypatch):
    monkeypatch.setattr("holdfast.models.training.checkpoint", lambda vectors: vectors)
    large_df = spark.range(5_000_002).selectExpr(
        "id", "id AS a", "id % 2 AS target", "'train' AS split"
    )
    assert TrainingSet.of(
        large_df, ["id"], Preparation.zero_filled(["a"])
    ).class_sizes == (2_500_001, 2_500_001)


def test_large_forest_feature_importances_match_mllib(training, monkeypatch):
    expected = training.forest_importances(trees=20)
    force_large_set_path(monkeypatch)
    monkeypatch.delattr(TrainingSet, "fit_forest")
    actual = training.forest_importances(trees=20)
    assert actual == pytest.approx(expected, abs=0.05) and actual["unused"] == 0
    assert sum(actual.values()) == pytest.approx(1)


def test_fully_grown_subtree_removes_all_impurity_for_distinct_rows(monkeypatch):
    monkeypatch.setattr(forest, "_NODES_AT_ONCE", 3)
    rng = np.random.default_rng(0)
    bins = np.array(np.divmod(rng.permutation(1024)[:300], 32), np.uint8).T
    target = rng.random(300) < 0.3
    weights = rng.integers(1, 200, 300)
    impurity_decrease = forest._Forest([], 2, 30, 0).finish(
        (0, 1), [(bins, target, weights)]
    )
    positive_rate = np.average(target, weights=weights)
    assert impurity_decrease.sum() == pytest.approx(
        weights.sum() * positive_rate * (1 - positive_rate)
    )


def test_bin_edge_estimation_is_deterministic(training, monkeypatch):
    monkeypatch.setattr("holdfast.models.blocks._ROWS_FOR_EDGES", 300)
    first, second = (
        np.concatenate(BinnedRows.of(training.vectors, 2400).edges).tolist()
        for _ in range(2)
    )
    assert first == second


def test_lineage_truncation_does_not_reapply_trees(training, monkeypatch):
    force_large_set_path(monkeypatch)
    rows_routed = training.vectors.sparkSession.sparkContext.accumulator(0)
    original_leaf_rows = boosting.leaf_rows
    monkeypatch.setattr(
        boosting,
        "leaf_rows",
        lambda *args: rows_routed.add(len(args[-1])) or original_leaf_rows(*args),
    )
    monkeypatch.setattr(boosting, "_LONGEST_LINEAGE", 2)
    training.fit_boosted(replace(NO_SUBSAMPLING_SETTINGS, trees=5, max_depth=1))
    assert rows_routed.value == 4 * 3000


def test_nodes_that_fit_in_one_block_are_grown_without_a_job_per_level(
    rows, training, monkeypatch
):
    force_large_set_path(monkeypatch)
    jobs = []
    original_summed = boosting.summed
    settings = replace(NO_SUBSAMPLING_SETTINGS, trees=2, max_depth=8, min_gain=1e-3)
    with monkeypatch.context() as patch:
        patch.setattr(
            boosting, "summed", lambda *args: jobs.append(1) or original_summed(*args)
        )
        expected = predict_probabilities(training.fit_boosted(settings), rows)
    assert len(jobs) == settings.trees
    monkeypatch.setattr(boosting, "MOST_ROWS_PER_BLOCK", 500)
    assert predict_probabilities(training.fit_boosted(settings), rows) == pytest.approx(
        expected, abs=1e-12
    )


def test_partitions_hold_multiple_blocks_and_model_is_independent_of_parallelism(
    spark, rows, monkeypatch
):
    force_large_set_path(monkeypatch)
    monkeypatch.setattr("holdfast.models.blocks._ROWS_WORTH_A_BLOCK", 100)
    monkeypatch.setattr("holdfast.models.blocks._ROWS_WORTH_A_TASK", 100)
    monkeypatch.setattr("holdfast.models.training._ROWS_WORTH_A_TASK", 200)
    predictions = []
    for cores in (2, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        training = TrainingSet.of(rows, ["id"], PREPARATION)
        predictions.append(
            predict_probabilities(
                training.fit_boosted(
                    replace(NO_SUBSAMPLING_SETTINGS, trees=2, row_share=0.7)
                ),
                rows,
            )
        )
        assert (training._binned.count, training._binned.blocks.getNumPartitions()) == (
            5,
            cores,
        )
    assert (predictions[0] == predictions[1]).all()


def test_large_set_builds_same_blocks_without_checkpointing_vectors(rows, monkeypatch):
    def collect_edges_and_blocks(training):
        blocks = sorted(
            training._binned.blocks.collect(), key=lambda block: block.number
        )
        return [a.tolist() for a in training._binned.edges], [
            [a.tolist() for a in block[1:]] for block in blocks
        ]

    monkeypatch.setattr("holdfast.models.blocks._ROWS_FOR_EDGES", 300)
    monkeypatch.setattr("holdfast.models.training._ROWS_WORTH_A_TASK", 200)
    keyed_df = rows.withColumn("kind", when(col("few") > 1, col("few").cast("string")))
    key_columns = ["kind", "id"]
    expected = collect_edges_and_blocks(
        TrainingSet.of(keyed_df, key_columns, PREPARATION)
    )
    force_large_set_path(monkeypatch)
    monkeypatch.delattr("holdfast.models.training.checkpoint")
    assert (
        collect_edges_and_blocks(
            TrainingSet.of(keyed_df.repartition(5, "b"), key_columns, PREPARATION)
        )
        == expected
    )


def test_block_tasks_reuse_memory_to_avoid_page_faults(training):
    def count_page_faults(_):
        for _ in range(2):
            faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
            arrays = [np.ones(1 << 17) for _ in range(80)]
            arrays.clear()
        return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before

    assert (
        training._binned.blocks.map(count_page_faults).max() < 1000
        or platform.libc_ver()[0] != "glibc"
    )
