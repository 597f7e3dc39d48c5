"""Tests for the lapse models on held-out rows of the sample tables."""

import numpy as np
import pandas as pd
import pytest
from holdfast.plans.lapse import baselines
from holdfast.plans.lapse.terms import PANEL_KEY
from holdfast.plans.statements import load_sql_statements
from tests.support import pairwise_roc_auc, read_json, run_sql

FORBIDDEN_FEATURES = {
    *PANEL_KEY,
    "policy_id",
    "month",
    "val_month",
    "prior_prob",
    "lapse_ind",
    "future_status",
    "target",
}


@pytest.fixture(scope="module")
def cases(small_tables):
    return run_sql(small_tables, load_sql_statements()["lapse_cases"]).to_pandas()


def test_backtest_holds_out_later_months(spark, large_tables, tmp_path):
    """Only the large tables have the 200 test-period lapses needed for a stable ROC AUC."""
    cases = run_sql(large_tables, load_sql_statements()["lapse_cases"]).to_pandas()
    scores = baselines.lapse_out_of_time_model(
        spark, large_tables, str(tmp_path)
    ).toPandas()
    holdout_ids = cases.snapshot_id[cases.val_dt >= baselines.BACKTEST_START]
    assert len(scores) == len(cases) and set(
        scores.snapshot_id[scores.split == "test"]
    ) == set(holdout_ids)
    assert pairwise_roc_auc(pd.read_parquet(tmp_path / "test_scores")) > 0.6


def test_logistic_baseline_uses_balanced_class_weights(
    spark, small_tables, cases, tmp_path
):
    scores = baselines.lapse_logistic_model(
        spark, small_tables, str(tmp_path)
    ).toPandas()
    assert len(scores) == len(cases) and set(scores.split) == {"train", "test"}
    assert scores[scores.split == "train"].groupby(
        "target"
    ).prob.mean().mean() == pytest.approx(0.5, abs=1e-3)
    assert (
        len(read_json(tmp_path / "logistic_model" / "metadata.json")["importances"])
        == 8
    )


def test_contributions_sum_to_log_odds_for_each_holdout_case(
    spark, small_tables, cases
):
    contributions = baselines.lapse_score_contributions(spark, small_tables).toPandas()
    assert len(contributions) == 6 * (cases.val_dt >= baselines.BACKTEST_START).sum()
    log_odds = contributions.base_value + contributions.groupby(
        "snapshot_id"
    ).contribution.transform("sum")
    assert np.allclose(log_odds, np.log(contributions.prob / (1 - contributions.prob)))


def test_feature_ranking_averages_three_metrics_for_mostly_non_null_columns(
    spark, small_tables, cases
):
    ranking = (
        baselines.lapse_feature_ranking(spark, small_tables)
        .toPandas()
        .set_index("feature")
    )
    assert set(ranking.index) == {
        name
        for name in baselines.SNAPSHOT_NUMERIC_COLUMNS
        if cases[name].notna().mean() > 0.7
    }
    assert np.allclose(
        ranking.correlation,
        cases[ranking.index].corrwith(cases.target).abs(),
        equal_nan=True,
    )
    assert ranking.rf_importance.sum() == pytest.approx(1)
    metrics = ranking[["rf_importance", "mutual_info", "correlation"]]
    assert np.allclose(
        ranking.composite, metrics.mean(axis=1, skipna=False), equal_nan=True
    )
    assert ranking.sort_values("rank").composite.fillna(-1).is_monotonic_decreasing
