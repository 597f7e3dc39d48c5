"""Check that query plans avoid unnecessary scans and never process a table in a single task."""

import re
from datetime import date

import pytest

from holdfast.operators import sequences
from holdfast.plans.interviews.answers import (
    candidate_name_extraction,
    interview_final_answers,
)
from holdfast.plans.lapse import statuses
from holdfast.plans.lapse.baselines import lapse_mutual_information
from holdfast.plans.lapse.features import payment_gap_features
from holdfast.plans.lapse.score_reports import score_threshold_curves


@pytest.fixture
def plan_of(spark, tiny_tables, capsys):
    def explain(job):
        job(spark, tiny_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_hot_key_detection_does_not_deduplicate_or_join(
    spark, tiny_tables, monkeypatch, capsys
):
    def fake_hot_keys(df, *_):
        df.explain()
        return {}

    for module in (sequences, statuses):
        monkeypatch.setattr(module, "hot_keys", fake_hot_keys)
    statuses.policy_status_history(spark, tiny_tables)
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and not re.search("Join|Aggregate", plan)


def test_policy_windows_share_one_shuffle(plan_of):
    assert plan_of(payment_gap_features).count("hashpartitioning(policy_id") == 1


@pytest.mark.parametrize(
    "job", [score_threshold_curves, lapse_mutual_information, interview_final_answers]
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, job):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan_of(job)
    )
