"""Test reports on synthetic policies, requests, loans, replies and answers against hand-computed results."""

import json
import math
from datetime import date

import pytest

from holdfast.plans.interviews.answers import role_mention_flags
from holdfast.plans.interviews.sessions import (
    answer_length_feedback,
    interview_answer_stats,
)
from holdfast.plans.lapse import requests
from holdfast.plans.lapse.revenue import lapse_revenue_at_risk
from holdfast.plans.matching.replies import match_rerank_top5
from tests.plans.test_worked_examples import (
    FEBRUARY,
    ISSUED,
    JANUARY,
    make_event,
    make_snapshot,
)
from tests.support import assert_same_rows, write_inputs

MARCH = date(2022, 3, 31)
APRIL = date(2022, 4, 30)


def make_funded_snapshot(snapshot_id, policy, day, cash_value, **overrides):
    """Build a snapshot row with a loan of 10 and a payment of 5."""
    amounts = {
        "mpt_tot_act_val": cash_value,
        "tot_loan_prncpl": 10,
        "modal_prem_bld": 4,
        "unpd_loan_int_due": 1,
    }
    return (
        make_snapshot(snapshot_id, policy, day, issue_dt=ISSUED, **amounts) | overrides
    )


@pytest.fixture(scope="module")
def policies(tmp_path_factory):
    """Write four January policies: A (net value 100) lapses, while B (350), C (-50) and D (null) stay active.

    Only B has a February snapshot.
    """
    rows = [
        make_funded_snapshot(
            1, "A", JANUARY, 110, attained_age=20, accum_actual_prem_paid=7
        ),
        make_funded_snapshot(
            2,
            "B",
            JANUARY,
            360,
            attained_age=30,
            accum_actual_prem_paid=10,
            prem_mode="M",
        ),
        make_funded_snapshot(3, "C", JANUARY, -40, attained_age=21),
        make_funded_snapshot(4, "D", JANUARY, None),
        make_funded_snapshot(
            5,
            "B",
            FEBRUARY,
            10,
            attained_age=31,
            accum_actual_prem_paid=16,
            prem_mode="A",
        ),
    ]
    macro_rows = [
        {
            "macro_date": date(2022, month, 1),
            "unemp": unemp,
            "claims": 7,
            "prices_per": prices,
        }
        for month, unemp, prices in [(1, 4, 0.02), (2, 6, None), (3, 90, 0.5)]
    ]
    tables = {
        "policy_snapshots": [*rows, rows[0]],
        "policy_events": [make_event(1, "A", "Lapse", APRIL)],
    }
    return write_inputs(
        tmp_path_factory.mktemp("policies"), macro_months=macro_rows, **tables
    )


@pytest.fixture(scope="module")
def notes(tmp_path_factory):
    """Write service requests in which P's 9-day loan complaint takes precedence over its 2-day billing complaint.

    R's request is still open, and S's close date precedes its create date.
    """

    def make_request(policy, category, sub_type, create_day, close_day):
        created_at, closed_at = (
            day and f"2022-{day}-10.11.12.000000" for day in (create_day, close_day)
        )
        return dict(
            policy_nbr=policy,
            sr_type_catg=category,
            sub_type=sub_type,
            sr_create_dt=created_at,
            sr_close_dt=closed_at,
        )

    rows = [
        make_request("P", "Loan", "Routine", "01-01", "01-03"),
        make_request("P", " Lo an", " Complaint\t", "01-05", "01-10"),
        make_request("P", "Bill", "Complaint", "01-07", "01-09"),
        make_request("Q", "Loan", "Complaint", "01-02", "01-05"),
        make_request("R", "Loan", "Complaint", "01-20", None),
        make_request("S", "Loan", "Complaint", "02-05", "02-03"),
        make_request("T", "Loan", "complaint", "02-01", "02-21"),
        make_request("U", "Move", "Routine", "02-01", "02-02"),
    ]
    return write_inputs(tmp_path_factory.mktemp("notes"), service_requests=rows)


def test_request_summary_total_weights_months_equally(spark, notes):
    monthly_rows = [
        ("2022-01", 3, 3, 1, 2, 100.0, 6.0),
        ("2022-02", 3, 1, 0, 1, 33.33, -2.0),
    ]
    assert_same_rows(
        requests.request_monthly_summary(spark, notes),
        [*monthly_rows, ("total", 6, 4, 1, 3, 66.67, 2.0)],
    )


def test_top_categories_use_only_longest_request_per_policy_month(spark, notes):
    expected = [
        (1, "Loan", 5, 4, 1, 3, 80.0, 10 / 3),
        (2, "Move", 1, 0, 0, 0, 0.0, None),
    ]
    assert_same_rows(requests.request_top_categories(spark, notes), expected)


def test_complaint_comparison_includes_all_lifecycles(spark, notes):
    expected = [(1, "Loan", 4, 10 / 3, 1, 20.0), (2, "Bill", 1, 2.0, 0, None)]
    assert_same_rows(requests.request_complaint_comparison(spark, notes), expected)


def test_revenue_at_risk_uses_point_in_time_outcomes_and_latest_snapshot_per_policy(
    spark, tmp_path
):
    rows = [
        make_funded_snapshot(snapshot_id, policy, JANUARY, 50)
        for snapshot_id, policy in enumerate("ABBC")
    ]
    rows += [
        make_funded_snapshot(4, "B", MARCH, 50),
        make_funded_snapshot(5, "B", APRIL, 999),
        make_funded_snapshot(6, "B", APRIL, 110, prem_mode="M"),
    ]
    rows += [
        make_funded_snapshot(7, "C", APRIL, 0, prem_mode="Q"),
        make_funded_snapshot(8, "D", APRIL, 50, prem_mode="m"),
    ]
    rows += [make_funded_snapshot(9, "E", APRIL, 50, prem_mode="A", prior_prob=0.5)]
    events = [
        make_event(1, "A", "Lapse", APRIL),
        make_event(2, "B", "Surrender", date(2022, 7, 1)),
    ]
    # One of January's four unscored cases lapsed; that rate applies to April's unscored cases. E's decile has no history.
    april = ("2022-04", None, 4, 3, 0.75, (48 + 16) / 4, (100 + 40) / 4, 1, 48.0, 100.0)
    unrated = [
        (month, None, n, 0, 0.0, 0.0, 0.0, 0, 0.0, 0.0)
        for month, n in {"2022-01": 3, "2022-03": 1}.items()
    ]
    inputs = write_inputs(tmp_path, policy_snapshots=rows, policy_events=events)
    assert_same_rows(lapse_revenue_at_risk(spark, inputs), [april, *unrated])


def write_loan_inputs(directory, **columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    keyed_rows = [
        row | {"line_no": n, "acc_id": str(n), "loan_num": "L"}
        for n, row in enumerate(rows)
    ]
    return write_inputs(directory, loans_a=keyed_rows)


def test_retry_replaces_earlier_reply_only_if_valid(spark, tmp_path):
    profile_scores = [
        (1, 99),
        (2, 70),
        (3, 70),
        (4, 120),
        (5, 10),
        (6, 20),
        (1, 15),
        (4, "high"),
    ]
    replies = [
        {
            "reply_id": n,
            "search_id": 1,
            "profile_id": profile_id,
            "reply": json.dumps({"MatchScore": score}),
        }
        for n, (profile_id, score) in enumerate(profile_scores)
    ]
    ranked_df = match_rerank_top5(spark, write_inputs(tmp_path, scorer_replies=replies))
    expected = [
        (1, 4, 3, 120),
        (2, 2, 1, 70),
        (3, 3, 2, 70),
        (4, 6, 5, 20),
        (5, 1, 6, 15),
    ]
    assert_same_rows(
        ranked_df.select("rank", "profile_id", "reply_id", "match_score"), expected
    )


def interview(directory, answers):
    common_fields = {
        "interview_id": 1,
        "attempt_no": 1,
        "question_text": "Tell me more.",
    }
    attempts = [
        common_fields
        | {
            "attempt_id": n,
            "question_no": n,
            "question_id": question_id,
            "category": category,
            "answer_text": text,
        }
        for n, (question_id, category, text) in enumerate(answers, 1)
    ]
    return write_inputs(directory, interview_attempts=attempts)


def test_role_titles_and_variants_match_as_substrings(spark, tmp_path):
    texts = [
        "I was a Team Leader there",
        "I worked in a studio there",
        "I was the cook over there",
        None,
    ]
    inputs = interview(
        tmp_path,
        [*(("past_ROLE", None, text) for text in texts), ("name", None, "chief")],
    )
    expected = [
        (1, 1, True, False, True),
        (2, 1, False, True, True),
        (3, 1, True, True, True),
        (4, 1, *[False] * 3),
    ]
    assert_same_rows(role_mention_flags(spark, inputs), expected)


def test_answer_lengths_and_stats_exclude_missing_answers_and_outro(spark, tmp_path):
    word_counts = [("past", 4), ("past", 5), ("goals", 100), (None, 101)]
    answers = [
        ("work", category, " word\n" * word_count)
        for category, word_count in word_counts
    ]
    inputs = interview(
        tmp_path,
        [
            *answers,
            ("work", "past", None),
            ("outro", "past", "some closing words here"),
        ],
    )
    labeled_counts = zip(word_counts, ["short", "good", "good", "long"])
    expected = [
        (1, question_no, *fields, label)
        for question_no, (fields, label) in enumerate(labeled_counts, 1)
    ]
    assert_same_rows(answer_length_feedback(spark, inputs), expected)
    expected_stats = [
        (1, "category", "past", 2, 9, 1, 1, 0, 4.5, None, None),
        (1, "category", "goals", 1, 100, 0, 1, 0, 100.0, None, None),
        (1, "interview", None, 4, 210, 1, 2, 1, 52.0, 400 / 9, "balanced"),
    ]
    assert_same_rows(interview_answer_stats(spark, inputs), expected_stats)
