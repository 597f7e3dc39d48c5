"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from holdfast.plans.lapse import extracts, features, score_reports, shareable, statuses
from tests.support import assert_same_rows, write_inputs

ISSUED = date(2020, 1, 31)
JANUARY = date(2022, 1, 31)
FEBRUARY = date(2022, 2, 28)


def make_snapshot(snapshot_id, policy, day, **overrides):
    period = {
        "val_dt": day,
        "val_year": day and day.year,
        "val_month": day and day.month,
    }
    return (
        {"snapshot_id": snapshot_id, "agmt_pkge_id": policy, "policy_id": policy}
        | period
        | overrides
    )


def make_event(event_id, policy, description, day):
    timestamps = {"prcs_dt": day, "loaded_at": datetime(2023, 1, 1)}
    return {
        "event_id": event_id,
        "agmt_pkge_id": policy,
        "evnt_desc": description,
    } | timestamps


def owner(party_id, policy, household_id, **overrides):
    return {
        "party_id": party_id,
        "agmt_pkge_id": policy,
        "household_id": household_id,
        "as_of_hist_dt": JANUARY,
    } | overrides


@pytest.fixture(scope="module")
def five_cases(tmp_path_factory):
    """Write four January cases (A and C lapse) and one February case. A is duplicated and F has a null date."""
    rows = [
        make_snapshot(
            1,
            "A",
            JANUARY,
            prior_prob=0.9,
            pln_id="x",
            attained_age=30,
            issue_age=1,
            issue_dt=date(2021, 1, 31),
        ),
        make_snapshot(
            2, "B", JANUARY, prior_prob=0.5, pln_id="y", attained_age=1, issue_age=1
        ),
        make_snapshot(
            3, "C", JANUARY, prior_prob=0.5, pln_id="y", attained_age=30, issue_age=2
        ),
        make_snapshot(
            4, "D", JANUARY, prior_prob=0.1, pln_id="x", attained_age=2, issue_age=3
        ),
        make_snapshot(5, "E", FEBRUARY, attained_age=3, issue_age=2),
        make_snapshot(6, "F", None, pln_id="x"),
    ]
    events = [
        make_event(1, "A", "Automatic Lapse", date(2022, 4, 1)),
        make_event(2, "C", "Cash Surrender", date(2022, 4, 30)),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("cases"),
        policy_snapshots=[*rows, rows[0]],
        policy_events=events,
    )


def test_transition_matrix_fills_unobserved_pairs_with_zero(spark, tmp_path):
    months = [JANUARY, FEBRUARY, date(2022, 3, 31), date(2022, 4, 30)]
    rows = [make_snapshot(n, "A", day) for n, day in enumerate(months)] + [
        make_snapshot(9, "B", months[3])
    ]
    inputs = write_inputs(
        tmp_path,
        policy_snapshots=rows,
        policy_events=[make_event(1, "A", "Lapse", date(2022, 4, 5))],
    )
    april = [("current", "current", 1, 100.0), ("current", "lapse", 0, 0.0)]
    overall = [("current", "current", 1, 25.0), ("current", "lapse", 3, 75.0)]
    lapsed = [("lapse", "current", 0, 0.0), ("lapse", "lapse", 1, 100.0)]
    expected = [(f"2022-0{month}", "current", "lapse", 1, 100.0) for month in (1, 2, 3)]
    expected += [("2022-04", *cell) for cell in april + lapsed] + [
        ("all", *cell) for cell in overall + lapsed
    ]
    assert_same_rows(statuses.lapse_transition_matrix(spark, inputs), expected)


def test_monthly_counts_report_duplicate_rows(spark, five_cases):
    expected = [("2022-01", 4, 1, 1, 0, 5, 1), ("2022-02", 1, 0, 0, 0, 1, 0)]
    assert_same_rows(statuses.monthly_event_counts(spark, five_cases), expected)


def test_threshold_curve_auc_counts_ties_as_half(spark, five_cases):
    expected = [
        (0.9, 1, 0, 0.5, 0.0, 1.0),
        (0.5, 2, 1, 1.0, 0.5, 2 / 3),
        (0.1, 2, 2, 1.0, 1.0, 0.5),
    ]
    assert_same_rows(
        score_reports.score_threshold_curves(spark, five_cases),
        [(*row, 3.5 / 4) for row in expected],
    )


def test_single_scored_month_has_zero_drift(spark, five_cases):
    expected = [("2022-01", 4, 2, 0.5, 3.5 / 4, 1, 0.5, 2.0, 0.0)]
    assert_same_rows(score_reports.lapse_score_monitoring(spark, five_cases), expected)


def test_value_frequencies_count_all_raw_rows(spark, five_cases):
    plan_counts_df = (
        extracts.snapshot_value_frequencies(spark, five_cases)
        .where("column_name = 'pln_id'")
        .drop("column_name")
    )
    assert_same_rows(
        plan_counts_df, [("x", 4, 57.14), ("y", 2, 28.57), (None, 1, 14.29)]
    )


@pytest.fixture
def one_policy(tmp_path):
    """Write a two-year-old policy with a cash value of 500, a loan of 100 and a face amount of 1,000."""
    amounts = {
        "mpt_tot_act_val": 500,
        "tot_loan_prncpl": 100,
        "base_face_amt": 1000,
        "mpt_3": 300,
        "trgt_7_pay": 8,
    }
    amounts |= {
        "modal_prem_bld": 100,
        "unpd_loan_int_due": 5,
        "accum_actual_prem_paid": 450,
        "rdr1_face_amt": 9,
    }
    assets = {
        "wc_tot_asset_amt": 2000,
        "wc_asset_mix_stk_amt": 500,
        "wc_asset_mix_bond_amt": 100,
    }
    return write_inputs(
        tmp_path,
        policy_snapshots=[
            make_snapshot(
                1,
                "A",
                JANUARY,
                issue_dt=ISSUED,
                attained_age=42,
                issue_age=40,
                **amounts,
            )
        ],
        policy_persons=[owner(5, "A", 7, subj_aum_amt=0)],
        households=[
            {"household_id": 7, "as_of_hist_dt": JANUARY, "wc_asset_mix_anty_amt": 200}
            | assets
        ],
    )


def test_value_and_wealth_features(spark, one_policy):
    value_features = (
        1,
        400.0,
        200.0,
        None,
        0.4,
        0.2,
        None,
        105.0,
        None,
        295.0,
        None,
        50.0,
        None,
        None,
        0,
        None,
    )
    age_features = (24, 16.0, 48.0, 800.0, 16800.0, 16000.0, 800.0, -15200.0)
    assert_same_rows(
        features.policy_value_features(spark, one_policy),
        [value_features + age_features],
    )
    wealth_features = (1, 5, 400.0, 1600.0, -400.0, 0.25, 0.05, 0.1, None, 1)
    assert_same_rows(
        features.household_wealth_features(spark, one_policy), [wealth_features]
    )


def test_risk_features_fall_back_when_files_lack_loan_and_aum_columns(
    spark, one_policy
):
    columns_to_drop = {
        "policy_snapshots": ["tot_loan_prncpl", "unpd_loan_int_due"],
        "policy_persons": ["subj_aum_amt"],
    }
    for name, columns in columns_to_drop.items():
        path = f"{one_policy}/{name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(columns), path)
    risk_df = shareable.policy_risk_features(spark, one_policy)
    assert_same_rows(
        risk_df.select("cash_value_ratio", "payment_burden", "financial_stress"),
        [(0.5, 0.2, 1)],
    )
