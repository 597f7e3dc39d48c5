import csv
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from holdfast.plans.lapse.cases import lapse_target_refresh
from holdfast.plans.lapse.extracts import snapshot_sample
from holdfast.plans.lapse.shareable import (
    FEATURE_GROUPS,
    add_risk_features,
    holder_segments,
    shareable_policy_dataset,
)
from holdfast.plans.lapse.statuses import with_status_labels
from holdfast.plans.lapse.terms import EVENT_PHRASES
from holdfast.plans.statements import load_sql_statements
from holdfast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    to_tuples,
    run_sql,
    write_inputs,
    write_table,
)

LABEL_TABLES = ("policy_snapshots", "policy_events")

# Maps a policy's events, one per row (Lapse, Surrender, Reinstatement or none), to the expected future statuses.
HISTORIES = {
    "-L-R-": "current lapse lapse reinstated current",
    "R--": "lapse lapse lapse",
    "LRL-": "lapse reinstated lapse current",
    "-S--": "current surrender",
    "LS-": "lapse lapse",
}


def test_first_lapse_is_forward_filled_and_surrender_terminates_policy(spark):
    rows = [
        (events, month, event)
        for events in HISTORIES
        for month, event in enumerate(events)
    ]
    flag_exprs = [
        f"int(event = '{code}') AS {name}" for code, name in zip("LSR", EVENT_PHRASES)
    ]
    panel_df = spark.createDataFrame(rows, "policy_id string, month int, event string")
    panel_df = panel_df.selectExpr(
        "*",
        *flag_exprs,
        "0 AS snapshot_id",
        "0 AS event_id",
        "0 AS party_id",
        "'' AS sr_category",
    )
    expected = [
        (events, i, future_status, (["current"] * 3 + statuses.split())[i])
        for events, statuses in HISTORIES.items()
        for i, future_status in enumerate(statuses.split())
    ]
    labels_df = with_status_labels(panel_df).rows
    assert_same_rows(
        labels_df.select("policy_id", "month", "future_status", "current_status"),
        expected,
    )


@pytest.fixture
def two_months(tmp_path):
    policy = {
        "agmt_pkge_id": "A",
        "policy_id": "P",
        "issue_dt": date(2021, 12, 16),
        "val_year": 2022,
    }
    return write_inputs(
        tmp_path,
        policy_snapshots=[
            policy | {"snapshot_id": 1, "val_dt": date(2022, 1, 30), "val_month": 1},
            policy | {"snapshot_id": 2, "val_dt": date(2022, 1, 31), "val_month": 1},
            policy | {"snapshot_id": 3, "val_dt": date(2022, 2, 28), "val_month": 2},
            policy | {"snapshot_id": 4},
        ],
        policy_events=[
            {
                "event_id": i,
                "agmt_pkge_id": "A",
                "evnt_desc": description,
                "prcs_dt": day,
                "loaded_at": loaded_at,
            }
            for i, description, day, loaded_at in [
                (1, "pre-lapse reminder", date(2022, 4, 1), datetime(2022, 4, 2)),
                (2, "Automatic Lapse", date(2022, 5, 31), datetime(2022, 7, 1)),
            ]
        ],
        policy_persons=[
            {
                "party_id": 1,
                "agmt_pkge_id": "A",
                "as_of_hist_dt": date(2022, 2, 9),
                "deceased_ind": 2,
            }
        ],
    )


def test_late_arriving_event_updates_earlier_month_idempotently(
    spark, two_months, tmp_path, monkeypatch
):
    expected = [(1, 0, 0, None), (2, 0, 0, None), (3, 0, 1, datetime(2022, 7, 1))]
    assert_same_rows(lapse_target_refresh(spark, two_months), expected)
    with monkeypatch.context() as skip_merge_patch:
        skip_merge_patch.setattr(
            "holdfast.plans.lapse.cases.merge_events", lambda *_: None
        )
        lapse_target_refresh(spark, two_months, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            lapse_target_refresh(spark, two_months, str(tmp_path)), expected
        )


def test_incremental_refresh_matches_full_rebuild(spark, tiny_tables, tmp_path):
    initial_tables = {
        name: pq.read_table(f"{tiny_tables}/{name}.parquet").to_pylist()[::2]
        for name in LABEL_TABLES
    }
    lapse_target_refresh(spark, write_inputs(tmp_path, **initial_tables), str(tmp_path))
    refreshed_df = lapse_target_refresh(spark, tiny_tables, str(tmp_path)).drop(
        "first_target"
    )
    rebuilt = run_sql(
        tiny_tables, load_sql_statements()["lapse_target_refresh"]
    ).drop_columns("first_target")
    assert_same_rows(refreshed_df, to_tuples(rebuilt))


def test_risk_features_handle_missing_loan_and_aum_columns(spark):
    ids = {
        "policy_id": "P",
        "month": "2022-01",
        "snapshot_id": 1,
        "event_id": 1,
        "party_id": 1,
    }
    amounts = {
        "mpt_tot_act_val": 200.0,
        "modal_prem_bld": 50.0,
        "base_face_amt": 1000.0,
    }
    attributes = {
        "prem_mode": "M",
        "policy_age": 12,
        "attained_age": 40,
        "current_status": "current",
    }
    policy_df = spark.createDataFrame([ids | amounts | attributes])
    features = add_risk_features(policy_df).first().asDict()
    assert [
        features[name] for name in ("net", "payment_burden", "financial_stress")
    ] == [200, 0.25, 1]
    added_columns = set(features) - set(policy_df.columns) | set(holder_segments())
    assert added_columns == {
        name for group in FEATURE_GROUPS.values() for name in group
    }


def test_sample_contains_half_of_distinct_snapshots(spark, tiny_tables):
    sample_df = snapshot_sample(spark, tiny_tables)
    population = to_tuples(
        run_sql(
            tiny_tables,
            f"SELECT DISTINCT {', '.join(sample_df.columns)} FROM policy_snapshots",
        )
    )
    sampled_rows = to_tuples(sample_df)
    assert (
        len(sampled_rows)
        == len(set(sampled_rows) & set(population))
        == len(population) // 2
    )
