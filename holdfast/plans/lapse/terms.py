"""Definitions shared by all lapse jobs: events, statuses, amounts and bands."""

import math
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from holdfast.functions.arithmetic import ColumnLike, as_column, flag
from holdfast.functions.bins import Bins

# Prediction horizon: a snapshot is labelled with the events that occur this many calendar months later.
HORIZON_MONTHS = 3

# Sentinel household ID meaning "not linked".
UNLINKED_HOUSEHOLD_ID = 888888888

# Unique keys of the event panel, the shareable dataset and the curated panel, respectively.
EVENT_KEY = ["snapshot_id", "event_id"]
PERSON_KEY = [*EVENT_KEY, "party_id"]
PANEL_KEY = [*PERSON_KEY, "sr_category"]
AGREEMENT_MONTH_KEY = ["agmt_pkge_id", "month"]
POLICY_MONTH_KEY = ["policy_id", "month"]

# Persisted panels are bucketed by policy and salt. The salt is 0 unless a policy is too large for one task.
POLICY_SALT = "policy_piece"
POLICY_BUCKET_KEY = ["policy_id", POLICY_SALT]
POLICY_ORDER = ["month", *PANEL_KEY]

# Maps each event flag to the substring that sets it. Matching is case-sensitive: "pre-lapse reminder" is not a lapse.
EVENT_PHRASES = {
    "lapse_ind": "Lapse",
    "surrender_ind": "Surrender",
    "reinstate_ind": "True Reinstatement",
}

# Maps each rolling count column to the status it counts.
COUNTED_STATUSES = {
    "num_current_3m": "current",
    "num_lapse_3m": "lapse",
    "num_reinstate_3m": "reinstated",
}

# Cash value minus loan principal, and billed premium plus unpaid loan interest.
NET_VALUE_SQL = "mpt_tot_act_val - tot_loan_prncpl"
BILLED_PAYMENT_SQL = "modal_prem_bld + unpd_loan_int_due"

# Time from issue to valuation in average-length months; negative if the issue date is after the valuation date.
POLICY_AGE_SQL = "int(rint(datediff(val_dt, issue_dt) / 30.436875D))"

# Bins for policyholder age, net value, years in force and issue year, with the labels used in reports and campaigns.
_AGE_EDGES = [20, *range(30, 90, 5)]
_AGE_RANGES = ["<20", *(f"({low},{high}]" for low, high in pairwise(_AGE_EDGES)), ">85"]
AGE_BANDS = Bins(
    [-math.inf, *_AGE_EDGES, math.inf],
    [f"{index}. {age_range}" for index, age_range in enumerate(_AGE_RANGES, 1)],
    outside="missing",
)
CASH_BANDS = Bins(
    [0, 10e3, 25e3, 50e3, 100e3, 250e3, 500e3, 750e3, 1e6, 3e6, 5e6, math.inf],
    [
        "$0k-10k",
        "$10k-25k",
        "$25k-50k",
        "$50k-100k",
        "$100k-250k",
        "$250k-500k",
        "$500k-750k",
        "$750k-1M",
        "$1M-3M",
        "$3M-5M",
        ">$5M",
    ],
    include_lowest=True,
    outside="missing",
)
TENURE_BANDS = Bins(
    [0, 5, 10, 15, 20, 25, math.inf],
    ["0-5yr", "5yr-10yr", "10yr-15yr", "15yr-20yr", "20yr-25yr", "25+yr"],
    include_lowest=True,
    outside="missing",
)
ISSUE_BANDS = Bins(
    [-math.inf, 1992, 2000, 2010, math.inf],
    ["< 1992", "1992-2000", "2001-2010", "2011 to 2022"],
    outside="missing",
)


def event_flags(description: ColumnLike = "evnt_desc") -> dict[str, Column]:
    """Derive 0/1 event flags from an event description. One description may set several flags."""
    return {
        name: flag(as_column(description).contains(phrase))
        for name, phrase in EVENT_PHRASES.items()
    }


def event_status() -> Column:
    """Derive a row's status from its event flags, with lapse taking precedence."""
    return (
        when(col("lapse_ind") == 1, "lapse")
        .when(col("surrender_ind") == 1, "surrender")
        .when(col("reinstate_ind") == 1, "reinstated")
        .otherwise("current")
    )


def binary_targets() -> dict[str, Column]:
    """Return `target` and `current_lapse`, which flag a lapse or surrender in the future and current status."""
    status_cols = {"target": "future_status", "current_lapse": "current_status"}
    return {
        name: flag(col(status_col).isin("lapse", "surrender"))
        for name, status_col in status_cols.items()
    }


def is_eligible() -> Column:
    """Return a predicate for rows issued by their valuation date whose face amount is nonzero or null."""
    return ~col("base_face_amt").eqNullSafe(0) & (expr(POLICY_AGE_SQL) >= 0)
