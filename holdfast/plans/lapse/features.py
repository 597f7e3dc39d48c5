"""Policy features: values, household wealth and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from holdfast.functions.arithmetic import flag
from holdfast.operators.encoding import LabelEncoding
from holdfast.operators.joins import left_join
from holdfast.operators.lookback import (
    Lookback,
    change_flag,
    lag,
    period_delta,
    rolling_sum,
)
from holdfast.operators.reshape import with_formulas
from holdfast.operators.scaling import Scaler
from holdfast.operators.skew import hot_keys
from holdfast.plans.lapse.panel import (
    filter_dated_snapshots,
    join_households,
    join_parties,
    read_snapshots,
)
from holdfast.plans.lapse.statuses import (
    find_hot_policies,
    order_by_policy,
    read_event_panel,
    status_history,
)
from holdfast.plans.lapse.terms import (
    AGE_BANDS,
    BILLED_PAYMENT_SQL,
    CASH_BANDS,
    COUNTED_STATUSES,
    EVENT_KEY,
    EVENT_PHRASES,
    NET_VALUE_SQL,
    PANEL_KEY,
    POLICY_AGE_SQL,
    POLICY_BUCKET_KEY,
    POLICY_SALT,
    UNLINKED_HOUSEHOLD_ID,
    is_eligible,
)
from holdfast.session import run_concurrently
from holdfast.sources.schemas import OTHER_FUNDS, POLICY_CATEGORIES, RIDERS
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs, read_deduplicated, read_table

HOUSEHOLD_DATE_KEY = ["household_id", "val_dt"]

# The subset of feature table columns returned by the jobs that write it: key, target, deltas and rolling counts.
HISTORY_COLUMNS = """
    snapshot_id event_id party_id sr_category policy_id month target policy_age net mom_net mom_paid
    num_policies_hh mom_hh_policies mode_change num_current_3m num_lapse_3m num_reinstate_3m num_sr_6m
""".split()

_MATRIX_AMOUNTS = [
    "base_face_amt",
    "mpt_tot_act_val",
    "accum_actual_prem_paid",
    "trgt_7_pay",
]

# Features derived from a single snapshot. Nulls propagate, including through sums, and division by zero gives null.
VALUE_FEATURES = {
    "net": NET_VALUE_SQL,
    "net_mpt3": "mpt_3 - tot_loan_prncpl",
    "net_mpt4": "mpt_4 - tot_loan_prncpl",
    "net_per_face": "try_divide(net, base_face_amt)",
    "mpt3_per_face": "try_divide(net_mpt3, base_face_amt)",
    "mpt4_per_face": "try_divide(net_mpt4, base_face_amt)",
    "billed_payment": BILLED_PAYMENT_SQL,
    "scheduled_payment": "modal_prem_sch + unpd_loan_int_due",
    "net_less_billed": "net - billed_payment",
    "net_less_scheduled": "net - scheduled_payment",
    "cash_less_paid": "mpt_tot_act_val - accum_actual_prem_paid",
    "other_funds": " + ".join(OTHER_FUNDS),
    "rider_amt": " + ".join(RIDERS),
    "rider_flag": "if(rider_amt > 0, 1, 0)",
    "retained_less_target": "rtain_amt - trgt_7_pay",
    "policy_age": POLICY_AGE_SQL,
    "years_target": "policy_age / 12 * trgt_7_pay",
    "age_squared": "policy_age / 12 * policy_age",
    "years_cash": "policy_age / 12 * net",
    "holder_cash": "attained_age * net",
    "issue_cash": "issue_age * net",
    "holder_less_issue": "holder_cash - issue_cash",
    "years_less_issue": "years_cash - issue_cash",
}

# Policy value relative to owner and household assets, and the household's asset mix.
WEALTH_FEATURES = {
    "assets_less_net": "wc_tot_asset_amt - net",
    "aum_less_net": "subj_aum_amt - net",
    "stock_mix": "try_divide(wc_asset_mix_stk_amt, wc_tot_asset_amt)",
    "bond_mix": "try_divide(wc_asset_mix_bond_amt, wc_tot_asset_amt)",
    "annuity_mix": "try_divide(wc_asset_mix_anty_amt, wc_tot_asset_amt)",
    "assets_per_aum": "try_divide(wc_tot_asset_amt, subj_aum_amt)",
    "annuity_over_bond": "if(wc_asset_mix_anty_amt > wc_asset_mix_bond_amt, 1, 0)",
}

# Interaction terms: ages times the funded ratio (comparable across policy sizes), and tenure times outside assets.
FUNDING_FEATURES = {
    "years_funded": "policy_age / 12 * net_per_face",
    "holder_funded": "attained_age * net_per_face",
    "issue_funded": "issue_age * net_per_face",
    "holder_less_issue_funded": "holder_funded - issue_funded",
    "years_outside_assets": "policy_age / 12 * aum_less_net",
}

ROW_FEATURES = VALUE_FEATURES | WEALTH_FEATURES | FUNDING_FEATURES


def status_counts(status_column: str, min_rows: int = 1) -> dict[str, Lookback]:
    """Define rolling counts of the current, lapse and reinstated statuses over each row and the two preceding rows."""
    return {
        name: rolling_sum(flag(col(status_column) == value), 3, min_rows)
        for name, value in COUNTED_STATUSES.items()
    }


def change_features() -> dict[str, Lookback]:
    """Define the features that compare a policy's snapshot with its previous row."""
    return {
        "mom_net": period_delta(expr(NET_VALUE_SQL)),
        "mom_paid": period_delta("accum_actual_prem_paid"),
        "mode_change": change_flag("prem_mode"),
    }


def history_features() -> dict[str, Lookback]:
    """Define a labelled policy's change features, household growth, and rolling status and service request counts."""
    return {
        **change_features(),
        "mom_hh_policies": period_delta("num_policies_hh"),
        **status_counts("current_status"),
        "num_sr_6m": rolling_sum(coalesce("num_sr_catg", lit(0)), 6),
    }


def with_household_size(panel: DataFrame) -> DataFrame:
    """Add `num_policies_hh`, the row count per household and valuation date, or null if no household is linked.

    For a bucketed panel, the counts are mapped to the policy bucket key first, so the panel is not reshuffled.
    """
    linked_rows = panel.where(col("household_id") != UNLINKED_HOUSEHOLD_ID)
    household_sizes = linked_rows.groupBy(HOUSEHOLD_DATE_KEY).agg(
        count("*").alias("num_policies_hh")
    )
    if POLICY_SALT not in panel.columns:
        return left_join(panel, household_sizes, HOUSEHOLD_DATE_KEY, PANEL_KEY)
    join_keys = [*POLICY_BUCKET_KEY, *HOUSEHOLD_DATE_KEY]
    sizes_by_policy = left_join(
        linked_rows.select(join_keys).distinct(),
        household_sizes,
        HOUSEHOLD_DATE_KEY,
        POLICY_BUCKET_KEY,
    )
    return panel.join(materialize(sizes_by_policy), join_keys, "left")


def with_row_features(history: DataFrame) -> DataFrame:
    """Filter to eligible rows and add the row-level features and the age and cash bands."""
    bands = {
        "age_bucket": AGE_BANDS.label("attained_age"),
        "cash_bucket": CASH_BANDS.label("net"),
    }
    return with_formulas(history.where(is_eligible()), ROW_FEATURES).withColumns(bands)


def build_features(labelled_panel: DataFrame) -> DataFrame:
    """Build the feature table. Ineligible rows are dropped last because they contribute to other rows' history."""
    hot_policies = (
        None
        if POLICY_SALT in labelled_panel.columns
        else hot_keys(labelled_panel, ["policy_id"])
    )
    history = order_by_policy(
        with_household_size(labelled_panel), hot_policies
    ).look_back(**history_features())
    return with_row_features(history.rows.drop(POLICY_SALT))


def _read_owner_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    snapshots = read_snapshots(spark, inputs)
    persons, households = (
        read_deduplicated(spark, inputs, name)
        for name in ("policy_persons", "households")
    )
    return with_formulas(
        join_parties(
            filter_dated_snapshots(snapshots), join_households(persons, households)
        ),
        ROW_FEATURES,
    )


def policy_value_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each snapshot's net value, payment, fund, rider and age-by-cash interaction features."""
    snapshots = read_deduplicated(spark, inputs, "policy_snapshots")
    return with_formulas(snapshots, VALUE_FEATURES).select(
        "snapshot_id", *VALUE_FEATURES
    )


def household_wealth_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each policy's cash value with the wealth of each of its owners and their household."""
    return _read_owner_features(spark, inputs).select(
        "snapshot_id", "party_id", "net", *WEALTH_FEATURES
    )


def policy_funding_interactions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the interactions of tenure and holder ages with the funded ratio, per snapshot and owner."""
    return _read_owner_features(spark, inputs).select(
        "snapshot_id", "party_id", *FUNDING_FEATURES
    )


def payment_gap_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the gaps between a policy's paid and billed premiums over a three-row lag, plus rolling status counts.

    The counts require three rows, so a policy's first two rows are backward-filled from its third.
    """
    paid = col("accum_actual_prem_paid")
    billed = col("modal_prem_bld")
    paid_change = paid - col("paid_then")
    billed_change = billed - col("billed_then")
    gaps = {
        "paid_change": paid_change,
        "billed_change": billed_change,
        "gap_now": paid_change - billed,
        "gap_then": paid_change - col("billed_then"),
        "gap_change": paid_change - billed_change,
    }
    panel = read_event_panel(spark, inputs).select(
        *EVENT_KEY, "policy_id", "month", *EVENT_PHRASES, paid, billed
    )
    return (
        status_history(
            panel,
            find_hot_policies(spark, inputs),
            paid_then=lag(paid, 3),
            billed_then=lag(billed, 3),
        )
        .look_back(**status_counts("prior_3_status", min_rows=3))
        .backward_fill(**{name: name for name in COUNTED_STATUSES})
        .derive(**gaps)
        .rows.select(*EVENT_KEY, *gaps, *COUNTED_STATUSES)
    )


def lapse_model_matrix(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Label-encode policy categories and min-max scale amounts, saving the encoder and scaler for reuse."""
    output_dir = resolve_output_dir(spark, output, "lapse-matrix")
    # Duplicates do not affect distinct values or min/max, so fitting needs no deduplication.
    raw_snapshots = read_table(spark, inputs, "policy_snapshots")
    encoder, scaler = run_concurrently(
        spark,
        [
            lambda: LabelEncoding.fit(raw_snapshots, POLICY_CATEGORIES),
            lambda: Scaler.min_max(raw_snapshots, _MATRIX_AMOUNTS),
        ],
    )
    encoder.save(f"{output_dir}/categories")
    scaler.save(spark, f"{output_dir}/ranges.json")
    matrix = scaler.transform(
        encoder.transform(
            read_deduplicated(spark, inputs, "policy_snapshots"), ["snapshot_id"]
        )
    )
    return matrix.select(
        "snapshot_id",
        *[f"{name}_code" for name in POLICY_CATEGORIES],
        *[f"{name}_scaled" for name in _MATRIX_AMOUNTS],
    )
