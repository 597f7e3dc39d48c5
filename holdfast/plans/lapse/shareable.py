"""Build the eligible, labelled policy dataset for sharing outside the team, and derive risk features from it."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log1p,
    stddev,
    try_divide,
    when,
    year,
)

from holdfast.functions.arithmetic import decode, finite_or_null, flag, signed_ratio
from holdfast.functions.bins import Bins
from holdfast.functions.dates import period_key
from holdfast.operators.lookback import lag, pct_change, run_start_flag
from holdfast.operators.reshape import present
from holdfast.operators.sequences import OrderedGroups
from holdfast.operators.skew import HotKeys
from holdfast.plans.lapse.panel import join_parties, with_party_months
from holdfast.plans.lapse.statuses import (
    find_hot_policies,
    read_event_panel,
    status_history,
)
from holdfast.plans.lapse.terms import (
    EVENT_KEY,
    EVENT_PHRASES,
    PERSON_KEY,
    POLICY_AGE_SQL,
    binary_targets,
    is_eligible,
)
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import (
    materialize,
    resolve_output_dir,
    write_json_document,
)
from holdfast.sources.tables import Inputs, read_deduplicated

log = logging.getLogger(__name__)

DECEASED_CODE = 2

# Policy and person identifiers, locations, the extract year and free text.
SENSITIVE_COLUMNS = (
    "agmt_pkge_id",
    "policy_id",
    "subject_id",
    "household_id",
    "customer_id",
    "ssn",
    "place_abbrev",
    "subj_state_cd",
    "iss_rmo",
    "val_year",
    "evnt_desc",
)

# More frequent billing means more chances to miss a payment. Other modes default to quarterly.
PAYMENT_MODE_RISK = {"A": 1, "S": 2, "Q": 3, "M": 4}

# Bins for issue year, face amount and policyholder age in the shared dataset.
ISSUE_COHORTS = Bins(
    [0, 1992, 2000, 2010, 2025], ["Pre-1992", "1992-2000", "2001-2010", "2011+"]
)
FACE_TIERS = Bins(
    [0, 50e3, 100e3, 250e3, 500e3, math.inf],
    ["<50K", "50K-100K", "100K-250K", "250K-500K", "500K+"],
)
HOLDER_AGE_BANDS = Bins(
    [0, 30, 40, 50, 60, 70, 80, 100],
    ["<30", "30-40", "40-50", "50-60", "60-70", "70-80", "80+"],
)

# Output columns of `add_risk_features` and `holder_segments`, by feature group.
FEATURE_GROUPS = {
    "cash_value": ["net", "cash_value_ratio", "net_less_premium", "cash_premium_ratio"],
    "payment": ["payment", "payment_burden", "mode_risk", "payment_stability"],
    "policy": ["policy_years", "issue_cohort", "face_tier"],
    "demographic": ["age_bucket", "gender_code", "smoking_risk"],
    "temporal": ["cash_value_trend", "status_changes"],
    "risk": ["financial_stress", "maturity_risk", "premium_risk"],
    "interaction": ["age_cash", "years_burden", "face_age"],
}

_LABEL_COLUMNS = [
    "current_status",
    "future_status",
    "target",
    "current_lapse",
    "prev_surrender",
    "prev_reinstate",
]
_RISK_INPUTS = [
    "mpt_tot_act_val",
    "tot_loan_prncpl",
    "modal_prem_bld",
    "unpd_loan_int_due",
    "prem_mode",
    "attained_age",
]


def with_status_history(
    panel: DataFrame, hot_policies: HotKeys | None = None
) -> DataFrame:
    """Label each event panel row with its own event status and the status lagged by three rows."""
    return (
        status_history(
            panel,
            hot_policies,
            prev_surrender=lag("surrender_ind"),
            prev_reinstate=lag("reinstate_ind"),
        )
        .rows.withColumnsRenamed(
            {"cur_status": "future_status", "prior_3_status": "current_status"}
        )
        .withColumns(binary_targets())
    )


def join_owners(panel: DataFrame, persons: DataFrame) -> DataFrame:
    """Join each row to its policy owners as of the extract period, which replaces the row's `month`."""
    panel = panel.withColumns(
        {
            "month": period_key("val_year", "val_month"),
            "policy_age": expr(POLICY_AGE_SQL),
        }
    )
    return join_parties(panel, with_party_months(persons))


def is_shareable() -> Column:
    """Return a predicate for eligible policies whose owner is not marked as deceased."""
    return is_eligible() & ~col("deceased_ind").eqNullSafe(DECEASED_CODE)


def holder_segments() -> dict[str, Column]:
    """Return expressions for issue cohort, face amount tier, age band, tenure, and encoded gender and smoking status."""
    return {
        "issue_cohort": ISSUE_COHORTS.label(year("issue_dt")),
        "face_tier": FACE_TIERS.label("base_face_amt"),
        "age_bucket": HOLDER_AGE_BANDS.label("attained_age"),
        "policy_years": col("policy_age") / 12,
        "gender_code": coalesce(decode("gndr_cd", {"M": 1.0, "F": 0.0}), lit(0.5)),
        "smoking_risk": flag(col("smoking_habit") == "Y"),
    }


def add_risk_features(dataset: DataFrame) -> DataFrame:
    """Add cash, payment, stability and composite risk features to eligible rows that still have `policy_id`.

    Missing loan and interest columns default to 0. If the assets under management column is missing, payment burden
    is relative to net value. Division by zero yields infinity while computing risk scores, and null in the output.
    """

    def col_or_default(name: str, default: Column) -> Column:
        return col(name) if name in dataset.columns else default

    net_value = col("net")
    premium = col("modal_prem_bld")
    policy_years = col("policy_age") / 12
    cash_ratio = col("cash_value_ratio")
    burden = col("payment_burden")
    premium_stats = {
        "_mean": avg(premium),
        "_spread": stddev(premium),
        "_low": F.min(premium),
        "_high": F.max(premium),
    }
    # Force the standard deviation to exactly 0 for constant premiums, where floating-point error can leave it nonzero.
    premium_stddev = col("_spread") * flag(col("_low") < col("_high"))
    ratios = {
        "cash_value_ratio": signed_ratio(net_value, "base_face_amt"),
        "cash_premium_ratio": when(
            premium > 0, try_divide(net_value, premium)
        ).otherwise(math.inf),
        "payment_burden": signed_ratio(
            "payment", col_or_default("subj_aum_amt", net_value)
        ),
        "payment_stability": signed_ratio(premium_stddev, col("_mean") + 1e-6),
    }
    risk_scores = {
        "financial_stress": 2 * flag(col("cash_premium_ratio") < 1)
        + flag(burden > 0.1)
        + flag(cash_ratio < 0.1),
        "maturity_risk": 2 * flag(policy_years < 2) + flag(policy_years > 20),
        "premium_risk": flag(col("mode_risk") > 3)
        + flag(col("payment_stability") > 0.5),
    }
    interactions = {
        "age_cash": col("attained_age") * cash_ratio,
        "years_burden": policy_years * burden,
        "face_age": log1p("base_face_amt") * col("attained_age"),
    }
    return (
        OrderedGroups.of(dataset, ["policy_id"], ["month", *PERSON_KEY])
        .derive(
            net=col("mpt_tot_act_val") - col_or_default("tot_loan_prncpl", lit(0)),
            payment=premium + col_or_default("unpd_loan_int_due", lit(0)),
            mode_risk=coalesce(
                decode("prem_mode", PAYMENT_MODE_RISK), lit(PAYMENT_MODE_RISK["Q"])
            ),
        )
        .forward_fill(known_net="net")
        .look_back(
            cash_value_trend=pct_change("known_net"),
            starts_run=run_start_flag("current_status"),
        )
        .summarized(status_changes=F.sum("starts_run"), **premium_stats)
        .rows.withColumns(ratios | {"net_less_premium": net_value - premium})
        .withColumns(risk_scores | interactions)
        .withColumns(
            {
                name: finite_or_null(name)
                for name in [*ratios, *interactions, "cash_value_trend"]
            }
        )
        .drop("known_net", "starts_run", *premium_stats)
    )


def shareable_policy_dataset(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    sensitive: Sequence[str] = SENSITIVE_COLUMNS,
) -> DataFrame:
    """Publish the eligible, labelled policy-months without sensitive columns, and report the filtered row counts.

    Instead of the raw tables, `inputs` may provide two paths: a persisted event `panel` and `policy_persons`.
    """
    output_dir = resolve_output_dir(spark, output, "shareable")
    observation = Observation()
    history = materialize(
        with_status_history(
            read_event_panel(spark, inputs), find_hot_policies(spark, inputs)
        )
    )
    df = join_owners(history, read_deduplicated(spark, inputs, "policy_persons"))
    df = df.observe(
        observation, count("*").alias("rows"), count_if(is_shareable()).alias("kept")
    )
    published = write_parquet(
        df.where(is_shareable()).drop(*sensitive), f"{output_dir}/dataset"
    )
    report = observation.get | {
        "removed": observation.get["rows"] - observation.get["kept"]
    }
    log.info("The filters removed %(removed)d of %(rows)d rows", report)
    write_json_document(spark, f"{output_dir}/filter_report.json", report)
    result_cols = [
        *PERSON_KEY,
        "month",
        "policy_age",
        *_LABEL_COLUMNS,
        "base_face_amt",
        "subj_aum_amt",
    ]
    return published.select(present(published, result_cols))


def policy_risk_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute cash, payment, stability and composite risk features for every eligible policy-month."""
    panel = read_event_panel(
        spark, inputs, optional=["tot_loan_prncpl", "unpd_loan_int_due"]
    )
    persons = read_deduplicated(
        spark, inputs, "policy_persons", optional=["subj_aum_amt"]
    )
    input_cols = present(panel, ["policy_id", "month", "base_face_amt", *_RISK_INPUTS])
    base_cols = [
        *EVENT_KEY,
        "agmt_pkge_id",
        "val_year",
        "val_month",
        "val_dt",
        "issue_dt",
    ]
    history = with_status_history(
        panel.select(*base_cols, *input_cols, *EVENT_PHRASES),
        find_hot_policies(spark, inputs),
    )
    dataset = join_owners(
        materialize(history.select(*base_cols, *input_cols, "current_status")), persons
    ).where(is_shareable())
    owner_cols = present(persons, ["subj_aum_amt"])
    dataset = materialize(
        dataset.select(
            *PERSON_KEY, *input_cols, "current_status", "policy_age", *owner_cols
        )
    )
    ratio_cols = [
        "cash_value_ratio",
        "cash_premium_ratio",
        "payment_burden",
        "mode_risk",
        "payment_stability",
    ]
    other_feature_cols = [
        name
        for group in ("temporal", "risk", "interaction")
        for name in FEATURE_GROUPS[group]
    ]
    return add_risk_features(dataset).select(
        *PERSON_KEY, *ratio_cols, *other_feature_cols
    )


def policy_holder_segments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Segment every eligible policy-month by issue cohort, face amount tier and age band."""
    df = join_owners(
        read_event_panel(spark, inputs),
        read_deduplicated(spark, inputs, "policy_persons"),
    )
    segments = holder_segments()
    return df.where(is_shareable()).withColumns(segments).select(*PERSON_KEY, *segments)
