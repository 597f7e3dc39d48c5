"""Explicit schemas for the input tables. Neither batch nor streaming reads use schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()

OTHER_FUNDS = ("mpt_10", "mpt_600", "mpt_620", "mpt_1600", "mpt_20881")
RIDERS = ("rdr1_face_amt", "rdr2_face_amt", "rdr3_face_amt")
POLICY_CATEGORIES = ("prem_mode", "prod_grp", "pln_id", "place_abbrev", "smoking_habit")
POLICY_AGES = ("attained_age", "issue_age")
POLICY_AMOUNTS = (
    "base_face_amt",
    "mpt_tot_act_val",
    "tot_loan_prncpl",
    "unpd_loan_int_due",
    "modal_prem_bld",
    "modal_prem_sch",
    "accum_actual_prem_paid",
    "mpt_3",
    "mpt_4",
    *OTHER_FUNDS,
    *RIDERS,
    "rtain_amt",
    "trgt_7_pay",
)
HOUSEHOLD_ASSETS = (
    "wc_tot_asset_amt",
    *(
        f"wc_asset_mix_{asset_type}_amt"
        for asset_type in ("anty", "bond", "dep", "mf", "oth_asset", "stk")
    ),
)

# Monthly change is published as an absolute difference for rates and as a fractional change for amounts.
_MACRO_RATES = (
    "unemp",
    "corp_yield",
    "junk_yield",
    "base_rate",
    "bill_rate",
    "term_spread",
)
_MACRO_AMOUNTS = (
    "claims",
    "income",
    "spending",
    "prices",
    "lead_idx",
    "house_idx",
    "stock_idx",
)
MACRO_LEVELS = (*_MACRO_RATES, *_MACRO_AMOUNTS)
MACRO_FRACTIONS = tuple(f"{name}_per" for name in _MACRO_AMOUNTS)
MACRO_INDICATORS = (
    *MACRO_LEVELS,
    *(f"{name}_chg" for name in _MACRO_RATES),
    *MACRO_FRACTIONS,
)


def _build_schema(*column_groups: tuple[DataType, Iterable[str]]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names
        ]
    )


def _build_loan_feed_schema(
    leading_columns: Iterable[str], feed_specific_column: str
) -> StructType:
    return _build_schema(
        (_LONG, ["line_no"]),
        (_TEXT, [*leading_columns, "credit_score", "annual_income"]),
        (
            _DOUBLE,
            ["loan_amount", "debt_to_income", "current_balance", "original_balance"],
        ),
        (_DOUBLE, ["payment_amount", "monthly_payment", "monthly_income"]),
        (_INT, ["payment_count_3m", "payment_count_6m", "days_delinquent"]),
        (_DATE, ["loan_origination_date", "birth_date"]),
        (_TEXT, ["state", "zip_code", "loan_type", "employment_status"]),
        (_DOUBLE, ["unemployment_rate", "housing_price_index"]),
        (_TEXT, ["interest_rate_environment"]),
        (BooleanType(), ["collection_success"]),
        (_TEXT, [feed_specific_column]),
    )


SCHEMAS = {
    "policy_snapshots": _build_schema(
        (_LONG, ["snapshot_id"]),
        (_TEXT, ["agmt_pkge_id", "policy_id"]),
        (_DATE, ["val_dt"]),
        (_INT, ["val_year", "val_month"]),
        (_DATE, ["issue_dt"]),
        (_TEXT, [*POLICY_CATEGORIES, "iss_rmo"]),
        (_INT, POLICY_AGES),
        (_DOUBLE, [*POLICY_AMOUNTS, "prior_prob"]),
    ),
    "policy_events": _build_schema(
        (_LONG, ["event_id"]),
        (_TEXT, ["agmt_pkge_id", "evnt_desc"]),
        (_DATE, ["prcs_dt"]),
        (_TIME, ["loaded_at"]),
    ),
    "policy_persons": _build_schema(
        (_LONG, ["party_id", "household_id", "subject_id"]),
        (_TEXT, ["agmt_pkge_id", "policy_id"]),
        (_DATE, ["as_of_hist_dt"]),
        (_INT, ["deceased_ind"]),
        (_TEXT, ["gndr_cd", "mrtl_stat_cd", "subj_state_cd"]),
        (_INT, ["rtl_dstrb_orphn_cd"]),
        (_DOUBLE, ["subj_aum_amt"]),
    ),
    "households": _build_schema(
        (_LONG, ["household_id"]),
        (_DATE, ["as_of_hist_dt"]),
        (_INT, ["incm_rng_cd"]),
        (_TEXT, ["prim_occup_cd", "net_wrth_cd"]),
        (_DOUBLE, HOUSEHOLD_ASSETS),
    ),
    "service_requests": _build_schema(
        (
            _TEXT,
            ["policy_nbr", "case_id", "case_title", "case_create_date", "client_id"],
        ),
        (_TEXT, ["sr_id", "sr_title", "sr_type_catg", "sr_type_desc", "sub_type"]),
        (_TEXT, ["sr_create_dt", "sr_close_dt", "action_type", "sr_notes"]),
    ),
    "macro_months": _build_schema((_DATE, ["macro_date"]), (_DOUBLE, MACRO_INDICATORS)),
    "loans_a": _build_loan_feed_schema(
        ["acc_id", "loan_num", "amt_due", "last_pay"], "property_type"
    ),
    "loans_b": _build_loan_feed_schema(
        ["account", "loan", "balance", "payment_date"], "agency"
    ),
    "experiment_subjects": _build_schema(
        (_LONG, ["subject_id"]),
        (_TEXT, ["experiment_id", "test_group"]),
        (_TIME, ["assigned_at"]),
        (_LONG, ["age"]),
        (_DOUBLE, ["credit_score", "loan_amount", "annual_income"]),
        (_TEXT, ["state"]),
        (_INT, ["collection_success"]),
        (_DOUBLE, ["amount_collected"]),
        (_INT, ["contact_count"]),
    ),
    "candidate_profiles": _build_schema(
        (_LONG, ["profile_id"]), (_TEXT, ["file_name", "body"])
    ),
    "scorer_replies": _build_schema(
        (_LONG, ["reply_id", "search_id", "profile_id"]),
        (_TEXT, ["query_text"]),
        (_TIME, ["replied_at"]),
        (_TEXT, ["reply"]),
    ),
    "interview_attempts": _build_schema(
        (_LONG, ["attempt_id", "interview_id"]),
        (_TEXT, ["job_role", "stage"]),
        (_INT, ["question_no"]),
        (_TEXT, ["question_id", "category", "question_text"]),
        (_INT, ["attempt_no"]),
        (_TIME, ["recorded_at"]),
        (_TEXT, ["answer_text"]),
        (ArrayType(_INT), ["frame_rms"]),
        (ArrayType(BooleanType()), ["frame_speech"]),
    ),
    "conversations": _build_schema(
        (_LONG, ["conv_id", "turn"]), (_TEXT, ["role", "text"])
    ),
    "embeddings": _build_schema(
        (_LONG, ["vec_id"]), (ArrayType(FloatType()), ["embedding"]), (_INT, ["label"])
    ),
    "weather_readings": _build_schema(
        (_LONG, ["event_id", "site"]),
        (_TIME, ["ts"]),
        (_DOUBLE, ["score", "temperature", "humidity", "wind"]),
    ),
}

# Deduplication keys. Feeds can redeliver rows; rows that match on these columns are duplicates of the same record.
RECORD_KEYS = {
    "policy_snapshots": ["snapshot_id"],
    "policy_events": ["event_id"],
    "policy_persons": ["party_id"],
    "households": ["household_id", "as_of_hist_dt"],
    "experiment_subjects": ["experiment_id", "subject_id"],
    "scorer_replies": ["reply_id"],
    "interview_attempts": ["attempt_id"],
    "conversations": ["conv_id", "turn", "role", "text"],
}
