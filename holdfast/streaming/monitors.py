"""Streaming aggregations of policy events, service requests and experiment subjects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date, try_divide

from holdfast.functions.arithmetic import flag
from holdfast.functions.dates import month_key
from holdfast.operators.significance import filter_to_arms
from holdfast.plans.lapse.requests import LIFECYCLE_KEY, clean_notes, dated_lifecycles
from holdfast.plans.lapse.terms import event_flags
from holdfast.sources.storage import resolve_output_dir
from holdfast.sources.tables import Inputs
from holdfast.streaming.upserts import (
    AVAILABLE_NOW,
    Pace,
    upsert_stream_totals,
    upsert_reduced_stream,
    stream_table,
)

_EVENT_FLAG_TO_COUNT = {
    "lapse_ind": "lapses",
    "surrender_ind": "surrenders",
    "reinstate_ind": "reinstatements",
}
_EVENT_COUNT_COLUMNS = ["n_events", "with_agreement", *_EVENT_FLAG_TO_COUNT.values()]
_ENROLMENT_COUNT_COLUMNS = ["subjects", "outcomes", "successes"]


def build_event_facts(events: DataFrame) -> DataFrame:
    """Return the ID, month and count increments of each event that has a processing date."""
    event_type_flags = {
        _EVENT_FLAG_TO_COUNT[name]: flag_col for name, flag_col in event_flags().items()
    }
    fact_cols = {
        "month": month_key("prcs_dt"),
        "n_events": lit(1),
        "with_agreement": flag(isnotnull("agmt_pkge_id")),
    }
    return (
        events.where(isnotnull("prcs_dt"))
        .withColumns(fact_cols | event_type_flags)
        .select("event_id", "month", *_EVENT_COUNT_COLUMNS)
    )


def count_events(facts: DataFrame) -> DataFrame:
    """Count events of each type per processing month. Accepts event-level facts or pre-aggregated counts."""
    return facts.groupBy("month").agg(
        *[F.sum(name).alias(name) for name in _EVENT_COUNT_COLUMNS]
    )


def build_enrolment_facts(subjects: DataFrame) -> DataFrame:
    """Return the IDs, assignment day, arm and count increments of each subject assigned to an arm."""
    day = to_date("assigned_at").cast("string")
    outcome = col("collection_success")
    fact_cols = {
        "day": day,
        "subjects": lit(1),
        "outcomes": flag(outcome.isin(0, 1)),
        "successes": flag(outcome == 1),
    }
    assigned_df = filter_to_arms(subjects.where(isnotnull("assigned_at"))).withColumns(
        fact_cols
    )
    return assigned_df.select(
        "experiment_id", "subject_id", "day", "test_group", *_ENROLMENT_COUNT_COLUMNS
    )


def count_enrolment(facts: DataFrame) -> DataFrame:
    """Count subjects, outcomes and successes per experiment, day and arm. Accepts subject-level facts or pre-aggregated counts."""
    agg_exprs = [F.sum(name).alias(name) for name in _ENROLMENT_COUNT_COLUMNS]
    counts_df = facts.groupBy("experiment_id", "day", "test_group").agg(*agg_exprs)
    return counts_df.withColumn("success_rate", try_divide("successes", "outcomes"))


def policy_event_counts_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update monthly lapse, surrender and reinstatement counts from the policy event stream."""
    facts = build_event_facts(stream_table(spark, inputs, "policy_events", pace))
    output_dir = f"{resolve_output_dir(spark, output, 'stream')}/event_counts"
    return upsert_stream_totals(
        facts, count_events, ["event_id"], ["month"], output_dir, pace
    )


def experiment_monitor_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update daily enrolment and success counts of running experiments from the subject stream."""
    facts = build_enrolment_facts(
        stream_table(spark, inputs, "experiment_subjects", pace)
    )
    output_dir = f"{resolve_output_dir(spark, output, 'stream')}/enrolment"
    group_cols = ["day", "experiment_id", "test_group"]
    counts_df = upsert_stream_totals(
        facts,
        count_enrolment,
        ["experiment_id", "subject_id"],
        group_cols,
        output_dir,
        pace,
    )
    return counts_df.withColumn("day", col("day").cast("date"))


def request_lifecycle_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each policy's request lifecycles from the service note stream."""
    notes_df = clean_notes(stream_table(spark, inputs, "service_requests", pace))
    output_dir = f"{resolve_output_dir(spark, output, 'stream')}/lifecycles"
    lifecycles_df = upsert_reduced_stream(
        notes_df,
        dated_lifecycles,
        LIFECYCLE_KEY,
        "month",
        output_dir,
        pace,
        keys_move=True,
    )
    return lifecycles_df.drop("is_complaint", "month")
