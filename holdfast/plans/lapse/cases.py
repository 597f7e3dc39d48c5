"""Labelled cases: one row per dated snapshot, with `target` 1 if its agreement lapses or surrenders 3 months later."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, to_date

from holdfast.functions.arithmetic import flag
from holdfast.functions.dates import month_key
from holdfast.operators.joins import left_join
from holdfast.plans.lapse.panel import filter_dated_snapshots, read_snapshots
from holdfast.plans.lapse.terms import (
    AGREEMENT_MONTH_KEY,
    EVENT_PHRASES,
    HORIZON_MONTHS,
)
from holdfast.sources.period_tables import (
    PeriodStore,
    PeriodTable,
    collect_distinct_periods,
)
from holdfast.sources.storage import materialize, resolve_output_dir, working_scope
from holdfast.sources.tables import Inputs, read_table


def filter_loss_events(events: DataFrame) -> DataFrame:
    """Return only the lapse and surrender events."""
    description = col("evnt_desc")
    return events.where(
        description.contains(EVENT_PHRASES["lapse_ind"])
        | description.contains(EVENT_PHRASES["surrender_ind"])
    )


def _loss_labels(events: DataFrame, horizon: int) -> DataFrame:
    """Return the earliest load time per agreement and snapshot month with a loss event `horizon` months later."""
    return (
        filter_loss_events(events)
        .groupBy("agmt_pkge_id", month_key("prcs_dt", -horizon).alias("month"))
        .agg(F.min("loaded_at").alias("known_at"))
    )


def label_cases(
    snapshots: DataFrame, events: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Add `month`, `target` and `known_at` to the dated snapshots. Events are pre-aggregated to avoid join fan-out."""
    cases = left_join(
        filter_dated_snapshots(snapshots),
        _loss_labels(events, horizon),
        AGREEMENT_MONTH_KEY,
        ["snapshot_id"],
    )
    return cases.withColumn("target", flag(isnotnull("known_at")))


def read_cases(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read and label the cases from the raw extracts, keeping all snapshot columns."""
    return label_cases(
        read_snapshots(spark, inputs), read_table(spark, inputs, "policy_events")
    )


def insert_new_cases(
    labels: PeriodTable, snapshots: DataFrame, events: DataFrame
) -> None:
    """Insert the cases missing from the table, recording their initial target in the immutable `first_target`."""
    with working_scope(labels.store.spark):
        if not labels.store.is_empty:
            snapshots = snapshots.join(labels.read(), "snapshot_id", "left_anti")
        cases = label_cases(snapshots, events).withColumn("first_target", col("target"))
        new_cases = materialize(
            cases.select(
                "snapshot_id",
                *AGREEMENT_MONTH_KEY,
                "first_target",
                "target",
                "known_at",
            )
        )
        labels.store.commit(labels.replacing(None, new_cases))


def merge_events(labels: PeriodTable, events: DataFrame) -> None:
    """Upsert the stored cases affected by new or late-arriving events. The merge is idempotent."""
    with working_scope(labels.store.spark):
        updates = materialize(
            _loss_labels(events, HORIZON_MONTHS)
            .dropna(subset="month")
            .withColumnRenamed("known_at", "reported_at")
        )
        earliest_known_at = least("known_at", "reported_at")
        stale_cases = left_join(
            labels.read(collect_distinct_periods(updates, "month")),
            updates,
            AGREEMENT_MONTH_KEY,
            ["snapshot_id"],
        ).where(
            isnotnull("reported_at") & ~earliest_known_at.eqNullSafe(col("known_at"))
        )
        updated_cases = stale_cases.withColumns(
            {"target": lit(1), "known_at": earliest_known_at}
        )
        labels.store.commit(
            labels.replacing(
                stale_cases.drop("reported_at"), updated_cases.drop("reported_at")
            )
        )


def lapse_target_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    cutoffs: Sequence[date] = (date(2022, 7, 1), date(2023, 1, 1)),
) -> DataFrame:
    """Incrementally refresh the stored lapse labels.

    The initial load uses the events loaded before the first cutoff. Events loaded between cutoffs, and after the
    last one, are then merged batch by batch, with each merge reading only the affected months. A rerun on the same
    output completes any unfinished work and picks up newly arrived snapshots and events.
    """
    store = PeriodStore(
        spark, f"{resolve_output_dir(spark, output, 'lapse-targets')}/lapse_targets"
    )
    labels = store.table("targets", ["snapshot_id"], "month")
    events = read_table(spark, inputs, "policy_events")
    loaded_before = [to_date("loaded_at") < lit(cutoff) for cutoff in cutoffs]
    rerun_lower_bound = [] if store.is_empty else [lit(False)]
    insert_new_cases(
        labels, read_snapshots(spark, inputs), events.where(loaded_before[0])
    )
    for before_batch_start, before_batch_end in pairwise(
        [*rerun_lower_bound, *loaded_before, lit(True)]
    ):
        merge_events(labels, events.where(before_batch_end & ~before_batch_start))
    return labels.read().select("snapshot_id", "first_target", "target", "known_at")
