"""Policy status history and status transitions.

Each policy's rows are ordered by month, then by row key. Lag offsets count rows, not months.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from holdfast.operators.lookback import Lookback, lag
from holdfast.operators.sequences import OrderedGroups
from holdfast.operators.skew import HotKeys, hot_keys
from holdfast.operators.summaries import crosstab
from holdfast.plans.lapse.panel import (
    build_curated_panel,
    filter_dated_snapshots,
    join_future_events,
    monthly_counts,
    read_snapshots,
    with_party_months,
)
from holdfast.plans.lapse.requests import read_rollup
from holdfast.plans.lapse.terms import (
    EVENT_KEY,
    EVENT_PHRASES,
    HORIZON_MONTHS,
    PANEL_KEY,
    POLICY_ORDER,
    POLICY_SALT,
    binary_targets,
    event_flags,
    event_status,
)
from holdfast.session import run_concurrently
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs, read_parquet, read_deduplicated, read_table

_LAGS = (1, 2, 3)
_PRIOR_STATUSES = {
    f"prior_{offset}_status": lag("cur_status", offset, "current") for offset in _LAGS
}
_PRIOR_FLAGS = {
    name.replace("_ind", f"_lag{offset}"): lag(name, offset, 0)
    for name in EVENT_PHRASES
    for offset in _LAGS
}


def read_event_panel(
    spark: SparkSession,
    inputs: Inputs,
    horizon: int = HORIZON_MONTHS,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Join the raw snapshots to their future events, or read the persisted `panel` if `inputs` provides one."""
    if _has_panel_input(inputs):
        return read_parquet(spark, inputs["panel"])
    events = read_deduplicated(
        spark, inputs, "policy_events", isnotnull("agmt_pkge_id") & isnotnull("prcs_dt")
    )
    return join_future_events(read_snapshots(spark, inputs, optional), events, horizon)


def find_hot_policies(spark: SparkSession, inputs: Inputs) -> HotKeys:
    """Detect skewed policies with too many rows for one task, reading only `policy_id` from the stored table."""
    source_df = (
        read_event_panel(spark, inputs)
        if _has_panel_input(inputs)
        else read_table(spark, inputs, "policy_snapshots")
    )
    return hot_keys(source_df, ["policy_id"])


def _has_panel_input(inputs: Inputs) -> bool:
    return isinstance(inputs, Mapping) and "panel" in inputs


def read_curated(
    spark: SparkSession,
    inputs: Inputs,
    columns: Sequence[str] = (),
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Build the curated panel for reports that persist no stages, selecting the labelling inputs plus `columns`.

    The household join neither adds nor removes rows, so households aren't read.
    """
    loaders = [
        lambda: read_event_panel(spark, inputs, horizon),
        lambda: with_party_months(read_deduplicated(spark, inputs, "policy_persons")),
        lambda: read_rollup(spark, inputs),
    ]
    curated = build_curated_panel(*run_concurrently(spark, loaders))
    return materialize(
        curated.select(*PANEL_KEY, "policy_id", "month", *EVENT_PHRASES, *columns)
    )


def order_by_policy(
    panel: DataFrame, hot_policies: HotKeys | None = None
) -> OrderedGroups:
    """Partition a curated panel by policy and order each policy's rows. A bucketed panel needs no shuffle."""
    if POLICY_SALT in panel.columns:
        return OrderedGroups.of_pieces(panel, ["policy_id"], POLICY_SALT, POLICY_ORDER)
    return OrderedGroups.of(panel, ["policy_id"], POLICY_ORDER, hot_policies)


def with_status_labels(
    curated: DataFrame, horizon: int = HORIZON_MONTHS
) -> OrderedGroups:
    """Drop rows after each policy's first surrender, and add `future_status`, `current_status` and the binary targets.

    A policy counts as lapsed while its running count of lapses and reinstatements is exactly one. A first lapse
    is therefore carried forward until the next such event, and a reinstatement with no prior lapse is treated as a
    lapse. `current_status` is `future_status` lagged by `horizon` rows.
    """
    return (
        order_by_policy(curated)
        .running_sums(
            {
                "surrenders": "surrender_ind",
                "turns": col("lapse_ind") + col("reinstate_ind"),
            }
        )
        .where(col("surrenders") == col("surrender_ind"))
        .derive(
            future_status=when(col("turns") == 1, "lapse").otherwise(event_status())
        )
        .look_back(current_status=lag("future_status", horizon, "current"))
        .derive(**binary_targets())
        .drop("surrenders", "turns")
    )


def status_history(
    panel: DataFrame, hot_policies: HotKeys | None = None, **extra_lookbacks: Lookback
) -> OrderedGroups:
    """Add each row's `cur_status`, the statuses and event flags of the previous three rows, and any extra lookbacks."""
    return (
        OrderedGroups.of(panel, ["policy_id"], ["month", *EVENT_KEY], hot_policies)
        .derive(cur_status=event_status())
        .look_back(**_PRIOR_STATUSES, **_PRIOR_FLAGS, **extra_lookbacks)
    )


def lapse_transition_matrix(
    spark: SparkSession, inputs: Inputs, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute status transition rates over `horizon` months (three by default), per month and overall (`all`)."""
    status_cols = ["current_status", "future_status"]
    counts = (
        with_status_labels(read_curated(spark, inputs, horizon=horizon), horizon)
        .rows.groupingSets(
            [["month", *status_cols], status_cols], "month", *status_cols
        )
        .count()
    )
    return crosstab(
        counts.fillna("all", "month"), "month", *status_cols, weight="count"
    )


def next_month_transitions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute one-month transition matrices, forward-filling each policy's status from its last event."""
    panel = read_event_panel(spark, inputs, horizon=1).select(
        *EVENT_KEY, "policy_id", "month", "evnt_desc"
    )
    transitions = (
        OrderedGroups.of(
            panel,
            ["policy_id"],
            ["month", *EVENT_KEY],
            find_hot_policies(spark, inputs),
        )
        .forward_fill(last_event="evnt_desc")
        .derive(**event_flags("last_event") | {"reinstate_ind": lit(0)})
        .derive(to_status=event_status())
        .look_back(from_status=lag("to_status", 1, "current"))
    )
    return crosstab(transitions.rows, "month", "from_status", "to_status")


def policy_status_history(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write every policy-month with its event status and the statuses of the previous three rows."""
    history = status_history(
        read_event_panel(spark, inputs), find_hot_policies(spark, inputs)
    ).rows
    written_df = write_parquet(
        history, f"{resolve_output_dir(spark, output, 'status-history')}/history"
    )
    return written_df.select(
        *EVENT_KEY, "policy_id", "month", "cur_status", *_PRIOR_STATUSES, *_PRIOR_FLAGS
    )


def monthly_event_counts(
    spark: SparkSession, inputs: Inputs, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Count snapshots per month and those followed by each event type, to detect incomplete or duplicated extracts.

    `delivered_rows` is the month's row count before deduplication, and `copies` is the number of duplicate rows.
    """
    raw_by_month = filter_dated_snapshots(
        read_table(spark, inputs, "policy_snapshots")
    ).groupBy("month")
    counts = monthly_counts(read_event_panel(spark, inputs, horizon))
    counts = counts.join(raw_by_month.agg(count("*").alias("delivered_rows")), "month")
    return counts.withColumn("copies", col("delivered_rows") - col("snapshots"))
