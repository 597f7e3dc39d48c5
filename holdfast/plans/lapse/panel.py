"""Build the monthly policy panel from snapshots, events, owners, households and service requests.

Joins keep every match, so multiple events, joint owners or tied requests fan a snapshot out into several rows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from holdfast.functions.dates import month_key
from holdfast.operators.copies import deduplicate_by_key
from holdfast.operators.joins import left_join
from holdfast.operators.reshape import present
from holdfast.plans.lapse.terms import AGREEMENT_MONTH_KEY, HORIZON_MONTHS, event_flags
from holdfast.sources.schemas import RECORD_KEYS
from holdfast.sources.tables import Inputs, read_table


def read_snapshots(
    spark: SparkSession, inputs: Inputs, optional_columns: Collection[str] = ()
) -> DataFrame:
    """Read the snapshots that have a valuation date, deduplicated by record key."""
    snapshots = read_table(spark, inputs, "policy_snapshots", optional_columns).where(
        isnotnull("val_dt")
    )
    return deduplicate_by_key(snapshots, RECORD_KEYS["policy_snapshots"])


def filter_dated_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the snapshots that have a valuation date, and derive `month` from it."""
    return snapshots.where(isnotnull("val_dt")).withColumn("month", month_key("val_dt"))


def join_future_events(
    snapshots: DataFrame, events: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Left join each dated snapshot to its agreement's events `horizon` months later, and add the event flags."""
    future_events = events.select(
        "event_id",
        "agmt_pkge_id",
        "evnt_desc",
        month_key("prcs_dt", -horizon).alias("month"),
    )
    joined = left_join(
        filter_dated_snapshots(snapshots),
        future_events,
        AGREEMENT_MONTH_KEY,
        ["snapshot_id"],
        ["event_id"],
    )
    return joined.withColumns(event_flags())


def with_party_months(persons: DataFrame) -> DataFrame:
    """Add `month` and `prev_month` to each person record."""
    return persons.withColumns(
        {
            "month": month_key("as_of_hist_dt"),
            "prev_month": month_key("as_of_hist_dt", -1),
        }
    )


def join_households(persons: DataFrame, households: DataFrame) -> DataFrame:
    """Left join each person record to its household's record for the same date, and add the month columns."""
    return with_party_months(
        left_join(persons, households, ["household_id", "as_of_hist_dt"], ["party_id"])
    )


def join_parties(panel: DataFrame, parties: DataFrame) -> DataFrame:
    """Left join each panel row to all party records for its agreement and month."""
    joined_ids = present(panel, ["event_id", "sr_category"])
    return left_join(
        panel, parties, AGREEMENT_MONTH_KEY, ["snapshot_id"], ["party_id"], joined_ids
    )


def join_requests(panel: DataFrame, request_rollup: DataFrame) -> DataFrame:
    """Left join each panel row to its policy's longest service requests of the month."""
    requests = request_rollup.withColumn("policy_id", col("policy_nbr"))
    request_key = ["policy_nbr", "sr_category"]
    joined_ids = present(panel, ["event_id"])
    return left_join(
        panel,
        requests,
        ["policy_id", "month"],
        ["snapshot_id"],
        request_key,
        joined_ids,
    )


def build_curated_panel(
    panel: DataFrame, parties: DataFrame, request_rollup: DataFrame
) -> DataFrame:
    """Build the wide monthly panel. Requests are joined first, while the rows are still narrow."""
    return join_parties(join_requests(panel, request_rollup), parties)


def monthly_counts(panel: DataFrame) -> DataFrame:
    """Count the event panel's snapshots per month, in total and by the type of event that follows them."""
    count_aliases = {
        "lapse_ind": "lapsing",
        "surrender_ind": "surrendering",
        "reinstate_ind": "reinstating",
    }
    return (
        panel.groupBy("month", "snapshot_id")
        .agg(*[F.max(name).alias(name) for name in count_aliases])
        .groupBy("month")
        .agg(
            count("*").alias("snapshots"),
            *[F.sum(name).alias(alias) for name, alias in count_aliases.items()]
        )
    )
