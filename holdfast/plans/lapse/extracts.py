"""Ingestion and profiling of the raw extracts."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.profiling import profile_columns
from holdfast.operators.sampling import sample_rows
from holdfast.operators.sketches import sketch_columns
from holdfast.operators.summaries import frequency_table
from holdfast.plans.lapse.terms import event_flags
from holdfast.sources.csv_files import (
    cast_to_schema,
    failed_conversions,
    read_csv_by_position,
    read_csv_as_strings,
)
from holdfast.sources.schemas import POLICY_CATEGORIES, RECORD_KEYS, SCHEMAS
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import resolve_output_dir, write_json_document
from holdfast.sources.tables import Inputs, nan_to_null, read_deduplicated, read_table

log = logging.getLogger(__name__)


def ingest_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    name_pattern: str = "*.csv",
) -> DataFrame:
    """Load a folder of monthly ISO-8859-1 extracts into one Parquet table, handling schema drift.

    Large files are split across tasks, even if they contain multiline fields. Values that fail to cast become null,
    and `failed_conversions.json` counts them by column. A file without `snapshot_id` raises an error.
    """
    schema = SCHEMAS["policy_snapshots"]
    key = RECORD_KEYS["policy_snapshots"]
    output = resolve_output_dir(spark, output, "ingest")
    observation = Observation()
    raw_df = read_csv_as_strings(spark, folder, name_pattern, required=key)
    typed_df = nan_to_null(
        cast_to_schema(
            raw_df.observe(observation, *failed_conversions(raw_df, schema)), schema
        )
    )
    written_df = write_parquet(typed_df, f"{output}/policy_snapshots.parquet")
    if failure_counts := {
        name: count for name, count in observation.get.items() if count
    }:
        log.warning("Values that could not be converted: %s", failure_counts)
    write_json_document(spark, f"{output}/failed_conversions.json", failure_counts)
    return written_df


def deduplicate_with_counts(snapshots: DataFrame) -> DataFrame:
    """Deduplicate identical snapshot rows, recording the number of occurrences in `copies`."""
    return snapshots.groupBy(*snapshots.columns).agg(F.count("*").alias("copies"))


def read_request_exports(spark: SparkSession, prefix: str) -> DataFrame:
    """Read all service notes from the ISO-8859-1 exports under a prefix, mapping columns by position."""
    return read_csv_by_position(spark, prefix, SCHEMAS["service_requests"])


def snapshot_value_frequencies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the relative frequency of each value, including null, in the raw extract's categorical columns."""
    return frequency_table(
        read_table(spark, inputs, "policy_snapshots"), POLICY_CATEGORIES
    )


def event_description_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the count, date range and flags per event description, to check which are classified as lapses."""
    return (
        read_deduplicated(spark, inputs, "policy_events")
        .groupBy("evnt_desc")
        .agg(
            F.count("*").alias("events"),
            F.min("prcs_dt").alias("first_seen"),
            F.max("prcs_dt").alias("last_seen"),
        )
        .withColumns(event_flags())
    )


def snapshot_column_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the non-null count, distinct count, minimum and maximum of every column in the raw extract."""
    return profile_columns(read_table(spark, inputs, "policy_snapshots"))


def snapshot_profile_approx(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the full snapshot history cheaply, using approximate distinct counts and percentiles."""
    return sketch_columns(
        read_table(spark, inputs, "policy_snapshots"),
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def snapshot_sample(
    spark: SparkSession, inputs: Inputs, size: int = 1_000_000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample for exploration: exactly `size` snapshots, capped at half the total."""
    snapshots = read_deduplicated(spark, inputs, "policy_snapshots").select(
        "snapshot_id", "agmt_pkge_id", "policy_id", "val_dt", "mpt_tot_act_val"
    )
    row_count = snapshots.count()
    return sample_rows(
        snapshots, ["snapshot_id"], min(size, row_count // 2), seed, row_count
    )
