"""Helpers for reading file streams and upserting their micro-batches into partitioned tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.period_tables import PeriodStore, PeriodTable
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.storage import working_scope
from holdfast.sources.tables import Inputs, nan_to_null, resolve_table_path

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an `interval`, such as `"5 minutes"`, the query keeps running and polls for new files at that interval.
    Without one, it processes all available files and stops. `files_per_batch` limits the size of a micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    trigger_config: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at `path` as a stream."""
    reader = spark.readStream.schema(schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Spark can stream from a directory or a glob, but not a single file. This glob matches both files and directories.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return nan_to_null(reader.parquet(f"{parent}{separator}{{{name}}}"))


def stream_table(
    spark: SparkSession,
    inputs: Inputs,
    table_name: str,
    trigger_config: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Read an input table as a stream using its declared schema."""
    return stream_files(
        spark,
        resolve_table_path(spark, inputs, table_name),
        SCHEMAS[table_name],
        trigger_config,
    )


def run_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    batch_fn: Callable[[DataFrame, int], object],
    trigger_config: Pace,
) -> None:
    """Call `batch_fn` with each micro-batch and its batch ID, checkpointing under `output_dir`.

    The last micro-batch may be replayed after a restart, so `batch_fn` must be idempotent for rows it has already processed.
    """

    def run_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with working_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    writer.foreachBatch(run_in_scope).trigger(
        **trigger_options
    ).start().awaitTermination()


def read_current_rows(table: PeriodTable, schema: StructType | str) -> DataFrame:
    """Read the columns in `schema` from the table, or return an empty DataFrame if no data has arrived yet."""
    empty_df = table.store.spark.createDataFrame([], schema)
    return empty_df if table.store.is_empty else table.read().select(empty_df.columns)


def upsert_reduced_stream(
    stream_df: DataFrame,
    reduce_fn: Transform,
    key_cols: Sequence[str],
    partition_col: str,
    output_dir: str,
    trigger_config: Pace,
    keys_move: bool = False,
) -> DataFrame:
    """Reduce a stream to one row per key, upsert it into a table partitioned by `partition_col`, and return the table's rows.

    `reduce_fn` must be insensitive to duplicate rows and accept its own output as input, like min and max.
    """
    store = PeriodStore(stream_df.sparkSession, output_dir)
    table = store.table("table", key_cols, partition_col)
    run_foreach_batch(
        stream_df,
        output_dir,
        lambda batch_df, _: store.commit(table.merging(batch_df, reduce_fn, keys_move)),
        trigger_config,
    )
    return read_current_rows(table, reduce_fn(stream_df).schema)


def upsert_stream_totals(
    stream_df: DataFrame,
    aggregate_fn: Transform,
    key_cols: Sequence[str],
    group_cols: Sequence[str],
    output_dir: str,
    trigger_config: Pace,
) -> DataFrame:
    """Upsert a stream's running totals by `group_cols` into a table partitioned by the first of those columns.

    `aggregate_fn` must return one row per group and accept its own output as input, like sum. Records are deduplicated on
    `key_cols`. New records are added to the totals in the same commit that marks them as seen, so each is counted exactly once.
    """
    store = PeriodStore(stream_df.sparkSession, output_dir)
    partition_col = group_cols[0]
    seen_table = store.table("records", key_cols, partition_col)
    totals_table = store.table("table", group_cols, partition_col)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_change = seen_table.appending(batch_df)
        if store.is_empty or append_change.periods:
            store.commit(
                append_change, totals_table.merging(append_change.added, aggregate_fn)
            )

    run_foreach_batch(stream_df, output_dir, process_batch, trigger_config)
    return read_current_rows(totals_table, aggregate_fn(stream_df).schema)
