"""Sessionize audio levels into speech segments that end after about two seconds of silence.

A late-arriving recording can merge two stored segments, which session windows only support up to the watermark. The stream
therefore persists the active frames it has seen, partitioned by day. New frames in a micro-batch are bucketed into fixed
time slots no wider than the maximum gap (`PAUSE_MICROS`), so each slot belongs to a single segment. An interval-overlap join
finds the stored segments within that gap of those slots, and only they are re-merged. Other days are not read or written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    timestamp_add,
    timestamp_diff,
    when,
)

from holdfast.functions.arithmetic import flag, integer_divide
from holdfast.operators.sequences import OrderedGroups
from holdfast.sources.period_tables import (
    Change,
    PeriodStore,
    PeriodTable,
    collect_distinct_periods,
)
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs
from holdfast.streaming.upserts import (
    AVAILABLE_NOW,
    Pace,
    read_current_rows,
    run_foreach_batch,
    stream_table,
)

FRAME_MICROS = 30_000
PAUSE_MICROS = 66 * FRAME_MICROS
FULL_SCALE = 32768
SILENCE_DECIBELS = -50

# The few segments that span midnight go in this partition instead of a daily one. Every micro-batch reads it.
OVERNIGHT = "overnight"

# Bin width for the range join. Binning avoids comparing every segment of a long interview with every one of its slots.
_BIN_MICROS = 16 * PAUSE_MICROS
_SEGMENT_SCHEMA = "interview_id long, segment_start timestamp_ntz, segment_end timestamp_ntz, active_frames long"
_SLOT_KEY = ["interview_id", "slot"]
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def active_frames(attempts_df: DataFrame) -> DataFrame:
    """Return the interview ID and `start` time, in epoch microseconds, of each active frame.

    A frame is active if it is flagged as speech or exceeds the silence threshold. Accepts batch or streaming input.
    """
    is_above_threshold = col("level") > FULL_SCALE * 10 ** (SILENCE_DECIBELS / 20)
    recorded_micros = _to_epoch_micros("recorded_at").alias("recorded")
    return (
        attempts_df.where(isnotnull("recorded_at"))
        .select(
            "interview_id",
            recorded_micros,
            "frame_speech",
            posexplode("frame_rms").alias("frame", "level"),
        )
        .where(is_above_threshold | get("frame_speech", "frame"))
        .select(
            "interview_id",
            (col("recorded") + col("frame").cast("long") * FRAME_MICROS).alias("start"),
        )
    )


def find_new_frames(frames_df: DataFrame, seen_table: PeriodTable) -> DataFrame:
    """Return the distinct frame `starts` not yet in `seen_table`, per interview and `slot`, with the slot's `day`."""
    slot = (col("start") - pmod("start", lit(PAUSE_MICROS))).alias("slot")
    slots_df = frames_df.groupBy("interview_id", slot).agg(
        collect_set("start").alias("starts")
    )
    slots_df = materialize(
        slots_df.withColumn("day", _micros_to_date_string(col("slot")))
    )
    if seen_table.store.is_empty:
        return slots_df
    existing_df = seen_table.by_key(seen_table.near(slots_df), slots_df, "left_semi")
    existing_df = existing_df.groupBy(_SLOT_KEY).agg(
        flatten(collect_list("starts")).alias("known")
    )
    new_starts = coalesce(array_except("starts", "known"), "starts")
    new_frames_df = slots_df.join(existing_df, _SLOT_KEY, "left").withColumn(
        "starts", new_starts
    )
    return materialize(new_frames_df.where(size("starts") > 0).drop("known"))


def find_adjacent_segments(
    segments_table: PeriodTable, partials_df: DataFrame
) -> DataFrame:
    """Return stored segments that overlap, or are within `PAUSE_MICROS` of, any partial segment's `first` to `last` range."""

    def explode_bins(lower: Column, upper: Column) -> Column:
        return explode(
            sequence(
                *(integer_divide(bound, lit(_BIN_MICROS)) for bound in (lower, upper))
            )
        )

    lower = col("first") - PAUSE_MICROS
    upper = col("last") + PAUSE_MICROS
    stored_cols = _partial_segment_columns()
    days = collect_distinct_periods(
        partials_df,
        explode(array(_micros_to_date_string(lower), _micros_to_date_string(upper))),
    )
    binned_partials_df = partials_df.select(
        col("interview_id").alias("own"),
        "first",
        "last",
        explode_bins(lower, upper).alias("own_bin"),
    )
    binned_segments_df = segments_table.read([*days, OVERNIGHT]).withColumn(
        "bin", explode_bins(stored_cols["first"], stored_cols["last"])
    )
    is_same_bin = (col("interview_id") == col("own")) & (col("bin") == col("own_bin"))
    is_overlapping = (stored_cols["first"] <= upper) & (stored_cols["last"] >= lower)
    return (
        binned_segments_df.join(
            binned_partials_df, is_same_bin & is_overlapping, "left_semi"
        )
        .drop("bin")
        .distinct()
    )


def merge_partial_segments(partials_df: DataFrame) -> DataFrame:
    """Merge partial segments, each with its `first` and `last` frame start and `frames` count. They must not share frames.

    Uses a sweep line: each interval opens at `first` and closes `PAUSE_MICROS` after `last`, and a segment lasts while any is open.
    """
    endpoints_expr = f"stack(2, first, 1, frames, last + {PAUSE_MICROS}, -1, 0L) AS (moment, step, frames)"
    first_start = F.min("moment")
    last_start = F.max("moment") - PAUSE_MICROS
    return (
        OrderedGroups.of(
            partials_df.selectExpr("interview_id", endpoints_expr),
            ["interview_id"],
            ["moment", -col("step")],
        )
        .running_sums({"open": "step"})
        .running_sums({"segment": flag((col("step") == 1) & (col("open") == 1))})
        .rows.groupBy("interview_id", "segment")
        .agg(
            _micros_to_timestamp(first_start).alias("segment_start"),
            _micros_to_timestamp(last_start + FRAME_MICROS).alias("segment_end"),
            F.sum("frames").alias("active_frames"),
            when(
                _micros_to_date_string(first_start)
                == _micros_to_date_string(last_start),
                _micros_to_date_string(first_start),
            )
            .otherwise(OVERNIGHT)
            .alias("day"),
        )
        .drop("segment")
    )


def speech_segment_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the table of each interview's speech segments from the stream of recordings."""
    store = PeriodStore(spark, f"{resolve_output_dir(spark, output, 'stream')}/speech")
    seen_table = store.table("frames", _SLOT_KEY, "day")
    segments_table = store.table("table", ["interview_id", "segment_start"], "day")

    def process_batch(frames_df: DataFrame, _: int) -> None:
        new_frames_df = find_new_frames(frames_df, seen_table)
        adjacent_df = None
        partial_cols = {
            "first": array_min("starts"),
            "last": array_max("starts"),
            "frames": size("starts"),
        }
        partials_df = new_frames_df.select(
            "interview_id",
            *[value.cast("long").alias(name) for name, value in partial_cols.items()],
        )
        if not store.is_empty:
            adjacent_df = materialize(
                find_adjacent_segments(segments_table, partials_df)
            )
            partials_df = partials_df.unionByName(
                adjacent_df.withColumns(_partial_segment_columns()).select(
                    partials_df.columns
                )
            )
        store.commit(
            Change(seen_table, new_frames_df, is_append=True),
            segments_table.replacing(adjacent_df, merge_partial_segments(partials_df)),
        )

    run_foreach_batch(
        active_frames(stream_table(spark, inputs, "interview_attempts", pace)),
        store.folder,
        process_batch,
        pace,
    )
    return read_current_rows(segments_table, _SEGMENT_SCHEMA)


def _partial_segment_columns() -> dict[str, Column]:
    last_start = _to_epoch_micros("segment_end") - FRAME_MICROS
    return {
        "first": _to_epoch_micros("segment_start"),
        "last": last_start,
        "frames": col("active_frames"),
    }


def _to_epoch_micros(timestamp_col: str) -> Column:
    return timestamp_diff("MICROSECOND", expr(_EPOCH), timestamp_col)


def _micros_to_timestamp(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def _micros_to_date_string(micros: Column) -> Column:
    return _micros_to_timestamp(micros).cast("date").cast("string")
