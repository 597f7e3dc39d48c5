"""Test that streaming results match batch results regardless of arrival order, restarts and replays."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.plans.statements import load_sql_statements
from holdfast.sources import period_tables
from holdfast.sources.period_tables import PeriodTable
from holdfast.streaming import monitors
from holdfast.streaming.monitors import (
    experiment_monitor_stream,
    policy_event_counts_stream,
    request_lifecycle_stream,
)
from holdfast.streaming.speech import speech_segment_stream
from holdfast.streaming.upserts import Pace
from holdfast.streaming.weather import weather_alert_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    find_changed_partitions,
    list_partition_files,
    write_table,
)

STREAMS = {
    "policy_events": policy_event_counts_stream,
    "experiment_subjects": experiment_monitor_stream,
    "service_requests": request_lifecycle_stream,
    "interview_attempts": speech_segment_stream,
}
NOON = datetime(2024, 3, 1, 12)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    last_commit = max(output_dir.glob("*/progress/commits/[0-9]*"))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("table", STREAMS)
def test_stream_matches_batch_despite_late_rows_duplicates_restarts_and_replays(
    spark, tiny_tables, tmp_path, table
):
    stream = STREAMS[table]
    source_dir = tmp_path / table
    output_dir = tmp_path / "output"
    rows = pq.read_table(f"{tiny_tables}/{table}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    write_table(source_dir / "first.parquet", table, rows[0::3])
    write_table(source_dir / "second.parquet", table, rows[1::3])
    stream(spark, str(tmp_path), str(output_dir), Pace(files_per_batch=1))
    delete_last_commit(output_dir)
    write_table(source_dir / "third.parquet", table, rows[2::3] + rows[::2])
    result_df = stream(spark, str(tmp_path), str(output_dir))
    assert_matches_sql(
        result_df.toArrow(), tiny_tables, load_sql_statements()[stream.__name__]
    )


def make_rows_at_timestamp(timestamp, first_id):
    """Build 300 rows with unique keys and the same timestamp, compatible with every streaming source schema."""
    base_row = {
        "test_group": "control",
        "experiment_id": "E",
        "sr_type_catg": "Loan",
        "frame_rms": [200, 0, 200],
    }
    base_row |= {
        "prcs_dt": timestamp.date(),
        "sr_create_dt": f"{timestamp:%Y-%m-%d-%H.%M.%S.%f}",
    }
    base_row |= {
        "assigned_at": timestamp,
        "recorded_at": timestamp,
        "ts": timestamp,
        "score": 50.0,
    }
    id_columns = ["event_id", "subject_id", "interview_id", "site"]
    return [
        base_row | dict.fromkeys(id_columns, n) | {"policy_nbr": str(n)}
        for n in range(first_id, first_id + 300)
    ]


@pytest.mark.parametrize(
    ("table", "stream", "written"),
    [
        (
            "policy_events",
            policy_event_counts_stream,
            ["records/month=2024-03", "table/month=2024-03"],
        ),
        (
            "experiment_subjects",
            experiment_monitor_stream,
            ["records/day=2024-03-01", "table/day=2024-03-01"],
        ),
        ("service_requests", request_lifecycle_stream, ["table/month=2024-03"]),
        (
            "interview_attempts",
            speech_segment_stream,
            ["frames/day=2024-03-01", "table/day=2024-03-01"],
        ),
        ("weather_readings", weather_alert_stream, ["table/period=2024-03-01T1200"]),
    ],
)
def test_batch_writes_only_partitions_with_new_rows_and_skips_duplicates(
    spark, tmp_path, table, stream, written
):
    def ingest(filename, rows):
        write_table(tmp_path / table / filename, table, rows)
        stream(spark, str(tmp_path), f"{tmp_path}/output")

    history = [
        row
        for age in range(4)
        for row in make_rows_at_timestamp(NOON - timedelta(days=40 * age), 1000 * age)
    ]
    ingest("history.parquet", history)
    (stream_dir,) = tmp_path.glob("output/*")
    for filename, rows, expected in (
        "late.parquet",
        make_rows_at_timestamp(NOON, 9000),
        written,
    ), ("copies.parquet", [], []):
        files_before = list_partition_files(stream_dir)
        ingest(filename, rows + history)
        assert find_changed_partitions(files_before, stream_dir) == expected
    assert not list(stream_dir.glob("progress/state/*"))


def test_rows_read_per_speech_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    def count_rows_read(days):
        base_dir, read_counts = tmp_path / str(days), []
        history = [
            row
            for age in range(days)
            for row in make_rows_at_timestamp(NOON - timedelta(days=age), 0)
        ]
        write_table(
            base_dir / "interview_attempts" / "history.parquet",
            "interview_attempts",
            history,
        )
        speech_segment_stream(spark, str(base_dir), str(base_dir))
        late_rows = make_rows_at_timestamp(NOON + timedelta(seconds=1), 0)
        write_table(
            base_dir / "interview_attempts" / "late.parquet",
            "interview_attempts",
            late_rows,
        )
        with monkeypatch.context() as patch:
            patch.setattr(
                PeriodTable,
                "read",
                lambda *args: read_counts.append(original_read(*args).count())
                or original_read(*args),
            )
            assert (
                speech_segment_stream(spark, str(base_dir), str(base_dir))
                .where("active_frames = 4")
                .count()
                == 300
            )
        assert read_counts.pop() == 300 * days
        return sum(read_counts)

    original_read = PeriodTable.read
    # The batch's day partitions hold three rows per interview: one segment, and two frames in separate time slots.
    assert count_rows_read(days=2) == count_rows_read(days=20) == 3 * 300


def test_batch_counts_only_new_events_exactly_once_after_partial_commit(
    spark, tmp_path, monkeypatch
):
    def ingest(filename, first_ids):
        rows = [
            row
            for first_id in first_ids
            for row in make_rows_at_timestamp(NOON, first_id)
        ]
        write_table(tmp_path / "policy_events" / filename, "policy_events", rows)
        return policy_event_counts_stream(spark, str(tmp_path), f"{tmp_path}/output")

    def spy_count_events(df):
        if not df.isStreaming:
            input_counts.append(df.count())
        return original_count_events(df)

    def fail_before_records_write(staged_df, path, partition_columns):
        # Inject a failure after the new totals are written but before their events are recorded for deduplication.
        if path.endswith("/records"):
            raise ConnectionError
        original_overwrite(staged_df, path, partition_columns)

    input_counts = []
    original_count_events = monitors.count_events
    original_overwrite = period_tables.overwrite_partitions
    ingest("history.parquet", range(0, 3_000, 300))
    monkeypatch.setattr(monitors, "count_events", spy_count_events)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(period_tables, "overwrite_partitions", fail_before_records_write)
        ingest("late.parquet", [2_800])
    assert_same_rows(
        ingest("copies.parquet", [2_800]), [("2024-03", 3_100, 0, 0, 0, 0)]
    )
    # The first call aggregates the 100 new events; the second merges their total with the stored total.
    assert input_counts == [100, 2]


def test_segment_spanning_midnight_merges_with_next_day_recording(spark, tmp_path):
    def ingest(filename, offset_seconds, num_frames):
        attempt = {
            "interview_id": 1,
            "recorded_at": midnight + timedelta(seconds=offset_seconds),
            "frame_rms": [200] * num_frames,
        }
        write_table(
            tmp_path / "interview_attempts" / filename, "interview_attempts", [attempt]
        )
        return speech_segment_stream(spark, str(tmp_path), f"{tmp_path}/output")

    midnight = NOON + timedelta(hours=12)
    ingest("evening.parquet", -6, 100)
    ingest("across.parquet", -3, 3_100)
    # Half of these frames are duplicates of stored frames.
    merged_df = ingest("morning.parquet", 87, 200)
    assert_same_rows(
        merged_df,
        [(1, midnight - timedelta(seconds=6), midnight + timedelta(seconds=93), 3_300)],
    )


def test_late_recording_merges_two_stored_segments(strained, tmp_path):
    def to_timestamp(offset_ms):
        return NOON + timedelta(milliseconds=offset_ms)

    def ingest(filename, start_ms, rms_levels, speech_flags=None):
        attempt = {
            "interview_id": 1,
            "recorded_at": to_timestamp(start_ms),
            "frame_rms": rms_levels,
            "frame_speech": speech_flags,
        }
        write_table(
            tmp_path / "interview_attempts" / filename, "interview_attempts", [attempt]
        )
        return speech_segment_stream(strained, str(tmp_path), f"{tmp_path}/output")

    # A gap of 65 silent frames stays within a segment; a gap of 66 ends it.
    segments_df = ingest("first.parquet", 0, [104, *[103] * 65, 104, *[None] * 66, 104])
    assert_same_rows(
        segments_df,
        [
            (1, to_timestamp(0), to_timestamp(2010), 2),
            (1, to_timestamp(3990), to_timestamp(4020), 1),
        ],
    )
    assert_same_rows(
        ingest("late.parquet", 3000, [0, 0], [True]),
        [(1, to_timestamp(0), to_timestamp(4020), 4)],
    )


def test_only_newer_reading_updates_interval_bands(spark, tmp_path):
    def ingest(event_id, minute, score):
        reading = {
            "event_id": event_id,
            "site": 7,
            "ts": NOON + timedelta(minutes=minute),
            "score": score,
        }
        weather = {"temperature": 87, "humidity": 15, "wind": 25}
        write_table(
            tmp_path / "weather_readings" / f"{event_id}.parquet",
            "weather_readings",
            [reading | weather],
        )
        return weather_alert_stream(spark, str(tmp_path), f"{tmp_path}/output")

    (tmp_path / "weather_readings").mkdir()
    assert weather_alert_stream(spark, str(tmp_path), f"{tmp_path}/output").isEmpty()
    ingest(1, 3, 75)
    assert_same_rows(
        ingest(2, 1, 10),
        [(7, NOON, 1, 75.0, "HIGH", "HIGH", "CRITICAL", "MODERATE", True)],
    )
    assert_same_rows(
        ingest(3, 4, 30),
        [(7, NOON, 3, 30.0, "MODERATE", "HIGH", "CRITICAL", "MODERATE", False)],
    )
