"""Tests for sources and sinks. All notes and documents are synthetic and deliberately contain special characters."""

import math
import uuid
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from holdfast.plans.lapse.extracts import ingest_snapshots
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import LATIN_1, read_csv_by_name, read_csv_by_position
from holdfast.sources.database import read_sql
from holdfast.sources.documents import read_json_records
from holdfast.sources.sinks import write_csv, write_json_records, write_parquet
from holdfast.sources.storage import exists, materialize, get_shared_dir, working_scope
from holdfast.sources.tables import read_parquet, read_table
from tests.support import assert_same_rows, read_json, to_tuples, write_inputs

NOTES = [
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rand\r\nlf",
    "\r",
]
NOTES += [" pad ", "  ", "#7", "N/A", "007", "é"]


def test_csv_columns_are_matched_by_name_under_schema_drift(spark, tmp_path):
    (tmp_path / "jan [1] 50%.csv").write_bytes(
        "id,name,extra\r\n1,André ,x\r\n2, ,x\r\n".encode(LATIN_1)
    )
    (tmp_path / "feb.csv").write_bytes(
        b'"day",name,id\n2022-02-28,"two\nlines",3\nnever,"",x\n'
    )
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "readme.txt").write_bytes(b"id\n99\n")
    df = read_csv_by_name(
        spark, str(tmp_path), StructType.fromDDL("id long, name string, day date")
    )
    expected = [
        (1, "André ", None),
        (2, None, None),
        (3, "two\nlines", date(2022, 2, 28)),
        (None, None, None),
    ]
    assert_same_rows(df, expected)
    with pytest.raises(FileNotFoundError):
        read_csv_by_name(spark, str(tmp_path), name_pattern="march*")


def test_csv_round_trip_preserves_free_text(spark, tmp_path):
    lossy_values = {"": None, " ": None, None: None, "霧\N{GRINNING FACE}": "??"}
    df = spark.createDataFrame(
        [(note, note) for note in [*NOTES, *lossy_values]], "a string, b string"
    )
    write_csv(df, str(tmp_path), encoding=LATIN_1)
    loaded_df = read_csv_by_position(
        spark, str(tmp_path), StructType.fromDDL("first string, last string")
    )
    assert_same_rows(
        loaded_df, [(note, note) for note in [*NOTES, *lossy_values.values()]]
    )


def test_json_lines_round_trip_and_multiline_read(spark, tmp_path):
    rows = [(note,) for note in [*NOTES, "", None, "霧"]]
    write_json_records(spark.createDataFrame(rows, "text string"), f"{tmp_path}/lines")
    assert_same_rows(read_json_records(spark, f"{tmp_path}/lines", "text string"), rows)
    (tmp_path / "questions.json").write_text(
        '[\n {"text": "Why?"},\n {"text": "How?"}\n]'
    )
    questions_df = read_json_records(
        spark, f"{tmp_path}/questions.json", "text string", whole_files=True
    )
    assert_same_rows(questions_df, [("Why?",), ("How?",)])


def test_parquet_write_overwrites_and_read_unions_by_name(spark, tmp_path):
    write_parquet(spark.range(5), f"{tmp_path}/part_a")
    write_parquet(spark.range(1), f"{tmp_path}/part_a")
    write_parquet(
        spark.range(1, 2).selectExpr("'new' AS note", "id"), f"{tmp_path}/part_b"
    )
    assert_same_rows(
        read_parquet(spark, f"{tmp_path}/part_*").select("id", "note"),
        [(0, None), (1, "new")],
    )
    partitioned_df = write_parquet(
        spark.range(1).selectExpr("'2022-01' AS month", "id"),
        f"{tmp_path}/months",
        ["month"],
    )
    assert to_tuples(partitioned_df) == [("2022-01", 0)]


def test_nan_is_read_as_null(spark, tmp_path):
    inputs = write_inputs(
        tmp_path, households=[{"household_id": 1, "wc_tot_asset_amt": math.nan}]
    )
    assert read_table(spark, inputs, "households").first().wc_tot_asset_amt is None
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "households")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_tables_are_deleted_on_scope_exit_unless_kept(spark):
    with working_scope(spark):
        with working_scope(spark) as inner_scope:
            (temp_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
            retained_df = inner_scope.keep(temp_df)
        assert not exists(spark, temp_df.inputFiles()[0]) and retained_df.count() == 3
    assert not exists(spark, retained_df.inputFiles()[0])


def test_cluster_requires_checkpoint_dir_or_shared_warehouse():
    def make_cluster_session(warehouse_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
        )

    assert (
        get_shared_dir(make_cluster_session("hdfs:///warehouse"))
        == "hdfs:///warehouse/checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session("file:/warehouse"))


def test_ingest_casts_integral_decimals_ignores_header_case_and_reports_failed_casts(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "SNAPSHOT_ID,Attained_Age,val_dt\n1,35.0,2022-01-31\n2,35.5,never\n3,,\n"
    )
    df = ingest_snapshots(spark, str(tmp_path), f"{tmp_path}/out").select(
        "snapshot_id", "attained_age"
    )
    assert_same_rows(df, [(1, 35), (2, None), (3, None)])
    assert read_json(tmp_path / "out" / "failed_conversions.json") == {
        "attained_age": 1,
        "val_dt": 1,
    }


def test_missing_key_column_raises(spark, tmp_path):
    (tmp_path / "policy_snapshots.csv").write_text("policy_id\nP\n")
    spark.sql("SELECT 'A' AS agmt_pkge_id").write.parquet(
        f"{tmp_path}/policy_events.parquet"
    )
    for table, key_column in {
        "policy_snapshots": "snapshot_id",
        "policy_events": "event_id",
    }.items():
        with pytest.raises(ValueError, match=key_column):
            read_table(spark, str(tmp_path), table)


def test_large_extract_is_read_in_parallel(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    lines = ["snapshot_id,pln_id", *(f"{n},é{n}" for n in range(3000))]
    (tmp_path / "all.csv").write_bytes("\n".join(lines).encode(LATIN_1))
    df = ingest_snapshots(session, str(tmp_path))
    assert len(df.inputFiles()) > 2
    assert_same_rows(
        df.select("snapshot_id", "pln_id"), [(n, f"é{n}") for n in range(3000)]
    )


def test_jdbc_read_is_partitioned_across_connections(spark):
    """Uses an embedded in-memory Derby database."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    source_df = spark.range(10, numPartitions=1).selectExpr(
        "nullif(id, 3) AS LINE_NO", "id * 2 AS AMOUNT"
    )
    source_df.write.jdbc(f"{url};create=true", "feed", properties=options)
    loaded_df = read_sql(
        spark,
        url,
        "SELECT * FROM feed WHERE amount < 10",
        "line_no",
        connections=3,
        options=options,
    )
    assert (
        loaded_df.columns == ["line_no", "amount"]
        and loaded_df.rdd.getNumPartitions() == 3
    )
    assert_same_rows(loaded_df, [(0, 0), (1, 2), (2, 4), (None, 6), (4, 8)])
