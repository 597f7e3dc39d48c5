"""Tests for lossless parallel reads of large CSV files. All data is synthetic; some files are deliberately malformed."""

import bz2
import csv
import gzip
import io
import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from holdfast.plans.lapse.extracts import ingest_snapshots
from holdfast.sources.csv_files import LATIN_1, read_csv_by_name, read_csv_by_position
from holdfast.sources.csv_records import find_multiline_files
from holdfast.sources.tables import read_table
from tests.support import assert_same_rows

SCHEMA = (
    StructType().add("first", "string").add("second", "string").add("third", "string")
)
FRAGMENTS = [
    '"',
    '""',
    ",",
    '",',
    ',"',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "#",
    "é",
    "\x85",
    "note",
    "1,2,3\n",
]


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits files of just a few kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def notes(num_rows, seed=0):
    rng = random.Random(seed)
    return [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 5))) for _ in SCHEMA]
        for _ in range(num_rows)
    ]


def to_csv_text(rows, line_end="\n"):
    """Serialize rows as CSV text.

    csv.writer only quotes line breaks that appear in its line terminator, so rows are written with CRLF and the
    terminator is then replaced with `line_end`.
    """

    def format_row(row):
        csv.writer(buffer := io.StringIO()).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    return line_end.join(map(format_row, rows))


def blanks_to_null(rows):
    return [[None if field in ("", " ") else field for field in row] for row in rows]


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", LATIN_1), ("\r\n", "UTF-8"), ("\r", LATIN_1)]
)
def test_large_multiline_file_loads_unchanged_across_partitions(
    splitting, tmp_path, line_end, encoding
):
    # One field spans several splits that contain no quotes, so each looks like ordinary CSV rows in isolation.
    rows = [*notes(300), ["long", "a,b,c\n" * 700, "end"], *notes(100, seed=1)]
    text = line_end + to_csv_text([["a\nheader", "b", "c"], *rows], line_end)
    (tmp_path / "all [1] 50%.csv").write_bytes(text.encode(encoding))
    df = read_csv_by_position(splitting, str(tmp_path), SCHEMA, encoding)
    assert_same_rows(df, blanks_to_null(rows))
    assert df.select(spark_partition_id()).distinct().count() > 3


def test_only_lines_crossing_split_boundaries_are_shuffled(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    (tmp_path / "all.csv").write_bytes(
        to_csv_text([SCHEMA.names, *notes(300)]).encode(LATIN_1)
    )
    df = read_csv_by_position(session, str(tmp_path), SCHEMA)
    df.explain("formatted")
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    )
    assert set(re.findall(r"(\w+)#", exchange_inputs)) == {
        "file",
        "split",
        "first_close",
        "continues",
        "overhang",
    }
    assert_same_rows(df, blanks_to_null(notes(300)))


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_small_multiline_file_loads_unchanged(spark, tmp_path, line_end):
    (tmp_path / "all.csv").write_bytes(
        to_csv_text([SCHEMA.names, *notes(300)], line_end).encode(LATIN_1)
    )
    assert_same_rows(
        read_csv_by_position(spark, str(tmp_path), SCHEMA), blanks_to_null(notes(300))
    )


def test_unescaped_quotes_and_blank_lines_preserve_record_boundaries(
    splitting, tmp_path
):
    lines = [
        '5" pipe,x,y',
        'a,size 12",y',
        '"two\nlines",3" by 4",z',
        "",
        'q,"6"" by\n\n7",8"',
        "plain,b,c",
    ]
    text = "\n".join(["a,b,c", *random.Random(0).choices(lines, k=400)])
    (tmp_path / "all.csv").write_text(text)
    _, *expected = filter(None, csv.reader(io.StringIO(text)))
    assert_same_rows(read_csv_by_position(splitting, str(tmp_path), SCHEMA), expected)


@pytest.mark.parametrize("rows", [1, 500])
def test_unterminated_quoted_field_raises(splitting, tmp_path, rows):
    (tmp_path / "cut.csv").write_text('a,b,c\n1,"never closed\n' + "2,3,4\n" * rows)
    with pytest.raises(ValueError, match="cut.csv ends inside a quoted field"):
        read_csv_by_position(splitting, str(tmp_path), SCHEMA)


def test_read_strategy_is_chosen_per_file(splitting, tmp_path):
    plain_rows = [[str(n), 'a,"b"', "c"] for n in range(200)]
    multiline_rows = notes(200)
    reversed_column_rows = [row[::-1] for row in [SCHEMA.names, *multiline_rows]]
    files = {
        "plain.csv": plain_rows,
        "broken.csv": multiline_rows,
        "small.csv": multiline_rows[:9],
        "a.csv.gz": multiline_rows,
        "a.csv.bz2": multiline_rows,
    }
    for name, rows in files.items():
        compress = {"gz": gzip.compress, "bz2": bz2.compress}.get(
            name.rpartition(".")[2], bytes
        )
        (tmp_path / name).write_bytes(
            compress(to_csv_text([SCHEMA.names, *rows]).encode(LATIN_1))
        )
    (tmp_path / "backwards.csv").write_bytes(
        to_csv_text(reversed_column_rows).encode(LATIN_1)
    )
    assert_same_rows(
        read_csv_by_name(splitting, str(tmp_path), SCHEMA, "*.csv*"),
        blanks_to_null(sum(files.values(), multiline_rows)),
    )
    multiline_files = find_multiline_files(
        splitting.read.text(str(tmp_path), pathGlobFilter="*.{csv,gz}"), LATIN_1
    )
    is_split = {
        file.rpartition("/")[2]: value for file, value in multiline_files.items()
    }
    assert is_split == {
        "broken.csv": True,
        "backwards.csv": True,
        "small.csv": False,
        "a.csv.gz": False,
    }


def test_multiline_snapshots_are_detected_automatically(splitting, tmp_path):
    rows = [(n, "two\nlines" if n % 80 == 0 else "U", 1000.0 + n) for n in range(785)]
    (tmp_path / "policy_snapshots.csv").write_text(
        to_csv_text([["snapshot_id", "prod_grp", "base_face_amt"], *rows])
    )
    for df in read_table(
        splitting, str(tmp_path), "policy_snapshots"
    ), ingest_snapshots(splitting, str(tmp_path)):
        assert_same_rows(df.select("snapshot_id", "prod_grp", "base_face_amt"), rows)
