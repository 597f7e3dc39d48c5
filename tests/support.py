"""Test helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources.schemas import SCHEMAS


def write_table(path: Path, table_name: str, rows: Sequence[Mapping[str, Any]]) -> None:
    """Write rows to Parquet using the table's declared schema, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_inputs(base_dir: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write the given tables to an input directory and return its path. All other tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            base_dir / "inputs" / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(base_dir / "inputs")


def run_sql(input_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def read_json(path: Path) -> Any:
    return json.loads(path.read_text(encoding="utf-8"))


def list_partition_files(base_dir: Path) -> set[Path]:
    """List the Parquet files of all partitioned tables in a directory. Spark uses new file names on every write."""
    return {path.relative_to(base_dir) for path in base_dir.glob("*/*=*/**/*.parquet")}


def find_changed_partitions(files_before: set[Path], base_dir: Path) -> list[str]:
    """Return the partitions (`table/name=value`) whose files differ from a `list_partition_files` snapshot."""
    return sorted(
        {
            "/".join(path.parts[:2])
            for path in files_before ^ list_partition_files(base_dir)
        }
    )


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Iterable[Any],
    data_type: str = "string",
) -> list[Any]:
    """Evaluate an expression with each value as column `x` and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"position int, x {data_type}")
    return [
        result
        for _, result in sorted(
            to_tuples(df.select("position", expression.alias("result")))
        )
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: Iterable[Sequence[Any]],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring row order and comparing floats within a tolerance."""

    def sort_key(row: Sequence[Any]) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def values_match(a: Any, b: Any) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual_rows = sorted(to_tuples(actual), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert (len(actual_rows), mismatches[:2]) == (
        len(expected_rows),
        [],
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {mismatches[:2]}"


def assert_matches_sql(actual: pa.Table, input_dir: str, statement: str) -> None:
    expected = run_sql(input_dir, statement)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, to_tuples(expected), tolerance=1e-7)


def pairwise_roc_auc(predictions: pd.DataFrame) -> float:
    """Compute ROC AUC from its definition by comparing every positive-negative pair."""
    positives, negatives = (
        predictions.prob[predictions.target == label].to_numpy() for label in (1, 0)
    )
    return float(
        (positives[:, None] > negatives).mean()
        + (positives[:, None] == negatives).mean() / 2
    )
