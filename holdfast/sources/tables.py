"""Path resolution and readers for the input tables.

A job's `inputs` is either a directory that contains each table as `<name>.parquet`, `<name>.csv` or a
`<name>` subdirectory, or a mapping from table names to paths.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType

from holdfast.sources.csv_files import (
    cast_to_schema,
    read_csv_by_position,
    read_csv_as_strings,
)
from holdfast.sources.documents import read_document_texts
from holdfast.sources.schemas import RECORD_KEYS, SCHEMAS
from holdfast.sources.storage import exists, fingerprint

Inputs = str | Mapping[str, str]


def resolve_table_path(spark: SparkSession, inputs: Inputs, name: str) -> str:
    """Return the path of an input table, or raise `FileNotFoundError` if it does not exist."""
    for path in _candidate_paths(inputs, name):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"No table {name} in {inputs}")


def compute_table_fingerprints(
    spark: SparkSession, inputs: Inputs, *names: str
) -> list:
    """Return fingerprints of the named tables' files, for change detection."""
    patterns = (
        inputs
        if isinstance(inputs, Mapping)
        else {name: f"{inputs}/{name}*" for name in names}
    )
    return [
        fingerprint(spark, str(patterns[name])) for name in names if name in patterns
    ]


def has_table(spark: SparkSession, inputs: Inputs, name: str) -> bool:
    """Return whether the named table exists in the inputs."""
    return any(exists(spark, path) for path in _candidate_paths(inputs, name))


def read_table(
    spark: SparkSession, inputs: Inputs, name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read an input table with its declared schema, without deduplicating.

    A column missing from every file is dropped if `optional`, raises an error if it is a key, and is otherwise null.
    """
    path = resolve_table_path(spark, inputs, name)
    schema = SCHEMAS[name]
    keys = RECORD_KEYS.get(name, [])
    if name == "candidate_profiles" and _has_files_with_suffix(spark, path, ".json"):
        return read_document_texts(spark, path, "profile_id")
    if not _has_files_with_suffix(spark, path, ".csv"):
        df = spark.read.schema(schema).parquet(path).selectExpr(schema.names)
        missing_columns = (
            _find_missing_parquet_columns(spark, path, [*keys, *optional])
            if df.inputFiles()
            else []
        )
        if missing_keys := [key for key in keys if key in missing_columns]:
            raise ValueError(f"{path} lacks the key columns {missing_keys}")
        return nan_to_null(df).drop(*missing_columns)
    if name == "service_requests":
        # Service exports have unreliable headers but a stable column order, so read them by position.
        return read_csv_by_position(spark, path, schema)
    raw_df = read_csv_as_strings(spark, path, required=keys)
    return nan_to_null(cast_to_schema(raw_df, schema)).drop(
        *_find_missing_columns(raw_df, optional)
    )


def read_deduplicated(
    spark: SparkSession,
    inputs: Inputs,
    name: str,
    where: Column | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a table deduplicated by record key. Map-side aggregation collapses even hot keys before the shuffle.

    Spark cannot push a later filter below the deduplication, so pass it as `where` to apply it first. This is safe
    because duplicates are identical rows.
    """
    df = read_table(spark, inputs, name, optional)
    return (df if where is None else df.where(where)).dropDuplicates(RECORD_KEYS[name])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files under a path or glob pattern, merging their schemas and replacing NaN with null."""
    return nan_to_null(spark.read.parquet(path, mergeSchema=True))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return df.selectExpr(
        *[
            (
                f"nanvl(`{column.name}`, NULL) AS `{column.name}`"
                if isinstance(column.dataType, DoubleType | FloatType)
                else f"`{column.name}`"
            )
            for column in df.schema
        ]
    )


def _candidate_paths(inputs: Inputs, name: str) -> list[str]:
    if isinstance(inputs, Mapping):
        return [str(inputs[name])] if name in inputs else []
    return [f"{inputs}/{name}{suffix}" for suffix in (".parquet", ".csv", "")]


def _find_missing_columns(df: DataFrame, columns: Collection[str]) -> list[str]:
    return [name for name in columns if name.lower() not in map(str.lower, df.columns)]


def _find_missing_parquet_columns(
    spark: SparkSession, path: str, columns: Collection[str]
) -> list[str]:
    """Return the columns missing from every file. Schemas are merged only if the sampled file lacks a column."""
    candidates = (
        _find_missing_columns(spark.read.parquet(path), columns) if columns else []
    )
    return (
        _find_missing_columns(spark.read.parquet(path, mergeSchema=True), candidates)
        if candidates
        else []
    )


def _has_files_with_suffix(spark: SparkSession, path: str, suffix: str) -> bool:
    if path.endswith((suffix, ".parquet")):
        return path.endswith(suffix)
    return exists(spark, f"{path}/*{suffix}") or exists(spark, f"{path}/*/*{suffix}")
