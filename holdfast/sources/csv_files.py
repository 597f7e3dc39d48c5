"""Read CSV extracts, mapping columns to a schema by header name or by position.

Multiline records are detected automatically: a fast initial scan finds the files with line breaks inside quoted
fields. Unless such a file fits in one task, it is split at the record boundaries found by `csv_records`. All other
files are split at line boundaries.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    from_csv,
    inline,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from holdfast.sources.csv_records import find_multiline_files, read_multiline_records
from holdfast.sources.storage import first_match, plain_path

LATIN_1 = "ISO-8859-1"

_HEADER_BATCH_SIZE = 32
_DIALECT = {"escape": '"', "nullValue": " ", "emptyValue": " "}
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = (
    rf"(?=[^\r\n])\x{{FEFF}}?{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\n?"
)


def read_csv_as_strings(
    spark: SparkSession,
    path: str,
    name_pattern: str = "*.csv",
    encoding: str = LATIN_1,
    required: Collection[str] = (),
) -> DataFrame:
    """Union CSV files with schema drift as string columns, matching header names case-insensitively.

    Spark aligns CSV columns by position, so files are grouped by header and each group is scanned separately. A column
    missing from a file is null, or raises an error if it is `required`. Empty fields and a single space read as null.
    """
    lines = spark.read.text(path, pathGlobFilter=name_pattern, recursiveFileLookup=True)
    files_by_header = _group_files_by_header(spark, _list_input_files(lines), encoding)
    if not files_by_header:
        raise FileNotFoundError(
            f"No file under {path} matches {name_pattern} and has a header"
        )
    names = {name.lower(): name for header in files_by_header for name in header}
    multiline_files = _detect_multiline_files(lines, encoding)
    scans = []
    for header, files in files_by_header.items():
        raw_df = _scan_csv_files(spark, files, len(header), encoding, multiline_files)
        fields = dict(zip(map(str.lower, header), map(col, raw_df.columns)))
        if missing := [name for name in required if name.lower() not in fields]:
            raise ValueError(f"{files[0]} lacks the key columns {missing}")
        scans.append(
            raw_df.select(
                [
                    fields.get(key, lit(None).cast("string")).alias(names[key])
                    for key in names
                ]
            )
        )
    return reduce(DataFrame.union, scans)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema. Missing columns and invalid values become null; `35.0` casts to integer 35."""
    return df.select([_cast_column(df, field).alias(field.name) for field in schema])


def failed_conversions(df: DataFrame, schema: StructType) -> list[Column]:
    """Return one aggregate per schema column, counting the non-null values that `cast_to_schema` turns into null."""
    conditions = {
        field.name: _text(df, field.name).isNotNull() & _cast_column(df, field).isNull()
        for field in schema
    }
    return [
        count_if(cast_failed).alias(name) for name, cast_failed in conditions.items()
    ]


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    name_pattern: str = "*.csv",
    encoding: str = LATIN_1,
) -> DataFrame:
    """Read files with `read_csv_as_strings`, and cast the result to `schema` if one is given."""
    raw_df = read_csv_as_strings(spark, path, name_pattern, encoding)
    return raw_df if schema is None else cast_to_schema(raw_df, schema)


def read_csv_by_position(
    spark: SparkSession, path: str, schema: StructType, encoding: str = LATIN_1
) -> DataFrame:
    """Read every file under a path, skipping its header and mapping columns to the schema by position."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    raw_df = _scan_csv_files(
        spark,
        _list_input_files(lines),
        len(schema),
        encoding,
        _detect_multiline_files(lines, encoding),
    )
    return cast_to_schema(raw_df.toDF(*schema.names), schema)


def _text(df: DataFrame, name: str) -> Column:
    return (
        col(f"`{name}`")
        if name.lower() in map(str.lower, df.columns)
        else lit(None).cast("string")
    )


def _cast_column(df: DataFrame, field: StructField) -> Column:
    text = _text(df, field.name)
    if isinstance(field.dataType, IntegralType):
        text = when(
            text.contains("."), regexp_replace(text, r"\.0*\s*\z", "")
        ).otherwise(text)
    return text.try_cast(field.dataType)


def _list_input_files(lines: DataFrame) -> list[str]:
    return sorted(map(plain_path, lines.inputFiles()))


def _read_headers(
    spark: SparkSession, files: Sequence[str], encoding: str
) -> dict[str, str]:
    """Return each file's first record, including its line terminator. Files with no records are omitted."""
    with ThreadPoolExecutor(_HEADER_BATCH_SIZE) as pool:
        headers = pool.map(
            partial(first_match, spark, pattern=_RECORD_PATTERN, encoding=encoding),
            files,
        )
        return {file: header for file, header in zip(files, headers) if header}


def _group_files_by_header(
    spark: SparkSession, files: Sequence[str], encoding: str
) -> dict[tuple, list[str]]:
    files_by_header = defaultdict(list)
    for file, header in _read_headers(spark, files, encoding).items():
        files_by_header[
            tuple(next(csv.reader([header.removeprefix("\ufeff")])))
        ].append(file)
    return files_by_header


def _escape_glob_paths(files: Sequence[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]


def _detect_multiline_files(lines: DataFrame, encoding: str) -> dict[str, bool] | None:
    """Run `find_multiline_files`, or return None if the encoding has no single-byte newline to split on."""
    return (
        find_multiline_files(lines, encoding)
        if "\n".encode(encoding) == b"\n"
        else None
    )


def _scan_csv_files(
    spark: SparkSession,
    files: Sequence[str],
    num_fields: int,
    encoding: str,
    multiline_files: Mapping[str, bool] | None,
) -> DataFrame:
    """Read the files as string columns, choosing the cheapest safe read strategy for each file."""
    schema = ", ".join(f"field_{position} string" for position in range(num_fields))

    def read_native(paths: Sequence[str], multiline: bool) -> DataFrame:
        reader = spark.read.options(
            header=True, encoding=encoding, recursiveFileLookup=True, **_DIALECT
        )
        return reader.csv(_escape_glob_paths(paths), schema, multiLine=multiline)

    def read_reassembled(paths: Sequence[str], line_sep: str) -> DataFrame:
        records = read_multiline_records(
            spark, _escape_glob_paths(paths), encoding, line_sep
        )
        return records.select(inline(array(from_csv("record", schema, _DIALECT))))

    if multiline_files is None:
        return read_native(files, multiline=True)
    files_by_sep = defaultdict(list)
    for file, header in _read_headers(
        spark, [file for file in files if file in multiline_files], encoding
    ).items():
        # Spark's multiLine mode would normalize the file's line terminator to LF, even inside quoted fields.
        can_read_natively = not (
            multiline_files[file] or header.endswith(("\r", "\r\n"))
        )
        files_by_sep[
            None if can_read_natively else "\r" if header.endswith("\r") else "\n"
        ].append(file)
    scans = [
        read_reassembled(paths, sep) if sep else read_native(paths, multiline=True)
        for sep, paths in files_by_sep.items()
    ]
    return reduce(
        DataFrame.union,
        scans,
        read_native(
            [file for file in files if file not in multiline_files], multiline=False
        ),
    )
