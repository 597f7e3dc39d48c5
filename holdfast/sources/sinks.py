"""Output writers. Each one overwrites existing data at its destination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from holdfast.session import tune_for_wide_rows


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    _parquet_writer(df, partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(df.columns) if partition_by else written_df


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet partitions present in `df`, using dynamic partition overwrite."""
    _parquet_writer(df, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def _parquet_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Build an overwrite-mode writer, disabling dictionary encoding for double columns in partitioned tables.

    Amounts repeat across periods but rarely within one, so per-partition dictionaries offer little benefit.
    """
    tune_for_wide_rows(df.sparkSession)
    writer = df.write.mode("overwrite")
    if not partition_by:
        return writer
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return writer.partitionBy(*partition_by).options(**encoding_options)


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), encoding: str = "UTF-8"
) -> None:
    """Overwrite a directory of CSV files with headers, preserving whitespace and escaping quotes by doubling them."""
    df.write.partitionBy(*partition_by).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
    ).csv(
        path,
        mode="overwrite",
        header=True,
        encoding=encoding,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json_records(df: DataFrame, path: str) -> None:
    """Overwrite a directory of UTF-8 JSON Lines files, including null fields."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)


def write_text(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a directory of text files with the values of the single non-partition column."""
    df.write.mode("overwrite").partitionBy(*partition_by).text(path)
