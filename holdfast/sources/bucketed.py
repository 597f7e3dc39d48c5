"""Parquet tables bucketed and sorted by a key, so that windows and joins on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog. This module stores the bucket spec in a sidecar file instead, and
registers a table in the session catalog only while writing or opening it.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import get_shuffle_partitions, tune_for_wide_rows
from holdfast.sources.storage import (
    exists,
    qualify_path,
    read_json_document,
    write_json_document,
)

# Let Spark rely on the sort order within buckets, and use bucketing when the join keys are a superset of the bucket key.
BUCKET_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def repartition_by_bucket(df: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Repartition to one bucket per task. The bucket count equals the session's number of shuffle partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *bucket_cols)


def write_bucketed(
    df: DataFrame, path: str, bucket_cols: Sequence[str], sort_cols: Sequence[str] = ()
) -> None:
    """Overwrite a bucketed table without a shuffle. Each task writes one file per bucket that it has rows for."""
    spark = df.sparkSession
    num_buckets = get_shuffle_partitions(df.sparkSession)
    tune_for_wide_rows(spark)
    with _temp_table_name(spark) as table_name:
        writer = df.write.bucketBy(num_buckets, *bucket_cols).sortBy(
            *bucket_cols, *sort_cols
        )
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=qualify_path(spark, path)
        )
    spec = {
        "columns": df.schema.toNullable().toDDL(),
        "key": bucket_cols,
        "order": [*bucket_cols, *sort_cols],
        "buckets": num_buckets,
    }
    write_json_document(spark, f"{path}/_buckets.json", spec)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with its bucketing in any session, falling back to plain Parquet if it is not bucketed."""
    if not exists(spark, f"{path}/_buckets.json"):
        return spark.read.parquet(path)
    spec = read_json_document(spark, f"{path}/_buckets.json")
    bucket_cols, sort_cols = (
        ", ".join(f"`{name}`" for name in spec[field]) for field in ("key", "order")
    )
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({spec['columns']}) USING parquet CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) "
            f"INTO {spec['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its data files intact."""
    table_name = f"spark_catalog.default.holdfast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
