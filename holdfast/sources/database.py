"""JDBC reader for SQL databases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    connections: int = 8,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a query over JDBC and return the result with lowercase column names.

    If an integer `partition_column` is given, its bounds are queried first and the rows are read in parallel over
    multiple connections. Otherwise a single task reads all rows, which is only suitable for small results.
    `options` (credentials, fetch size, etc.) are passed to Spark's JDBC reader.
    """
    properties = {"fetchsize": "10000", **(options or {})}
    subquery = f"({query}) source_rows"
    partition_options = {}
    if partition_column:
        bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {subquery}) bounds"
        lower_bound, upper_bound = spark.read.jdbc(
            url, bounds_query, properties=properties
        ).first()
        if lower_bound is not None:
            partition_options = {
                "column": partition_column,
                "lowerBound": int(lower_bound),
                "upperBound": int(upper_bound),
                "numPartitions": connections,
            }
    df = spark.read.jdbc(url, subquery, properties=properties, **partition_options)
    return df.toDF(*[name.lower() for name in df.columns])
