"""Readers for JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode, xxhash64
from pyspark.sql.types import ArrayType, StructType

from holdfast.sources.storage import exists


def read_document_texts(
    spark: SparkSession, path: str, id_column: str = "document_id"
) -> DataFrame:
    """Read each `.json` file as one row with an ID hashed from its path, its `file_name` and its unparsed `body`."""
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias(id_column),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("body"),
    )


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str, whole_files: bool = False
) -> DataFrame:
    """Read JSON Lines with an explicit schema, or one object or array of objects per file if `whole_files` is set."""
    return spark.read.json(
        path,
        schema=schema,
        multiLine=whole_files,
        pathGlobFilter="*.json",
        mode="FAILFAST",
    )


def read_json_array(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a UTF-8 JSON array file as one row per object, with a 1-based `position`. Fails on malformed JSON."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    parsed_array = from_json(
        "value", ArrayType(StructType.fromDDL(schema_ddl)), {"mode": "FAILFAST"}
    )
    exploded_df = spark.read.text(path, wholetext=True).select(posexplode(parsed_array))
    return exploded_df.select((col("pos") + 1).alias("position"), "col.*")
