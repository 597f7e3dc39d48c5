"""Shared storage and small-file utilities for any Hadoop-compatible file system.

Temporary tables are stored under `spark.checkpoint.dir`, so they survive executor loss.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from holdfast.session import tune_for_wide_rows
from holdfast.sources.sinks import write_parquet

log = logging.getLogger(__name__)

_scope: ContextVar["WorkingScope | None"] = ContextVar("working_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor sees: `spark.checkpoint.dir`, or else a folder in the session's warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/checkpoints"


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/holdfast/{label}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, requested_dir: str | None, label: str
) -> str:
    """Return the requested output directory, or generate a unique one if none is given."""
    output_dir = (
        str(requested_dir).rstrip("/")
        if requested_dir
        else generate_unique_path(spark, label)
    )
    log.info("Output of %s goes to %s", label, output_dir)
    return output_dir


def create_working_dir(spark: SparkSession) -> str:
    """Create a temporary directory, deleted when the current `working_scope` exits or else on application exit."""
    path = generate_unique_path(spark, "work")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scope := _scope.get()) is not None:
        scope.folders.append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table, so it is computed once and later reads benefit from column pruning."""
    return write_parquet(df, f"{create_working_dir(df.sparkSession)}/rows")


@dataclass
class WorkingScope:
    """Tracks the temporary directories created within a `working_scope` block."""

    enclosing: "WorkingScope | None"
    folders: list[str] = field(default_factory=list)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the enclosing scope so that it outlives this one."""
        token = _scope.set(self.enclosing)
        try:
            return materialize(df)
        finally:
            _scope.reset(token)


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[WorkingScope]:
    """Delete the block's temporary tables on exit. Write out or `keep` any results that are needed afterwards."""
    scope = WorkingScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for path in scope.folders:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, preserving its partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    tune_for_wide_rows(df.sparkSession)
    return df.checkpoint()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def plain_path(uri: str) -> str:
    """Normalize and percent-decode a file URI, since Spark reports the same file in different formats."""
    return unquote(uri).replace(":///", ":/", 1)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def move_partition_files(spark: SparkSession, source_dir: str, table_dir: str) -> None:
    """Move each partition's files from `source_dir` to the same partition of `table_dir`, skipping existing files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source_dir)
    for partition in (
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ):
        for file in (status.getPath() for status in fs.listStatus(partition)):
            _, destination = _resolve_hadoop_path(
                spark, f"{table_dir}/{partition.getName()}/{file.getName()}"
            )
            if not (fs.exists(destination) or fs.rename(file, destination)):
                raise OSError(f"Could not move {file.toString()} into {table_dir}")


def fingerprint(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return the path, modification time and total size of each glob match, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = [
        (status.getPath(), status.getModificationTime())
        for status in fs.globStatus(hadoop_path) or []
    ]
    return [
        (path.toString(), mtime, fs.getContentSummary(path).getLength())
        for path, mtime in matches
    ]


def first_match(
    spark: SparkSession, path: str, pattern: str, encoding: str, within: int = 1 << 20
) -> str | None:
    """Return the first regex match in a text file, scanning at most `within` characters. Supports compressed files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    stream = fs.open(hadoop_path)
    try:
        if codec := codec_factory.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        return getattr(spark._jvm, "java.util.Scanner")(
            stream, encoding
        ).findWithinHorizon(pattern, within)
    finally:
        stream.close()


def write_json_document(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small object, such as settings or metrics, to a single JSON file."""
    text = json.dumps(content, indent=2, ensure_ascii=False, default=str) + "\n"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file. Raises `ValueError` if the file is truncated or corrupt."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except Py4JJavaError as exc:
        if exc.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise ValueError(f"{path} is damaged") from exc
        raise
    finally:
        stream.close()
