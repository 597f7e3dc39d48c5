"""Resumable multi-stage jobs that pass data between stages through persisted tables."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import run_concurrently
from holdfast.sources.storage import (
    exists,
    fingerprint,
    read_json_document,
    working_scope,
    write_json_document,
)
from holdfast.sources.tables import Inputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job stage that persists one table, along with any side outputs.

    `write` is called with the output path followed by the tables of the upstream stages listed in `reads`. If it
    partitions the table, it must return the DataFrame so the schema can be saved: the data files omit the partition
    columns, and an empty table produces no data files.
    `settings` holds everything else that affects the result, including a fingerprint of any raw input.
    `read` is an optional custom reader for tables that are not plain Parquet.
    """

    write: Callable[..., object]
    reads: Sequence[str] = ()
    settings: object = None
    read: Callable[[SparkSession, str], DataFrame] | None = None


class StagedJob:
    """A DAG of stages, listed in dependency order, that write their tables under one directory.

    Each stage finishes by writing a completion marker (receipt). A stage is complete only while its marker matches
    its current settings and upstream markers, so partially written or stale tables are never used.
    If `inputs` maps a stage name to a path, that table is used as is and its upstream stages are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stages: Mapping[str, Stage],
        inputs: Inputs = "",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.stages = stages
        self.given = {
            name: inputs[name]
            for name in stages
            if isinstance(inputs, Mapping) and name in inputs
        }

    def run(self, names: Sequence[str] | None = None) -> str:
        """Force the named stages to rerun and return the name of the last one.

        If no names are given, resume the job by running only the incomplete stages.
        """
        if unknown := set(names or ()) - set(self.stages):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; choose from {list(self.stages)}"
            )
        for name in names or ():
            self._write_receipt(name, {})
        targets = names or set(self.stages).difference(
            *(stage.reads for stage in self.stages.values())
        )
        ordered_targets = [name for name in self.stages if name in targets]
        self._complete(ordered_targets)
        return ordered_targets[-1]

    def table(self, name: str) -> DataFrame:
        """Return a stage's output table, running the stage first if it is incomplete."""
        self._complete([name])
        return self._read(name)

    def rebuild(self, name: str) -> DataFrame:
        """Rerun one stage and return its table, reusing up-to-date upstream outputs."""
        return self._read(self.run([name]))

    def is_complete(self, name: str) -> bool:
        """Return whether the stage's output is fully written and up to date."""
        return name in self.given or (
            self._receipt(name).get("basis") == self._basis(name)
            and exists(self.spark, f"{self.folder}/{name}/_SUCCESS")
            and all(self.is_complete(upstream) for upstream in self.stages[name].reads)
        )

    def _complete(self, names: Sequence[str]) -> None:
        """Run the named stages and their dependencies if incomplete. Independent stages run concurrently."""
        required, pending = set(names), set()
        for name in reversed(self.stages):
            if name in required and not self.is_complete(name):
                pending.add(name)
                required.update(self.stages[name].reads)
        while pending:
            ready = {
                name for name in pending if pending.isdisjoint(self.stages[name].reads)
            }
            run_concurrently(self.spark, [partial(self._run, name) for name in ready])
            pending -= ready

    def _run(self, name: str) -> None:
        log.info("Running stage %s", name)
        stage = self.stages[name]
        self._write_receipt(name, {})
        with working_scope(self.spark):
            result = stage.write(f"{self.folder}/{name}", *map(self._read, stage.reads))
        schema = result.schema.jsonValue() if isinstance(result, DataFrame) else None
        self._write_receipt(
            name, {"id": uuid.uuid4().hex, "basis": self._basis(name), "schema": schema}
        )

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read
        path = self.given.get(name, f"{self.folder}/{name}")
        if custom_reader := self.stages[name].read:
            return custom_reader(self.spark, path)
        if schema := self._receipt(name).get("schema"):
            reader = reader.schema(StructType.fromJson(schema))
        return reader.parquet(path)

    def _basis(self, name: str) -> str:
        """Hash the stage's settings and upstream run IDs. Only the hash is stored, as settings may contain secrets."""
        stage = self.stages[name]
        hash_inputs = (
            stage.settings,
            [self._receipt(upstream).get("id") for upstream in stage.reads],
        )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def _receipt(self, name: str) -> dict[str, Any]:
        if name in self.given:
            return {"id": fingerprint(self.spark, self.given[name])}
        try:
            return read_json_document(
                self.spark, f"{self.folder}/_receipts/{name}.json"
            )
        except (FileNotFoundError, ValueError):
            return {}

    def _write_receipt(self, name: str, receipt: Mapping[str, Any]) -> None:
        write_json_document(self.spark, f"{self.folder}/_receipts/{name}.json", receipt)
