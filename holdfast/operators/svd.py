"""Truncated SVD of a sparse matrix of any size, using subspace iteration.

A *panel* is a table with a dense `vector` for each `column` of the matrix. Each iteration multiplies a panel by A^T A.
Matrix rows are stored in shards and are not shuffled. A shard receives only the vectors of the columns it uses and
returns one partial sum for each, so a column present in every row is shuffled once per shard. Panels are never
broadcast or collected; only the small R factor is, and the next iteration's orthonormal basis is derived from it. See
Halko, Martinsson and Tropp, "Finding structure with randomness", 2011.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from holdfast.operators.distances import as_matrix, matrix_to_list_array
from holdfast.operators.joins import salt_from_id
from holdfast.sources.bucketed import (
    repartition_by_bucket,
    read_bucketed,
    write_bucketed,
)
from holdfast.sources.storage import materialize, create_working_dir, working_scope

log = logging.getLogger(__name__)

# A squared singular value below this fraction of the largest is treated as rounding noise.
_NOISE_THRESHOLD = 1e-11
_FACTORS_PER_TASK = 32
_ENTRIES_WORTH_A_SHARD = 200_000
_MAX_ENTRIES_PER_SHARD = 4_000_000
_MOST_VECTORS_PER_SHARD = 60_000

# Takes a shard's rows, its slice of the panel, and for each row its column indices into that slice and its values.
_ShardFunction = Callable[
    [pa.Table, pa.Table, Iterator[tuple[np.ndarray, np.ndarray]]], pa.Table
]


@dataclass(frozen=True)
class ShardedMatrix:
    """A sparse matrix: `rows` holds `id` and `entries` bucketed by `shard`; `uses` holds each shard's distinct columns."""

    rows: DataFrame
    uses: DataFrame

    @classmethod
    def of(cls, entries: DataFrame, shard_entries: int | None = None) -> Self:
        """Shard and store a matrix given in coordinate format, with one `value` per `id` and `column`."""
        path = f"{create_working_dir(entries.sparkSession)}/rows"
        num_shards = (
            math.ceil(entries.count() / shard_entries)
            if shard_entries
            else _min_shard_count(entries)
        )
        sharded = repartition_by_bucket(
            entries.withColumn("shard", salt_from_id(["id"], lit(num_shards or 1))),
            ["shard"],
        )
        sorted_entries = sort_array(
            collect_list(struct("column", col("value").cast("double").alias("value")))
        )
        write_bucketed(
            sharded.groupBy("shard", "id").agg(sorted_entries.alias("entries")),
            path,
            ["shard"],
        )
        rows = read_bucketed(entries.sparkSession, path)
        return cls(
            rows,
            materialize(
                rows.select(
                    "shard", explode("entries.column").alias("column")
                ).distinct()
            ),
        )

    def times(self, panel: DataFrame) -> DataFrame:
        """Return `A @ panel` as an `id` and `vector` per row. Identical rows produce bitwise-identical vectors."""

        def multiply(
            rows: pa.Table, panel_slice: pa.Table, entries: Iterator
        ) -> pa.Table:
            vectors = as_matrix(panel_slice["vector"])
            products = [
                (values[:, None] * vectors[indices]).sum(axis=0)
                for indices, values in entries
            ]
            return pa.table(
                {"id": rows["id"], "vector": matrix_to_list_array(np.array(products))}
            )

        return self._per_shard(panel, multiply, self.rows.select("id"))

    def gram_times(self, panel: DataFrame, basis_transform: np.ndarray) -> DataFrame:
        """Return `A.T @ A @ panel @ basis_transform` as a panel."""

        def multiply(_: pa.Table, panel_slice: pa.Table, entries: Iterator) -> pa.Table:
            vectors = as_matrix(panel_slice["vector"]) @ basis_transform
            sums = np.zeros_like(vectors)
            for indices, values in entries:
                sums[indices] += np.outer(values, values @ vectors[indices])
            return pa.table(
                {"column": panel_slice["column"], "vector": matrix_to_list_array(sums)}
            )

        partial_sums = self._per_shard(panel, multiply, self.uses.select("column"))
        return (
            partial_sums.repartition("column")
            .sortWithinPartitions("column")
            .mapInArrow(_sum_vectors_by_column, partial_sums.schema)
        )

    def _per_shard(
        self, panel: DataFrame, shard_func: _ShardFunction, result_key: DataFrame
    ) -> DataFrame:
        def process_shard(rows: pa.Table, panel_slice: pa.Table) -> pa.Table:
            entries = pc.list_flatten(rows["entries"]).combine_chunks()
            indices = pc.index_in(
                entries.field("column"), panel_slice["column"].combine_chunks()
            ).to_numpy()
            values = entries.field("value").to_numpy()
            row_ends = np.cumsum(pc.list_value_length(rows["entries"]))
            return shard_func(
                rows,
                panel_slice,
                (
                    (indices[start:end], values[start:end])
                    for start, end in pairwise([0, *row_ends])
                ),
            )

        cogrouped = self.rows.groupBy("shard").cogroup(
            self.uses.join(panel, "column").groupBy("shard")
        )
        return cogrouped.applyInArrow(
            process_shard,
            f"{result_key.schema.toNullable().toDDL()}, vector array<double>",
        )


class SingularVectors(NamedTuple):
    """Singular `values` in descending order, and the right singular `vectors` as a panel."""

    values: np.ndarray
    vectors: DataFrame


def truncated_svd(
    matrix: ShardedMatrix,
    rank: int,
    spare: int | None = None,
    tolerance: float = 2e-3,
    max_iterations: int = 20,
) -> SingularVectors:
    """Return the top `rank` singular values and right singular vectors, or fewer if the matrix has a lower rank.

    Oversamples by `spare` vectors (by default 1.5 times the rank and at least 20) to speed up convergence. Iteration
    stops when no requested value has a relative change above `tolerance`. The panel is initialised from hashes of the
    columns, so results are reproducible up to rounding error.
    """
    width = rank + (max(20, 3 * rank // 2) if spare is None else spare)
    hashes = transform(
        sequence(lit(1), lit(width)), lambda index: xxhash64("column", index) / 2.0**63
    )
    panel, basis_transform = matrix.uses.select("column").distinct().withColumn(
        "vector", hashes
    ), np.identity(width)
    values = np.empty(0)
    with working_scope(panel.sparkSession) as scope:
        for _ in range(max_iterations):
            panel = materialize(matrix.gram_times(panel, basis_transform))
            _, squared_values, vt = np.linalg.svd(
                _tree_qr_r_factor(panel, basis_transform.shape[1])
            )
            is_above_noise = squared_values > _NOISE_THRESHOLD * squared_values[0]
            basis_transform = (
                vt[: len(squared_values)][is_above_noise].T
                / squared_values[is_above_noise]
            )
            previous_values, values = values, np.sqrt(
                squared_values[is_above_noise][:rank]
            )
            if len(previous_values) == len(values) and np.allclose(
                previous_values, values, rtol=tolerance, atol=0
            ):
                break
        else:
            log.warning(
                "The singular values were still moving after %d rounds", max_iterations
            )
        project_udf = arrow_udf(
            lambda batch: matrix_to_list_array(
                as_matrix(batch) @ basis_transform[:, :rank]
            ),
            "array<double>",
        )
        return SingularVectors(
            values, scope.keep(panel.withColumn("vector", project_udf("vector")))
        )


def _min_shard_count(entries: DataFrame) -> int:
    """Choose a low shard count: each iteration shuffles a column's vector twice for every shard that uses it.

    Shard size therefore grows with the matrix. A task holds one vector per column or row of its shard, so the count is
    raised if a shard would have too many.
    """
    num_entries = entries.count()
    max_shards = math.ceil(num_entries / _ENTRIES_WORTH_A_SHARD)
    num_shards = math.ceil(
        max(math.sqrt(max_shards), num_entries / _MAX_ENTRIES_PER_SHARD)
    )
    vector_count = greatest(
        approx_count_distinct("column"), approx_count_distinct("id")
    ).alias("vectors")
    while num_shards < max_shards:
        shard_sizes = entries.groupBy(salt_from_id(["id"], lit(num_shards))).agg(
            vector_count
        )
        if (
            load_factor := shard_sizes.agg(F.max("vectors")).first()[0]
            / _MOST_VECTORS_PER_SHARD
        ) <= 1:
            break
        num_shards = math.ceil(num_shards * max(load_factor, 1.5))
    return min(num_shards, max_shards)


def _sum_vectors_by_column(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the vectors of consecutive rows with the same column. A batch's last group may continue in the next batch."""
    carryover = []
    for batch in batches:
        columns, vectors = pa.concat_batches([*carryover, batch]).columns
        group_starts = np.append(
            0, np.flatnonzero(pc.not_equal(columns[1:], columns[:-1])) + 1
        )
        totals = matrix_to_list_array(np.add.reduceat(as_matrix(vectors), group_starts))
        sums = pa.record_batch([columns.take(group_starts), totals], batch.schema)
        carryover = [sums[-1:]]
        yield sums[:-1]
    yield from carryover


def _tree_qr_r_factor(panel: DataFrame, width: int) -> np.ndarray:
    """Compute the panel's R factor by tree reduction (TSQR): factoring stacked R factors gives R for the whole panel."""

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.empty((0, width))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, as_matrix(batch["vector"])]), "r"
            )
        yield pa.record_batch({"vector": matrix_to_list_array(r_factor)})

    factors = panel.select("vector").mapInArrow(
        compute_r_factor, "vector array<double>"
    )
    num_tasks = len(panel.inputFiles())
    while num_tasks > _FACTORS_PER_TASK:
        num_tasks = math.ceil(num_tasks / _FACTORS_PER_TASK)
        factors = factors.repartition(num_tasks).mapInArrow(
            compute_r_factor, factors.schema
        )
    stacked = factors.toArrow()["vector"]
    return (
        np.linalg.qr(as_matrix(stacked), "r") if len(stacked) else np.zeros((1, width))
    )
