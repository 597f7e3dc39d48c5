"""Training rows stored as blocks of binned features, and the block aggregations used to grow trees.

Each feature takes five bits instead of 64, and tasks process a whole block at a time. A tree is a mapping from
node IDs to nodes: the root has ID 1, and the children of node `i` have IDs `2i` and `2i + 1`.
"""

import ctypes
import math
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, struct

from holdfast.models.packing import NUM_BINS, get_feature_bins, pack_bins
from holdfast.operators.distances import as_matrix
from holdfast.sources.storage import materialize, working_scope

# Number of rows sampled to estimate bin edges, matching MLlib.
_ROWS_FOR_EDGES = 10_000

MOST_ROWS_PER_BLOCK = 350_000
_ROWS_WORTH_A_BLOCK = 25_000
_ROWS_WORTH_A_TASK = 250_000
_MAX_BLOCKS_PER_TASK = 12
_MOST_BYTES_COLLECTED = 16 << 20
_BYTES_PER_CHUNK = 120 << 10
# mallopt parameter IDs: how much freed memory a process retains, and the size above which allocations aren't reused.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3
# Gains below this are floating-point noise.
_GAIN_EPSILON = 1e-18


class Block(NamedTuple):
    """A block of rows: bins packed into `words`, a boolean `target`, and the validation mask `is_valid`."""

    number: int
    words: np.ndarray
    target: np.ndarray
    is_valid: np.ndarray


class Node(NamedTuple):
    """A tree node's row count, weight and weighted `total`. Rows whose `feature` bin is at most `cut` go left."""

    rows: float
    weight: float
    total: float
    feature: int = -1
    cut: int = 0
    gain: float = -1.0


Tree = dict[int, Node]


class UnpartitionedRows(NamedTuple):
    """`rows` with `key`, array `features`, `target` and `is_valid` columns, to be split into `parts` partitions."""

    rows: DataFrame
    key: Sequence[str]
    parts: int

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition a DataFrame by the key columns and sort within each partition."""
        return df.repartition(self.parts, *self.key).sortWithinPartitions(*self.key)


@dataclass(frozen=True)
class BinnedRows:
    """Chunked blocks (`strips`), the block `count`, per-feature bin `edges`, and the mean training rows per block.

    All fits share one cached copy of the blocks, which Spark releases once it is no longer referenced.
    """

    strips: RDD
    count: int
    edges: list[np.ndarray]
    block_rows: float

    @classmethod
    def of(
        cls, vectors_df: DataFrame, num_train_rows: int, concurrent_fits: int = 1
    ) -> Self:
        """Bin checkpointed rows of `features`, `target` and `is_valid`, computing edges from training rows only.

        Blocks are distributed over one task per core, with the cores divided among `concurrent_fits` datasets.
        """
        array_cols = {"features": vector_to_array(col("features"))}
        edges = _compute_feature_bin_edges(
            _sample_for_binning(
                vectors_df.where("NOT is_valid"), num_train_rows
            ).withColumns(array_cols)
        )
        return cls._in_blocks(
            _binned(vectors_df.withColumns(array_cols), edges),
            edges,
            num_train_rows,
            concurrent_fits,
        )

    @classmethod
    def of_unsorted(
        cls, unsorted: UnpartitionedRows, num_train_rows: int, concurrent_fits: int = 1
    ) -> Self:
        """Build the same blocks as `of` would from the partitioned, sorted rows, shuffling only keys and bins."""
        train_df = unsorted.rows.where("NOT is_valid")
        key = struct(*unsorted.key)
        sampled_keys_df = _sample_for_binning(
            unsorted.laid_out(train_df.select(*unsorted.key)), num_train_rows
        ).select(key.alias("_chosen"))
        with working_scope(train_df.sparkSession):
            sample_df = train_df.join(
                broadcast(materialize(sampled_keys_df)), key == col("_chosen"), "semi"
            )
            edges = _compute_feature_bin_edges(
                sample_df.dropDuplicates(list(unsorted.key))
            )
        binned_df = unsorted.laid_out(_binned(unsorted.rows, edges, unsorted.key))
        return cls._in_blocks(binned_df, edges, num_train_rows, concurrent_fits)

    @classmethod
    def _in_blocks(
        cls,
        rows: DataFrame,
        edges: list[np.ndarray],
        num_train_rows: int,
        concurrent_fits: int,
    ) -> Self:
        def transpose_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_index, batch in enumerate(batches):
                cells = batch["cells"].cast(pa.binary(row_width := len(edges) + 2))
                flat = np.frombuffer(
                    cells.buffers()[1],
                    np.uint8,
                    len(cells) * row_width,
                    cells.offset * row_width,
                )
                transposed = flat.reshape(-1, row_width).T.tobytes()
                yield pa.record_batch(
                    {
                        "part": batch["part"][:1],
                        "place": [batch_index],
                        "cells": [transposed],
                    }
                )

        def assemble_blocks(batches: Iterable[tuple[int, tuple]]) -> Iterator[Block]:
            for block_number, group in groupby(sorted(batches), itemgetter(0)):
                cells = np.hstack(
                    [
                        np.frombuffer(batch[-1], np.uint8).reshape(len(edges) + 2, -1)
                        for _, batch in group
                    ]
                )
                yield Block(
                    block_number, pack_bins(cells[:-2]), cells[-2] == 1, cells[-1] == 1
                )

        # Each tree level is a Spark job, so use a few large blocks, and give tasks several rather than queue for cores.
        # Sampling and aggregation are per block, so the model doesn't depend on the number of cores.
        num_blocks = math.ceil(
            max(
                math.sqrt(num_train_rows / _ROWS_WORTH_A_BLOCK),
                num_train_rows / MOST_ROWS_PER_BLOCK,
                2,
            )
        )
        num_cores = math.ceil(
            rows.sparkSession.sparkContext.defaultParallelism / concurrent_fits
        )
        num_waves = math.ceil(num_blocks / (num_cores * _MAX_BLOCKS_PER_TASK))
        num_tasks = max(
            min(
                num_blocks,
                num_cores * num_waves,
                math.ceil(num_train_rows / _ROWS_WORTH_A_TASK),
            ),
            2,
        )
        tagged_df = rows.select(spark_partition_id().alias("part"), "cells")
        batches_df = tagged_df.mapInArrow(
            transpose_batches, "part int, place long, cells binary"
        )
        partitioned = batches_df.rdd.map(
            lambda batch: (batch.part % num_blocks, tuple(batch))
        ).partitionBy(num_tasks, int)
        chunks = cache_in_chunks(
            partitioned.mapPartitions(assemble_blocks, preservesPartitioning=True)
        )
        chunks.checkpoint()
        chunks.count()
        return cls(chunks, num_blocks, edges, num_train_rows / num_blocks)

    @property
    def blocks(self) -> RDD:
        """The RDD of `Block` records, reassembled from the cached chunks."""
        return from_chunks(self.strips)


def cache_in_chunks(records: RDD) -> RDD:
    """Cache named tuples with their arrays split into chunks, which reach Python much faster than large records."""

    def split_record(record: NamedTuple) -> Iterator[tuple | bytes]:
        arrays = {
            name: value
            for name, value in record._asdict().items()
            if isinstance(value, np.ndarray)
        }
        yield record._replace(**dict.fromkeys(arrays)), {
            name: (a.shape, a.dtype) for name, a in arrays.items()
        }
        yield from (chunk.tobytes() for chunk in _split_into_chunks(arrays.values()))

    return records.flatMap(split_record, preservesPartitioning=True).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def from_chunks(chunks: RDD) -> RDD:
    """Reassemble the records cached by `cache_in_chunks`."""

    def reassemble_records(partition: Iterable[tuple | bytes]) -> Iterator[NamedTuple]:
        _configure_malloc()
        for record, layouts in (entries := iter(partition)):
            arrays = {name: np.empty(*layout) for name, layout in layouts.items()}
            for chunk in _split_into_chunks(arrays.values()):
                chunk[:] = np.frombuffer(next(entries), np.uint8)
            yield record._replace(**arrays)

    return chunks.mapPartitions(reassemble_records, preservesPartitioning=True)


def leaf_rows(
    tree: Mapping[int, Node], words: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's node ID with the subset of `rows` routed to it."""
    stack = [(1, rows)]
    while stack:
        node_id, rows = stack.pop()
        node = tree.get(node_id)
        if node is None or node.feature < 0:
            yield node_id, rows
        else:
            goes_left = get_feature_bins(words, node.feature, rows) <= node.cut
            stack += [
                (2 * node_id, rows.compress(goes_left)),
                (2 * node_id + 1, rows.compress(~goes_left)),
            ]


def split_gains(cum_weight: np.ndarray, cum_total: np.ndarray) -> np.ndarray:
    """Compute the variance reduction of a split after each bin (0 if invalid) from last-axis cumulative sums."""
    node_weight = cum_weight[..., -1:]
    right_weight = cum_weight[..., -1:] - cum_weight
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.square(
            cum_total - cum_total[..., -1:] / node_weight * cum_weight
        ) / (cum_weight * right_weight)
    return np.where(
        (cum_weight > 0) & (right_weight > 0) & (gains > _GAIN_EPSILON), gains, 0.0
    )


def find_best_split(
    node_id: int,
    histogram: np.ndarray,
    features: np.ndarray,
    min_rows: int,
    min_gain: float,
) -> Tree:
    """Return the node with its best split and its children, or as a leaf if no split is valid.

    The histogram is indexed by statistic (a `Node`'s `rows`, `weight` and `total`), position in `features`, and bin.
    """
    cum_rows, cum_weight, cum_total = cum_stats = histogram.cumsum(axis=2)
    gains = split_gains(cum_weight, cum_total) * (
        np.minimum(cum_rows, cum_rows[:, -1:] - cum_rows) >= min_rows
    )
    column, split_bin = divmod(int(gains.argmax()), NUM_BINS)
    gain = float(gains[column, split_bin])
    node_stats = cum_stats[:, column, -1]
    left_stats = cum_stats[:, column, split_bin]
    if gain == 0 or gain < min_gain:
        return {node_id: Node(*node_stats.tolist())}
    return {
        node_id: Node(*node_stats.tolist(), int(features[column]), split_bin, gain),
        2 * node_id: Node(*left_stats.tolist()),
        2 * node_id + 1: Node(*(node_stats - left_stats).tolist()),
    }


def node_depth(node_id: int) -> int:
    """Return a node's depth, where the root has depth 0."""
    return node_id.bit_length() - 1


def shuffle_by_key(blocks: RDD, pieces: Callable, num_partitions: int) -> RDD:
    """Group by key the pairs that `pieces` emits for each block. Values are in block order for determinism."""
    grouped = _tag_with_block_number(blocks, pieces).groupByKey(num_partitions)
    return grouped.mapValues(
        lambda tagged: [value for _, value in sorted(tagged, key=itemgetter(0))]
    )


def summed(blocks: RDD, pieces: Callable, numbers: int) -> dict[Hashable, np.ndarray]:
    """Sum by key the arrays that `pieces` emits for each block.

    `numbers` is their total element count. Small inputs are summed on the driver, and large ones on executors.
    """
    if (num_bytes := 8 * numbers) > _MOST_BYTES_COLLECTED:
        num_reducers = min(
            blocks.getNumPartitions(), math.ceil(num_bytes / _MOST_BYTES_COLLECTED)
        )
        return (
            shuffle_by_key(blocks, pieces, num_reducers).mapValues(sum).collectAsMap()
        )
    sums = {}
    for key, (_, value) in sorted(
        _tag_with_block_number(blocks, pieces).collect(), key=lambda entry: entry[1][0]
    ):
        sums[key] = sums.get(key, 0) + value
    return sums


def _configure_malloc() -> None:
    """Let a worker retain up to 128 MB of freed memory. Each level needs the same arrays, and new pages are slow."""
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        mallopt(_M_TRIM_THRESHOLD, 128 << 20)
        mallopt(_M_MMAP_THRESHOLD, 32 << 20)


def _split_into_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    for array in arrays:
        yield from np.split(
            array.ravel().view(np.uint8),
            range(_BYTES_PER_CHUNK, array.nbytes, _BYTES_PER_CHUNK),
        )


def _tag_with_block_number(blocks: RDD, pieces: Callable) -> RDD:
    return blocks.flatMap(
        lambda block: ((key, (block.number, value)) for key, value in pieces(block))
    )


def _sample_for_binning(train_df: DataFrame, num_train_rows: int) -> DataFrame:
    return train_df.sample(fraction=min(1.0, _ROWS_FOR_EDGES / num_train_rows), seed=0)


def _compute_feature_bin_edges(sample_df: DataFrame) -> list[np.ndarray]:
    return list(
        map(
            _compute_quantile_edges,
            as_matrix(sample_df.select("features").toArrow()[0]).T,
        )
    )


def _binned(
    rows: DataFrame, edges: Sequence[np.ndarray], key: Sequence[str] = ()
) -> DataFrame:
    """Encode each row as its key and `cells`: one byte per feature bin, then one each for `target` and `is_valid`."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = map(_assign_bins, edges, as_matrix(batch["features"]).T)
            flags = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("target", "is_valid")
            ]
            buffer = pa.py_buffer(np.array([*bins, *flags], np.uint8).T.tobytes())
            cells = pa.Array.from_buffers(
                pa.binary(len(edges) + 2), len(batch), [None, buffer]
            )
            yield pa.record_batch(
                {name: batch[name] for name in key} | {"cells": cells.cast(pa.binary())}
            )

    return rows.mapInArrow(
        bin_batches, rows.select(*key, lit(None).cast("binary").alias("cells")).schema
    )


def _assign_bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of edges below it. NaN goes in the last bin.

    With so few edges, comparing against all of them is faster than a binary search.
    """
    edges = edges[~np.isnan(edges)]
    return len(edges) - (np.ascontiguousarray(values) <= edges[:, None]).view(
        np.uint8
    ).sum(axis=0, dtype=np.uint8)


def _compute_quantile_edges(sample: np.ndarray) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, placed at midpoints between adjacent distinct values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= NUM_BINS:
        return midpoints
    steps = np.arange(NUM_BINS - 1)
    nearest = np.searchsorted(
        counts.cumsum()[:-1] + counts[1:] / 2,
        (steps + 1) * len(sample) / NUM_BINS,
        "right",
    )
    indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]
