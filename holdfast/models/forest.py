"""Random forest feature importances for large datasets.

The node count of a fully grown tree scales with the row count, so the full forest is never materialized. The few large
nodes at the top of each tree are split level by level, using histograms aggregated over the blocks. The rows of each
smaller node are shuffled to a task, which grows the subtree and returns only the impurity reduction per feature.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from holdfast.models.blocks import (
    BinnedRows,
    Block,
    Tree,
    find_best_split,
    node_depth,
    shuffle_by_key,
    leaf_rows,
    split_gains,
    summed,
)
from holdfast.models.packing import NUM_BINS, unpack_bins

_MAX_ROWS_PER_SUBTREE = 1_500_000
_MIN_SUBTREES = 4
_TREES_PER_SHUFFLE = 20
_NODES_AT_ONCE = 1024

# Sets of node IDs, keyed by tree index.
_NodeIdsByTree = Mapping[int, set[int]]


def forest_importances(
    rows: BinnedRows, trees: int, max_depth: int, seed: int
) -> np.ndarray:
    """Compute each feature's normalized Gini importance, averaged over the trees. All are 0 if no tree splits.

    Each tree uses a bootstrap sample of all training rows, and each node samples sqrt(number of features) features.
    """
    forest = _Forest([{} for _ in range(trees)], len(rows.edges), max_depth, seed)
    num_rows = rows.block_rows * rows.count
    num_subtrees = max(_MIN_SUBTREES, math.ceil(num_rows / _MAX_ROWS_PER_SUBTREE))
    frontier = {tree_index: {1} for tree_index in range(trees)}
    small_nodes = {}
    gains = np.zeros((trees, forest.width))
    while frontier:
        num_elements = (
            3 * forest.drawn * NUM_BINS * sum(map(len, frontier.values())) * rows.count
        )
        histograms = summed(
            rows.blocks, partial(forest.histograms, frontier), num_elements
        )
        frontier = {}
        for (tree_index, node_id), histogram in sorted(histograms.items()):
            nodes = find_best_split(
                node_id,
                histogram,
                forest.features(tree_index, node_id),
                min_rows=1,
                min_gain=0.0,
            )
            forest.tops[tree_index].update(nodes)
            if (node := nodes.pop(node_id)).feature >= 0:
                gains[tree_index, node.feature] += node.gain * node.weight
            for child, node in nodes.items():
                if 0 < node.total < node.weight and node_depth(child) < max_depth:
                    (
                        frontier if node.rows > num_rows / num_subtrees else small_nodes
                    ).setdefault(tree_index, set()).add(child)
    for start in range(0, len(small_nodes), _TREES_PER_SHUFFLE):
        batch = dict(sorted(small_nodes.items())[start : start + _TREES_PER_SHUFFLE])
        rows_by_node = shuffle_by_key(
            rows.blocks,
            partial(forest.branch_rows, batch),
            math.ceil(len(batch) * num_subtrees / 2),
        )
        for (tree_index, _), subtree_gains in sorted(
            rows_by_node.map(lambda entry: (entry[0], forest.finish(*entry))).collect()
        ):
            gains[tree_index] += subtree_gains
    return _to_proportions(sum(map(_to_proportions, gains)))


@dataclass(frozen=True)
class _Forest:
    """The top levels (`tops`) of each tree, on `width` features. For 0/1 targets, Gini impurity is 2 * variance."""

    tops: list[Tree]
    width: int
    max_depth: int
    seed: int

    @property
    def drawn(self) -> int:
        return math.ceil(math.sqrt(self.width))

    def features(self, tree_index: int, place: int) -> np.ndarray:
        return self._generator(tree_index, 1, place).permutation(self.width)[
            : self.drawn
        ]

    def histograms(
        self, node_ids_by_tree: _NodeIdsByTree, block: Block
    ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        labeled_bins = np.asfortranarray(
            2 * unpack_bins(block.words, self.width) + block.target[:, None]
        )
        for key, rows, bootstrap_counts in self._members(node_ids_by_tree, block):
            bootstrap_counts = bootstrap_counts.astype(float)
            counts = [
                np.bincount(
                    labeled_bins[:, feature][rows], bootstrap_counts, 2 * NUM_BINS
                )
                for feature in self.features(*key)
            ]
            negatives, positives = np.reshape(counts, (-1, NUM_BINS, 2)).transpose(
                2, 0, 1
            )
            yield key, np.array(
                [negatives + positives, negatives + positives, positives]
            )

    def branch_rows(
        self, node_ids_by_tree: _NodeIdsByTree, block: Block
    ) -> Iterator[tuple[tuple[int, int], tuple[np.ndarray, ...]]]:
        bins = unpack_bins(block.words, self.width)
        for key, rows, bootstrap_counts in self._members(node_ids_by_tree, block):
            yield key, (
                bins.take(rows, axis=0),
                block.target[rows],
                bootstrap_counts.astype(np.uint8),
            )

    def finish(
        self, key: tuple[int, int], pieces: Sequence[tuple[np.ndarray, ...]]
    ) -> np.ndarray:
        """Grow a subtree in batches of nodes, and return its total weighted gain per feature."""
        tree_index, root_id = key
        bins, target, bootstrap_counts = map(np.concatenate, zip(*pieces))
        flat_bins = bins.ravel()
        feature_gains = np.zeros(self.width)
        rng = self._generator(tree_index, 2, root_id)
        # Per row: its node's index in the batch, its offset into `flat_bins`, its target, and its bootstrap count.
        rows = np.array(
            [
                np.zeros(len(target), int),
                np.arange(len(target)) * self.width,
                target,
                bootstrap_counts,
            ]
        )
        stack = [(node_depth(root_id), 1, rows)]
        while stack:
            depth, num_nodes, rows = stack.pop()
            node, offset, target, bootstrap_counts = rows
            features = (
                rng.random((num_nodes, self.width))
                .argsort(axis=1)[:, : self.drawn]
                .T.copy()
            )
            slots, weights, size = (
                (2 * node + target) * NUM_BINS,
                bootstrap_counts.astype(float),
                2 * num_nodes * NUM_BINS,
            )
            counts = [
                np.bincount(slots + flat_bins[offset + candidate[node]], weights, size)
                for candidate in features
            ]
            cum_counts = np.reshape(
                counts, (self.drawn, num_nodes, 2, NUM_BINS)
            ).cumsum(axis=3)
            gains = (
                split_gains(
                    cum_counts[:, :, 0] + cum_counts[:, :, 1], cum_counts[:, :, 1]
                )
                .transpose(1, 0, 2)
                .reshape(num_nodes, -1)
            )
            (column, split_bin), gain, node_indices = (
                divmod(gains.argmax(axis=1), NUM_BINS),
                gains.max(axis=1),
                np.arange(num_nodes),
            )
            feature = features[column, node_indices]
            node_counts = cum_counts[0, :, :, -1]
            left_counts = cum_counts[column, node_indices, :, split_bin]
            feature_gains += np.bincount(
                feature, gain * node_counts.sum(axis=1), self.width
            )
            is_splittable = (
                np.stack([left_counts, node_counts - left_counts], axis=1).all(axis=2)
                & (gain > 0)[:, None]
            ).ravel()
            if depth + 1 < self.max_depth:
                child_indices = np.where(is_splittable, is_splittable.cumsum() - 1, -1)
                num_splittable = int(is_splittable.sum())
                child = 2 * node + (flat_bins[offset + feature[node]] > split_bin[node])
                rows[0], batch_ids = (child_indices % _NODES_AT_ONCE)[child], (
                    child_indices // _NODES_AT_ONCE
                )[child]
                for batch_id, batch_start in enumerate(
                    range(0, num_splittable, _NODES_AT_ONCE)
                ):
                    batch_rows = rows.take(
                        np.flatnonzero(batch_ids == batch_id), axis=1
                    )
                    stack.append(
                        (
                            depth + 1,
                            min(num_splittable - batch_start, _NODES_AT_ONCE),
                            batch_rows,
                        )
                    )
        return feature_gains

    def _members(
        self, node_ids_by_tree: _NodeIdsByTree, block: Block
    ) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
        """Yield each (tree index, node ID) with the block's rows routed to that node and their bootstrap counts."""
        train_rows = np.flatnonzero(~block.is_valid)
        for tree_index, node_ids in node_ids_by_tree.items():
            bootstrap_counts = np.bincount(
                self._generator(tree_index, 0, block.number).choice(
                    train_rows, len(train_rows)
                )
            )
            for node_id, rows in leaf_rows(
                self.tops[tree_index], block.words, np.flatnonzero(bootstrap_counts > 0)
            ):
                if node_id in node_ids and len(rows):
                    yield (tree_index, node_id), rows, bootstrap_counts[rows]

    def _generator(
        self, tree_index: int, stream_id: int, index: int
    ) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, tree_index, stream_id, index])


def _to_proportions(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1.0)
