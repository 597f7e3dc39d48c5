"""Gradient-boosted trees for large datasets, using MLlib's loss, binning and split criterion to build an MLlib model.

MLlib can't resume a fit, and scans every row for each level of each tree. Here each row's margin is cached, so trees
are added and evaluated incrementally. Only the smaller of two sibling nodes is aggregated; the other's histogram is
obtained by subtraction from the parent. In deep trees, the rows of small nodes are shuffled to tasks, which grow
those subtrees locally without a job per level.

Random sampling differs from MLlib's, and bins are equal-frequency regardless of class weights, so fits can share them.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from holdfast.models.blocks import (
    MOST_ROWS_PER_BLOCK,
    BinnedRows,
    Block,
    Node,
    Tree,
    find_best_split,
    cache_in_chunks,
    node_depth,
    from_chunks,
    shuffle_by_key,
    leaf_rows,
    summed,
)
from holdfast.models.packing import NUM_BINS, build_histograms, get_feature_bins
from holdfast.models.settings import BoostSettings
from holdfast.models.stopping import find_early_stopping_point
from holdfast.sources.storage import create_working_dir, working_scope

# Up to this depth, running one job per level is cheaper than shuffling the rows once.
_SHALLOW_DEPTH = 6
# Checkpoint interval for the margins, in trees. Every job carries their lineage, so it needs truncating.
_LONGEST_LINEAGE = 15
_NODE_SCHEMA = """
    treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: long, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class BoostingResult(NamedTuple):
    """The model of the retained trees and, with early stopping, the validation metric after each fitted tree."""

    model: GBTClassificationModel
    curve: list[float | None]


class _BoostingState(NamedTuple):
    """A block's current `margins`, the `residuals` and sample mask for the next tree, and its initial `sums`."""

    number: int
    margins: np.ndarray
    residuals: np.ndarray
    is_drawn: np.ndarray
    sums: dict[str, np.ndarray]


class _ScoredBlock(NamedTuple):
    """A block paired with its boosting state."""

    number: int
    block: Block
    progress: _BoostingState


def fit_boosted_trees(
    spark: SparkSession, rows: BinnedRows, settings: BoostSettings
) -> BoostingResult:
    """Fit trees until the configured count is reached or early stopping triggers. No tree is refitted."""
    if settings.patience and settings.stop_on not in ("loss", "roc_auc"):
        raise ValueError(f"Unknown measure {settings.stop_on!r}; use loss or roc_auc")
    trees = []
    broadcasts = []
    curve = []
    cached_states = []
    best_num_trees = settings.trees
    try:
        for tree_index in range(settings.trees + bool(settings.patience)):
            boosting_round = _BoostingRound(settings, tree_index, len(rows.edges))
            if trees:
                states = _join_blocks_with_state(rows, cached_states[-1]).map(
                    partial(boosting_round.advance, broadcasts[-1]),
                    preservesPartitioning=True,
                )
            else:
                states = rows.blocks.map(
                    boosting_round.begin, preservesPartitioning=True
                )
            cached_states.append(cache_in_chunks(states))
            if (tree_index + 1) % _LONGEST_LINEAGE == 0:
                cached_states[-1].checkpoint()
            sums = summed(
                from_chunks(cached_states[-1]),
                lambda block: block.sums.items(),
                boosting_round.histogram_size * rows.count,
            )
            scored = _join_blocks_with_state(rows, cached_states[-1])
            if trees:
                cached_states.pop(0).unpersist()
            if trees and settings.patience:
                stop_on_loss = settings.stop_on == "loss"
                curve.append(
                    float(sums["loss"] / sums["weight"])
                    if stop_on_loss
                    else _compute_validation_auc(scored, sums)
                )
                best_num_trees, num_fitted = find_early_stopping_point(
                    curve, settings.patience, lower_is_better=stop_on_loss
                )
                if (
                    num_fitted - best_num_trees >= settings.patience
                    or num_fitted == settings.trees
                ):
                    break
            trees.append(boosting_round.grow(scored, sums["root"], rows.count))
            broadcasts.append(spark.sparkContext.broadcast(_serialize_tree(trees[-1])))
    finally:
        for state_chunks in cached_states:
            state_chunks.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()
    return BoostingResult(
        _to_mllib_model(spark, trees[:best_num_trees], rows.edges, settings), curve
    )


@dataclass(frozen=True)
class _BoostingRound:
    """One boosting iteration, which grows the tree at zero-based index `number` on `width` features."""

    settings: BoostSettings
    number: int
    width: int

    @property
    def histogram_size(self) -> int:
        return 3 * self.width * NUM_BINS

    def begin(self, block: Block) -> _BoostingState:
        return self._progress(block, np.zeros(len(block.target)))

    def advance(self, previous_tree: Broadcast, scored: _ScoredBlock) -> _BoostingState:
        """Add the previous tree's predictions to the block's margins and return the new state."""
        tree = _deserialize_tree(previous_tree.value)
        margins = scored.progress.margins.copy()
        for node_id, rows in leaf_rows(
            tree, scored.block.words, np.arange(len(margins))
        ):
            margins[rows] += _tree_weight(self.number - 1, self.settings) * (
                tree[node_id].total / tree[node_id].weight
            )
        return self._progress(scored.block, margins)

    def _progress(self, block: Block, margins: np.ndarray) -> _BoostingState:
        """Build a block's state. Its sums hold the root histogram and validation statistics for the trees so far."""
        signs = 2.0 * block.target - 1
        with np.errstate(over="ignore"):
            residuals = (
                4 * signs / (1 + np.exp(2 * signs * margins)) if self.number else signs
            )
        is_sampled = ~block.is_valid
        train_rows = np.flatnonzero(~block.is_valid)
        valid_rows = np.flatnonzero(block.is_valid)
        is_sampled[train_rows] = (
            self._generator(0, block.number).random(len(train_rows))
            < self.settings.row_share
        )
        valid_target = block.target[valid_rows]
        valid_margins = margins[valid_rows]
        weights = np.where(valid_target, self.settings.positive_weight, 1.0)
        sums = {
            "root": self._histogram(
                block.words, block.target, residuals, np.flatnonzero(is_sampled)
            ),
            "loss": (
                2
                * weights
                * np.logaddexp(0, np.where(valid_target, -2, 2) * valid_margins)
            ).sum(),
            "weight": weights.sum(),
            "moments": np.array(
                [
                    len(valid_margins),
                    valid_margins.sum(),
                    np.square(valid_margins).sum(),
                ]
            ),
        }
        return _BoostingState(block.number, margins, residuals, is_sampled, sums)

    def grow(self, blocks: RDD, root: np.ndarray, num_blocks: int) -> Tree:
        """Split large nodes level by level. In deep trees, nodes that fit in a block are grown locally in tasks."""
        max_local_rows = (
            MOST_ROWS_PER_BLOCK if self.settings.max_depth > _SHALLOW_DEPTH else 0
        )
        tree, frontier, small_nodes = {}, {1: root}, set()
        while frontier:
            children = [
                child
                for node_id, histogram in frontier.items()
                for child in self._split(tree, node_id, histogram)
            ]
            small_nodes.update(
                child for child in children if tree[child].rows <= max_local_rows
            )
            large_nodes = [child for child in children if child not in small_nodes]
            smaller_siblings = {
                _smaller_child(tree, child // 2) for child in large_nodes
            }
            histogram_fn = partial(self._histograms, tree, smaller_siblings)
            sums = (
                summed(
                    blocks,
                    histogram_fn,
                    len(smaller_siblings) * self.histogram_size * num_blocks,
                )
                if large_nodes
                else {}
            )
            frontier = {
                child: (
                    sums[child]
                    if child in sums
                    else frontier[child // 2] - sums[child ^ 1]
                )
                for child in large_nodes
            }
        if small_nodes:
            rows_by_node = shuffle_by_key(
                blocks,
                partial(_extract_node_rows, tree, small_nodes),
                blocks.getNumPartitions(),
            )
            for subtree in rows_by_node.map(
                lambda entry: _serialize_tree(self._finish(*entry))
            ).collect():
                tree |= _deserialize_tree(subtree)
        return tree

    def _finish(self, root_id: int, pieces: Sequence[tuple[np.ndarray, ...]]) -> Tree:
        words, target, residuals = map(np.hstack, zip(*pieces))
        tree, rows = {}, np.arange(len(target))
        stack = [(root_id, rows, self._histogram(words, target, residuals, rows))]
        while stack:
            node_id, rows, histogram = stack.pop()
            if children := self._split(tree, node_id, histogram):
                goes_left = (
                    get_feature_bins(words, tree[node_id].feature, rows)
                    <= tree[node_id].cut
                )
                child_rows, smaller_id = (
                    rows.compress(goes_left),
                    rows.compress(~goes_left),
                ), _smaller_child(tree, node_id)
                smaller_histogram = self._histogram(
                    words, target, residuals, child_rows[smaller_id % 2]
                )
                histograms = {
                    smaller_id: smaller_histogram,
                    smaller_id ^ 1: histogram - smaller_histogram,
                }
                stack += [
                    (child, child_rows[child % 2], histograms[child])
                    for child in children
                ]
        return tree

    def _split(self, tree: Tree, place: int, histogram: np.ndarray) -> list[int]:
        """Add the best split of node `place` over its sampled features to `tree`; return the splittable children."""
        settings = self.settings
        subset_size = math.ceil(settings.feature_share * self.width)
        features = np.sort(
            self._generator(1, place).permutation(self.width)[:subset_size]
        )
        nodes = find_best_split(
            place,
            histogram[:, features],
            features,
            settings.min_leaf_rows,
            settings.min_gain,
        )
        tree.update(nodes)
        children = [
            child
            for child in nodes
            if node_depth(place) < node_depth(child) < settings.max_depth
        ]
        return [
            child
            for child in children
            if nodes[child].rows >= 2 * settings.min_leaf_rows
        ]

    def _histograms(
        self, tree: Tree, places: set[int], scored: _ScoredBlock
    ) -> Iterator[tuple[int, np.ndarray]]:
        for node_id, rows in _sampled_rows_by_node(tree, places, scored):
            yield node_id, self._histogram(
                scored.block.words, scored.block.target, scored.progress.residuals, rows
            )

    def _histogram(
        self,
        words: np.ndarray,
        target: np.ndarray,
        residuals: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        histogram = np.zeros((3, self.width, NUM_BINS))
        weight_groups = [(rows, 1.0)]
        if self.settings.positive_weight != 1:
            weight_groups = [
                (rows[~target[rows]], 1.0),
                (rows[target[rows]], self.settings.positive_weight),
            ]
        for group_rows, weight in weight_groups:
            counts, totals = build_histograms(words, self.width, residuals, group_rows)
            histogram += counts, weight * counts, weight * totals
        return histogram

    def _generator(self, stream_id: int, index: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.settings.seed % 2**64, self.number, stream_id, index]
        )


def _tree_weight(tree_index: int, settings: BoostSettings) -> float:
    return float(settings.learning_rate) if tree_index else 1.0


def _serialize_tree(tree: Tree) -> dict[int, tuple]:
    """Convert nodes to plain tuples, which executors can deserialize without having this package installed."""
    return {node_id: tuple(node) for node_id, node in tree.items()}


def _deserialize_tree(serialized: dict[int, tuple]) -> Tree:
    return {node_id: Node(*node) for node_id, node in serialized.items()}


def _smaller_child(tree: Tree, place: int) -> int:
    return min(2 * place, 2 * place + 1, key=lambda child: tree[child].rows)


def _join_blocks_with_state(rows: BinnedRows, state_chunks: RDD) -> RDD:
    """Join each block with its state. The RDDs share a partitioner, so their union co-locates them with no shuffle."""

    def join_partition(
        records: Iterable[_BoostingState | Block],
    ) -> Iterator[_ScoredBlock]:
        unmatched = {}
        for record in records:
            if record.number in unmatched:
                yield _ScoredBlock(record.number, record, unmatched.pop(record.number))
            else:
                unmatched[record.number] = record

    return from_chunks(state_chunks.union(rows.strips)).mapPartitions(
        join_partition, preservesPartitioning=True
    )


def _sampled_rows_by_node(
    tree: Tree, places: set[int], scored: _ScoredBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the block's sampled rows for each node ID in `places`, applying only the splits of their ancestors."""
    ancestors = {
        node_id >> shift: tree[node_id >> shift]
        for node_id in places
        for shift in range(1, node_id.bit_length())
    }
    rows_by_leaf = leaf_rows(
        ancestors, scored.block.words, np.flatnonzero(scored.progress.is_drawn)
    )
    return ((node_id, rows) for node_id, rows in rows_by_leaf if node_id in places)


def _extract_node_rows(
    tree: Tree, places: set[int], scored: _ScoredBlock
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    for node_id, rows in _sampled_rows_by_node(tree, places, scored):
        yield node_id, (
            scored.block.words.take(rows, axis=1),
            scored.block.target[rows],
            scored.progress.residuals[rows],
        )


def _compute_validation_auc(blocks: RDD, sums: dict) -> float | None:
    """Compute the exact validation ROC AUC. Margins are bucketed by range, and tasks compare classes per bucket."""
    num_partitions = blocks.getNumPartitions()
    _, mean, mean_square = sums["moments"] / sums["moments"][0]
    boundaries = mean + math.sqrt(max(mean_square - mean**2, 0)) * np.linspace(
        -3, 3, 8 * num_partitions
    )

    def bucket_margins(
        scored: _ScoredBlock,
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        _, block, state = scored
        margins_by_class = [
            np.sort(state.margins[block.is_valid & (block.target == label)])
            for label in (0, 1)
        ]
        return enumerate(
            zip(
                *[
                    np.split(margins, margins.searchsorted(boundaries))
                    for margins in margins_by_class
                ]
            )
        )

    def compute_bucket_stats(
        pieces: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[float, ...]:
        negatives, positives = (
            np.sort(np.concatenate(margins)) for margins in zip(*pieces)
        )
        concordant = (
            sum(
                negatives.searchsorted(positives, side).sum()
                for side in ("left", "right")
            )
            / 2
        )
        return len(negatives), len(positives), concordant

    bucket_stats = sorted(
        shuffle_by_key(blocks, bucket_margins, math.ceil(num_partitions / 4) + 1)
        .mapValues(compute_bucket_stats)
        .collect()
    )
    negatives, positives, concordant = np.array(
        [counts for _, counts in bucket_stats]
    ).T
    num_pairs = negatives.sum() * positives.sum()
    return (
        float(
            (concordant.sum() + positives @ (negatives.cumsum() - negatives))
            / num_pairs
        )
        if num_pairs
        else None
    )


def _to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
    settings: BoostSettings,
) -> GBTClassificationModel:
    """Write the trees in MLlib's persistence format and load them back, the only way MLlib accepts external trees.

    Impurities are left as NaN because scoring and feature importances don't use them.
    """

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "trees",
        }
        return json.dumps(
            header
            | {"paramMap": params, "defaultParamMap": {"impurity": "variance"}}
            | extra_fields
        )

    def to_node_records(tree_index: int, tree: Tree) -> Iterator[tuple]:
        mllib_ids = {
            node_id: position for position, node_id in enumerate(sorted(tree, key=bin))
        }
        for node_id, node in tree.items():
            split = (
                node.feature,
                [float(edges[node.feature][node.cut])] if node.feature >= 0 else [],
                -1,
            )
            stats = (
                node.total / node.weight,
                math.nan,
                [node.weight, node.total, math.nan],
                int(node.rows),
                node.gain,
            )
            yield tree_index, (
                mllib_ids[node_id],
                *stats,
                mllib_ids.get(2 * node_id, -1),
                mllib_ids.get(2 * node_id + 1, -1),
                split,
            )

    sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", settings.mllib_parameters(), **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_records = [
        (tree_index, tree_metadata, _tree_weight(tree_index, settings))
        for tree_index in range(len(trees))
    ]
    node_records = spark.sparkContext.parallelize(
        enumerate(trees), math.ceil(len(trees) / 50)
    ).flatMap(lambda t: to_node_records(*t))
    with working_scope(spark):
        path = create_working_dir(spark)
        spark.range(1, numPartitions=1).select(lit(model_metadata)).write.text(
            f"{path}/metadata"
        )
        trees_df = spark.createDataFrame(
            tree_records, "treeID int, metadata string, weights double"
        )
        trees_df.write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(
            node_records, _NODE_SCHEMA, verifySchema=False
        ).write.parquet(f"{path}/data")
        return GBTClassificationModel.load(path)
