"""Exact verification for the Jaccard join, done in blocks so that candidate pairs are never materialized as rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from holdfast.llm import arrays
from holdfast.llm.components import reduce_to_star_edges
from holdfast.llm.frames import broadcast_if_small, map_batches
from holdfast.llm.jaccard_candidates import Candidates
from holdfast.llm.shingles import SegmentScheme, ShingleSets
from holdfast.sources.storage import materialize

# Target number of shingles per block, and the minimum that each set counts toward that target.
_BLOCK_SHINGLES = 1 << 17
_LEAST_SET_SHINGLES = 1 << 9


def assign_blocks_by_anchor(
    nodes: DataFrame, candidates: Candidates, holes: SegmentScheme
) -> DataFrame:
    """Assign each node that has candidates to a block, identified by a group key (`team`) and a hash bucket (`piece`).

    A node's anchor is the node with the highest in-band probe cost (`crowd`) among itself and its candidates. In a
    cluster of near-duplicates, this is the text closest to all the others. The group key consists of the `anchor`,
    whether the node matches it (`anchored`), and whether the node has too many exclusive shingles to match another
    such node (`lone`).
    """
    centrality = struct("crowd", "node").alias("central")
    list_anchors = (
        candidates.members.join(candidates.crowds, "node")
        .groupBy("list")
        .agg(F.max(centrality).alias("central"))
    )
    anchor_candidates = candidates.probes.join(
        materialize(list_anchors), "list"
    ).select("node", "central")
    anchor_candidates = anchor_candidates.union(
        candidates.crowds.select("node", centrality)
    )
    anchors = materialize(
        anchor_candidates.groupBy("node").agg(F.max("central")["node"].alias("anchor"))
    )
    anchors = anchors.join(
        _count_exclusive_shingles(
            nodes.join(broadcast_if_small(anchors), "node", "left_semi")
        ),
        "node",
        "left",
    )
    pairs = anchors.join(nodes, "node").join(
        nodes.selectExpr("node AS anchor", "shingles AS others"), "anchor"
    )

    intersection_size = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    numerator, denominator = holes.threshold.as_integer_ratio()
    # Matching sets overlap by at least a fixed fraction of their mean size, so at least that fraction of the smaller
    # set's shingles must be non-exclusive.
    has_low_overlap = (size("shingles") - zeroifnull("own")) * (
        numerator + denominator
    ) < size("shingles").cast("long") * 2 * numerator
    group_key = struct(
        "anchor",
        (intersection_size * (numerator + denominator) >= total_size * numerator).alias(
            "anchored"
        ),
        has_low_overlap.alias("lone"),
    )
    weight = greatest(size("shingles"), lit(_LEAST_SET_SHINGLES))
    node_groups = materialize(
        pairs.select("node", group_key.alias("team"), weight.alias("weight"))
    )

    bucket_counts = materialize(
        node_groups.groupBy("team").agg(
            ceil(F.sum("weight") / _BLOCK_SHINGLES).alias("pieces")
        )
    )
    bucket = pmod(xxhash64("node"), "pieces").alias("piece")
    return materialize(
        node_groups.join(bucket_counts, "team").select("node", "team", bucket)
    )


def _count_exclusive_shingles(nodes: DataFrame) -> DataFrame:
    """Count the shingles of each `node` that appear in no other node, as column `own`."""
    by_shingle = nodes.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    exclusive_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).where("node = last")
    return exclusive_shingles.groupBy("node").agg(count("*").alias("own"))


def find_candidate_block_pairs(
    placed: DataFrame, candidates: Candidates, include_intra_cluster: bool
) -> DataFrame:
    """Return the unordered block pairs (`left`, `right`) where one block probes a posting list containing the other.

    Either set of a matching pair can find the other, so only the one with the lower probe cost needs to. This prunes
    from long posting lists all sets that could avoid probing them. Unless `include_intra_cluster` is set, pairs that
    match the same anchor are skipped before they are generated. Pairs of `lone` sets, such as documents built from one
    template, are always skipped because they have too many exclusive shingles to match.
    """
    blocks = materialize(placed.join(candidates.crowds, "node").drop("crowd"))
    probe_blocks = candidates.probes.join(blocks, "node").groupBy(
        "list", struct("team", "piece").alias("prober")
    )
    probe_blocks = materialize(probe_blocks.agg(F.min("cost").alias("cheapest")))
    member_blocks = candidates.members.join(blocks, "node").groupBy(
        "list", "team", "piece"
    )
    member_blocks = member_blocks.agg(F.max("cost").alias("dearest"))
    min_probe_costs = probe_blocks.groupBy("list").agg(F.min("cheapest").alias("floor"))
    member_blocks = materialize(
        member_blocks.join(min_probe_costs, "list")
        .where("dearest >= floor")
        .drop("floor")
    )

    member_groups = member_blocks.groupBy("list", "team").agg(
        F.max("dearest").alias("dearest")
    )
    candidate_groups = (
        probe_blocks.join(member_groups, "list")
        .where("cheapest <= dearest")
        .drop("dearest")
    )
    candidate_groups = candidate_groups.where("NOT (team.lone AND prober.team.lone)")
    if not include_intra_cluster:
        candidate_groups = candidate_groups.where(
            "NOT (team.anchored AND team = prober.team)"
        )
    pairs = candidate_groups.join(member_blocks, ["list", "team"]).where(
        "cheapest <= dearest"
    )
    block_keys = col("prober"), struct("team", "piece")
    return pairs.select(
        least(*block_keys).alias("left"), greatest(*block_keys).alias("right")
    ).distinct()


def verify_tiles(
    nodes: DataFrame, placed: DataFrame, tiles: DataFrame, holes: SegmentScheme
) -> DataFrame:
    """Compare the sets in each tile (block pair) and return one row per tile that has matches.

    `edges` is a reduced edge list with the same connectivity as the matches. `degrees` holds the number of input rows
    that each node matches.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                yield from _verify_block_pair(left.values, right.values, holes)

    member = struct("node", "copies", "shingles")
    grouped = nodes.join(placed, "node").groupBy(struct("team", "piece").alias("block"))
    blocks = materialize(grouped.agg(collect_list(member).alias("sets")))
    tiles_with_sets = tiles.join(blocks.toDF("left", "left_sets"), "left").join(
        blocks.toDF("right", "right_sets"), "right"
    )
    schema = "edges array<struct<a long, b long>>, degrees array<struct<node long, links long>>"
    return map_batches(
        tiles_with_sets.select("left_sets", "right_sets"), verify_batches, schema
    )


def _verify_block_pair(
    left: pa.StructArray, right: pa.StructArray, holes: SegmentScheme
) -> Iterator[pa.RecordBatch]:
    left_nodes, right_nodes = (
        block.field("node").to_numpy() for block in (left, right)
    )
    adjacency = holes.links(
        *(ShingleSets.of_lists(block.field("shingles")) for block in (left, right))
    )
    adjacency &= left_nodes[:, None] != right_nodes
    rows, columns = np.nonzero(adjacency)
    if not len(rows):
        return
    src, dst = reduce_to_star_edges(left_nodes[rows], right_nodes[columns])
    nodes = left_nodes
    degrees = adjacency @ right.field("copies").to_numpy()
    # When a block is compared with itself, each edge has already been counted for both endpoints.
    if left_nodes[0] not in right_nodes:
        nodes = np.append(nodes, right_nodes)
        degrees = np.append(degrees, left.field("copies").to_numpy() @ adjacency)
    yield pa.record_batch(
        {
            "edges": _to_single_struct_list(a=src, b=dst),
            "degrees": _to_single_struct_list(node=nodes, links=degrees),
        }
    )


def _to_single_struct_list(**columns: np.ndarray) -> pa.ListArray:
    records = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return arrays.to_lists(records, np.array([0, len(records)]))
