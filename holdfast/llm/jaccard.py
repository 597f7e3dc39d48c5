"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles and connected components.

1. Hash each text's shingle set into the segments of its size band (see `shingles`). Most sets have enough unique
   segments to allocate all their probes at zero cost, so they cannot have a match and are pruned.
2. Build an inverted index of the remaining distinct sets, keyed by their segments and those segments' one-deletion
   neighbourhoods. Each set allocates its probes to the posting lists that yield the fewest candidates.
3. Verify each set against its anchor, the most central of its candidates. Sets that match the same anchor are already
   connected, so pairs within a cluster of near-duplicates are never generated.
4. Verify all other candidates in tiles: pairs of bounded-size blocks that share a probed posting list. Each tile emits
   only enough edges to connect its matching sets.

From step 2 on, identical sets are deduplicated into one node. Aggregates are materialized before they are joined so
that adaptive query execution can split skewed keys (a hot signature, cluster or duplicate group) across tasks.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.components import find_connected_components
from holdfast.llm.frames import broadcast_if_small, sanitize_text, with_kernel_columns
from holdfast.llm.jaccard_candidates import find_candidate_texts, find_candidates
from holdfast.llm.jaccard_verification import (
    find_candidate_block_pairs,
    assign_blocks_by_anchor,
    verify_tiles,
)
from holdfast.llm.shingles import SegmentScheme, ShingleSets
from holdfast.sources.storage import materialize, working_scope


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `group_size` for each row.

    Each text is converted to a set of `width`-word shingles, with A-Z lowercased and each shingle hashed to 64 bits. A
    shorter text forms a single shingle. Two rows are linked if their Jaccard similarity is greater than or equal to
    `threshold`, and `component_id` is the minimum id in the connected component. `count_links` adds `n_links`, which
    requires verifying the pairs within each cluster too and takes quadratic time.

    Null texts and texts with no words are never linked. Duplicate rows are linked to each other. Rows with a null id
    are linked as usual, and `component_id` is null only if every id in the group is null. Empty input returns an empty
    result. Other columns are ignored.
    """
    with working_scope(docs.sparkSession) as scope:
        rows = _assign_components(docs, width, threshold, count_links)
        return scope.keep(
            rows.select(
                "doc_id",
                "n_shingles",
                "component_id",
                "group_size",
                *["n_links"] * count_links,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `find_near_duplicates` group: the one with the lowest `doc_id` (nulls last), with all columns."""
    with working_scope(docs.sparkSession) as scope:
        grouped = _assign_components(docs, width, threshold, count_links=False).where(
            "group_size > 1"
        )
        keys = grouped.groupBy("doc_id", "text_hash").agg(
            F.max("is_first").alias("stays"), count("*").alias("rows")
        )
        duplicate_keys = scope.keep(keys.where("NOT stays OR rows > 1"))
    rows = docs.select(
        struct("*").alias("row"), col("doc_id").alias("id"), _text_hash().alias("hash")
    )
    join_condition = col("id").eqNullSafe(col("doc_id")) & (
        col("hash") == col("text_hash")
    )
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), join_condition, "left_anti"
    )
    if not (retained_keys := duplicate_keys.where("stays")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                broadcast_if_small(retained_keys), join_condition, "left_semi"
            ).dropDuplicates(["id", "hash"])
        )
    return deduplicated.select("row.*")


def _text_hash() -> Column:
    """Hash the `text` column to an even number, leaving the low bit free for use as a flag."""
    return shiftleft(xxhash64("text"), 1)


def _assign_components(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word or more, and the threshold must be above 0 and at most 1"
        )
    scheme = SegmentScheme(Fraction(threshold).limit_denominator(10_000))
    texts = docs.select(
        "doc_id", sanitize_text().alias("text"), _text_hash().alias("text_hash")
    )
    rows = materialize(
        _with_shingle_sets(texts, find_candidate_texts(texts, width, scheme), width)
    )
    distinct_sets = materialize(
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias(
                "first"
            ),
            count("*").alias("copies"),
            first("shingles", ignorenulls=True).alias("shingles"),
        )
    )
    nodes = distinct_sets.where(isnotnull("shingles")).select(
        "node", "copies", "shingles"
    )

    candidates = find_candidates(nodes, scheme)
    block_assignments = assign_blocks_by_anchor(nodes, candidates, scheme)
    verified = materialize(
        verify_tiles(
            nodes,
            block_assignments,
            find_candidate_block_pairs(block_assignments, candidates, count_links),
            scheme,
        )
    )
    anchor_edges = block_assignments.where("team.anchored").select(
        col("node").alias("a"), col("team.anchor").alias("b")
    )
    components = find_connected_components(
        anchor_edges.union(verified.select(inline("edges")))
    )

    distinct_sets = (
        distinct_sets.drop("shingles")
        .join(components, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    if count_links:
        degrees = (
            verified.select(inline("degrees"))
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        distinct_sets = distinct_sets.join(degrees, "node", "left").withColumn(
            "n_links", zeroifnull("links") + col("copies") - 1
        )
    groups = materialize(
        distinct_sets.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("group_size")
        )
    )
    duplicate_sets = distinct_sets.drop("first").join(
        groups.where("group_size > 1"), "root"
    )
    return (
        rows.drop("shingles")
        .join(duplicate_sets, "digest", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_shingles",
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            expr("first.doc_id <=> doc_id AND first.text_hash = text_hash").alias(
                "is_first"
            ),
            *[zeroifnull("n_links").alias("n_links")] * count_links,
        )
    )


def _with_shingle_sets(
    texts: DataFrame, candidate_hashes: DataFrame, width: int
) -> DataFrame:
    """Replace each text with a `row` id and its shingle set's size and digest, plus the set itself for candidates."""

    def compute_shingle_columns(batch: pa.StructArray) -> list[pa.Array | np.ndarray]:
        shingle_sets = ShingleSets.of_texts(batch.field("text"), width)
        return [
            shingle_sets.sizes,
            pa.array(shingle_sets.digests()),
            pc.if_else(batch.field("crowded"), shingle_sets.to_lists(), None),
        ]

    flagged = texts.join(
        broadcast_if_small(candidate_hashes).withColumn("crowded", lit(True)),
        "text_hash",
        "left",
    )
    schema = "n_shingles long, digest binary, shingles array<long>"
    shingled = with_kernel_columns(
        flagged, struct("text", "crowded"), compute_shingle_columns, schema
    )
    return shingled.drop("text", "crowded").withColumn(
        "row", monotonically_increasing_id()
    )
