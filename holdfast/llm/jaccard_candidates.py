"""Candidate generation for the Jaccard join: prune sets that cannot match and choose which posting lists to probe."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from holdfast.llm import arrays
from holdfast.llm.frames import map_batches
from holdfast.llm.shingles import SegmentScheme, ShingleSets
from holdfast.sources.storage import materialize

# Use smaller slices because signatures take about 20 times as much memory as the source text.
_SLICE_BYTES = arrays.SLICE_BYTES // 2


class Candidates(NamedTuple):
    """The inverted index and probe plan for the Jaccard join.

    `probes` and `members` hold the posting lists that each `node` probes and belongs to. `crowds` holds each node's
    total probe cost (`cost`) and its probe cost within its own size band (`crowd`).
    """

    probes: DataFrame
    members: DataFrame
    crowds: DataFrame


def find_candidate_texts(
    texts: DataFrame, width: int, scheme: SegmentScheme
) -> DataFrame:
    """Return the `text_hash` of each text that, in some size band, has too few unique segments to rule out a match.

    Hashes must be even: `text_hash + 1` identifies the same text's `guest` entry in the next lower band.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            entries = scheme.signatures(ShingleSets.of_texts(batch["text"], width))
            text_band_keys = (
                batch["text_hash"].to_numpy()[entries.owner] + entries.guest
            )
            # Add a unique sentinel signature so that a set is still counted when all its other signatures are shared.
            is_first_segment = entries.segment == 0
            yield pa.record_batch(
                {
                    "signature": np.append(
                        entries.signature, text_band_keys[is_first_segment]
                    ),
                    "visitor": np.append(
                        text_band_keys, text_band_keys[is_first_segment]
                    ),
                    "needed": np.append(
                        entries.needed, entries.needed[is_first_segment]
                    ),
                }
            )

    signatures = map_batches(
        texts.drop("doc_id"),
        compute_signatures,
        "signature long, visitor long, needed long",
    )
    signature_stats = signatures.groupBy("signature").agg(
        F.min("visitor").alias("visitor"),
        F.max("visitor").alias("last"),
        F.max("needed").alias("needed"),
    )
    unique_counts = (
        signature_stats.where("visitor = last").groupBy("visitor", "needed").count()
    )
    return materialize(
        unique_counts.where("count <= needed")
        .selectExpr("visitor & ~1 AS text_hash")
        .distinct()
    )


def find_candidates(nodes: DataFrame, scheme: SegmentScheme) -> Candidates:
    """Build the inverted index and choose, for each set, probes that find all its matches with few candidates.

    Each signature has two posting lists: the sets with an `equal` segment and, keyed by the signature's bitwise
    complement, the sets with a segment that is one shingle `larger`. The first unit allocated to a segment probes its
    `equal` list. The second probes its `larger` list and the `equal` lists of its one-deletion variants.
    """
    segments = _build_index_entries(nodes, scheme, deletions=False)
    signature_counts = materialize(
        segments.groupBy("signature").agg(count("*").alias("equal"))
    )
    deletion_matches = materialize(
        _build_index_entries(nodes, scheme, deletions=True).join(
            signature_counts, "signature"
        )
    )
    list_sizes = signature_counts.join(
        deletion_matches.groupBy("signature").agg(count("*").alias("larger")),
        "signature",
        "left",
    )
    shared_segments = materialize(
        segments.join(
            materialize(list_sizes.where("equal > 1 OR larger > 0")), "signature"
        )
    )

    segment_cols = ["node", "guest", "spare", "segment"]
    segment_lookups_expr = (
        "stack(2, 1, signature, equal - 1, 2, ~signature, larger) AS (unit, list, cost)"
    )
    lookups = shared_segments.selectExpr(*segment_cols, segment_lookups_expr).union(
        deletion_matches.selectExpr(*segment_cols, "2", "signature", "equal")
    )
    probes = materialize(_select_cheapest_lookups(lookups.where("cost > 0")))

    cost_aggs = F.sum("price").alias("cost"), expr("sum(if(guest, 0, price))").alias(
        "crowd"
    )
    probe_costs = materialize(probes.groupBy("node").agg(*cost_aggs))
    members = shared_segments.selectExpr("node", "signature AS list").union(
        deletion_matches.selectExpr("node", "~signature")
    )
    return Candidates(probes.select("node", "list"), members, probe_costs)


def _build_index_entries(
    nodes: DataFrame, scheme: SegmentScheme, deletions: bool
) -> DataFrame:
    """Return each set's signatures. `spare` is the number of units available (2 per segment) minus the number needed."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            entries = scheme.signatures(
                ShingleSets.of_lists(batch["shingles"]), deletions
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].to_numpy()[entries.owner],
                    "guest": entries.guest,
                    "spare": 2 * entries.segments - entries.needed,
                    "segment": entries.segment,
                    "signature": entries.signature,
                }
            )

    return map_batches(
        nodes,
        compute_signatures,
        "node long, guest boolean, spare long, segment long, signature long",
    )


def _select_cheapest_lookups(lookups: DataFrame) -> DataFrame:
    """Return the lookups for each set and size band, excluding those of its `spare` most expensive units.

    A unit's cost is the number of candidates in its posting lists, so segments missing from `lookups` cost nothing. A
    segment's second unit requires the first, so if the second is cheaper, both are assigned their mean cost. Costs are
    doubled to keep them integers.
    """
    first_cost, second_cost = (
        F.sum(when(col("unit") == unit, col("cost")).otherwise(0)) for unit in (1, 2)
    )
    unit_costs = {
        1: least(2 * first_cost, first_cost + second_cost),
        2: greatest(2 * second_cost, first_cost + second_cost),
    }
    units = [
        struct(
            lit(unit).alias("unit"),
            cost.alias("price"),
            collect_list(when(col("unit") == unit, col("list"))).alias("lists"),
        )
        for unit, cost in unit_costs.items()
    ]
    cost_desc_window = Window.partitionBy("node", "guest").orderBy(
        desc("price"), "segment", desc("unit")
    )
    return (
        lookups.repartition("node")
        .groupBy("node", "guest", "spare", "segment")
        .agg(array(*units).alias("units"))
        .select("node", "guest", "spare", "segment", inline("units"))
        .withColumn("rank", row_number().over(cost_desc_window))
        .where("rank > spare")
        .select("node", "guest", "price", explode("lists").alias("list"))
    )
