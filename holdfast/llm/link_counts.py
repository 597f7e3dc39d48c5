"""Token link counts between two tokenizers over a corpus, and per-text scores based on those counts.

The table of token ID pairs grows with the corpus. The most frequent pairs, up to a fixed limit, are broadcast. The
rest go through a shuffle join, which has no hot keys because all of those pairs are rare.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    zeroifnull,
)

from holdfast.functions.arithmetic import ColumnLike
from holdfast.llm import arrays
from holdfast.llm.alignment import (
    SLICE_BYTES,
    TokenAligner,
    Alignment,
    LinkKind,
    TokenLinks,
)
from holdfast.llm.frames import map_batches, sanitize_text, with_kernel_columns
from holdfast.sources.storage import materialize

# A task pre-aggregates its buffer above this many entries, and flushes it if more than half this many remain.
_GATHERED_PAIRS = 1 << 21
_MEASURES_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, n_group_links long, notation string"


@dataclass(frozen=True)
class LinkCounts:
    """Link counts per token ID pair. `pairs` has the columns `a_id`, `b_id`, `count` and `is_best`.

    `is_best` marks the pairs with the highest count for their `b_id`, including ties. These pairs map B's vocabulary
    to A's.
    """

    aligner: TokenAligner
    kind: LinkKind
    pairs: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, aligner: TokenAligner, kind: LinkKind = "overlap"
    ) -> Self:
        """Count links over the full texts. Duplicate rows each count; null or empty texts and inputs add nothing."""

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer: list[tuple[np.ndarray, np.ndarray]] = []
            for batch in arrays.slice_batches(batches, SLICE_BYTES):
                alignment = aligner.align(batch[0])
                for links in alignment.links(kind):
                    buffer.append(
                        np.unique(_pair_key_array(alignment, links), return_counts=True)
                    )
                    if sum(len(keys) for keys, _ in buffer) > _GATHERED_PAIRS:
                        buffer = [_sum_counts_by_key(buffer)]
                        if len(buffer[0][0]) > _GATHERED_PAIRS // 2:
                            yield pa.record_batch(list(buffer.pop()), ["pair", "count"])
            if buffer:
                yield pa.record_batch(
                    list(_sum_counts_by_key(buffer)), ["pair", "count"]
                )

        counts_df = map_batches(
            docs.select(sanitize_text().alias("text")),
            count_pairs,
            "pair long, count long",
        )
        ids = shiftright("pair", 32).cast("int").alias("a_id"), (
            col("pair") % (1 << 32)
        ).cast("int").alias("b_id")
        totals_df = counts_df.groupBy(*ids).agg(F.sum("count").alias("count"))
        # Each window partition is bounded by the size of A's vocabulary.
        is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
        return cls(aligner, kind, materialize(totals_df.withColumn("is_best", is_best)))

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[ColumnLike] = ("*",),
        shared_pairs: int = 1 << 20,
    ) -> DataFrame:
        """Compute alignment metrics for each full text and score its links against the fitted counts.

        The metrics are `n_a` and `n_b` (token counts), `n_groups`, `n_links`, `n_group_links` and the group `notation`,
        which is longer than the text. `keep` selects from these and the input columns before any row is materialized.
        Two columns are then appended: `n_best`, the number of links whose pair is marked `is_best`, and `count_sum`,
        the sum of the links' pair counts, with 0 for unseen pairs. `shared_pairs` limits how many pairs are broadcast
        and does not affect the result.

        Null and empty texts, and texts that a tokenizer cannot encode, get zeros and an empty notation. Duplicate rows
        are preserved, and an empty input gives an empty result.
        """
        aligner, kind = self.aligner, self.kind
        pairs_df = self.pairs.select(
            _pair_key_column().alias("pair"), "count", "is_best"
        )
        rare_threshold = _find_rare_count_threshold(pairs_df, shared_pairs)
        frequent_pairs = pairs_df.where(col("count") > rare_threshold).toArrow()
        # Append a zero sentinel, since pairs missing from the index resolve to position -1.
        pair_stats = [
            np.append(frequent_pairs[name].to_numpy(), 0)
            for name in ("is_best", "count")
        ]
        lookup = docs.sparkSession.sparkContext.broadcast(
            (pd.Index(frequent_pairs["pair"].to_numpy()), pair_stats)
        )

        def compute_metrics(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            alignment = aligner.align(texts)
            n_links, support = _look_up(
                alignment, kind, *lookup.value, list_others=rare_threshold > 0
            )
            sizes = map(
                np.diff,
                (
                    alignment.a.text_offsets,
                    alignment.b.text_offsets,
                    alignment.groups_per_text(),
                ),
            )
            return [
                *sizes,
                n_links,
                alignment.count_group_links(),
                aligner.notation(alignment),
                support,
            ]

        schema = f"{_MEASURES_SCHEMA}, count_sum struct<n_best: long, count_sum: long, others: array<long>>"
        metrics_df = with_kernel_columns(
            docs, sanitize_text(), compute_metrics, schema, SLICE_BYTES
        )
        scored_df = metrics_df.select(struct(*keep).alias("row"), "count_sum.*")
        if rare_threshold:
            scored_df = _add_rare_pair_sums(
                scored_df, pairs_df.where(col("count") <= rare_threshold)
            )
        output_row = (
            col("row")
            .withField("n_best", col("n_best"))
            .withField("count_sum", col("count_sum"))
        )
        return scored_df.select(output_row.alias("row")).select("row.*")


def _pair_key_column() -> Column:
    return shiftleft(col("a_id").cast("long"), 32) + col("b_id")


def _pair_key_array(alignment: Alignment, links: TokenLinks) -> np.ndarray:
    return alignment.a.ids[links.a].astype(np.int64) << 32 | alignment.b.ids[links.b]


def _sum_counts_by_key(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    codes, unique_keys = pd.factorize(keys, size_hint=len(partial_counts[0][0]))
    return unique_keys, np.bincount(codes, counts).astype(np.int64)


def _find_rare_count_threshold(pairs_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest threshold in 0, 1, 3, 7, ... such that at most `max_pairs` pairs have a higher count."""
    histogram = pairs_df.groupBy(length(F.bin("count"))).count().collect()
    return next(
        2**limit - 1
        for limit in range(64)
        if sum(n for bits, n in histogram if bits > limit) <= max_pairs
    )


def _look_up(
    alignment: Alignment,
    kind: LinkKind,
    known: pd.Index,
    pair_stats: Sequence[np.ndarray],
    list_others: bool,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return each text's link count and a struct of `pair_stats` summed over its links found in `known`.

    If `list_others` is set, the struct's `others` field lists the unmatched pair keys.
    """
    n_links, n_unmatched, *sums = np.zeros(
        (2 + len(pair_stats), len(alignment.a.text_offsets) - 1), np.int64
    )
    unmatched_keys = [np.empty(0, np.int64)]
    for links in alignment.links(kind):
        keys = _pair_key_array(alignment, links)
        link_offsets = links.a.searchsorted(alignment.a.text_offsets)
        indices = known.get_indexer(keys)
        n_links += np.diff(link_offsets)
        for total, values in zip(sums, pair_stats):
            total += arrays.list_sums(values[indices], link_offsets)
        if list_others:
            unmatched_keys.append(keys[indices < 0])
            n_unmatched += np.diff(arrays.prefix_sums(indices < 0)[link_offsets])
    unmatched_lists = arrays.to_lists(
        np.concatenate(unmatched_keys), arrays.prefix_sums(n_unmatched)
    )
    return n_links, pa.StructArray.from_arrays(
        [*sums, unmatched_lists], ["n_best", "count_sum", "others"]
    )


def _add_rare_pair_sums(rows: DataFrame, rare: DataFrame) -> DataFrame:
    """Join each row's `others` to the rare pairs and add the matches to `n_best` and `count_sum`."""
    indexed_df = materialize(rows.withColumn("number", monotonically_increasing_id()))
    matched_df = indexed_df.select("number", explode("others").alias("pair")).join(
        rare, "pair"
    )
    sums_df = matched_df.groupBy("number").agg(
        count_if("is_best").alias("more_best"), F.sum("count").alias("more_count")
    )
    return indexed_df.join(sums_df, "number", "left").select(
        "row",
        (col("n_best") + zeroifnull("more_best")).alias("n_best"),
        (col("count_sum") + zeroifnull("more_count")).alias("count_sum"),
    )
