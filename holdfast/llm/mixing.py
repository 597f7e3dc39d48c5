"""Sampling a mixture of sources according to target weights.

Each source has a word budget. A source smaller than its budget is repeated for full epochs. The remaining budget is
filled in hash key order: documents are selected until their cumulative size reaches it, and the document that crosses
the limit is truncated to fit.

Only keys and sizes are sorted. The result is one cutoff per source, which can be applied while scanning any copy of
the corpus, so texts are never shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from holdfast.llm.frames import (
    NON_SPACE_PATTERN,
    SPACE_PATTERN,
    sanitize_text,
    word_count,
)
from holdfast.operators.sequences import OrderedGroups
from holdfast.session import get_shuffle_partitions
from holdfast.sources.storage import materialize

Source = str | None
WeightFunction = Callable[[Sequence[Source]], Mapping[Source, float]]

# Each key range holds a fraction of a partition's rows, so the one range sorted per source always fits in a task.
_RANGES_PER_PARTITION = 8


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2, 3, 1, ... to the sources in the order given."""
    return dict(zip(sources, cycle((1, 2, 3))))


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


@dataclass(frozen=True)
class MixturePlan:
    """A plan of how many words to sample from each document. It depends on the rows and the seed, not on row order.

    A null source is treated as a separate source. Null and blank texts have size 0 and are never sampled. Duplicate
    rows each count; if the cutoff falls on rows with the same ID and text, they are included in full and only the last
    one is truncated. Each source therefore contributes exactly its target, rounded to a whole word. An empty input
    gives an empty mixture.
    """

    sizes: DataFrame
    cuts: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Mapping[Source, float] | WeightFunction = cycling_weights,
        total_words: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
        max_sources: int = 100_000,
    ) -> Self:
        """Plan a mixture of `total_words` words, which defaults to the word count of the corpus.

        `weights` maps sources to weights, with 0 for missing sources. It can also be a function that builds this
        mapping from the sources, sorted in code point order with null last. Raises ValueError if there are more than
        `max_sources` sources, because the per-source cutoffs are broadcast.
        """
        size = word_count(sanitize_text()).alias("size")
        sizes_df = materialize(
            docs.select("doc_id", "source", _key(seed).alias("key"), size)
        )
        source_stats = (
            sizes_df.groupBy("source")
            .agg(F.sum("size"), count("*"))
            .limit(max_sources + 1)
            .collect()
        )
        if len(source_stats) > max_sources:
            raise ValueError(f"There are more than {max_sources} sources")
        source_stats.sort(key=lambda row: (row.source is None, row.source))
        words_by_source = {source: size for source, size, _ in source_stats}
        weights = weights(list(words_by_source)) if callable(weights) else weights
        total = sum(words_by_source.values()) if total_words is None else total_words
        targets = allocate_capped_targets(words_by_source, weights, total, max_epochs)

        n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
        total_rows = sum(n_rows for _, _, n_rows in source_stats)
        budgets = [
            (
                source,
                size,
                float(targets[source]),
                *divmod(round(targets[source]), size or 1),
            )
            + (math.ceil(n_ranges * n_rows / total_rows),)
            for source, size, n_rows in source_stats
        ]
        schema = "source string, source_size long, target double, epochs long, rest long, ranges long"
        return cls(
            sizes_df,
            materialize(
                _with_cutoff_keys(
                    docs.sparkSession.createDataFrame(budgets, schema), sizes_df
                )
            ),
            seed,
        )

    def allotments(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, `taken` (words over all epochs) and `source`."""
        sampled_words = col("epochs") * col("size") + coalesce(
            _last_epoch_words(), "size"
        )
        joined_df = self._beside_cuts(self.sizes)
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def mixture(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to its corpus, returning each row once per zero-based `epoch` in which it is sampled.

        The text that crosses its source's budget is truncated after the last word that fits, and `n_chars` is updated
        to match.
        """
        keyed_df = docs.where(sanitize_text().rlike(NON_SPACE_PATTERN)).select(
            struct("*").alias("row"), "source", _key(self.seed).alias("key")
        )
        n_copies = col("epochs") + (~_last_epoch_words().eqNullSafe(0)).cast("long")
        sampled_df = self._beside_cuts(keyed_df).where(n_copies > 0)
        sampled_df = sampled_df.withColumn(
            "epoch", explode(sequence(lit(0), n_copies - 1))
        )

        words_with_whitespace = split(
            "row.text", f"(?<={NON_SPACE_PATTERN})(?={SPACE_PATTERN})"
        )
        truncated_text = array_join(
            F.slice(words_with_whitespace, 1, col("cut_words").cast("int")), ""
        )
        truncated_row = col("row").withField("text", truncated_text)
        if "n_chars" in docs.columns:
            truncated_row = truncated_row.withField(
                "n_chars", length(truncated_text).cast(docs.schema["n_chars"].dataType)
            )
        is_truncated = (col("epoch") == col("epochs")) & _last_epoch_words().isNotNull()
        output_row = (
            when(is_truncated, truncated_row)
            .otherwise(col("row"))
            .withField("epoch", col("epoch"))
        )
        return sampled_df.select(output_row.alias("row")).select("row.*")

    def _beside_cuts(self, keyed_df: DataFrame) -> DataFrame:
        """Join each source's cutoff and add `cut_words`, the word limit for rows at the cutoff (null if all words fit).

        If a cutoff falls on duplicate rows, those rows are scanned a second time to assign row numbers.
        """
        joined_df = _join_on_source(keyed_df, self.cuts).withColumn("copy", lit(1))
        if not self.cuts.where("cut_rows > 1").isEmpty():
            is_duplicate = expr("key <=> cut_key AND cut_rows > 1")
            sort_key = struct(
                xxhash64(to_json(struct(*keyed_df.columns))),
                monotonically_increasing_id(),
            )
            duplicates_df = materialize(
                joined_df.where(is_duplicate).withColumn("place", sort_key)
            )
            numbered_df = (
                OrderedGroups.in_ranges(duplicates_df, ["source"], ["place"])
                .numbered("copy")
                .rows.drop("place")
            )
            joined_df = joined_df.where(~is_duplicate).unionByName(numbered_df)
        remaining_words = greatest(
            col("cut_rest") - (col("copy") - 1) * col("cut_size"), lit(0)
        )
        return joined_df.withColumn(
            "cut_words", when(remaining_words < col("cut_size"), remaining_words)
        )


def _key(seed: int) -> Column:
    return xxhash64(lit(f"mix:{seed}"), "doc_id", "text")


def _last_epoch_words() -> Column:
    """Return the number of words sampled from a row in the final, partial epoch, or null if it is included in full."""
    return (
        when(col("cut_key").isNull() | (col("key") > col("cut_key")), 0)
        .when(col("key") == col("cut_key"), col("cut_words"))
        .cast("long")
    )


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, *extra_keys: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join with null-safe keys. The size of `lookup_df` is bounded by the number of sources and ranges."""
    join_keys = ["source", *extra_keys]
    broadcast_df = broadcast(
        lookup_df.withColumnsRenamed({key: f"other_{key}" for key in join_keys})
    )
    joined_df = df.join(
        broadcast_df,
        [col(key).eqNullSafe(col(f"other_{key}")) for key in join_keys],
        how,
    )
    return joined_df.drop(*[f"other_{key}" for key in join_keys])


def _with_cutoff_keys(budgets_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add `cut_key`, where a source's cumulative size reaches `rest`, with the remaining budget and row count there.

    Keys are uniformly distributed, so equal-width key ranges are balanced and a skewed source just gets more ranges.
    The cumulative size is the total of the preceding ranges plus a running sum within the current range. Only the range
    that contains the cutoff needs the running sum.
    """
    normalized_key = shiftright("key", 11) / float(2**53) + 0.5
    bucketed_df = _join_on_source(
        sizes_df.where(col("size") > 0), budgets_df.select("source", "rest", "ranges")
    )
    bucketed_df = bucketed_df.withColumn("range", floor(normalized_key * col("ranges")))

    def find_cutoff_group(groups_df: DataFrame, order_by: str) -> DataFrame:
        """Return the group at which each source reaches `rest`, with `rest` reduced to that group's share."""
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_by)
        )
        remaining_df = groups_df.withColumn(
            "rest", col("rest") - (running_total - col("size"))
        )
        return remaining_df.where(col("rest").between(1, col("size")))

    total_size = F.sum("size").alias("size")
    cutoff_ranges_df = find_cutoff_group(
        bucketed_df.groupBy("source", "rest", "range").agg(total_size), "range"
    ).drop("size")
    in_range_df = _join_on_source(bucketed_df.drop("rest"), cutoff_ranges_df, "range")
    cutoff_keys_df = find_cutoff_group(
        in_range_df.groupBy("source", "rest", "key").agg(
            total_size, count("*").alias("rows")
        ),
        "key",
    )
    cutoffs_df = cutoff_keys_df.selectExpr(
        "source",
        "key cut_key",
        "rest cut_rest",
        "rows cut_rows",
        "size div rows cut_size",
    )
    return _join_on_source(budgets_df, cutoffs_df, how="left")
