"""Exact deduplication using a tree merge of sorted digest runs. Uses only built-in Spark functions.

Each input partition is a leaf node that sorts its text digests into one run per digest range, with one entry per
distinct text. In each round, groups of `fan_in` adjacent nodes exchange runs: each node splits its runs into `fan_in`
narrower ranges, and the slices for each range are merged into a single run of the common parent. A `fan_in` of 2 gives
a binomial tree. Ranges narrow at the same rate as nodes merge, so runs never grow and the root has the same parallelism
as the leaves. This also bounds skew: a text making up a third of the corpus has at most `fan_in` entries in any merge.

At every level, entries with equal digests are merged only if their `witness` checksums (text length plus an independent
CRC-32) also match. The smallest id is kept and the counts are summed. The tree merge never shuffles the text itself.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    crc32,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
)

from holdfast.llm.frames import SPACE_PATTERN, broadcast_if_small, let, sanitize_text
from holdfast.operators.joins import left_join
from holdfast.operators.ranking import keep_first_per_key
from holdfast.sources.bucketed import read_bucketed, write_bucketed
from holdfast.sources.storage import materialize, create_working_dir, working_scope

# Number of leading digest bits available for range partitioning. Each range is a prefix of these bits.
_DIGEST_PREFIX_BITS = 60


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in the full text to one space. Single spaces are skipped for speed."""
    return regexp_replace(sanitize_text(), rf"{SPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame,
    fan_in: int = 8,
    run_entries: int = 2048,
    compare_texts: bool = True,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (the `normalised_text` digest) for every row.

    Rows are grouped by normalised text. Exactly one row per group is `kept`: the one with the smallest id, `keep_id`.
    Null ids sort last, and only one of several identical rows is kept. Null texts are treated as empty, and empty texts
    form a regular group. Long texts are hashed in full, other columns are ignored, and empty input gives empty output.

    `fan_in` must be a power of two, and `run_entries` is the approximate maximum run size; neither affects the result.
    With `compare_texts`, a final pass compares the texts in each duplicate group byte for byte and raises `ValueError`
    if different texts collide on both digest and checksum.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"fan_in must be a power of two, not {fan_in}")
    with working_scope(docs.sparkSession) as scope:
        digests_df = _build_digest_rows(docs)
        duplicate_groups = materialize(
            _tree_merge_digests(digests_df, fan_in, run_entries).where("group_size > 1")
        )
        is_unique = isnull("group_size")
        result_df = left_join(
            digests_df, duplicate_groups, ["text_sha256", "witness"], ["row"]
        ).select(
            "doc_id",
            when(is_unique, col("doc_id"))
            .otherwise(col("keeper.doc_id"))
            .alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (is_unique | (col("row") == col("keeper.row"))).alias("kept"),
            "text_sha256",
        )
        if compare_texts:
            _assert_no_hash_collisions(
                docs,
                materialize(
                    result_df.where("group_size > 1")
                    .select(_null_safe_id_key())
                    .distinct()
                ),
            )
        return scope.keep(result_df)


def drop_exact_duplicates(
    docs: DataFrame, dedup_results: DataFrame | None = None
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, unchanged. Pass its output as `dedup_results` to reuse it."""
    dedup_results = (
        find_exact_duplicates(docs) if dedup_results is None else dedup_results
    )
    join_keys = ["id_key", "text_sha256"]
    duplicates = dedup_results.where("group_size > 1").groupBy(
        _null_safe_id_key(), "text_sha256"
    )
    duplicates = materialize(
        duplicates.agg(F.max("kept").alias("any_kept"), F.min("kept").alias("all_kept"))
    )
    keyed_df = docs.select(
        struct("*").alias("row"),
        _null_safe_id_key(),
        _digest(normalised_text()).alias("text_sha256"),
    )
    kept_df = keyed_df.join(
        broadcast_if_small(duplicates.where("NOT all_kept")), join_keys, "left_anti"
    )
    tied_df = keyed_df.join(
        broadcast_if_small(duplicates.where("any_kept AND NOT all_kept")),
        join_keys,
        "left_semi",
    )
    return kept_df.unionByName(
        keep_first_per_key(tied_df, join_keys, [to_json("row")])
    ).select("row.*")


def build_leaf_runs(digests_df: DataFrame, range_bits: int) -> DataFrame:
    """Build a sorted `run` per `node` and digest `range`. Duplicates are counted within each task before shuffling."""
    rank_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row")
    grouped = digests_df.groupBy("node", "text_sha256", "witness")
    counts_df = grouped.agg(F.min(rank_key).alias("keeper"), count("*").alias("size"))
    prefix = conv(substring("text_sha256", 1, _DIGEST_PREFIX_BITS // 4), 16, 10).cast(
        "long"
    )
    dedup_key = struct(
        prefix.alias("place"), unhex("text_sha256").alias("digest"), "witness"
    )
    entries = collect_list(struct(dedup_key.alias("identity"), "keeper", "size"))
    return counts_df.groupBy("node", _range(prefix, range_bits).alias("range")).agg(
        sort_array(entries).alias("run")
    )


def merge_round(runs: DataFrame, fan_in: int, range_bits: int) -> DataFrame:
    """Merge the runs of every `fan_in` nodes into their parent, partitioned by digest prefixes of `range_bits` bits.

    Spark sorts arrays with a natural merge sort, so sorting the concatenated slices amounts to a k-way merge.
    """

    def get_range(entry: Column) -> Column:
        return _range(entry["identity"]["place"], range_bits)

    def merge_duplicates(group: Column) -> Column:
        return group[0].withField(
            "size",
            aggregate(group["size"], lit(0).cast("long"), lambda acc, x: acc + x),
        )

    parent = floor(col("node") / fan_in).alias("node")
    slices_df = runs.select(
        parent, explode(_split_run_by_key(col("run"), get_range)).alias("piece")
    )
    merged_run = sort_array(flatten(collect_list("piece")))
    duplicate_groups = let(
        merged_run, lambda run: _split_run_by_key(run, lambda entry: entry["identity"])
    )
    grouped = slices_df.groupBy("node", get_range(col("piece")[0]).alias("range"))
    return grouped.agg(transform(duplicate_groups, merge_duplicates).alias("run"))


def _build_digest_rows(docs: DataFrame) -> DataFrame:
    """Store each row's doc id, row id, digest and checksum, bucketed by `node` so that the leaves need no shuffle."""
    path = f"{create_working_dir(docs.sparkSession)}/digests"
    position_cols = spark_partition_id().alias(
        "node"
    ), monotonically_increasing_id().alias("row")
    digests_df = _with_digests(
        docs.select("doc_id", normalised_text().alias("text"), *position_cols)
    )
    write_bucketed(digests_df.drop("text"), path, ["node"])
    return read_bucketed(docs.sparkSession, path)


def _tree_merge_digests(
    digests_df: DataFrame, fan_in: int, run_entries: int
) -> DataFrame:
    """Merge up to the root and return each distinct text's digest, checksum, row to keep and `group_size`."""
    max_node, max_node_rows = (
        digests_df.groupBy("node").count().agg(F.max("node"), F.max("count")).first()
    )
    range_bits = (math.ceil((max_node_rows or 1) / run_entries) - 1).bit_length()
    runs = build_leaf_runs(digests_df, range_bits)
    while max_node:
        max_node = max_node // fan_in
        range_bits = range_bits + fan_in.bit_length() - 1
        runs = merge_round(runs, fan_in, range_bits)
    return runs.select(inline("run")).select(
        lower(F.hex("identity.digest")).alias("text_sha256"),
        "identity.witness",
        "keeper",
        col("size").alias("group_size"),
    )


def _split_run_by_key(run: Column, key: Callable[[Column], Column]) -> Column:
    """Split a run into groups of consecutive entries with equal keys."""

    def is_boundary(index: Column) -> Column:
        return ~key(get(run, index)).eqNullSafe(key(get(run, index - 1)))

    def split_at(boundaries: Column) -> Column:
        starts = F.slice(boundaries, 1, size(boundaries) - 1)
        return transform(
            starts,
            lambda start, i: F.slice(run, start + 1, get(boundaries, i + 1) - start),
        )

    return let(F.filter(sequence(lit(0), size(run)), is_boundary), split_at)


def _range(digest_prefix: Column, bits: int) -> Column:
    return shiftright(digest_prefix, max(0, _DIGEST_PREFIX_BITS - bits))


def _digest(text: Column) -> Column:
    return sha2(text, 256)


def _checksum(text: Column) -> Column:
    """Pack the text's byte length and CRC-32 into a single long."""
    return shiftleft(octet_length(text).cast("long"), 32) + crc32(text)


def _with_digests(normalised_df: DataFrame) -> DataFrame:
    return normalised_df.withColumns(
        {"text_sha256": _digest(col("text")), "witness": _checksum(col("text"))}
    )


def _null_safe_id_key() -> Column:
    """Wrap `doc_id` in a struct to make it a null-safe join key."""
    return struct("doc_id").alias("id_key")


def _assert_no_hash_collisions(docs: DataFrame, duplicate_ids: DataFrame) -> None:
    """Raise if different texts share a digest and checksum. Each task shuffles each distinct duplicated text once."""
    duplicates = docs.select(_null_safe_id_key(), "text").join(
        broadcast_if_small(duplicate_ids), "id_key", "left_semi"
    )
    distinct_texts = _with_digests(
        duplicates.select(normalised_text().alias("text")).distinct()
    )
    if (
        collision := distinct_texts.groupBy("text_sha256", "witness")
        .count()
        .where("count > 1")
        .first()
    ):
        raise ValueError(
            f"Different texts have the digest {collision.text_sha256} and the same witness"
        )
