"""Key-based deduplication for wide tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from holdfast.operators.joins import will_be_broadcast
from holdfast.sources.storage import materialize

_MOST_HASHES_BROADCAST = 1_000_000


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key, treating nulls as equal. The input is scanned three times, so it should be file-backed.

    `dropDuplicates` sorts and shuffles every column of every row. To avoid that, a key-only scan finds the duplicate
    key hashes, and only the matching rows go through `dropDuplicates`. Small tables, and tables with too many
    duplicate keys to broadcast, fall back to a plain `dropDuplicates`.
    """
    if will_be_broadcast(rows):
        return rows.dropDuplicates(list(key))
    key_hash = xxhash64(*key)
    duplicate_hashes = materialize(
        rows.groupBy(key_hash.alias("_hash")).count().where("count > 1").drop("count")
    )
    if duplicate_hashes.count() > _MOST_HASHES_BROADCAST:
        return rows.dropDuplicates(list(key))
    unique_df, candidates_df = (
        rows.join(broadcast(duplicate_hashes), key_hash == col("_hash"), how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(candidates_df.dropDuplicates(list(key)))
