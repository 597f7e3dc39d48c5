"""Counting a family of near copies as one piece of evidence. Only built-in functions are used.

A text's *marks* are the adjacent pairs among the lowest hashes of its word windows. Near copies almost surely share a
mark, and texts with a mere passage in common seldom do.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    explode,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.frames import WORD_PATTERN, let, sanitize_text, with_struct_fields

_SHINGLE_WIDTH = 5
_SKETCH_SIZE = 8


def with_fingerprints(texts: DataFrame) -> DataFrame:
    """Add each whole text's `marks`, and its `lot`. A text too short for two windows has one mark, of all its words."""

    def lowest_hashes(words: Column) -> Column:
        starts = sequence(lit(0), size(words) - _SHINGLE_WIDTH)
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *[get(words, start + n) for n in range(_SHINGLE_WIDTH)]
            ),
        )
        lowest = F.slice(sort_array(hashes), 1, _SKETCH_SIZE)
        return when(size(words) > _SHINGLE_WIDTH, lowest).otherwise(
            array_repeat(xxhash64(words), 2)
        )

    def marks(hashes: Column) -> Column:
        later = F.slice(hashes, 2, _SKETCH_SIZE)
        return array_distinct(
            transform(later, lambda hashed, place: xxhash64(get(hashes, place), hashed))
        )

    all_marks = let(
        let(regexp_extract_all(sanitize_text(), lit(WORD_PATTERN), 0), lowest_hashes),
        marks,
    )
    return with_struct_fields(
        texts, struct(all_marks.alias("marks"), xxhash64("text").alias("lot"))
    )


def deduplicate_by_fingerprint(
    marked: DataFrame, stratum: str, columns: Sequence[str]
) -> DataFrame:
    """The `stratum` and some `columns` of one text from each family in each stratum.

    A text stays if it draws the lowest lot at all its marks. A task sends one entry a mark, however large the family.
    """
    entry = struct("lot", *columns, size("marks").alias("needed")).alias("entry")
    entries = marked.select(stratum, entry, explode("marks").alias("mark"))
    winners = entries.groupBy(stratum, "mark").agg(F.min("entry").alias("entry"))
    unbeaten = winners.groupBy(stratum, "entry").count().where("count = entry.needed")
    return unbeaten.select(stratum, *[f"entry.{name}" for name in columns])
