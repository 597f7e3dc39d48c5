"""Small test corpora. All texts are synthetic, and many are intentional edge cases."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ten", "ra", "su", "ne", "o"],
    "bb": ["sch", "ung", "ä", "ber", "tz", "ein", "ver", "ra"],
    "cc": ["да", "ни", "ко", "ст", "ов", "ли", "же", "о"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS\n",
    "no\xa0break　here \x1c \x85",
    "ÉCOLE école 霧 😀 é \x00",
    "12 345 !!!",
    "<s> </s> <|endoftext|> ▁mark it's  '' 'll",
    "x" * 5_000,
    "again " * 3_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words(text)]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    *conflicting_cols: str,
    partitions: int = 2,
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and optional `lang` and `source`, plus a string column per conflicting name."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    return (
        spark.createDataFrame(arrow_table)
        .withColumns({name: lit("mine") for name in conflicting_cols})
        .coalesce(partitions)
    )


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to `texts` and the edge-case texts, then append a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, "a text without an id"),
    ]
