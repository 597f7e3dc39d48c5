"""Digests of conversations decoded from their token ids, used to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.byte_pairs import BytePairModel
from holdfast.llm.chat import ChatTemplate, parse_turns

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_conversations(
    formatted_df: DataFrame,
    model: BytePairModel,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Hash the turns and the text covered by the loss mask for each conversation from `format_conversations`.

    Each turn is hashed as its role and text, each followed by a newline. Null roles and texts are treated as empty,
    duplicate turns are all counted, null `conv_id` rows form one conversation, and empty input produces empty output.
    """
    df = parse_turns(formatted_df, model, template).selectExpr(
        "conv_id", "part", "turns", "length(formatted) AS chars"
    )
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_conversation(conv_id: int, rows: Iterable[dict]) -> dict:
        """Hash a conversation's parts sequentially, since partial SHA-256 digests cannot be merged."""
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in rows:
            loss_text = "".join(turn["loss_text"] for turn in row["turns"])
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in row["turns"]
                ).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(row["turns"])
            loss_chars += len(loss_text)
            formatted_chars += row["chars"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(schema.names, values))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            digest_conversation(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
    )
