"""Token-level chat templating for training data.

Each turn consists of a start marker, role, text marker, text and end marker. Roles and texts are encoded separately so
that no token crosses a segment boundary, and markers are inserted as reserved ids that text can never encode to. The
loss mask is derived from the prefix sums of the segment lengths. Control strings in the content are escaped so that the
formatted string is as unambiguous as the token ids.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    isnull,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
)

from holdfast.llm import arrays
from holdfast.llm.byte_pairs import BytePairModel
from holdfast.llm.frames import sanitize_text, with_kernel_columns
from holdfast.operators.sequences import OrderedGroups

# A turn's segments are: start marker, role, text marker, text, end marker.
_SEGMENTS, _TEXT_SEGMENT = 5, 3


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for the three turn `markers`, other templates' control strings to escape, and the loss mask.

    Markers are assigned the ids immediately after the vocabulary. With `learn_end`, the loss mask also covers the end
    marker of each turn whose role is in `learned_roles`, which teaches the model to stop.
    """

    markers: tuple[str, str, str] = ("<s>", "<|text|>", "</s>")
    other_controls: Sequence[str] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: Sequence[str] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self) -> None:
        controls = [*self.markers, *self.other_controls]
        first_chars = {control[:1] for control in controls}
        tail_chars = {c for control in controls for c in control[1:]}
        has_overlap = any(a.startswith(b) for a, b in permutations(controls, 2))
        if (
            has_overlap
            or first_chars & tail_chars
            or "\\" in first_chars | tail_chars
            or min(map(len, controls)) < 2
        ):
            raise ValueError(
                "Control strings need two characters or more and no backslash, and must never overlap"
            )

    def escape(self, text: Column) -> Column:
        r"""Escape each control string by inserting a backslash after its first character: `</s>` becomes `<\/s>`.

        Already escaped control strings get one more backslash, which makes this reversible. Other text is unchanged.
        """
        return regexp_replace(text, self._after_opener(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return regexp_replace(text, self._after_opener(r"\\"), "")

    def _after_opener(self, pattern: str) -> str:
        controls = [*self.markers, *self.other_controls]
        branches = [
            rf"(?<={re.escape(control[0])}){pattern}(?=\\*+{re.escape(control[1:])})"
            for control in controls
        ]
        first_chars = "".join(
            re.escape(char) for char in sorted({control[0] for control in controls})
        )
        return f"(?<=[{first_chars}])(?:{'|'.join(branches)})"


def format_conversations(
    turns_df: DataFrame,
    model: BytePairModel,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 18,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, part, input_ids, loss_mask, formatted)` rows.

    Each conversation produces one row. Conversations larger than `part_bytes` are split at turn boundaries into several
    rows, to be read in `part` order. Turns are never split or dropped, and a conversation need not fit in one task.

    Turns are ordered by `turn` (nulls last), with ties broken by role and text. Duplicate rows are kept as separate
    turns. Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation. Empty input
    produces empty output, and other columns are ignored.
    """
    clean_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    turn_bytes = (
        octet_length("role") + octet_length("text") + len("".join(template.markers))
    )
    ordered_groups = OrderedGroups.of(
        clean_df, ["conv_id"], [isnull("turn"), "turn", "role", "text"]
    )
    turn = struct(
        "bytes_so_far",
        template.escape(col("role")).alias("role"),
        template.escape(col("text")).alias("text"),
        col("role").isin(*template.learned_roles).alias("learned"),
    )
    part = floor((col("bytes_so_far") - turn_bytes) / part_bytes).alias("part")
    cumulative_df = ordered_groups.running_sums({"bytes_so_far": turn_bytes}).rows
    parts_df = cumulative_df.groupBy("conv_id", part).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    token_bytes = _build_token_bytes(model, template)

    def encode_parts(turn_lists: pa.ListArray) -> list[pa.Array]:
        ids, mask, turn_offsets = _encode_turns(
            turn_lists.flatten(), model, template.learn_end
        )
        offsets = turn_offsets[arrays.list_offsets(turn_lists)]
        return [
            arrays.to_lists(ids, offsets),
            arrays.to_lists(mask, offsets),
            _decode_ids(token_bytes, ids, offsets),
        ]

    schema = "input_ids array<int>, loss_mask array<boolean>, formatted string"
    return with_kernel_columns(parts_df, col("turns"), encode_parts, schema).drop(
        "turns"
    )


def parse_turns(
    formatted_df: DataFrame,
    model: BytePairModel,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode `input_ids` and `loss_mask` into a `turns` column of unescaped `role`, `text` and `loss_text` structs."""
    token_bytes = _build_token_bytes(model, template)
    first_marker_id = model.size
    fields = ["role", "text", "loss_text"]

    def parse_batch(batch: pa.StructArray) -> list[pa.Array]:
        ids, mask = (
            lists.flatten().to_numpy(zero_copy_only=False) for lists in batch.flatten()
        )
        is_marker = ids >= first_marker_id
        marker_indices = np.flatnonzero(is_marker)
        segments = _decode_ids(
            token_bytes,
            ids[~is_marker],
            marker_indices - np.arange(len(marker_indices)),
        )
        turn_starts = np.append(marker_indices[::3], len(ids))
        loss_texts = _decode_ids(
            token_bytes, ids[mask], arrays.prefix_sums(mask)[turn_starts]
        )
        turns = pa.StructArray.from_arrays(
            [segments[::3], segments[1::3], loss_texts], fields
        )
        return [
            arrays.to_lists(
                turns,
                turn_starts.searchsorted(arrays.list_offsets(batch.field("input_ids"))),
            )
        ]

    schema = "turns array<struct<role string, text string, loss_text string>>"
    parsed_df = with_kernel_columns(
        formatted_df, struct("input_ids", "loss_mask"), parse_batch, schema
    )
    unescaped = transform(
        "turns",
        lambda turn: struct(*[template.unescape(turn[f]).alias(f) for f in fields]),
    )
    return parsed_df.withColumn("turns", unescaped)


def _encode_turns(
    turns: pa.StructArray, model: BytePairModel, learn_end: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, the loss mask and the turn offsets."""
    markers = arrays.to_lists(
        np.arange(model.size, model.size + 3, dtype=np.int32), np.arange(4)
    )
    segments = pa.concat_arrays(
        [markers, model.encode(turns.field("role")), model.encode(turns.field("text"))]
    )
    role_idx = len(markers) + np.arange(len(turns))
    interleaved = segments.take(
        np.column_stack(
            np.broadcast_arrays(0, role_idx, 1, role_idx + len(turns), 2)
        ).ravel()
    )
    offsets = arrays.list_offsets(interleaved)

    loss_idx = (
        _SEGMENTS
        * np.flatnonzero(turns.field("learned").to_numpy(zero_copy_only=False))
        + _TEXT_SEGMENT
    )
    starts, ends = (
        np.bincount(offsets[i], minlength=offsets[-1] + 1)
        for i in (loss_idx, loss_idx + 1 + learn_end)
    )
    return (
        interleaved.flatten().to_numpy(),
        np.cumsum(starts - ends)[:-1] > 0,
        offsets[::_SEGMENTS],
    )


def _build_token_bytes(model: BytePairModel, template: ChatTemplate) -> pa.Array:
    """Build a lookup table from token id to bytes, including the reserved marker ids."""
    return pa.concat_arrays(
        [model.strings, pa.array(template.markers).cast(model.strings.type)]
    )


def _decode_ids(
    token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    data, byte_offsets = arrays.to_bytes(token_bytes.take(ids))
    return arrays.from_bytes(data, byte_offsets[offsets]).cast(pa.string())
