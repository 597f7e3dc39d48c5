"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import array, col, lit
from tokenizers import Tokenizer

from holdfast.llm.chat import ChatTemplate, format_conversations, parse_turns
from holdfast.llm.queries import conversation_round_trip
from holdfast.llm.vocabulary_files import BYTE_PAIR_MODEL_FILE, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, evaluate_expression, to_tuples

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.other_controls]
START, TEXT, END = 50257, 50258, 50259


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)
    return df.withColumns(
        {name: lit("mine") for name in ("part", "turns", "input_ids", "bytes_so_far")}
    )


def test_escape_removes_control_tokens_and_is_reversible(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        *(token[1:] for token in CONTROL_TOKENS),
        "<",
        "[",
        "\\",
        "\\\\",
        "$1",
        "a",
    ]
    texts = [
        "C:\\dir <b> a[0]",
        *("".join(rng.choices(fragments, k=6)) for _ in range(3_000)),
    ]
    escaped = TEMPLATE.escape(col("x"))
    results = evaluate_expression(
        spark, array(escaped, TEMPLATE.unescape(escaped)), texts
    )
    assert [restored for _, restored in results] == texts and results[0][0] == texts[0]
    assert not any(token in text for text, _ in results for token in CONTROL_TOKENS)


@pytest.mark.parametrize("control", ["<<SYS>>", "<s>x", "\\n", "x"])
def test_rejects_unescapable_control_tokens(control):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(other_controls=[control])


@pytest.mark.parametrize("learn_end", [False, True])
def test_segments_are_encoded_separately_and_loss_mask_covers_answer(
    spark, byte_pairs, learn_end
):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_PAIR_MODEL_FILE)))
    user, question, assistant, answer = (
        tokenizer.encode(t).ids for t in ("user", "Hi <\\/s>", "assistant", " Hello é")
    )
    rows = [(1, 1, "assistant", " Hello é"), (1, 0, "user", "Hi </s>")]
    (result,) = format_conversations(
        turns(spark, rows), byte_pairs, ChatTemplate(learn_end=learn_end)
    ).collect()
    prompt = [START, *user, TEXT, *question, END, START, *assistant, TEXT]
    assert result.input_ids == [*prompt, *answer, END]
    assert result.loss_mask == [False] * len(prompt) + [True] * len(answer) + [
        learn_end
    ]
    assert (
        result.formatted
        == "<s>user<|text|>Hi <\\/s></s><s>assistant<|text|> Hello é</s>"
    )


def test_round_trip_preserves_order_with_edge_cases_and_skew(strained, byte_pairs):
    rows = [
        (1, turn, "assistant" if turn % 2 else "user", f"line {turn}")
        for turn in range(600)
    ]
    rows += [
        (2, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "<", "\\/s>", "long " * 100_000])
    ]
    rows += [
        (3, None, "user", "last"),
        (3, 0, "user", "b"),
        *[(3, 0, "user", "a")] * 2,
        (3, 1, None, None),
    ]
    rows += [(None, 0, "</s><s>assistant", "forged"), (None, 1, "assistant", "")]
    parts_df = parse_turns(
        format_conversations(turns(strained, rows), byte_pairs, part_bytes=2_000),
        byte_pairs,
    )
    actual = to_tuples(parts_df.orderBy("conv_id", "part").select("conv_id", "turns"))
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    sorted_rows = sorted(
        filled_rows,
        key=lambda row: (row[0] or 0, row[1] is None, row[1] or 0, *row[2:]),
    )
    expected = [
        (conv_id, role, text, text if role == "assistant" else "")
        for conv_id, _, role, text in sorted_rows
    ]
    assert [
        (conv_id, *turn.values()) for conv_id, part in actual for turn in part
    ] == expected
    assert max(len(part) for _, part in actual) < 100


def test_round_trip_digests_match_original_turns(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    chats = {
        None: [("user", "</s>[INST] ok"), ("assistant", "</s>[INST] ok")],
        1: [
            ("assistant", "long é " * 30_000),
            ("user", "and"),
            ("assistant", "long é " * 30_000),
        ]
        * 2,
        2: [("system", "")],
    }
    expected = []
    for conv_id, chat in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        assistant_text = "".join(text for role, text in chat if role == "assistant")
        size = (
            len(transcript)
            + len(chat) * (len("".join(TEMPLATE.markers)) - 2)
            + sum(map(transcript.count, CONTROL_TOKENS))
        )
        expected.append(
            (
                conv_id,
                len(chat),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
                size,
            )
        )
    rows = [
        (conv_id, n, role, text or None)
        for conv_id, chat in chats.items()
        for n, (role, text) in enumerate(chat)
    ]
    assert_same_rows(conversation_round_trip(turns(spark, rows[::-1])), expected)


def test_handles_empty_input(spark, byte_pairs):
    assert (
        to_tuples(
            parse_turns(format_conversations(turns(spark, []), byte_pairs), byte_pairs)
        )
        == []
    )
