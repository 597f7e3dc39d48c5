"""Tests for the interview jobs. All names, answers and chat turns are synthetic."""

import json
from datetime import datetime

import pytest

from holdfast.plans.interviews.answers import (
    correct_terms,
    extract_names,
    interview_final_answers,
)
from holdfast.plans.interviews.coverage import question_coverage
from holdfast.plans.interviews.sessions import (
    interview_session_export,
    interview_summaries,
)
from holdfast.plans.interviews.turns import flatten_pairs, pair_turns
from tests.support import assert_same_rows, write_inputs

# Answer text for each question, in attempt order.
ATTEMPTS = {
    "name": [None, "hello, my name is velqua torfen", "Someone Else"],
    "current_role": ["Thank you.", " c o o "],
    "best_result": ["I doubled the dealer network. It took a year."],
    "setback": ["ok", "", None, "A fourth attempt is too late."],
    "outro": [None],
}


@pytest.fixture
def inputs(tmp_path):
    # This timestamp falls in the DST gap for time zones that switch on that date.
    session = {
        "interview_id": 1,
        "job_role": "CEO",
        "recorded_at": datetime(2024, 3, 10, 2, 30, 5, 250),
    }
    attempts = [
        session
        | {
            "attempt_id": 10 * question_no + attempt_no,
            "attempt_no": attempt_no,
            "answer_text": text,
        }
        | {
            "question_no": question_no,
            "question_id": question_id,
            "question_text": f"{question_id}?",
        }
        for question_no, (question_id, texts) in enumerate(ATTEMPTS.items(), 1)
        for attempt_no, text in enumerate(texts, 1)
    ]
    return write_inputs(tmp_path, interview_attempts=attempts * 2)


def test_transcription_corrections_are_applied_in_order(spark):
    answers = {
        "c o o": "CEO o",
        " O ": "CEO",
        "o my": "o my",
        "Seafo, c.o.o!": "CFO, COO!",
        "coo sails": "coo sales",
    }
    df = spark.createDataFrame([(text,) for text in answers], "answer_text string")
    assert_same_rows(correct_terms(df), answers.items())


def test_extract_names_uses_first_matching_rule(spark):
    expected = [
        ("hello, MY NAME IS velqua torfen", "Velqua", "Torfen", 1),
        ("I am Olvi, or McOlv, de Naxfen", "Olvi", "Naxfen", 2),
        ("élan torfen here", "Élan", "Torfen", 3),
        ("ab2cd", "Ab2Cd", "Unknown", 4),
        ("...", "Unknown", "User", 5),
    ]
    introductions_df = spark.createDataFrame(
        [row[:1] for row in expected], "text string"
    )
    assert_same_rows(extract_names(introductions_df, "text"), expected)


def test_final_answer_is_first_valid_of_three_attempts(spark, inputs):
    assert_same_rows(
        interview_final_answers(spark, inputs).select(
            "attempt_id", "answer", "accepted", "attempts"
        ),
        [
            (12, "hello, my name is velqua torfen", True, 3),
            (22, "CEO o", True, 2),
            (31, ATTEMPTS["best_result"][0], True, 1),
            (43, "[No audio detected]", False, 3),
            (51, "[Interview completed]", True, 1),
        ],
    )


def test_export_writes_one_nested_record_per_interview(strained, inputs, tmp_path):
    interview_session_export(strained, inputs, str(tmp_path))
    record = json.loads(
        "".join(path.read_text() for path in tmp_path.glob("sessions/*.json"))
    )
    assert list(record["participant_info"].values()) == [
        "Velqua",
        "Torfen",
        "20240310_023005",
        None,
        "CEO",
    ]
    assert [entry["id"] for entry in record["transcript"]] == list(ATTEMPTS)


def test_summaries_append_questions_needing_clarification(spark, inputs):
    clarifications = "\n\n**Clarifications Needed:**\n- current_role?\n- setback?"
    assert (
        interview_summaries(spark, inputs)
        .first()
        .summary.endswith(f"I doubled the dealer network.{clarifications}")
    )
    echoed_df = interview_summaries(
        spark, inputs, lambda prompt: prompt[:13], "Sum: $transcript"
    )
    assert_same_rows(echoed_df, [(1, f"Sum: Q: name?{clarifications}", 2, None)])
    failed_df = interview_summaries(spark, inputs, lambda prompt: {}["quota"])
    assert_same_rows(failed_df, [(1, None, 2, "KeyError: 'quota'")])


def test_summaries_record_error_when_model_returns_none(spark, inputs):
    summaries_df = interview_summaries(spark, inputs, lambda prompt: None)
    assert_same_rows(
        summaries_df, [(1, None, 2, "TypeError: the reply is NoneType, not text")]
    )


def test_coverage_uses_custom_question_bank(spark, inputs, tmp_path):
    bank = [
        {"id": "setback", "text": "Quel échec ?"},
        {"id": "Name", "text": "Who?", "category": "intro"},
    ]
    (tmp_path / "bank.json").write_text(
        json.dumps(bank, indent=2, ensure_ascii=False), encoding="utf-8"
    )
    assert_same_rows(
        question_coverage(spark, inputs, f"{tmp_path}/bank.json"),
        [
            (1, "setback", "Quel échec ?", None, 1, 1, 0, 1, 1, 100.0),
            (2, "Name", "Who?", "intro", 0, 0, 0, 0, 0, 0.0),
        ],
    )
    with pytest.raises(FileNotFoundError):
        question_coverage(spark, inputs, f"{tmp_path}/absent.json")


def test_pair_and_flatten_round_trip_preserves_turns(strained):
    turns = [
        (1, turn, "user", None if turn == 4 else f"line {turn}") for turn in range(41)
    ]
    df = strained.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    assert_same_rows(
        flatten_pairs(pair_turns(df)),
        [(1, turn + 1, turn, text) for _, turn, _, text in turns],
    )
