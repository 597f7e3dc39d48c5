"""Interview-level outputs: transcripts, statistics, summaries and the session export.

Attempts are first reduced to one answer per question, so the size of each collected array is bounded by the
questionnaire length regardless of the number of attempts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    grouping,
    isnotnull,
    lit,
    lower,
    max_by,
    nullif,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from holdfast.functions.text import fill_template, word_count
from holdfast.operators.prompting import LanguageModel, complete_prompts
from holdfast.plans.interviews.answers import extract_names, interview_final_answers
from holdfast.plans.interviews.vocabulary import (
    CLOSING_QUESTION,
    NAME_QUESTION,
    NO_AUDIO_MARKER,
)
from holdfast.sources.documents import read_json_records
from holdfast.sources.sinks import write_json_records
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs, read_table

SESSION_SCHEMA = """
    interview_id long,
    participant_info struct<first_name: string, last_name: string, timestamp: string, stage: string, role: string>,
    transcript array<struct<id: string, q: string, a: string>>
"""
SUMMARY_PROMPT = (
    "Summarise this interview for a hiring manager in a few sentences.\n\n$transcript"
)

# Heading of the summary section that lists the questions needing clarification.
CLARIFICATIONS_HEADING = "**Clarifications Needed:**"


def _collect_in_question_order(value: Column) -> Column:
    """Aggregate an interview's values into an array sorted by question number."""
    return sort_array(collect_list(struct("question_no", value.alias("value"))))[
        "value"
    ]


def is_unclear() -> Column:
    """Return whether an answer has no audio or at most two words, excluding the closing question."""
    is_silent_or_short = (lower("answer") == NO_AUDIO_MARKER.lower()) | (
        word_count("answer") <= 2
    )
    return is_silent_or_short & (col("question_id") != CLOSING_QUESTION)


def assemble_transcripts(answers: DataFrame) -> DataFrame:
    """Build each interview's transcript of `Q:` and `A:` lines, and list the questions with unclear answers."""
    qa_text = concat(lit("Q: "), "question_text", lit("\nA: "), "answer")
    unclear_question = when(is_unclear(), col("question_text"))
    return (
        answers.groupBy("interview_id")
        .agg(
            array_join(_collect_in_question_order(qa_text), "\n").alias("transcript"),
            array_compact(_collect_in_question_order(unclear_question)).alias(
                "unclear_questions"
            ),
        )
        .withColumn("unclear_count", size("unclear_questions"))
    )


def build_session_records(answers: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build one nested record per interview, taking role, stage and timestamp from its latest attempt of any kind."""
    entry = struct(
        col("question_id").alias("id"),
        col("question_text").alias("q"),
        col("answer").alias("a"),
    )
    is_name_answer = col("accepted") & (col("question_id") == NAME_QUESTION)
    sessions = answers.groupBy("interview_id").agg(
        _collect_in_question_order(entry).alias("transcript"),
        max_by("answer", when(is_name_answer, col("question_no"))).alias(
            "introduction"
        ),
    )
    latest_attempts = attempts.groupBy("interview_id").agg(
        F.max(struct("recorded_at", "attempt_id", "stage", "job_role")).alias("latest")
    )
    # Cast to string: formatting a local timestamp uses the session time zone, which would shift it at a DST change.
    timestamp_text = regexp_replace(
        col("latest.recorded_at").cast("string"), r"\..*", ""
    )
    participant = struct(
        *[
            coalesce(name, lit("Unknown")).alias(name)
            for name in ("first_name", "last_name")
        ],
        translate(timestamp_text, " -:", "_").alias("timestamp"),
        col("latest.stage"),
        col("latest.job_role").alias("role"),
    )
    named_sessions = extract_names(sessions, "introduction").join(
        latest_attempts, "interview_id"
    )
    return named_sessions.select(
        "interview_id", participant.alias("participant_info"), "transcript"
    )


def summarise_by_first_sentences(answers: DataFrame) -> DataFrame:
    """Build an offline baseline summary in `reply` from the first sentence of each answer longer than three words."""
    sentence = when(
        word_count("answer") > 3, split("answer", r"(?<=[.!?])\p{IsWhite_Space}", 2)[0]
    )
    summary = nullif(array_join(_collect_in_question_order(sentence), " "), lit(""))
    return answers.groupBy("interview_id").agg(
        coalesce(summary, lit("No substantial answers.")).alias("reply")
    )


def interview_transcripts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each interview's readable transcript and the questions that need clarification."""
    return assemble_transcripts(interview_final_answers(spark, inputs))


def interview_summaries(
    spark: SparkSession,
    inputs: Inputs,
    model: LanguageModel | None = None,
    template: str = SUMMARY_PROMPT,
    output: str | None = None,
) -> DataFrame:
    """Summarise each `$transcript` with a language model and append the questions that need clarification.

    Without a model, fall back to the answers' first sentences. Model replies are cached in the output directory, so
    no transcript is sent twice. If a call fails, the summary is null and `error` identifies the failure.
    """
    answers = materialize(interview_final_answers(spark, inputs))
    transcripts = assemble_transcripts(answers)
    if model is None:
        replies = transcripts.join(
            summarise_by_first_sentences(answers), "interview_id"
        )
        replies = replies.withColumn("error", lit(None).cast("string"))
    else:
        prompts = transcripts.withColumn(
            "prompt", fill_template(template, {"transcript": "transcript"})
        )
        cache_path = (
            f"{resolve_output_dir(spark, output, 'interviews')}/summary_replies"
        )
        replies = complete_prompts(prompts.drop("transcript"), model, cache_path)
    clarifications = concat_ws(
        "\n- ", lit(f"\n\n{CLARIFICATIONS_HEADING}"), "unclear_questions"
    )
    summary = concat(
        "reply", when(col("unclear_count") > 0, clarifications).otherwise("")
    )
    return replies.select(
        "interview_id", summary.alias("summary"), "unclear_count", "error"
    )


def interview_session_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Export one JSON record per interview, completed or abandoned, then read the export back and return it."""
    path = f"{resolve_output_dir(spark, output, 'interviews')}/sessions"
    attempts = read_table(spark, inputs, "interview_attempts")
    write_json_records(
        build_session_records(interview_final_answers(spark, inputs), attempts), path
    )
    return (
        read_json_records(spark, path, SESSION_SCHEMA)
        .select("interview_id", "participant_info.*", "transcript")
        .withColumnsRenamed({"role": "job_role", "timestamp": "saved_at"})
        .select(
            "interview_id",
            "first_name",
            "last_name",
            "job_role",
            "stage",
            "saved_at",
            "transcript",
        )
    )


def answer_length_feedback(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the words in each recorded answer and label its `length` `short` (< 5), `long` (> 100) or `good`."""
    length = (
        when(col("words") < 5, "short")
        .when(col("words") > 100, "long")
        .otherwise("good")
    )
    return (
        interview_final_answers(spark, inputs)
        .where(
            (col("question_id") != CLOSING_QUESTION)
            & (col("answer") != NO_AUDIO_MARKER)
        )
        .select(
            "interview_id",
            "question_no",
            "category",
            word_count("answer").alias("words"),
        )
        .withColumn("length", length)
    )


def interview_answer_stats(
    spark: SparkSession, inputs: Inputs, expected_questions: int = 9
) -> DataFrame:
    """Aggregate answer lengths per interview and per category within it, with each interview's completion rate."""
    is_interview = col("is_interview")
    counts = {"answers": count("*"), "total_words": F.sum("words")}
    counts |= {
        f"{length}_answers": count_if(col("length") == length)
        for length in ("short", "good", "long")
    }
    mean_words = col("total_words") / col("answers")
    band = (
        when(floor(mean_words) < 30, "brief")
        .when(floor(mean_words) > 80, "long")
        .otherwise("balanced")
    )
    return (
        answer_length_feedback(spark, inputs)
        .groupingSets(
            [["interview_id", "category"], ["interview_id"]], "interview_id", "category"
        )
        .agg(
            (grouping("category") == 1).alias("is_interview"),
            *[agg.alias(name) for name, agg in counts.items()],
        )
        .where(is_interview | isnotnull("category"))
        .select(
            "interview_id",
            when(is_interview, "interview").otherwise("category").alias("level"),
            "category",
            *counts,
            when(is_interview, floor(mean_words))
            .otherwise(mean_words)
            .alias("mean_words"),
            when(is_interview, 100 * col("answers") / expected_questions).alias(
                "completion_pct"
            ),
            when(is_interview, band).alias("band"),
        )
    )
