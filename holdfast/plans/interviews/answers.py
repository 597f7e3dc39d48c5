"""Correct and validate answer attempts, and select the final answer to each question."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from holdfast.functions.arithmetic import is_true
from holdfast.functions.text import (
    WORD_CHARACTER,
    contains_any,
    normalize_text,
    rewrite_phrases,
    strip,
    title_case,
)
from holdfast.plans.interviews.vocabulary import (
    CLOSING_PHRASES,
    CLOSING_QUESTION,
    COMPLETED_MARKER,
    NAME_QUESTION,
    NO_AUDIO_MARKER,
    PROMPT_ECHOES,
    SENIOR_TITLES,
    TERM_CORRECTIONS,
    TITLE_VARIANTS,
)
from holdfast.sources.tables import Inputs, read_deduplicated, read_table

_ATTEMPT_IDS = ["attempt_id", "interview_id"]


def _is_role_question() -> Column:
    return lower("question_id").contains("role")


def correct_terms(attempts: DataFrame) -> DataFrame:
    """Add `corrected`: the trimmed answer with mistranscribed job titles and business terms fixed."""
    return attempts.withColumn(
        "corrected", rewrite_phrases(strip("answer_text"), TERM_CORRECTIONS)
    )


def validate_answers(attempts: DataFrame) -> DataFrame:
    """Add `is_valid` and `reason` to corrected attempts. Roles and names can be very short, so have a lower minimum length."""
    text = lower("corrected")
    min_length = (
        when(_is_role_question(), 1)
        .when(lower("question_id") == NAME_QUESTION, 2)
        .otherwise(3)
    )
    reason = (
        when(text.isNull(), "no_audio")
        .when(text == "", "empty")
        .when(contains_any(text, PROMPT_ECHOES), "prompt_echo")
        .when(contains_any(text, CLOSING_PHRASES), "closing_phrase")
        .when(length(text) < min_length, "too_short")
        .otherwise("ok")
    )
    return attempts.withColumn("reason", reason).withColumn(
        "is_valid", col("reason") == "ok"
    )


def choose_answers(attempts: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Select the first valid attempt per interview and question, marked `accepted`, or else the last attempt.

    Duplicates do not affect the selection, so the text is shuffled only once and only IDs are deduplicated for counting.
    """
    question_key = ["interview_id", "question_no"]
    eligible_attempts = attempts.where(col("attempt_no") <= max_attempts)
    is_closing = col("question_id") == CLOSING_QUESTION
    sort_key = struct("attempt_no", "attempt_id")
    answer = when(is_closing, COMPLETED_MARKER).otherwise(
        coalesce("corrected", lit(NO_AUDIO_MARKER))
    )
    attempt = struct(
        "attempt_id", "question_id", "category", "question_text", "answer", "accepted"
    )
    first_accepted = min_by(attempt, when(col("accepted"), sort_key))
    return (
        validate_answers(correct_terms(eligible_attempts))
        .withColumns({"answer": answer, "accepted": col("is_valid") | is_closing})
        .groupBy(question_key)
        .agg(coalesce(first_accepted, max_by(attempt, sort_key)).alias("chosen"))
        .join(
            eligible_attempts.groupBy(question_key).agg(
                count_distinct("attempt_id").alias("attempts")
            ),
            question_key,
        )
        .select(*question_key, "chosen.*", "attempts")
    )


def extract_names(df: DataFrame, text_column: str) -> DataFrame:
    """Add `first_name` and `last_name` parsed from an introduction, and the number of the `rule` that matched.

    The rules, in order: two words after "my name is"; the first two capitalised words; the first two words;
    a single word; a placeholder name if there are no words.
    """
    intro_pattern = (
        r"(?i:my name is)\p{IsWhite_Space}+([A-Za-z]+)\p{IsWhite_Space}+([A-Za-z]+)"
    )
    capitalised_words = regexp_extract_all(
        text_column, lit(f"(?<!{WORD_CHARACTER})[A-Z][a-z]+(?!{WORD_CHARACTER})"), 0
    )
    words = regexp_extract_all(text_column, lit(f"{WORD_CHARACTER}+"), 0)

    def build_name(rule: int, first: Column, last: Column) -> Column:
        return struct(first.alias("first"), last.alias("last"), lit(rule).alias("rule"))

    name = (
        when(
            col(text_column).rlike(intro_pattern),
            build_name(
                1, *[regexp_extract(text_column, intro_pattern, i) for i in (1, 2)]
            ),
        )
        .when(
            array_size(capitalised_words) > 1,
            build_name(2, capitalised_words[0], capitalised_words[1]),
        )
        .when(array_size(words) > 1, build_name(3, words[0], words[1]))
        .when(array_size(words) == 1, build_name(4, words[0], lit("Unknown")))
        .when(isnotnull(text_column), build_name(5, lit("Unknown"), lit("User")))
    )
    name_columns = [
        title_case(f"_name.{part}").alias(f"{part}_name") for part in ("first", "last")
    ]
    return df.withColumn("_name", name).select(*df.columns, *name_columns, "_name.rule")


def _read_attempts(
    spark: SparkSession, inputs: Inputs, condition: Column | None = None
) -> DataFrame:
    return read_deduplicated(spark, inputs, "interview_attempts", condition)


def answer_text_normalization(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Normalize the Unicode form, quotes and dashes of each answer, and flag whether it `changed`."""
    return (
        _read_attempts(spark, inputs)
        .withColumn("normalized", normalize_text("answer_text"))
        .select(
            "attempt_id",
            "normalized",
            is_true(col("normalized") != col("answer_text")).alias("changed"),
        )
    )


def answer_term_correction(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Correct mistranscribed job titles and business terms in each attempt's answer."""
    return correct_terms(_read_attempts(spark, inputs)).select(
        *_ATTEMPT_IDS, "corrected"
    )


def answer_validation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each answer's validity and the reason for it. Skips the closing message, which expects no answer."""
    attempts = _read_attempts(spark, inputs, col("question_id") != CLOSING_QUESTION)
    return validate_answers(correct_terms(attempts)).select(
        *_ATTEMPT_IDS, "question_id", "reason", "is_valid"
    )


def interview_final_answers(
    spark: SparkSession, inputs: Inputs, max_attempts: int = 3
) -> DataFrame:
    """Return the final answer to each question of each interview."""
    return choose_answers(read_table(spark, inputs, "interview_attempts"), max_attempts)


def candidate_name_extraction(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract a first and last name from each spoken introduction."""
    introductions = _read_attempts(
        spark, inputs, (col("question_id") == NAME_QUESTION) & isnotnull("answer_text")
    )
    names = extract_names(correct_terms(introductions), "corrected")
    return names.select(*_ATTEMPT_IDS, "first_name", "last_name", "rule")


def role_mention_flags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag answers to role questions that likely mention a senior title, including mistranscribed variants."""
    text = lower("corrected")
    flags = {
        "has_title": contains_any(text, SENIOR_TITLES),
        "has_variant": contains_any(text, TITLE_VARIANTS),
    }
    return (
        correct_terms(_read_attempts(spark, inputs, _is_role_question()))
        .withColumns(flags)
        .select(
            *_ATTEMPT_IDS,
            *flags,
            (col("has_title") | col("has_variant")).alias("likely_executive"),
        )
    )
