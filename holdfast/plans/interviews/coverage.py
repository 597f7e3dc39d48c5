"""Coverage metrics for each question in the question bank, across all interviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, try_divide

from holdfast.plans.interviews.answers import interview_final_answers
from holdfast.plans.interviews.sessions import is_unclear
from holdfast.sources.documents import read_json_array
from holdfast.sources.tables import Inputs, read_table


def read_question_bank(spark: SparkSession, path: str) -> DataFrame:
    """Read questions from a JSON array of `id`, `text` and optional `category`, with their 1-based `position`."""
    entries = read_json_array(spark, path, "id string, text string, category string")
    return entries.withColumnsRenamed({"id": "question_id", "text": "question_text"})


def question_coverage(spark: SparkSession, inputs: Inputs, bank_path: str) -> DataFrame:
    """Count the interviews that reached each question in the bank, and its accepted, retried and unclear answers."""
    questions = read_question_bank(spark, bank_path)
    counts = {
        "answers": count("*"),
        "interviews": count_distinct("interview_id"),
        "accepted": count_if("accepted"),
        "retried": count_if(col("attempts") > 1),
        "unclear": count_if(is_unclear()),
    }
    answers = interview_final_answers(spark, inputs).groupBy("question_id")
    coverage = questions.join(
        answers.agg(*[expr.alias(name) for name, expr in counts.items()]),
        "question_id",
        "left",
    )
    total_interviews = (
        read_table(spark, inputs, "interview_attempts")
        .select("interview_id")
        .distinct()
        .count()
    )
    reached_pct = try_divide(100 * col("interviews"), lit(total_interviews)).alias(
        "reached_pct"
    )
    return coverage.fillna(0, list(counts)).select(
        *questions.columns, *counts, reached_pct
    )
