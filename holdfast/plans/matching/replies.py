"""Parse raw scorer replies (JSON that is often code-fenced and sometimes malformed) into typed rows and shortlists."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    max_by,
    regexp_replace,
    struct,
    when,
)

from holdfast.functions.arithmetic import flag
from holdfast.functions.json_fields import extract_json_fields
from holdfast.functions.parsing import parse_integer
from holdfast.functions.text import strip
from holdfast.operators.ranking import top_k_per_group
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs, read_deduplicated, read_table

log = logging.getLogger(__name__)

# Text fields of a reply, with the default used when the field is missing.
TEXT_FIELD_DEFAULTS = {
    "candidate_name": "Unknown",
    "current_title": "Unknown",
    "current_company": "Unknown",
    "industry_experience": "",
    "leadership_experience": "",
    "track_record_of_success": "",
    "private_equity_experience": "",
    "functional_expertise": "",
    "company_size_experience": "",
    "tenure_stability": "",
    "reasoning": "",
}
REPLY_FIELDS = [*list(TEXT_FIELD_DEFAULTS)[:-1], "match_score", "reasoning"]
SHORTLIST_FIELDS = [
    "match_score",
    "candidate_name",
    "current_title",
    "current_company",
    "reasoning",
]


def reply_key(field: str) -> str:
    """Convert a field name to its PascalCase JSON key, e.g. `candidate_name` to `CandidateName`."""
    return field.title().replace("_", "")


def _parse_match_score(score: Column) -> Column:
    number = score.text.try_cast("double")
    return (
        when(score.isNull(), 0)
        .when(score.kind == "boolean", flag(score.text == "true"))
        .when(score.kind.isin("integer", "string"), parse_integer(score.text))
        .when((score.kind == "real") & (number < float(2**63)), number.try_cast("long"))
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each `reply` into typed columns, and set `problem` for invalid replies.

    A missing score defaults to 0 and a fractional score is truncated toward zero. A reply is invalid if its score is
    non-numeric text, a quoted decimal or an explicit null, or if it is not a single, optionally fenced JSON object.
    """
    json_text = strip(regexp_replace(strip("reply"), r"\A```(?i:json)|```\z", ""))
    fields = col("_fields")
    text_cols = {
        name: when(fields[name].isNull(), default).otherwise(fields[name].text)
        for name, default in TEXT_FIELD_DEFAULTS.items()
    }
    parse_error = when(fields.isNull(), "not a JSON object").when(
        isnull("match_score"), "unusable score"
    )
    return (
        replies.withColumn(
            "_fields",
            extract_json_fields(
                json_text, {name: [reply_key(name)] for name in REPLY_FIELDS}
            ),
        )
        .withColumns(
            text_cols | {"match_score": _parse_match_score(fields["match_score"])}
        )
        .select(*replies.columns, *REPLY_FIELDS, parse_error.alias("problem"))
    )


def scorer_reply_parsing(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Return valid replies as typed rows, and write invalid ones with their `problem` to the output directory."""
    id_cols = ["reply_id", "search_id", "profile_id"]
    replies = parse_replies(
        read_deduplicated(spark, inputs, "scorer_replies").select(*id_cols, "reply")
    )
    replies = materialize(
        replies.withColumn("reply", when(isnotnull("problem"), col("reply")))
    )
    path = f"{resolve_output_dir(spark, output, 'replies')}/unusable_replies"
    if invalid_count := write_parquet(
        replies.where(isnotnull("problem")).select(*id_cols, "problem", "reply"), path
    ).count():
        log.warning(
            "%d replies are unusable; they are listed in %s", invalid_count, path
        )
    return replies.where(isnull("problem")).select(*id_cols, *REPLY_FIELDS)


def match_rerank_top5(spark: SparkSession, inputs: Inputs, top: int = 5) -> DataFrame:
    """Return the highest-scoring candidates per search, deduplicating retries to the latest valid reply."""
    valid_replies = parse_replies(read_table(spark, inputs, "scorer_replies")).where(
        isnull("problem")
    )
    latest = (
        valid_replies.groupBy("search_id", "profile_id")
        .agg(max_by(struct("reply_id", *SHORTLIST_FIELDS), "reply_id").alias("latest"))
        .select("search_id", "profile_id", "latest.*")
    )
    ranked = top_k_per_group(
        latest, ["search_id"], [desc("match_score"), "profile_id"], top
    )
    return ranked.select(
        "search_id", "rank", "profile_id", "reply_id", *SHORTLIST_FIELDS
    )
