"""Candidate retrieval, scoring and reranking for hiring searches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    desc,
    format_string,
    isnull,
    lit,
    nullif,
    regexp_extract,
    size,
    sort_array,
    when,
    zeroifnull,
)

from holdfast.functions.arithmetic import integer_divide
from holdfast.functions.text import fill_template, strip, words
from holdfast.operators.embedding import Embedder
from holdfast.operators.joins import left_join
from holdfast.operators.prompting import LanguageModel, complete_prompts
from holdfast.operators.ranking import top_k_per_group
from holdfast.plans.matching.profiles import ProfileIndex, build_index, flatten_profiles
from holdfast.plans.matching.replies import (
    REPLY_FIELDS,
    TEXT_FIELD_DEFAULTS,
    parse_replies,
    reply_key,
)
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs, read_table

# Maps the query text and profile text columns to a score. Can be any Spark expression or pandas UDF.
Scorer = Callable[[Column, Column], Column]

MATCH_PROMPT = (
    "Judge how well the executive in the profile fits the search. Answer with one JSON object and nothing else. "
    f"Its keys are {', '.join(map(reply_key, REPLY_FIELDS))}. MatchScore is a whole number from 0 to 100; "
    "all other values are short texts.\n<search>\n$search\n</search>\n<profile>\n$profile\n</profile>"
)


def word_coverage(search: Column, profile: Column) -> Column:
    """Return the percentage of distinct query terms that appear in the profile, rounded down."""
    query_terms = array_distinct(words(search))
    return integer_divide(
        100 * size(array_intersect(query_terms, words(profile))), size(query_terms)
    ).cast("int")


def score_keyword_overlap(search: Column, profile: Column) -> dict[str, Column]:
    """Build the reply fields from keyword overlap, as an offline baseline in place of a language model."""
    shared_terms = array_join(
        sort_array(array_intersect(words(search), words(profile))), ", "
    )
    profile_fields = {
        name: regexp_extract(
            profile, f"(?dm)^{name.replace('_', ' ').title()}: (.*)", 1
        )
        for name in ("candidate_name", "current_title", "current_company")
    }
    score_fields = {
        "match_score": zeroifnull(word_coverage(search, profile)).cast("long"),
        "reasoning": format_string(
            "Words in common: %s.", coalesce(nullif(shared_terms, lit("")), lit("none"))
        ),
    }
    return (
        {name: lit(default) for name, default in TEXT_FIELD_DEFAULTS.items()}
        | profile_fields
        | score_fields
    )


def read_searches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the log of profile impressions, trimming query text and dropping queries with no letter or digit."""
    impressions = read_table(spark, inputs, "scorer_replies").where(
        col("query_text").rlike(r"[\p{L}\p{N}]")
    )
    return impressions.select(strip("query_text").alias("query_text"), "profile_id")


def _join_profile_text(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    texts = profiles.select("profile_id", "flat_text")
    return left_join(materialize(pairs), texts, ["profile_id"], ["query_text"])


def search_index(
    index: ProfileIndex,
    searches: DataFrame,
    scorer: Scorer = word_coverage,
    num_candidates: int = 20,
    top: int = 5,
) -> DataFrame:
    """Retrieve the `num_candidates` nearest profiles per distinct `query_text`, and keep the `top` highest-scoring."""
    pairs = _join_profile_text(index.retrieve(searches, num_candidates), index.profiles)
    scored = pairs.withColumn(
        "match_score", scorer(col("query_text"), col("flat_text"))
    )
    ranked = top_k_per_group(
        scored, ["query_text"], [desc("match_score"), "profile_id"], top
    )
    return ranked.select("query_text", "rank", "profile_id", "match_score")


def candidate_search(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    embedder: Embedder | None = None,
    scorer: Scorer = word_coverage,
) -> DataFrame:
    """Build and save the profile index, then return the top five candidates for every logged search."""
    searches = read_searches(spark, inputs).select("query_text").distinct()
    return search_index(build_index(spark, inputs, output, embedder), searches, scorer)


def judge_pairs(
    pairs: DataFrame,
    profiles: DataFrame,
    cache_dir: str,
    model: LanguageModel | None = None,
    template: str = MATCH_PROMPT,
) -> DataFrame:
    """Score each distinct (`query_text`, `profile_id`) pair. The template's placeholders are `$search` and `$profile`.

    Without a model, the keyword baseline is used. Model replies are cached in `cache_dir`, so no pair is sent twice.
    If the profile is missing, the call fails or the reply is invalid, the row is kept with the reason in `problem`.
    """
    pairs = _join_profile_text(pairs, profiles)
    pairs = pairs.withColumn(
        "no_profile", when(isnull("flat_text"), "missing or unreadable profile")
    )
    if model is None:
        baseline_fields = score_keyword_overlap(col("query_text"), col("flat_text"))
        scored = pairs.withColumns(baseline_fields | {"problem": col("no_profile")})
    else:
        prompt = fill_template(
            template, {"search": "query_text", "profile": "flat_text"}
        )
        prompts = pairs.withColumn("prompt", when(isnull("no_profile"), prompt)).drop(
            "flat_text"
        )
        replies = complete_prompts(prompts, model, f"{cache_dir}/judge_replies")
        scored = parse_replies(replies).withColumn(
            "problem", coalesce("no_profile", "error", "problem")
        )
    fields = [when(isnull("problem"), col(name)).alias(name) for name in REPLY_FIELDS]
    return scored.select("query_text", "profile_id", *fields, "problem")


def model_judged_matches(
    spark: SparkSession,
    inputs: Inputs,
    model: LanguageModel | None = None,
    template: str = MATCH_PROMPT,
    output: str | None = None,
) -> DataFrame:
    """Score every logged search-profile pair with a language model, deduplicating repeated impressions."""
    profiles = flatten_profiles(read_table(spark, inputs, "candidate_profiles"))
    pairs = read_searches(spark, inputs).distinct()
    return judge_pairs(
        pairs, profiles, resolve_output_dir(spark, output, "profiles"), model, template
    )
