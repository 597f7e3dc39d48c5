"""Streaming retrieval and reranking of candidate profiles for hiring searches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnotnull, isnull, lit

from holdfast.functions.text import strip_to_null
from holdfast.operators.embedding import Embedder
from holdfast.operators.prompting import LanguageModel
from holdfast.operators.ranking import top_k_per_group
from holdfast.plans.matching.profiles import ProfileIndex, build_index
from holdfast.plans.matching.replies import SHORTLIST_FIELDS
from holdfast.plans.matching.search import MATCH_PROMPT, judge_pairs
from holdfast.sources.period_tables import Change, PeriodStore
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs
from holdfast.streaming.upserts import (
    AVAILABLE_NOW,
    Pace,
    read_current_rows,
    run_foreach_batch,
    stream_table,
)

_RESULT_SCHEMA = (
    "search_id long, query_text string, rank int, profile_id long, match_score long, candidate_name string, "
    "current_title string, current_company string, reasoning string"
)


def serve_searches(
    index: ProfileIndex,
    searches_df: DataFrame,
    output_dir: str,
    model: LanguageModel | None = None,
    template: str = MATCH_PROMPT,
    trigger_config: Pace = AVAILABLE_NOW,
    num_candidates: int = 20,
    top_k: int = 5,
) -> DataFrame:
    """Rerank the `num_candidates` nearest profiles and store the `top_k` for each streamed `search_id` and `query_text`.

    Profile embeddings are reused, searches that already have a shortlist are skipped, and query texts are deduplicated
    within each micro-batch. New shortlists are appended to the partition for the date they were served. Failed model calls
    and invalid responses are written to `problems` under `output_dir`.
    """
    store = PeriodStore(searches_df.sparkSession, output_dir)
    shortlists_table = store.table("table", ["search_id", "query_text"], "served_on")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = materialize(
            batch_df.distinct().withColumn("served_on", lit(date.today().isoformat()))
        )
        if not store.is_empty:
            pending_df = materialize(
                shortlists_table.by_key(
                    pending_df,
                    shortlists_table.near(pending_df, in_any_period=True),
                    "left_anti",
                )
            )
        if pending_df.isEmpty():
            return
        candidates_df = index.retrieve(
            pending_df.select("query_text").distinct(), num_candidates
        )
        scored_df = materialize(
            judge_pairs(candidates_df, index.profiles, output_dir, model, template)
        )
        errors_df = scored_df.select("query_text", "profile_id", "problem").where(
            isnotnull("problem")
        )
        write_parquet(errors_df, f"{output_dir}/problems/batch={batch_id}")
        valid_df = scored_df.where(isnull("problem"))
        top_matches_df = top_k_per_group(
            valid_df, ["query_text"], [desc("match_score"), "profile_id"], top_k
        )
        results_df = pending_df.join(top_matches_df, "query_text").select(
            *pending_df.columns, "rank", "profile_id", *SHORTLIST_FIELDS
        )
        store.commit(Change(shortlists_table, materialize(results_df), is_append=True))

    stripped_df = searches_df.select(
        "search_id", strip_to_null("query_text").alias("query_text")
    )
    run_foreach_batch(stripped_df.dropna(), output_dir, process_batch, trigger_config)
    return read_current_rows(shortlists_table, _RESULT_SCHEMA)


def hiring_search_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model: LanguageModel | None = None,
    template: str = MATCH_PROMPT,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Serve the stream of logged hiring searches from the index in `output`, building the index if it does not exist."""
    index_dir = resolve_output_dir(spark, output, "profiles")
    if not ProfileIndex.is_stored(spark, index_dir):
        build_index(spark, inputs, index_dir, embedder)
    index = ProfileIndex.load(spark, index_dir, embedder)
    searches_df = stream_table(spark, inputs, "scorer_replies", pace)
    return serve_searches(
        index, searches_df, f"{index_dir}/searches", model, template, pace
    )
