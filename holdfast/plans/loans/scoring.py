"""Batch scoring of a new loan feed with a saved feature pipeline and model."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, size

from holdfast.plans.loans.collections_job import collection_success_scores
from holdfast.plans.loans.config import DEFAULT_CONFIG, CollectionsConfig, Source
from holdfast.plans.loans.consolidation import read_loans
from holdfast.plans.loans.modelling import CollectionModel
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import materialize, resolve_output_dir, working_scope
from holdfast.sources.tables import Inputs

log = logging.getLogger(__name__)


def score_loan_feed(
    spark: SparkSession,
    inputs: Inputs,
    model: str,
    output: str | None = None,
    config: CollectionsConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Score the configured sources with the model that a collections job saved in the directory `model`.

    Nothing is fitted, and the feed needs no outcome column. Missing columns are filled with null. A loan with an unseen
    category is flagged as `rejected` and not scored; the `rejected_loans` output records the column and value.
    """
    saved_model = CollectionModel.load(spark, model)
    key = config.key
    output_dir = resolve_output_dir(spark, output, "loan-scores")
    with working_scope(spark):
        feed = read_loans(spark, inputs, config)
        missing_cols = {
            name: dtype
            for name, dtype in saved_model.features.columns.items()
            if name not in feed.columns
        }
        feed = feed.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in missing_cols.items()}
        ).drop(config.outcome)
        feed = feed.withColumn("unseen", saved_model.features.codes.unseen())
        loans = materialize(feed.withColumn("rejected", size("unseen") > 0))
        if unseen_count := write_parquet(
            loans.select(*key, inline("unseen")), f"{output_dir}/rejected_loans"
        ).count():
            log.warning(
                "%d values have no code; their loans are listed in %s/rejected_loans",
                unseen_count,
                output_dir,
            )

        scored = saved_model.score(loans.where("NOT rejected"), key)
        result = saved_model.features.scaler.transform(
            scored.unionByName(loans.where("rejected"), allowMissingColumns=True)
        )
        extra_cols = [
            name
            for name in (config.consolidation.order, "amount_due")
            if name in result.columns
        ]
        scaled_cols = [f"{name}_scaled" for name in saved_model.features.scaler.offsets]
        return write_parquet(
            result.select(
                *key, *extra_cols, *scaled_cols, "rejected", "prob", "predict"
            ),
            f"{output_dir}/feed_scores",
        )


def new_loan_scoring(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    config: CollectionsConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit and save the collection model on all sources but the last, then score the last as a new feed."""
    *training_sources, scoring_source = config.consolidation.sources
    output_dir = resolve_output_dir(spark, output, "collections")
    collection_success_scores(
        spark, inputs, output_dir, _replace_sources(config, *training_sources)
    )
    return score_loan_feed(
        spark, inputs, output_dir, output_dir, _replace_sources(config, scoring_source)
    )


def _replace_sources(config: CollectionsConfig, *sources: Source) -> CollectionsConfig:
    return replace(config, consolidation=replace(config.consolidation, sources=sources))
