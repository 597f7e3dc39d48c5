"""Baseline lapse models and feature rankings that use only the snapshots and their binary target."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from holdfast.functions.arithmetic import decode, flag
from holdfast.functions.draws import split_out_of_time, split_random
from holdfast.models.classifier import evaluate_and_save
from holdfast.models.contributions import feature_contributions
from holdfast.models.preparation import Preparation
from holdfast.models.training import MAX_TREE_DEPTH, BoostSettings, TrainingSet
from holdfast.operators.neighbour_information import knn_mutual_information
from holdfast.operators.ranking import top_k_overall
from holdfast.operators.relevance import mutual_information, target_correlations
from holdfast.operators.reshape import with_formulas
from holdfast.operators.sequences import OrderedGroups
from holdfast.plans.lapse.cases import label_cases, filter_loss_events, read_cases
from holdfast.plans.lapse.features import VALUE_FEATURES, change_features
from holdfast.plans.lapse.modelling import BOOST_SETTINGS, SEED, build_training_set
from holdfast.plans.lapse.panel import read_snapshots
from holdfast.plans.lapse.statuses import find_hot_policies
from holdfast.session import run_concurrently
from holdfast.sources.schemas import POLICY_AGES, POLICY_AMOUNTS
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs, read_table

CASE_KEY = ["snapshot_id"]
BACKTEST_START = date(2022, 6, 1)
SNAPSHOT_NUMERIC_COLUMNS = [*POLICY_AGES, *POLICY_AMOUNTS]
# Snapshots alone are weak predictors of lapse, and small leaves would overfit to individual policies.
BACKTEST_SETTINGS = replace(BOOST_SETTINGS, max_depth=4, min_leaf_rows=200)
# Disable row subsampling: contributions weight each branch by its training row count, so every tree needs all rows.
EXPLAINER_SETTINGS = replace(BOOST_SETTINGS, row_share=1.0)

_CORE_AMOUNTS = [
    "base_face_amt",
    "mpt_tot_act_val",
    "tot_loan_prncpl",
    "modal_prem_bld",
    "accum_actual_prem_paid",
]
_BACKTEST_CATEGORIES = ["prem_mode", "prod_grp", "smoking_habit"]


def lapse_out_of_time_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    test_from: date = BACKTEST_START,
) -> DataFrame:
    """Backtest gradient-boosted trees: train on the months before `test_from` and score all cases.

    Each case's features use only its policy's snapshots up to the case date, which prevents leakage from later months.
    """
    output_dir = resolve_output_dir(spark, output, "backtest")
    changes = change_features()
    numeric_columns = [*SNAPSHOT_NUMERIC_COLUMNS, *VALUE_FEATURES, *changes]
    is_test = col("val_dt") >= lit(test_from)
    loaders = [
        lambda: read_snapshots(spark, inputs),
        # Materialize so Spark knows whether the events are small enough to broadcast instead of shuffling snapshots.
        lambda: materialize(
            filter_loss_events(read_table(spark, inputs, "policy_events"))
        ),
        lambda: find_hot_policies(spark, inputs),
    ]
    snapshots, loss_events, hot_policies = run_concurrently(spark, loaders)
    history = OrderedGroups.of(
        label_cases(snapshots, loss_events),
        ["policy_id"],
        ["val_dt", *CASE_KEY],
        hot_policies,
    )
    # The value features are cheaper to recompute than to materialize.
    stored_columns = [
        *CASE_KEY,
        "target",
        "val_dt",
        "issue_dt",
        *SNAPSHOT_NUMERIC_COLUMNS,
        *changes,
        *_BACKTEST_CATEGORIES,
    ]
    cases = (
        with_formulas(
            materialize(history.look_back(**changes).rows.select(stored_columns)),
            VALUE_FEATURES,
        )
        .withColumns(
            {"is_test": is_test, "split": split_out_of_time(CASE_KEY, is_test, SEED)}
        )
        .select(
            *CASE_KEY,
            "target",
            "is_test",
            "split",
            *numeric_columns,
            *_BACKTEST_CATEGORIES,
        )
    )
    classifier = build_training_set(
        cases, CASE_KEY, numeric_columns, _BACKTEST_CATEGORIES
    ).fit_boosted(BACKTEST_SETTINGS)
    scores = materialize(
        classifier.score(cases, CASE_KEY).drop(*classifier.preparation.names)
    )
    write_parquet(scores.where("is_test"), f"{output_dir}/test_scores")
    evaluate_and_save(classifier, scores, f"{output_dir}/backtest_model")
    return scores


def lapse_logistic_model(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Fit, evaluate and save the class-balanced logistic baseline, and score every case."""
    numeric_columns = [*POLICY_AGES, *_CORE_AMOUNTS, "pays_monthly"]
    derived_columns = {
        "pays_monthly": flag(col("prem_mode") == "M"),
        "split": split_random(CASE_KEY, {"train": 75, "test": 25}, SEED),
    }
    cases = materialize(
        read_cases(spark, inputs)
        .withColumns(derived_columns)
        .select(*CASE_KEY, "target", "split", *numeric_columns)
    )
    classifier = build_training_set(cases, CASE_KEY, numeric_columns).fit_logistic()
    scores = materialize(classifier.score(cases, CASE_KEY).drop(*numeric_columns))
    evaluate_and_save(
        classifier,
        scores,
        f"{resolve_output_dir(spark, output, 'logistic')}/logistic_model",
    )
    return scores


def lapse_score_contributions(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    test_from: date = BACKTEST_START,
    settings: BoostSettings = EXPLAINER_SETTINGS,
) -> DataFrame:
    """Fit boosted trees on the months before `test_from` and compute feature contributions for each test case."""
    output_dir = resolve_output_dir(spark, output, "contributions")
    preprocessor = Preparation.zero_filled(["attained_age", *_CORE_AMOUNTS])
    split = (
        when(col("val_dt") < lit(test_from), "train").otherwise("test").alias("split")
    )
    cases = materialize(
        read_cases(spark, inputs).select(
            *CASE_KEY, "target", split, *preprocessor.names
        )
    )
    classifier = TrainingSet.of(cases, CASE_KEY, preprocessor).fit_boosted(settings)
    test_cases = cases.where(col("split") == "test").drop("split")
    write_parquet(
        preprocessor.inputs(test_cases, CASE_KEY), f"{output_dir}/model_inputs"
    )
    return write_parquet(
        feature_contributions(classifier, test_cases, CASE_KEY),
        f"{output_dir}/contributions",
    )


def lapse_mutual_information(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mutual information between each numeric snapshot column and the lapse target."""
    return mutual_information(
        read_cases(spark, inputs), SNAPSHOT_NUMERIC_COLUMNS, "target"
    )


def lapse_neighbor_information(
    spark: SparkSession, inputs: Inputs, neighbours: int = 3
) -> DataFrame:
    """Estimate each numeric snapshot column's mutual information with the target using k-NN instead of binning."""
    cases = materialize(
        read_cases(spark, inputs).select("target", *SNAPSHOT_NUMERIC_COLUMNS)
    )
    return knn_mutual_information(cases, SNAPSHOT_NUMERIC_COLUMNS, "target", neighbours)


def lapse_feature_ranking(
    spark: SparkSession,
    inputs: Inputs,
    min_present: float = 0.7,
    max_depth: int = MAX_TREE_DEPTH,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Rank snapshot columns by the mean of random forest importance, mutual information and correlation.

    Only columns with a fill rate above `min_present` are ranked. The forest's fully grown trees are fitted on all
    cases, unless `max_training_rows` is given.
    """
    cases = materialize(
        read_cases(spark, inputs).select(*CASE_KEY, "target", *SNAPSHOT_NUMERIC_COLUMNS)
    )
    correlation_df = target_correlations(
        cases, SNAPSHOT_NUMERIC_COLUMNS, "target"
    ).where(col("present") > min_present)
    correlations = dict(correlation_df.select("feature", "correlation").collect())
    selected_columns = [
        name for name in SNAPSHOT_NUMERIC_COLUMNS if name in correlations
    ]

    def compute_importances() -> dict[str, float]:
        train_df = cases.withColumn("split", lit("train"))
        training_set = TrainingSet.of(
            train_df,
            CASE_KEY,
            Preparation.zero_filled(selected_columns),
            max_training_rows,
        )
        return training_set.forest_importances(max_depth=max_depth)

    mutual_info_df, importances = run_concurrently(
        spark,
        [
            lambda: mutual_information(cases, SNAPSHOT_NUMERIC_COLUMNS, "target"),
            compute_importances if selected_columns else dict,
        ],
    )
    features = mutual_info_df.where(col("feature").isin(selected_columns)).select(
        "feature",
        decode("feature", importances).cast("double").alias("rf_importance"),
        "mutual_info",
        decode("feature", correlations).cast("double").alias("correlation"),
    )
    composite = (col("rf_importance") + col("mutual_info") + col("correlation")) / 3
    ranked = top_k_overall(
        features.withColumn("composite", composite),
        "composite",
        "feature",
        len(selected_columns),
    )
    return ranked.select(*features.columns, "composite", "rank")
