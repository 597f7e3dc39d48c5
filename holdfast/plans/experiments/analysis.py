"""Analyse experiment subjects to produce a verdict, a nested result record and a text report."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat_ws,
    count_if,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, StructField

from holdfast.functions.arithmetic import finite_or_null, is_true
from holdfast.functions.text import fill_template
from holdfast.operators.significance import (
    balance_tests,
    pooled_t_test,
    mann_whitney_test,
    proportion_test,
    sample_ratio_mismatch_test,
)
from holdfast.plans.experiments.arms import (
    EXPERIMENT_COLUMN,
    arm_profile,
    nest_arm_profiles,
)
from holdfast.session import run_concurrently
from holdfast.sources.sinks import write_json_records, write_text
from holdfast.sources.storage import materialize


@dataclass(frozen=True)
class AnalysisSettings:
    """Experiment analysis configuration. `outcome_type` is `binary`, `continuous` or `ranked`.

    Practical significance requires an absolute lift in rate of `min_lift`, or `min_effect` standard deviations.
    `ratio` is the planned fraction of subjects in the treatment arm.
    """

    outcome: str = "collection_success"
    outcome_type: str = "binary"
    covariates: Sequence[str] = (
        "credit_score",
        "loan_amount",
        "annual_income",
        "age",
        "state",
    )
    alpha: float = 0.05
    min_lift: float = 0.05
    min_effect: float = 0.1
    ratio: float = 0.5


def _test_outcome(subjects: DataFrame, settings: AnalysisSettings) -> DataFrame:
    common_args = (subjects, settings.outcome, [EXPERIMENT_COLUMN], settings.alpha)
    match settings.outcome_type:
        case "binary":
            lift = finite_or_null(100 * (col("relative_risk") - 1))
            return proportion_test(*common_args, settings.min_lift).withColumn(
                "relative_lift", lift
            )
        case "continuous":
            return pooled_t_test(*common_args, settings.min_effect)
        case "ranked":
            # The rank test reports no effect size, so statistical significance alone determines the verdict.
            return mann_whitney_test(*common_args).withColumn(
                "practical", col("significant")
            )
    raise ValueError(
        f"Unknown outcome type {settings.outcome_type!r}; use binary, continuous or ranked"
    )


def nest_results(results: DataFrame, name: str) -> DataFrame:
    """Nest every column except the experiment ID in a struct called `name`."""
    return results.select(
        EXPERIMENT_COLUMN, struct(*results.drop(EXPERIMENT_COLUMN).columns).alias(name)
    )


def analyse_experiments(subjects: DataFrame, settings: AnalysisSettings) -> DataFrame:
    """Return one record per experiment with its `arms`, `test`, `ratio` and `balance` checks, verdict and warnings.

    The arms count as balanced if more than 80% of the covariates are balanced. Warnings never affect the verdict.
    """
    records = nest_results(_test_outcome(subjects, settings), "test").join(
        nest_results(
            sample_ratio_mismatch_test(subjects, [EXPERIMENT_COLUMN], settings.ratio),
            "ratio",
        ),
        EXPERIMENT_COLUMN,
    )
    binary_variables = [settings.outcome] if settings.outcome_type == "binary" else []
    variables = [
        name
        for name in dict.fromkeys([*settings.covariates, settings.outcome])
        if name not in binary_variables
    ]
    records = records.join(
        nest_arm_profiles(arm_profile(subjects, variables, binary_variables)),
        EXPERIMENT_COLUMN,
        "left",
    )
    checks = nest_results(
        balance_tests(subjects, settings.covariates, [EXPERIMENT_COLUMN]), "check"
    )
    balance = checks.groupBy(EXPERIMENT_COLUMN).agg(
        sort_array(collect_list("check")).alias("balance"),
        count_if("check.balanced").alias("balanced_variables"),
    )
    significant = col("test.significant")
    practical = col("test.practical")
    verdict = (
        when(significant & practical, "implement")
        .when(significant, "caution")
        .otherwise("do not implement")
    )
    return records.join(balance, EXPERIMENT_COLUMN, "left").withColumns(
        {
            "outcome": lit(settings.outcome),
            "verdict": verdict,
            "srm_warning": col("ratio.srm_detected"),
            "imbalance_warning": is_true(
                col("balanced_variables") * 5 <= array_size("balance") * 4
            ),
        }
    )


def format_report(records: DataFrame) -> Column:
    """Format each record from `analyse_experiments` as a plain-text report."""

    def format_field(section: str, field: StructField) -> Column:
        value = col(section)[field.name]
        if isinstance(field.dataType, BooleanType):
            value = when(value, "yes").otherwise("no")
        elif isinstance(field.dataType, DoubleType):
            value = when(value.isNotNull(), format_string("%.6g", value))
        return fill_template(
            f"  {field.name.replace('_', ' '):<20}$value",
            {"value": value},
            missing="n/a",
        )

    def format_balance_check(check: Column) -> Column:
        status = (
            when(check.balanced, "alike")
            .when(check.p_value.isNull(), "not testable")
            .otherwise("different")
        )
        return format_string("  %-20s%s", check.covariate, status)

    lines = [
        format_string(
            "Experiment %s on %s\nVerdict: %s", EXPERIMENT_COLUMN, "outcome", "verdict"
        ),
        when(
            col("srm_warning"),
            "Warning: the arms' sizes stray from the plan; check the randomisation.",
        ),
        when(
            col("imbalance_warning"),
            "Warning: the arms were not alike before treatment.",
        ),
    ]
    for section, title in {
        "test": "Outcome",
        "ratio": "Arm sizes",
        "design": "Design",
    }.items():
        if section in records.columns:
            lines += [
                lit(f"\n{title}"),
                *[
                    format_field(section, field)
                    for field in records.schema[section].dataType
                ],
            ]
    lines += [
        lit("\nBalance before treatment"),
        transform("balance", format_balance_check),
        lit(""),
    ]
    return concat_ws("\n", *lines)


def write_analysis(records: DataFrame, output_dir: str) -> DataFrame:
    """Write each experiment's record as JSON and its report as a text file, and return the records."""
    records = materialize(records)
    reports = records.select(EXPERIMENT_COLUMN, format_report(records).alias("report"))
    writes = [
        lambda: write_json_records(records, f"{output_dir}/experiment_results"),
        lambda: write_text(
            reports, f"{output_dir}/experiment_reports", [EXPERIMENT_COLUMN]
        ),
    ]
    run_concurrently(records.sparkSession, writes)
    return records
