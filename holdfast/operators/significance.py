"""Statistical tests between a treatment and a control arm, for any number of experiments at once.

Each test takes one row per subject, with the arm in `test_group`, and returns one row per `by` group.
Subjects in other arms and null outcomes are excluded. The statistic is null when the test is undefined.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    min_by,
    sqrt,
    try_divide,
    when,
)

from holdfast.functions.arithmetic import is_true, variance, integer_divide
from holdfast.functions.distributions import (
    chi_square_sf,
    normal_cdf,
    t_pdf,
    t_two_sided_p_value,
)
from holdfast.operators.quantiles import (
    HALF,
    with_cumulative_counts,
    quantile,
    value_counts,
)
from holdfast.operators.reshape import melt, numeric_columns, union_by_name
from holdfast.operators.sampling import CONTROL, TREATMENT

ARM_COLUMN = "test_group"
ARMS = (TREATMENT, CONTROL)
_NEWTON_STEPS = 5


def filter_to_arms(subjects: DataFrame) -> DataFrame:
    """Keep only the subjects in the treatment or control arm."""
    return subjects.where(col(ARM_COLUMN).isin(*ARMS))


def _value_for_arm(arm: str, column: str) -> Column:
    return when(col(ARM_COLUMN) == arm, col(column))


def _pooled_t_statistics(
    subjects: DataFrame, outcome: str, by: Sequence[str]
) -> DataFrame:
    agg_fns = {"n": F.count, "mean": avg, "variance": variance}
    moments = [
        fn(_value_for_arm(arm, outcome)).alias(f"{arm}_{name}")
        for name, fn in agg_fns.items()
        for arm in ARMS
    ]
    n1, n0 = col("treatment_n"), col("control_n")
    sum_of_squares = (n1 - 1) * col("treatment_variance") + (n0 - 1) * col(
        "control_variance"
    )
    return (
        filter_to_arms(subjects)
        .groupBy(*by)
        .agg(*moments)
        .withColumn("mean_difference", col("treatment_mean") - col("control_mean"))
        .withColumn("freedom", when(sum_of_squares > 0, n1 + n0 - 2))
        .withColumn("deviation", sqrt(try_divide(sum_of_squares, "freedom")))
        .withColumn(
            "error",
            col("deviation") * sqrt(try_divide(n1 + n0, n1.cast("double") * n0)),
        )
        .withColumn("t_statistic", try_divide("mean_difference", "error"))
        .withColumn("p_value", t_two_sided_p_value("t_statistic", "freedom"))
    )


def with_t_critical(df: DataFrame, dof_col: str, alpha: float) -> DataFrame:
    """Add `t_critical`, the two-sided critical value of Student's t at significance level `alpha`.

    Uses Newton's method, starting from the normal quantile. It iterates on the logarithms of t and of the
    tail probability, which are nearly proportional, so a few steps reach full precision.
    """
    t = col("t_critical")
    tail_prob = col("_tails")
    next_t = t * exp(
        log(tail_prob / alpha) * try_divide(tail_prob, 2 * t * t_pdf(t, dof_col))
    )
    tail_prob_at_t = t_two_sided_p_value(t, dof_col)
    df = df.withColumn("t_critical", lit(NormalDist().inv_cdf(1 - alpha / 2)))
    for _ in range(_NEWTON_STEPS):
        df = df.withColumn("_tails", tail_prob_at_t).withColumn("t_critical", next_t)
    return df.drop("_tails")


def pooled_t_test(
    subjects: DataFrame,
    outcome: str,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    min_effect: float = 0.1,
) -> DataFrame:
    """Run a two-sided pooled-variance t-test, with Cohen's d and a 95% confidence interval for the difference."""
    difference = col("mean_difference")
    margin_of_error = col("t_critical") * col("error")
    effect_size = try_divide(difference, "deviation")
    return with_t_critical(
        _pooled_t_statistics(subjects, outcome, by), "freedom", 0.05
    ).select(
        *by,
        *[f"{arm}_{stat}" for stat in ("n", "mean") for arm in ARMS],
        "mean_difference",
        "t_statistic",
        "p_value",
        effect_size.alias("cohens_d"),
        (difference - margin_of_error).alias("ci_lower"),
        (difference + margin_of_error).alias("ci_upper"),
        is_true(col("p_value") < alpha).alias("significant"),
        is_true(F.abs(effect_size) > min_effect).alias("practical"),
    )


def _yates_chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the Yates-corrected chi-square of the table [[a, b], [c, d]], or null if a row or column sums to 0."""
    a, b, c, d = (count.cast("double") for count in (a, b, c, d))
    total = a + b + c + d
    corrected_diff = greatest(F.abs(a * d - b * c) - total / 2, lit(0.0))
    return try_divide(
        total * corrected_diff * corrected_diff, (a + b) * (c + d) * (a + c) * (b + d)
    )


def proportion_test(
    subjects: DataFrame,
    outcome: str,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    min_lift: float = 0.05,
) -> DataFrame:
    """Run a Yates-corrected chi-square test on a 0/1 outcome. Ratios with a zero denominator are infinite."""
    subjects = filter_to_arms(subjects).withColumn(outcome, col(outcome).cast("double"))
    counts_df = subjects.groupBy(*by).agg(
        *[
            count_if(_value_for_arm(arm, outcome).isin(0, 1)).alias(f"{arm}_n")
            for arm in ARMS
        ],
        *[
            count_if(_value_for_arm(arm, outcome) == 1).alias(f"{arm}_wins")
            for arm in ARMS
        ],
    )
    n1, n0, successes1, successes0 = map(
        col, ("treatment_n", "control_n", "treatment_wins", "control_wins")
    )
    rate1 = try_divide(successes1, n1)
    rate0 = try_divide(successes0, n0)

    def divide_or_inf(numerator: Column, denominator: Column) -> Column:
        return when(
            (n1 > 0) & (n0 > 0),
            coalesce(try_divide(numerator, denominator), lit(math.inf)),
        )

    # In floating point 0.55 - 0.5 exceeds 0.05, so the lift is compared in exact decimals.
    n1_decimal = n1.cast("decimal(15)")
    n0_decimal = n0.cast("decimal(15)")
    exceeds_min_lift = F.abs(
        successes1 * n0_decimal - successes0 * n1_decimal
    ) > n1_decimal * n0_decimal * lit(Decimal(str(min_lift)))
    return (
        counts_df.withColumn(
            "chi_square",
            _yates_chi_square(successes1, n1 - successes1, successes0, n0 - successes0),
        )
        .withColumn("p_value", chi_square_sf("chi_square", lit(1)))
        .select(
            *by,
            n1,
            n0,
            rate1.alias("treatment_rate"),
            rate0.alias("control_rate"),
            (rate1 - rate0).alias("rate_difference"),
            divide_or_inf(rate1, rate0).alias("relative_risk"),
            divide_or_inf(
                successes1.cast("double") * (n0 - successes0),
                successes0.cast("double") * (n1 - successes1),
            ).alias("odds_ratio"),
            "chi_square",
            "p_value",
            is_true(col("p_value") < alpha).alias("significant"),
            is_true(exceeds_min_lift).alias("practical"),
        )
    )


def mann_whitney_test(
    subjects: DataFrame, outcome: str, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test using the normal approximation, with tie and continuity corrections."""
    arm_counts = {arm: F.count(_value_for_arm(arm, outcome)) for arm in ARMS}
    cumulative_df = with_cumulative_counts(
        value_counts(filter_to_arms(subjects), outcome, by, **arm_counts), by, ARMS
    )
    stats_df = cumulative_df.groupBy(*by).agg(
        *[F.sum(arm).alias(f"{arm}_n") for arm in ARMS],
        *[quantile(HALF, arm).alias(f"{arm}_median") for arm in ARMS],
        F.sum(col(TREATMENT) * (col("control_upto") - col(CONTROL) / 2)).alias("wins"),
        F.sum(F.pow("n", 3)).alias("tie_cubes"),
    )
    n_pairs = col("treatment_n").cast("double") * col("control_n")
    total = (col("treatment_n") + col("control_n")).cast("double")
    u_stddev = sqrt(
        try_divide(
            n_pairs * (F.pow(total, 3) - col("tie_cubes")), 12 * total * (total - 1)
        )
    )
    corrected_diff = greatest(F.abs(col("wins") - n_pairs / 2) - 0.5, lit(0.0))
    return (
        stats_df.withColumn("u_statistic", when(n_pairs > 0, col("wins")))
        .withColumn("p_value", 2 * normal_cdf(-try_divide(corrected_diff, u_stddev)))
        .withColumn("significant", is_true(col("p_value") < alpha))
        .drop("wins", "tie_cubes")
    )


def _chi_square_independence_test(
    subjects: DataFrame, category: str, by: Sequence[str]
) -> DataFrame:
    """Run a chi-square test of independence between category and arm, with Yates' correction for two categories."""
    contingency_df = subjects.groupBy(*by, category).agg(
        *[F.count(_value_for_arm(arm, category)).alias(arm) for arm in ARMS]
    )
    category_total = col(TREATMENT) + col(CONTROL)
    stats_df = contingency_df.groupBy(*by).agg(
        *[F.sum(arm).alias(f"{arm}_n") for arm in ARMS],
        *[min_by(arm, category).alias(f"{arm}_first") for arm in ARMS],
        F.count(category).alias("categories"),
        F.sum(
            try_divide(F.pow(col(TREATMENT) - col(CONTROL), 2), category_total)
        ).alias("contrast"),
    )
    n1, n0, first1, first0 = map(
        col, ("treatment_n", "control_n", "treatment_first", "control_first")
    )
    # The sum of (observed - expected)^2 / expected, rearranged to avoid a second pass.
    unscaled_statistic = greatest(
        col("contrast") - try_divide(F.pow(n1 - n0, 2), n1 + n0), lit(0.0)
    )
    statistic = when(
        col("categories") == 2,
        _yates_chi_square(first1, n1 - first1, first0, n0 - first0),
    ).when(
        col("categories") > 2,
        try_divide(F.pow(n1 + n0, 2) * unscaled_statistic, 4.0 * n1 * n0),
    )
    return stats_df.withColumn("statistic", statistic).withColumn(
        "p_value", chi_square_sf("statistic", col("categories") - 1)
    )


def balance_tests(
    subjects: DataFrame,
    covariates: Sequence[str],
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Test each covariate for balance between arms, using a t-test if it is numeric and chi-square otherwise."""
    subjects = filter_to_arms(subjects)
    group_cols = [*by, "column_name"]
    numeric_cols = numeric_columns(subjects.select(*covariates))
    categorical_cols = [name for name in covariates if name not in numeric_cols]
    numeric_df = melt(subjects, numeric_cols, "double", keep=[*by, ARM_COLUMN])
    categorical_df = melt(subjects, categorical_cols, "string", keep=[*by, ARM_COLUMN])
    results_by_test = {
        "t-test": _pooled_t_statistics(
            numeric_df, "value", group_cols
        ).withColumnRenamed("t_statistic", "statistic"),
        "chi-square": _chi_square_independence_test(
            categorical_df, "value", group_cols
        ),
    }
    return union_by_name(
        results_df.select(
            *by,
            col("column_name").alias("covariate"),
            lit(test_type).alias("test_type"),
            (col("treatment_n") + col("control_n")).alias("n"),
            "statistic",
            "p_value",
            is_true(col("p_value") > alpha).alias("balanced"),
        )
        for test_type, results_df in results_by_test.items()
    )


def sample_ratio_mismatch_test(
    subjects: DataFrame, by: Sequence[str] = (), ratio: float = 0.5
) -> DataFrame:
    """Test for sample ratio mismatch (SRM) between the observed arm sizes and the planned treatment `ratio`."""
    observed_treatment = col("observed_treatment")
    observed_control = col("observed_control")
    total = observed_treatment + observed_control
    p_value = col("p_value")
    expected_treatment = floor(total * lit(Decimal(str(ratio)))).cast("long")
    squared_diff = F.pow(observed_treatment - expected_treatment, 2)
    return (
        filter_to_arms(subjects)
        .groupBy(*by)
        .agg(
            *[count_if(col(ARM_COLUMN) == arm).alias(f"observed_{arm}") for arm in ARMS]
        )
        .withColumns(
            {
                "expected_treatment": expected_treatment,
                "expected_control": total - expected_treatment,
                "observed_ratio": try_divide(observed_treatment, total),
                "chi_square": try_divide(squared_diff, expected_treatment)
                + try_divide(squared_diff, total - expected_treatment),
            }
        )
        .withColumn("p_value", chi_square_sf("chi_square", lit(1)))
        .withColumn("srm_detected", is_true(p_value < 0.01))
        .withColumn(
            "severity",
            when(p_value < 0.001, "high")
            .when(p_value < 0.01, "medium")
            .otherwise("low"),
        )
    )


def power_analysis(
    subjects: DataFrame,
    by: Sequence[str] = (),
    effect_size: float = 0.2,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Check whether each group is large enough to detect a standardised effect size.

    `needed_per_arm`, `feasible` and `achieved_power` treat the control mean as known. `needed_two_arm`
    is the required size of each arm when that mean is also estimated.
    """
    z_critical = NormalDist().inv_cdf(1 - alpha / 2)
    required_n = ((z_critical + NormalDist().inv_cdf(power)) / effect_size) ** 2
    n_per_arm = integer_divide("subjects", lit(2))
    return (
        subjects.groupBy(*by)
        .agg(F.count("*").alias("subjects"))
        .withColumns(
            {
                "needed_per_arm": lit(math.ceil(required_n)).cast("long"),
                "needed_two_arm": lit(math.ceil(2 * required_n)).cast("long"),
                "feasible": col("subjects") >= 2 * math.ceil(required_n),
                "achieved_power": normal_cdf(
                    effect_size * sqrt(n_per_arm) - z_critical
                ),
            }
        )
    )
