"""Check the significance tests against textbook formulas applied to each experiment's raw values."""

import math
import random
from collections import Counter
from statistics import NormalDist, fmean, median, variance

import numpy as np
import pytest

from holdfast.operators.significance import (
    balance_tests,
    pooled_t_test,
    power_analysis,
    mann_whitney_test,
    proportion_test,
    sample_ratio_mismatch_test,
)
from tests.support import assert_same_rows

_generator = random.Random(3)

# Experiment name -> (treatment outcomes, control outcomes).
EXPERIMENTS = {
    "large": (
        _generator.choices([0, 1, 1, 2, 5, None], k=200),
        _generator.choices([0, 0, 1, 2, 7, None], k=140),
    ),
    "binary": ([1] * 11 + [0] * 9, [1] * 10 + [0] * 10),
    "clear": ([1] * 30 + [0] * 5, [1] * 8 + [0] * 25),
    "no control successes": ([1, 0, 0], [0, 0, 0]),
    "constant": ([1, 1, 1], [1, 1]),
    "single treated": ([1], [0, 1, 2]),
    "one arm": ([0, 1, 2], []),
    "one subject": ([], [None]),
}


@pytest.fixture(scope="module")
def subjects(strained):
    rows = [
        ("large", "Treatment", 1),
        ("other arms only", "holdout", 1),
        ("large", None, 0),
    ]
    for name, arms in EXPERIMENTS.items():
        rows += [
            (name, arm, value)
            for arm, values in zip(("treatment", "control"), arms)
            for value in values
        ]
    df = strained.createDataFrame(rows, "experiment string, test_group string, x int")
    return df.withColumn("category", df.x.cast("string"))


def compute_expected_rows(reference_fn):
    non_null_outcomes = {
        name: [[v for v in arm if v is not None] for arm in arms]
        for name, arms in EXPERIMENTS.items()
    }
    return [(name, *reference_fn(*arms)) for name, arms in non_null_outcomes.items()]


def integrate(density, upper):
    points, weights = np.polynomial.legendre.leggauss(200)
    return float(upper / 2 * weights @ density(upper * (points + 1) / 2))


def two_tailed_t_p_value(t, dof):
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * integrate(
        lambda x: scale * (1 + x * x / dof) ** (-(dof + 1) / 2), abs(t)
    )


def pooled_t(a, b):
    """Return the pooled t-statistic, p-value, Cohen's d and 95% confidence interval bounds."""
    if min(len(a), len(b)) < 2 or variance(a) == variance(b) == 0:
        return [None] * 5
    dof = len(a) + len(b) - 2
    mean_diff = fmean(a) - fmean(b)
    low = 0
    high = 10
    pooled_std = math.sqrt(
        ((len(a) - 1) * variance(a) + (len(b) - 1) * variance(b)) / dof
    )
    std_error = pooled_std * math.sqrt(1 / len(a) + 1 / len(b))
    for _ in range(45):
        mid = (low + high) / 2
        low, high = (mid, high) if two_tailed_t_p_value(mid, dof) > 0.05 else (low, mid)
    t = mean_diff / std_error
    return (
        t,
        two_tailed_t_p_value(t, dof),
        mean_diff / pooled_std,
        mean_diff - low * std_error,
        mean_diff + low * std_error,
    )


def independence(a, b):
    """Return the statistic and p-value of a chi-square test of independence."""
    totals = Counter(a + b)
    dof = len(totals) - 1
    if not (a and b and dof):
        return None, None
    cells = [
        (arm.count(value), len(arm) * total / len(a + b))
        for arm in (a, b)
        for value, total in totals.items()
    ]
    statistic = sum(
        max(abs(observed - expected) - 0.5 * (dof == 1), 0) ** 2 / expected
        for observed, expected in cells
    )
    unnormalized_cdf = integrate(
        lambda x: x ** (dof - 1) * np.exp(-x * x / 2), math.sqrt(statistic)
    )
    return statistic, 1 - unnormalized_cdf / (2 ** (dof / 2 - 1) * math.gamma(dof / 2))


def is_significant(p_value):
    return p_value is not None and p_value < 0.05


def test_pooled_t_test_matches_reference(subjects):
    def compute_reference(a, b):
        means = [fmean(arm) if arm else None for arm in (a, b)]
        t_result = pooled_t(a, b)
        mean_diff = means[0] - means[1] if a and b else None
        return (
            len(a),
            len(b),
            *means,
            mean_diff,
            *t_result,
            is_significant(t_result[1]),
            abs(t_result[2] or 0) > 0.1,
        )

    assert_same_rows(
        pooled_t_test(subjects, "x", ["experiment"]),
        compute_expected_rows(compute_reference),
    )


def test_proportion_test_matches_reference(subjects):
    def compute_reference(*arms):
        a, b = ([value for value in arm if value in (0, 1)] for arm in arms)
        rates = [fmean(arm) if arm else None for arm in (a, b)]
        effects = [None] * 3
        if a and b:
            odds = a.count(1) * b.count(0), a.count(0) * b.count(1)
            effects = [
                rates[0] - rates[1],
                *[
                    numerator / denominator if denominator else math.inf
                    for numerator, denominator in (rates, odds)
                ],
            ]
        statistic, p_value = independence(a, b)
        is_practically_significant = 20 * abs(sum(a) * len(b) - sum(b) * len(a)) > len(
            a
        ) * len(b)
        return (
            len(a),
            len(b),
            *rates,
            *effects,
            statistic,
            p_value,
            is_significant(p_value),
            is_practically_significant,
        )

    assert_same_rows(
        proportion_test(subjects, "x", ["experiment"]),
        compute_expected_rows(compute_reference),
    )


def test_mann_whitney_test_matches_reference(subjects):
    def compute_reference(a, b):
        num_pairs = len(a) * len(b)
        n = len(a + b)
        p_value = None
        u = sum((x > y) + (x == y) / 2 for x in a for y in b) if num_pairs else None
        if num_pairs and len(set(a + b)) > 1:
            tie_correction = sum(count**3 - count for count in Counter(a + b).values())
            z = (abs(u - num_pairs / 2) - 0.5) / math.sqrt(
                num_pairs / 12 * (n + 1 - tie_correction / (n * (n - 1)))
            )
            p_value = min(1.0, 2 * NormalDist().cdf(-z))
        medians = [float(median(arm)) if arm else None for arm in (a, b)]
        return len(a), len(b), *medians, u, p_value, is_significant(p_value)

    assert_same_rows(
        mann_whitney_test(subjects, "x", ["experiment"]),
        compute_expected_rows(compute_reference),
    )


def test_balance_tests_match_reference(subjects):
    def make_reference_fn(covariate, test_type, test_fn):
        return lambda a, b: (
            covariate,
            test_type,
            len(a + b),
            *test_fn(a, b)[:2],
            (test_fn(a, b)[1] or 0) > 0.05,
        )

    expected = compute_expected_rows(make_reference_fn("x", "t-test", pooled_t))
    expected += compute_expected_rows(
        make_reference_fn("category", "chi-square", independence)
    )
    assert_same_rows(
        balance_tests(subjects, ["x", "category"], ["experiment"]), expected
    )


def test_sample_ratio_mismatch_test_matches_reference(subjects):
    expected = []
    for name, (a, b) in EXPERIMENTS.items():
        total = len(a + b)
        severity = "medium" if name == "large" else "low"
        expected_sizes = total // 2, total - total // 2
        statistic = (
            sum(
                (len(arm) - size) ** 2 / size
                for arm, size in zip((a, b), expected_sizes)
            )
            if expected_sizes[0]
            else None
        )
        p_value = math.erfc(math.sqrt(statistic / 2)) if expected_sizes[0] else None
        expected.append(
            (
                name,
                len(a),
                len(b),
                *expected_sizes,
                len(a) / total,
                statistic,
                p_value,
                name == "large",
                severity,
            )
        )
    assert_same_rows(sample_ratio_mismatch_test(subjects, ["experiment"]), expected)


def test_power_analysis_matches_reference(spark):
    result_df = power_analysis(
        spark.range(787).selectExpr("id < 394 AS enough"), ["enough"]
    )
    expected_power = [
        NormalDist().cdf(0.2 * math.sqrt(arm_size) - 1.959963984540054)
        for arm_size in (197, 196)
    ]
    assert_same_rows(
        result_df,
        [
            (True, 394, 197, 393, True, expected_power[0]),
            (False, 393, 197, 393, False, expected_power[1]),
        ],
    )
