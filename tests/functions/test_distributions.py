import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import lit

from holdfast.functions.distributions import (
    chi_square_sf,
    normal_cdf,
    t_two_sided_p_value,
)
from holdfast.operators.significance import with_t_critical
from tests.support import assert_same_rows, evaluate_expression

POINTS = [0.0, 0.3, 1.96, 7.0]


def test_tail_probabilities_match_closed_forms(spark):
    cases = [
        (normal_cdf("x"), NormalDist().cdf),
        (chi_square_sf("x", lit(1)), lambda x: math.erfc(math.sqrt(x / 2))),
        (chi_square_sf("x", lit(4)), lambda x: math.exp(-x / 2) * (1 + x / 2)),
        (t_two_sided_p_value("x", lit(2)), lambda x: 1 - x / math.sqrt(2 + x * x)),
    ]
    for tail_expr, closed_form in cases:
        assert evaluate_expression(
            spark, tail_expr, [*POINTS, None], "double"
        ) == pytest.approx([*map(closed_form, POINTS), None])


def test_critical_values_match_t_table(spark):
    t_table = {
        1: 12.7062047362,
        2: 4.3026527297,
        10: 2.2281388520,
        100: 1.9839715185,
        10**7: 1.9599642218,
        None: None,
    }
    t_table[10**11] = 1.9599639846
    dof_df = spark.createDataFrame([(dof,) for dof in t_table], "freedom long")
    assert_same_rows(
        with_t_critical(dof_df, "freedom", 0.05), t_table.items(), tolerance=1e-8
    )
