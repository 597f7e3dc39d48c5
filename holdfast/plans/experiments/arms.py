"""Descriptive statistics for the two arms of each experiment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from holdfast.functions.arithmetic import variance
from holdfast.operators.reshape import melt, numeric_columns
from holdfast.operators.significance import ARM_COLUMN, ARMS, filter_to_arms

EXPERIMENT_COLUMN = "experiment_id"


def arm_profile(
    subjects: DataFrame, variables: Sequence[str], binary_variables: Sequence[str] = ()
) -> DataFrame:
    """Return `n`, `mean` and `std` of each numeric `variable` for both arms of each experiment, even an empty arm.

    For `binary_variables`, only 0 and 1 are included and `successes` counts the ones. Categorical variables get a row
    with the count `n` for each `level` found in either arm. Nulls are excluded per variable.
    """
    flags = {
        name: when(col(name).cast("double").isin(0, 1), col(name).cast("int"))
        for name in binary_variables
    }
    subjects = filter_to_arms(subjects).withColumns(flags)
    numeric_variables = numeric_columns(subjects.select(*variables, *binary_variables))
    categorical_variables = [
        name for name in variables if name not in numeric_variables
    ]

    def summarise_numeric(arm: str) -> Column:
        value = when(col(ARM_COLUMN) == arm, col("value"))
        successes = when(
            col("column_name").isin(*binary_variables), count_if(value == 1)
        )
        stats = {
            "n": count(value),
            "mean": avg(value),
            "std": sqrt(variance(value)),
            "successes": successes,
        }
        return struct(
            lit(arm).alias(ARM_COLUMN),
            *[stat.alias(name) for name, stat in stats.items()]
        )

    def count_subjects(arm: str) -> Column:
        return struct(
            lit(arm).alias(ARM_COLUMN), count_if(col(ARM_COLUMN) == arm).alias("n")
        )

    numeric_groups = melt(
        subjects, numeric_variables, "double", [EXPERIMENT_COLUMN, ARM_COLUMN]
    ).groupBy(EXPERIMENT_COLUMN, "column_name")
    categorical_values = melt(
        subjects, categorical_variables, "string", [EXPERIMENT_COLUMN, ARM_COLUMN]
    ).dropna()
    level_groups = categorical_values.groupBy(EXPERIMENT_COLUMN, "column_name", "value")
    numeric_stats, level_counts = (
        grouped.agg(array(*map(agg_func, ARMS)).alias("arms"))
        .select("*", inline("arms"))
        .drop("arms")
        for grouped, agg_func in (
            (numeric_groups, summarise_numeric),
            (level_groups, count_subjects),
        )
    )
    return numeric_stats.unionByName(level_counts, allowMissingColumns=True).selectExpr(
        EXPERIMENT_COLUMN,
        ARM_COLUMN,
        "column_name AS variable",
        "value AS level",
        "n",
        "mean",
        "std",
        "successes",
    )


def nest_arm_profiles(profile: DataFrame) -> DataFrame:
    """Return one row per experiment, with an `arms` struct holding an array of statistics for each arm."""
    stats = struct(*profile.drop(EXPERIMENT_COLUMN, ARM_COLUMN).columns)
    arm_arrays = [
        sort_array(collect_list(when(col(ARM_COLUMN) == arm, stats))).alias(arm)
        for arm in ARMS
    ]
    return profile.groupBy(EXPERIMENT_COLUMN).agg(struct(*arm_arrays).alias("arms"))
