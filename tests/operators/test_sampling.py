import pytest
from pyspark.sql.functions import col, desc, when

from holdfast.operators.sampling import (
    assign_arms,
    sample_rows,
    split_stratified,
    stratified_folds,
)
from tests.support import to_tuples


def people(session):
    """Return a DataFrame with strata of 5, 98 and 900 rows; the 98-row stratum has a null key."""
    return session.range(1003).withColumn(
        "kind", when(col("id") < 5, 0).when(col("id") >= 103, 1)
    )


def test_samples_are_exact_size_deterministic_and_uniform(spark, strained):
    def sample_ids(df, n, seed):
        return sorted(row[0] for row in to_tuples(sample_rows(df, ["id"], n, seed)))

    sample = sample_ids(people(strained), 300, seed=1)
    assert len(set(sample)) == 300
    assert sum(sample) / 300 == pytest.approx(501, abs=50)
    assert (
        sample
        == sample_ids(people(spark).repartition(3), 300, seed=1)
        != sample_ids(people(spark), 300, seed=2)
    )
    assert [len(sample_ids(people(spark), n, seed=1)) for n in (0, 5000)] == [0, 1003]


def test_arm_assignment_is_exact_per_stratum_and_independent_of_partitioning(
    spark, strained
):
    assignments = assign_arms(people(strained), ["id"], ["kind"]).toPandas()
    treated = assignments[assignments.test_group == "treatment"]
    counts = treated.groupby(["stratum_size", "stratum_treated"]).size()
    assert counts.to_dict() == {(5, 2): 2, (98, 49): 49, (900, 450): 450}
    reordered_assignments = assign_arms(
        people(spark).orderBy(desc("id")), ["id"], ["kind"]
    ).toPandas()
    assert set(
        reordered_assignments.id[reordered_assignments.test_group == "treatment"]
    ) == set(treated.id)


def test_treatment_ratio_avoids_floating_point_error(spark):
    # In floating point, 100 * 0.29 is just under 29.
    assert (
        assign_arms(spark.range(100), ["id"], ratio=0.29)
        .where("test_group = 'treatment'")
        .count()
        == 29
    )


def test_splits_and_folds_are_stratified_and_independent(strained):
    split_df = split_stratified(people(strained), ["id"], "kind", 0.2, seed=42)
    rows = stratified_folds(split_df, ["id"], "kind", 5, seed=42).toPandas()
    test_rows = rows[rows.split == "test"]
    assert test_rows.groupby(["class_size", "class_test"]).size().to_dict() == {
        (5, 1): 1,
        (98, 20): 20,
        (900, 180): 180,
    }
    fold_sizes = rows.groupby(["class_size", "fold"]).size().unstack()
    assert list(fold_sizes.columns) == [1, 2, 3, 4, 5]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    assert test_rows.fold.value_counts().between(20, 60).all()
