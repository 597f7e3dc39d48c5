import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from holdfast.llm.queries import whitened_embeddings
from holdfast.llm.spectrum import (
    characteristic_polynomial,
    isolate_root,
    leading_eigenpairs,
    polynomial_modulo,
)
from holdfast.llm.whitening import WhiteningModel, quantize_vector
from tests.support import evaluate_expression, to_tuples, write_inputs

# The rows are orthogonal with norm 2, so for a diagonal D, H.T @ D @ H is dense with four times the eigenvalues of D.
HADAMARD_MATRIX = np.array(
    [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object
)


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm, using exact Python integers."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.identity(len(matrix), object))
        coefficients.append(-power.trace() // step)
    return coefficients[::-1]


def table(spark, vectors, *extra_columns):
    arrow_table = pa.table(
        {
            "id": np.arange(len(vectors)),
            "vector": pa.array(vectors, pa.list_(pa.int64())),
        }
    )
    return (
        spark.createDataFrame(arrow_table)
        .withColumns({name: lit("mine") for name in extra_columns})
        .coalesce(2)
    )


@given(st.integers(1, 7), st.integers(0, 1000), st.sampled_from([2, 3, 7, 2**31 - 1]))
def test_polynomial_modulo_handles_zero_pivots(size, seed, prime):
    matrix = (
        np.random.default_rng(seed)
        .choice([0, 0, 1, -3, 2**40], (size, size))
        .astype(object)
    )
    assert polynomial_modulo(matrix, prime).tolist() == [
        value % prime for value in reference_characteristic_polynomial(matrix)
    ]


def test_characteristic_polynomial_is_exact_for_large_entries(spark):
    factor = np.random.default_rng(0).integers(-(10**15), 10**15, (9, 9)).astype(object)
    assert characteristic_polynomial(
        spark, factor @ factor.T
    ) == reference_characteristic_polynomial(factor @ factor.T)


@settings(deadline=None)
@given(
    st.lists(st.integers(-2, 8) | st.integers(10**20, 10**20 + 2), max_size=7),
    st.integers(1, 8),
)
def test_isolates_roots_with_multiplicities(roots, count):
    coefficients = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    actual = [
        root for rank in range(count) if (root := isolate_root(coefficients, rank))
    ]
    expected = sorted(
        {root for root in sorted(roots)[-count:] if root > 0}, reverse=True
    )
    assert [root.multiplicity for root in actual] == [
        roots.count(root) for root in expected
    ]
    assert all(
        abs(root.value / exact - 1) < Fraction(1, 10**37)
        for root, exact in zip(actual, expected)
    )


def test_finds_eigenvectors_when_eigenvalue_gap_is_below_double_precision(spark):
    roots = np.array([10**24 + 1, 10**24, 1, 0], object)
    eigenvalues, eigenvectors = leading_eigenpairs(
        spark, HADAMARD_MATRIX.T @ np.diag(roots) @ HADAMARD_MATRIX, 4
    )
    assert [round(value) for value in eigenvalues] == list(4 * roots[:3])
    assert np.abs(eigenvectors @ HADAMARD_MATRIX.T.astype(float) / 2) == pytest.approx(
        np.identity(4)[:3], abs=1e-15
    )


def test_equal_variances_get_orthonormal_basis_and_zero_variance_directions_are_dropped(
    spark,
):
    vectors = [
        list(7 + sign * length * axis)
        for length, axis in zip((5, 5, 2), HADAMARD_MATRIX)
        for sign in (1, -1)
    ]
    model = WhiteningModel.fit(table(spark, vectors))
    assert model.variances == pytest.approx(
        [100 / 3, 100 / 3, 16 / 3]
    ) and model.explained.sum() == pytest.approx(1)
    assert model.components @ model.components.T == pytest.approx(
        np.identity(3), abs=1e-15
    )
    assert model.identity_error(model.whiten(table(spark, vectors))) < 1e-14


def test_fit_is_exact_for_large_offsets_and_unchanged_by_repartition_and_reload(
    spark, tmp_path
):
    noise = np.random.default_rng(1).integers(-(10**12), 10**12, (40, 3))
    vectors = (noise + [4 * 10**18, -4 * 10**18, 0]).tolist()
    df = table(spark, vectors)
    model = WhiteningModel.fit(df)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(noise.T, bias=True))[::-1], rel=1e-12
    )
    WhiteningModel.fit(df.repartition(7)).save(spark, str(tmp_path))
    whitened = to_tuples(model.whiten(df).orderBy("id"))
    assert whitened == to_tuples(
        WhiteningModel.load(spark, str(tmp_path)).whiten(df).orderBy("id")
    )
    sums = list(map(sum, zip(*vectors)))
    assert [row[-1] for row in whitened] == [
        sum((40 * x - s) ** 2 for x, s in zip(v, sums)) for v in vectors
    ]


def test_drops_invalid_vectors_and_keeps_duplicates(spark):
    df = table(
        spark,
        [[0, 0], [0, 0], [3, 0], None, [], [1, None], [1, 2, 3], [2**62, 0]],
        "whitened",
        "length",
    )
    whitened = WhiteningModel.fit(df).whiten(df).orderBy("id").collect()
    assert [(row.deviation, row.length) for row in whitened] == [
        (9, "mine"),
        (9, "mine"),
        (36, "mine"),
    ]
    assert [x for row in whitened for x in row.whitened] == pytest.approx(
        [-(0.5**0.5), -(0.5**0.5), 2**0.5]
    )
    with pytest.raises(ValueError, match="2 dimensions"):
        WhiteningModel.fit(df, max_dimensions=1)


def test_quantize_vector_rounds_down_and_maps_invalid_entries_to_null(spark):
    vectors = [[-0.01, 0.5, None, math.nan, -math.inf, 1e30], None]
    assert evaluate_expression(
        spark, quantize_vector("x", 64, 100), vectors, "array<float>"
    ) == [[99, 132, None, None, None, None], None]


@pytest.mark.parametrize(
    "vectors",
    [[], [None, [math.nan]], [[1.0, 2.0]] * 3],
    ids=["empty", "unusable", "equal"],
)
def test_report_is_empty_when_input_has_no_variance(spark, tmp_path, vectors):
    inputs = write_inputs(
        tmp_path,
        embeddings=[{"vec_id": n, "embedding": v} for n, v in enumerate(vectors)],
    )
    assert to_tuples(whitened_embeddings(spark, inputs)) == []


def test_report_matches_dense_eigendecomposition(spark, small_tables):
    embeddings = pd.read_parquet(f"{small_tables}/embeddings.parquet").sort_values(
        "vec_id"
    )
    points = (
        np.floor(64 * np.stack(embeddings.embedding).astype(float)).astype(np.int64)
        + 1_000_000
    )
    scaled = len(points) * points - points.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(scaled.T / len(points), bias=True))
    expected = (scaled / len(points) @ eigenvectors / np.sqrt(variances))[:, :-33:-1]

    report = whitened_embeddings(spark, small_tables).toPandas()
    actual = report.pivot(index="vec_id", columns="component")
    assert (
        list(actual.whitened.columns) == list(range(1, 33))
        and (report.n == len(points)).all()
    )
    assert np.allclose(
        actual.whitened * np.sign((actual.whitened * expected).sum()),
        expected,
        rtol=0,
        atol=1e-10,
    )
    assert np.allclose(
        actual.explained, variances[:-33:-1] / variances.sum(), rtol=1e-12, atol=0
    )
    assert (actual.deviation.T == np.square(scaled).sum(axis=1)).all(axis=None)
    assert report.identity_error.nunique() == 1 and report.identity_error.max() < 1e-13
