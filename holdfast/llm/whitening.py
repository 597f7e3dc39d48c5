"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Vectors are first quantized to integers. Their scatter matrix is then summed exactly, so the fit is independent of row
order and partitioning, and loses no precision when the mean is far from zero. Each task emits one matrix, regardless
of its row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, forall, get, size, struct, transform, when

from holdfast.functions.arithmetic import is_true
from holdfast.llm import arrays
from holdfast.llm.frames import map_batches, sum_over_partitions, with_kernel_columns
from holdfast.llm.parameters import load_parameters, save_parameters
from holdfast.llm.spectrum import leading_eigenpairs

# Quantized values stay below this magnitude so that the difference of any two fits in 64 bits.
_QUANTIZATION_LIMIT = 2**62
# Arbitrary-precision sums are shuffled as digits of this many bits, which Spark aggregates as ordinary longs.
_DIGIT_BITS = 32
_DECIMAL_DIGITS = 38


def quantize_vector(vector_col: str, scale: float, offset: int = 0) -> Column:
    """Quantize each element `x` to the long floor(scale * x) + offset, or null if it is null, non-finite or too big."""

    def quantize(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) < _QUANTIZATION_LIMIT, F.floor(scaled) + offset)

    return transform(vector_col, quantize)


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components of `n` integer vectors whose mean is `floor + remainder / n`.

    The rows of `components` are unit eigenvectors of the population covariance (divisor n), in descending order of
    `variances`. `explained` holds each component's explained variance ratio.
    """

    n: int
    floor: np.ndarray
    remainder: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector_col: str = "vector",
        components: int = 32,
        max_dimensions: int = 1024,
    ) -> Self:
        """Fit on all valid vectors: those with no null elements and the most common length (ties go to the longer).

        Duplicate rows each count. Zero-variance directions can't be whitened, so there may be fewer `components` than
        requested, and none if the input is empty or all vectors are equal. Components with equal variance form an
        orthonormal basis of their eigenspace. The scatter matrix is broadcast, so exceeding `max_dimensions` raises
        a ValueError.
        """
        length_counts_df = (
            df.where(_is_valid_vector(vector_col))
            .groupBy(size(vector_col).alias("length"))
            .count()
        )
        dimensions = (
            length_counts_df.agg(F.max(struct("count", "length"))["length"]).first()[0]
            or 0
        )
        if dimensions > max_dimensions:
            raise ValueError(
                f"The vectors have {dimensions} dimensions, more than {max_dimensions}"
            )
        moments = _compute_exact_moments(
            _filter_valid_vectors(df, vector_col, dimensions).select(vector_col),
            dimensions,
        )
        n, sums = moments[0, 0], moments[0, 1:]
        scatter = n * moments[1:, 1:] - np.outer(sums, sums)
        eigenvalues, eigenvectors = leading_eigenpairs(
            df.sparkSession, scatter, components
        )
        variances, explained = (
            np.array([value / divisor for value in eigenvalues], float)
            for divisor in (n * n, scatter.trace())
        )
        return cls(
            n,
            (sums // n).astype(np.int64),
            (sums % n).astype(np.int64),
            eigenvectors,
            variances,
            explained,
        )

    def whiten(self, df: DataFrame, vector_col: str = "vector") -> DataFrame:
        """Return the valid rows with `whitened` coordinates and `deviation`, n^2 times the squared distance to the mean.

        The deviation is exact, or null if it exceeds 38 digits. Rows are dropped if their vector is null, empty, has a
        null element or has the wrong length. Duplicates are preserved, and empty input produces empty output.
        """
        projection = self.components.T / np.sqrt(self.variances)
        remainder = self.remainder.astype(object)

        def project(vectors: pa.Array) -> list[pa.Array]:
            shifted = _to_matrix(vectors) - self.floor
            whitened = (shifted - self.remainder / self.n) @ projection
            max_abs = int(np.abs(shifted).max())
            exact = (
                shifted
                if max_abs * max(max_abs, self.n) * shifted.shape[1] < 2**63
                else shifted.astype(object)
            )
            squared_norms = (exact * exact).sum(axis=1).astype(object)
            cross_terms = (exact @ self.remainder).astype(object)
            deviations = (
                self.n * self.n * squared_norms
                - 2 * self.n * cross_terms
                + remainder @ remainder
            )
            return [
                arrays.to_lists(
                    whitened.ravel(), np.arange(len(vectors) + 1) * whitened.shape[1]
                ),
                pa.array(
                    deviations,
                    pa.decimal128(_DECIMAL_DIGITS),
                    mask=deviations >= 10**_DECIMAL_DIGITS,
                ),
            ]

        schema = f"whitened array<double>, deviation decimal({_DECIMAL_DIGITS}, 0)"
        return with_kernel_columns(
            _filter_valid_vectors(df, vector_col, len(self.floor)),
            col(vector_col),
            project,
            schema,
        )

    def identity_error(self, whitened_df: DataFrame) -> float:
        """Return the maximum absolute difference between the covariance of `whitened` and the identity matrix.

        The covariance is computed from the actual values in two passes: one for the mean and one for the centred
        products. The result is 0 if there are no rows or no components.
        """
        dimensions = len(self.variances)
        vectors_df = whitened_df.select("whitened")
        count, *mean = vectors_df.agg(
            F.count("*"), *[avg(get("whitened", k)) for k in range(dimensions)]
        ).first()
        if not (count and dimensions):
            return 0.0

        def compute_scatter(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            centred = batch[0].flatten().to_numpy().reshape(-1, dimensions) - mean
            return enumerate(centred.T @ centred)

        return float(
            np.abs(
                sum_over_partitions(
                    vectors_df, compute_scatter, (dimensions, dimensions)
                )
                / count
                - np.identity(dimensions)
            ).max()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted model so that the same transform can be applied to new vectors."""
        save_parameters(spark, path, **vars(self) | {"n": np.array([self.n])})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        params = load_parameters(spark, path)
        return cls(**params | {"n": params["n"].item()})


def _is_valid_vector(vector_col: str) -> Column:
    in_range = forall(
        vector_col,
        lambda x: is_true(x.between(1 - _QUANTIZATION_LIMIT, _QUANTIZATION_LIMIT - 1)),
    )
    return (size(vector_col) > 0) & in_range


def _filter_valid_vectors(df: DataFrame, vector_col: str, dimensions: int) -> DataFrame:
    return df.where(_is_valid_vector(vector_col) & (size(vector_col) == dimensions))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().cast(pa.int64()).to_numpy().reshape(len(vectors), -1)


def _compute_exact_moments(vectors_df: DataFrame, dimensions: int) -> np.ndarray:
    """Sum the outer products of the vectors with a 1 prepended, giving their count, sums and sums of products."""
    shape = (dimensions + 1, dimensions + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                _compute_batch_moments(_to_matrix(batch[0]))
                for batch in arrays.slice_batches(batches)
            ),
            np.zeros(shape, object),
        )
        cells = np.flatnonzero(np.triu(total))
        signs = np.sign(total.flat[cells])
        magnitudes = np.abs(total.flat[cells])
        for bit_offset in range(0, magnitudes.max(initial=0).bit_length(), _DIGIT_BITS):
            digits = (signs * ((magnitudes >> bit_offset) % (1 << _DIGIT_BITS))).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "cell": cells,
                    "place": np.full(len(cells), bit_offset),
                    "digit": digits,
                }
            )

    sums_df = (
        map_batches(
            vectors_df, aggregate_partition, "cell long, place long, digit long"
        )
        .groupBy("cell", "place")
        .sum("digit")
    )
    cells, bit_offsets, digits = (
        column.to_numpy() for column in sums_df.toArrow().columns
    )
    upper_triangle = np.zeros(shape, object)
    np.add.at(
        upper_triangle.reshape(-1),
        cells,
        digits.astype(object) << bit_offsets.astype(object),
    )
    return upper_triangle + np.triu(upper_triangle, 1).T


def _compute_batch_moments(vectors: np.ndarray) -> np.ndarray:
    """Compute one batch's moments. Centring on the midrange nearly always keeps the products exact as doubles."""
    midrange = (vectors.min(axis=0) + vectors.max(axis=0)) // 2
    centred = np.insert(vectors - midrange, 0, 1, axis=1)
    if int(np.abs(centred).max()) ** 2 * len(centred) < 2**53:
        products = (centred.T.astype(float) @ centred).astype(np.int64).astype(object)
    else:
        products = centred.T.astype(object) @ centred.astype(object)
    midrange = np.insert(midrange, 0, 0).astype(object)
    cross_terms = np.outer(midrange, products[0])
    return (
        products
        + cross_terms
        + cross_terms.T
        + len(vectors) * np.outer(midrange, midrange)
    )
