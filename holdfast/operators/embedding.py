"""Text embedders that produce L2-normalised vectors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np
import pandas as pd
from pyspark.ml.feature import IDF, HashingTF, IDFModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, lit, pandas_udf, unwrap_udt
from pyspark.sql.types import ArrayType, FloatType

from holdfast.functions.text import words


class Embedder(Protocol):
    """Interface for adding an embedding column named `vector`. Documents and queries must use the same embedder."""

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `vector`, the L2-normalised embedding of `text_col` as an array of floats."""


@dataclass(frozen=True)
class WordEmbedder:
    """Hashed binary TF-IDF embedder. It runs offline and captures lexical rather than semantic similarity."""

    weights: IDFModel

    @classmethod
    def fit(cls, corpus_df: DataFrame, text_col: str, dimensions: int = 1024) -> Self:
        """Fit IDF weights on a corpus."""
        # Add an empty document so that every term has a non-zero IDF, even in a tiny corpus.
        texts_df = corpus_df.select(text_col).union(
            corpus_df.sparkSession.sql("SELECT ''")
        )
        return cls(
            IDF(inputCol="_hashed", outputCol="_weighted").fit(
                _hash_words(texts_df, text_col, dimensions)
            )
        )

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the dense embedding as `vector`. Text with no tokens gives a zero vector."""
        vector = vector_to_array(col("_unit"), "float32")
        return self._with_unit_vector(df, text_col).select(
            *df.columns, vector.alias("vector")
        )

    def embed_sparse(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `terms`, the `term` index and `weight` of each non-zero entry, without building a dense vector."""
        sparse_vector = unwrap_udt("_unit")
        terms = arrays_zip(sparse_vector["indices"], sparse_vector["values"]).cast(
            "array<struct<term: int, weight: float>>"
        )
        return self._with_unit_vector(df, text_col).select(
            *df.columns, terms.alias("terms")
        )

    def save(self, path: str) -> None:
        """Save the IDF weights so that later queries are embedded consistently."""
        self.weights.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load an embedder written by `save`."""
        return cls(IDFModel.load(path))

    def _with_unit_vector(self, df: DataFrame, text_col: str) -> DataFrame:
        tfidf_df = self.weights.transform(
            _hash_words(df, text_col, len(self.weights.idf))
        )
        return Normalizer(inputCol="_weighted", outputCol="_unit").transform(tfidf_df)


def _hash_words(df: DataFrame, text_col: str, dimensions: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_hashed", numFeatures=dimensions, binary=True
    )
    return hashing_tf.transform(
        df.withColumn("_words", words(coalesce(text_col, lit(""))))
    )


@dataclass(frozen=True)
class ModelEmbedder:
    """Embedder for a custom model. `load_model` runs once per task and returns a function mapping texts to a matrix."""

    load_model: Callable[[], Callable[[Sequence[str]], np.ndarray]]

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the model's L2-normalised output as `vector`."""
        load_model = self.load_model

        @pandas_udf(ArrayType(FloatType()))
        def embed_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for texts in batches:
                vectors = np.asarray(model(texts.fillna("").tolist()), dtype=np.float32)
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                yield pd.Series(list(vectors / np.where(norms > 0, norms, 1)))

        return df.withColumn("vector", embed_batches(text_col))
