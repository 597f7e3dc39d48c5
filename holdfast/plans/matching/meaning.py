"""Semantic profile search using latent semantic analysis (LSA), which can match texts that share no terms.

The latent space is spanned by the top right singular vectors of the document-term matrix, so co-occurring terms get
similar vectors. Terms are weighted by L2-normalized TF-IDF. The `rarity` column holds the inverse document frequency
(IDF), ln(number of profiles / number of profiles containing the term).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    sha2,
    sqrt,
    transform,
)

from holdfast.functions.text import words
from holdfast.operators.joins import left_join
from holdfast.operators.neighbours import exact_knn
from holdfast.operators.ranking import top_k_per_group
from holdfast.operators.svd import ShardedMatrix, truncated_svd
from holdfast.plans.matching.profiles import profile_flat_text
from holdfast.plans.matching.search import read_searches
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import (
    materialize,
    resolve_output_dir,
    read_json_document,
    working_scope,
    write_json_document,
)
from holdfast.sources.tables import Inputs

# Projections with a smaller L2 norm are treated as zero vectors, which have no direction in the latent space.
MIN_PROJECTION_NORM = 1e-6


@dataclass(frozen=True)
class SemanticIndex:
    """LSA index: `vocabulary` holds the IDF (`rarity`) and `vector` per `word`, `profiles` the `vector` per profile."""

    vocabulary: DataFrame
    profiles: DataFrame
    singular_values: Sequence[float]

    @classmethod
    def build(cls, texts: DataFrame, index_dir: str, dimensions: int = 100) -> Self:
        """Fit LSA on the full vocabulary of all (`profile_id`, `flat_text`) rows and overwrite the saved index."""
        spark = texts.sparkSession
        write_json_document(spark, f"{index_dir}/singular_values.json", None)
        with working_scope(spark):
            term_counts = materialize(_count_words(texts, "profile_id", "flat_text"))
            idf = materialize(
                term_counts.groupBy("word").agg(
                    log(texts.count() / count("*")).alias("rarity")
                )
            )
            matrix = _weighted(term_counts, idf)
            singular_values, term_vectors = truncated_svd(matrix, dimensions)
            write_parquet(
                idf.join(term_vectors.withColumnRenamed("column", "word"), "word"),
                f"{index_dir}/vocabulary",
            )
            write_parquet(
                _project_vectors(matrix, term_vectors).withColumnRenamed(
                    "id", "profile_id"
                ),
                f"{index_dir}/profiles",
            )
        write_json_document(
            spark, f"{index_dir}/singular_values.json", singular_values.tolist()
        )
        return cls.load(spark, index_dir)

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> Self:
        """Load a saved index."""
        if (
            singular_values := read_json_document(
                spark, f"{index_dir}/singular_values.json"
            )
        ) is None:
            raise ValueError(f"The index in {index_dir} was not built to its end")
        return cls(
            spark.read.parquet(f"{index_dir}/vocabulary"),
            spark.read.parquet(f"{index_dir}/profiles"),
            singular_values,
        )

    def search(self, searches: DataFrame, k: int = 20) -> DataFrame:
        """Return the top `k` profiles by cosine `similarity` per distinct `query_text`, breaking ties by lowest id.

        Nothing is refitted or re-embedded on the profile side. A query with no informative in-vocabulary term
        returns no rows.
        """
        queries = self._project(
            searches.selectExpr("query_text AS id", "query_text AS text").distinct()
        )
        nearest = exact_knn(
            queries, self.profiles.withColumnRenamed("profile_id", "id"), k, "cosine"
        )
        matches = nearest.selectExpr(
            "query_id AS query_text",
            "neighbor_id AS profile_id",
            "1 - distance AS similarity",
        )
        ranked = top_k_per_group(
            matches, ["query_text"], [desc("similarity"), "profile_id"], k
        )
        return ranked.select("query_text", "rank", "profile_id", "similarity")

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the text's unit-length LSA embedding as `vector`, or a zero vector if its projection is negligible.

        This lets the index serve as the embedder for `candidate_search` and `hiring_search_stream`.
        """
        keyed = df.withColumn("_text", sha2(text_col, 256))
        projected = self._project(
            keyed.select(
                col("_text").alias("id"), col(text_col).alias("text")
            ).distinct()
        )
        unit_vector = transform(
            "vector", lambda x: (x / col("length")).cast("float")
        ).alias("vector")
        vectors = materialize(projected.select(col("id").alias("_text"), unit_vector))
        zero_vector = array_repeat(
            lit(0).cast("float"), max(1, len(self.singular_values))
        )
        embedded = left_join(keyed, vectors, ["_text"], df.columns)
        return embedded.select(
            *df.columns, coalesce("vector", zero_vector).alias("vector")
        )

    def _project(self, texts: DataFrame) -> DataFrame:
        matrix = _weighted(
            _count_words(texts, "id", "text"), self.vocabulary.select("word", "rarity")
        )
        return _project_vectors(
            matrix, self.vocabulary.select(col("word").alias("column"), "vector")
        )


def profile_meaning_search(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    dimensions: int = 100,
    top: int = 20,
) -> DataFrame:
    """Build and save a semantic index of the profiles, then run every logged hiring search against it."""
    output_dir = resolve_output_dir(spark, output, "profiles")
    index = SemanticIndex.build(
        profile_flat_text(spark, inputs, output_dir),
        f"{output_dir}/meaning",
        dimensions,
    )
    return index.search(read_searches(spark, inputs), top)


def search_semantic_index(
    spark: SparkSession, inputs: Inputs, index: str, top: int = 20
) -> DataFrame:
    """Run the input searches against the semantic index in the directory `index`. Source profiles are not needed."""
    return SemanticIndex.load(spark, index).search(read_searches(spark, inputs), top)


def _count_words(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return (
        texts.select(col(id_col).alias("id"), explode(words(text_col)).alias("word"))
        .groupBy("id", "word")
        .count()
    )


def _weighted(term_counts: DataFrame, idf: DataFrame) -> ShardedMatrix:
    tf_idf = col("count") * col("rarity")
    # Sum in word order so that identical texts get identical floating-point weights and tie exactly.
    doc_window = (
        Window.partitionBy("id")
        .orderBy("word")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    l2_norm = sqrt(F.sum(tf_idf * tf_idf).over(doc_window))
    weighted = left_join(term_counts, idf, ["word"], ["id"]).where("rarity > 0")
    entries = weighted.select(
        "id", col("word").alias("column"), (tf_idf / l2_norm).alias("value")
    )
    return ShardedMatrix.of(materialize(entries))


def _project_vectors(matrix: ShardedMatrix, term_vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    return (
        matrix.times(term_vectors)
        .withColumn("length", sqrt(squared_norm))
        .where(col("length") >= MIN_PROJECTION_NORM)
    )
