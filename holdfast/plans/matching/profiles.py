"""Flatten nested JSON candidate profiles into labelled text and build a persistent vector index over them."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    when,
)

from holdfast.functions.json_fields import extract_json_fields
from holdfast.functions.text import strip_to_null
from holdfast.operators.embedding import Embedder, WordEmbedder
from holdfast.operators.neighbours import exact_knn
from holdfast.operators.postings import search_posting_lists, build_posting_lists
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import (
    exists,
    materialize,
    resolve_output_dir,
    read_json_document,
    write_json_document,
)
from holdfast.sources.tables import Inputs, read_table

log = logging.getLogger(__name__)

# Label and JSON path for each line of the profile text that follows the candidate name.
_ENTRY_FIELD_PATHS = {
    "Current Title": ("work_experience", 0, "job_title"),
    "Current Company": ("work_experience", 0, "organization"),
    "Domain Space": ("enrichment", "domain_space"),
    "Functional Background": ("enrichment", "functional_background"),
    "PE Experience": ("enrichment", "pe_backed_experience"),
    "PE Companies": ("enrichment", "pe_backed_companies"),
    "Exit Experience": ("enrichment", "exit_experience"),
    "Company Financials": ("enrichment", "company_financials"),
    "Operating Metrics": ("enrichment", "operating_metrics"),
    "Tenure Stability": ("enrichment", "tenure_stability"),
    "Narrative Summary": ("narrative_summary",),
}
_NAME_FIELD_PATHS = {"first": ("name", "first"), "last": ("name", "last")}


def _build_flat_text(fields: Column) -> Column:
    name = strip_to_null(
        concat_ws(" ", *[fields[part].text for part in _NAME_FIELD_PATHS])
    )
    values = {"Candidate Name": name} | {
        label: fields[label].text for label in _ENTRY_FIELD_PATHS
    }
    values["PE Companies"] = concat_ws(", ", fields["PE Companies"].strings)
    lines = [
        concat(lit(f"{label}: "), coalesce(value, lit("Unknown")))
        for label, value in values.items()
    ]
    return when(fields.isNotNull(), concat_ws("\n", *lines))


def flatten_profiles(documents: DataFrame) -> DataFrame:
    """Return `profile_id`, `file_name` and `flat_text` per `.json` file; text is null unless it is one JSON object."""
    return (
        documents.where(col("file_name").endswith(".json"))
        .withColumn(
            "fields",
            extract_json_fields("body", _NAME_FIELD_PATHS | _ENTRY_FIELD_PATHS),
        )
        .select(
            "profile_id",
            "file_name",
            _build_flat_text(col("fields")).alias("flat_text"),
        )
    )


def profile_flat_text(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Flatten each profile into twelve `Label: value` lines. Malformed documents are listed in the output directory.

    The input may be a table of file names and bodies, or a directory with one JSON document per file.
    """
    profiles = materialize(
        flatten_profiles(read_table(spark, inputs, "candidate_profiles"))
    )
    path = f"{resolve_output_dir(spark, output, 'profiles')}/unreadable_profiles"
    if malformed_count := write_parquet(
        profiles.where(isnull("flat_text")).drop("flat_text"), path
    ).count():
        log.warning(
            "%d profile documents are unreadable; they are listed in %s",
            malformed_count,
            path,
        )
    return profiles.where(isnotnull("flat_text")).drop("file_name")


@dataclass(frozen=True)
class ProfileIndex:
    """A persisted table of `profile_id`, `flat_text` and `vector`, with the embedder that produced the vectors.

    The default embedder's vectors are sparse and are also saved as an inverted index (`postings`), so a search reads
    only profiles that share a term with the query. Custom embeddings are assumed dense and are compared blockwise.
    """

    profiles: DataFrame
    embedder: Embedder
    postings: DataFrame | None = None

    @classmethod
    def build(
        cls, texts: DataFrame, index_dir: str, embedder: Embedder | None = None
    ) -> Self:
        """Embed the texts and overwrite the index. If no embedder is given, fit and save a `WordEmbedder`."""
        uses_default_embedder = embedder is None
        postings = None
        write_json_document(texts.sparkSession, f"{index_dir}/index.json", None)
        embedder = embedder or WordEmbedder.fit(texts, "flat_text")
        profiles = write_parquet(
            embedder.embed(texts, "flat_text"), f"{index_dir}/index"
        )
        if uses_default_embedder:
            embedder.save(f"{index_dir}/embedder")
            sparse_vectors = embedder.embed_sparse(
                profiles.selectExpr("profile_id AS id", "flat_text"), "flat_text"
            )
            postings = write_parquet(
                build_posting_lists(sparse_vectors), f"{index_dir}/postings"
            )
        write_json_document(
            texts.sparkSession,
            f"{index_dir}/index.json",
            {"own_embedder": uses_default_embedder},
        )
        return cls(profiles, embedder, postings)

    @staticmethod
    def is_stored(spark: SparkSession, index_dir: str) -> bool:
        """Return whether the directory contains a fully written index."""
        return exists(spark, f"{index_dir}/index.json") and bool(
            read_json_document(spark, f"{index_dir}/index.json")
        )

    @classmethod
    def load(
        cls, spark: SparkSession, index_dir: str, embedder: Embedder | None = None
    ) -> Self:
        """Load a saved index. If it was built with a custom embedder, the same embedder must be passed."""
        if read_json_document(spark, f"{index_dir}/index.json") != {
            "own_embedder": embedder is None
        }:
            raise ValueError(
                f"The index in {index_dir} must be complete, and be searched with the embedder that built it"
            )
        profiles = spark.read.parquet(f"{index_dir}/index")
        if embedder:
            return cls(profiles, embedder)
        return cls(
            profiles,
            WordEmbedder.load(f"{index_dir}/embedder"),
            spark.read.parquet(f"{index_dir}/postings"),
        )

    def retrieve(self, searches: DataFrame, k: int) -> DataFrame:
        """Return `query_text` and `profile_id` for the `k` nearest profiles to each distinct search."""
        queries = searches.selectExpr("query_text AS id", "query_text")
        if self.postings is None:
            corpus = self.profiles.withColumnRenamed("profile_id", "id")
            nearest = exact_knn(self.embedder.embed(queries, "query_text"), corpus, k)
        else:
            nearest = search_posting_lists(
                self.embedder.embed_sparse(queries, "query_text"), self.postings, k
            )
        return nearest.selectExpr("query_id AS query_text", "neighbor_id AS profile_id")


def build_index(
    spark: SparkSession, inputs: Inputs, output: str | None, embedder: Embedder | None
) -> ProfileIndex:
    """Flatten the profiles, then build and save their index."""
    output_dir = resolve_output_dir(spark, output, "profiles")
    return ProfileIndex.build(
        profile_flat_text(spark, inputs, output_dir), output_dir, embedder
    )


def profile_vector_index(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Build and save the search index of profile texts and their vectors."""
    return build_index(spark, inputs, output, embedder).profiles
