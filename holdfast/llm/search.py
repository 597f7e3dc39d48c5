"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own documents into shards of bounded size, so indexing shuffles only term counts. Shards are
searched with block-max WAND using corpus-wide statistics: document count, mean length and document frequencies. A
document's score is therefore independent of its shard, and merging the per-shard top k gives the exact global top k.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from holdfast.llm import arrays
from holdfast.llm.frames import map_batches, sanitize_text, with_kernel_columns
from holdfast.llm.wand import TopHits, Shard
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import (
    materialize,
    read_json_document,
    create_working_dir,
    working_scope,
    write_json_document,
)

_SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<long>, sizes array<long>, postings binary, counts binary"
_HITS_SCHEMA = "query long, doc_id long, score double"
_RANKED_SCHEMA = f"{_HITS_SCHEMA}, rank int"
# Terms are runs of characters in the Unicode letter, mark and number categories.
_TERM_CATEGORIES = "LMN"
_MAX_SHARD_DOCUMENTS = 1 << 16
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
# Impact scores are rounded up to multiples of this, so sums are exact in any order and identical texts tie exactly.
_IMPACT_UNIT = 2.0**-32
# Shards are searched in waves that grow by this factor. Hits from earlier waves set the initial pruning threshold.
_QUERY_BATCH_GROWTH = 8


class _Postings(NamedTuple):
    """Ids and lengths for a batch of documents, plus each posting's term, document index and term frequency."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    documents: np.ndarray
    counts: np.ndarray


class _QueryBlock(NamedTuple):
    """A block of queries, encoded as lists of indices into the sorted distinct `terms`, plus the search parameters."""

    queries: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    mean_length: float
    k: int
    k1: float
    b: float


@dataclass(frozen=True)
class SearchIndex:
    """A persisted inverted index: its `shards`, per-term document `frequencies` and corpus totals."""

    shards: DataFrame
    frequencies: DataFrame
    documents: int
    words: int
    waves: list[int]

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, shard_postings: int = 2_000_000
    ) -> Self:
        """Index the full text of every row and write the index to `path`, or to a working directory by default.

        Terms are lowercased and hashed to 64 bits. A null or empty text counts as a document of length 0 and never
        matches a query. Duplicate rows and rows with a null id are indexed as separate documents.
        """
        spark = docs.sparkSession
        path = path or create_working_dir(spark)
        texts_df = docs.select(
            coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)),
            sanitize_text(),
        )
        shards = map_batches(
            texts_df.toDF("doc_id", "text"),
            partial(_build_shards, most=shard_postings),
            _SHARD_SCHEMA,
        )
        partition_number = spark_partition_id() + 1
        wave = -sum(
            (partition_number % _QUERY_BATCH_GROWTH**power == 0).cast("int")
            for power in range(1, 8)
        )
        shards = write_parquet(shards.withColumn("wave", wave), f"{path}/shards")

        posting_sizes_df = shards.select(inline(arrays_zip("terms", "sizes"))).toDF(
            "term", "size"
        )
        write_parquet(
            posting_sizes_df.groupBy("term").agg(F.sum("size").alias("frequency")),
            f"{path}/frequencies",
        )
        totals = shards.select("wave", explode("lengths").alias("length")).agg(
            count("*").alias("documents"),
            zeroifnull(F.sum("length")).alias("words"),
            sort_array(collect_set("wave")).alias("waves"),
        )
        write_json_document(spark, f"{path}/totals.json", totals.first().asDict())
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `build`."""
        totals = read_json_document(spark, f"{path}/totals.json")
        return cls(
            spark.read.parquet(f"{path}/shards"),
            spark.read.parquet(f"{path}/frequencies"),
            **totals,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 2_000_000,
    ) -> DataFrame:
        """Return the top `k` documents for each row of `queries` (`query_id`, `text`).

        The output columns are `query_id`, `rank`, `doc_id` and `score`. Each distinct term in the full query text
        counts once, with idf = ln(1 + (N - df + 0.5) / (df + 0.5)). Ties are broken by ascending `doc_id`, nulls last.
        Only documents that share a term with the query match, so a null or empty query, or an empty index, returns no
        rows. Duplicate queries each get their own results. Queries are processed in blocks of about `block_terms`
        terms, with one index scan per block.
        """

        def extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
            postings = _postings(np.zeros(len(texts)), texts)
            return [
                arrays.to_lists(
                    postings.terms,
                    postings.documents.searchsorted(np.arange(len(texts) + 1)),
                )
            ]

        with working_scope(queries.sparkSession) as scope:
            parsed_df = with_kernel_columns(
                queries, sanitize_text(), extract_distinct_terms, "terms array<long>"
            )
            parsed_df = materialize(
                parsed_df.select(
                    "query_id", "terms", monotonically_increasing_id().alias("query")
                )
            )
            blocks = (
                self._block(block_df, k, k1, b)
                for block_df in _in_blocks(parsed_df.drop("query_id"), k, block_terms)
            )
            hits = self._search_blocks(blocks).join(parsed_df.drop("terms"), "query")
            doc_id = nullif("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id")
            return scope.keep(hits.select("query_id", "rank", doc_id, "score"))

    def _block(self, parsed_df: DataFrame, k: int, k1: float, b: float) -> _QueryBlock:
        query_table = parsed_df.select("query", "terms").toArrow().sort_by("query")
        term_lists = query_table["terms"].combine_chunks()
        terms, term_indices = np.unique(
            term_lists.flatten().to_numpy(), return_inverse=True
        )
        query_terms_df = parsed_df.select(explode("terms").alias("term")).distinct()
        matched_terms = self.frequencies.join(
            query_terms_df, "term", "left_semi"
        ).toArrow()
        doc_freqs = np.zeros(len(terms))
        doc_freqs[terms.searchsorted(matched_terms["term"].to_numpy())] = matched_terms[
            "frequency"
        ].to_numpy()
        idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        query_keys = query_table["query"].to_numpy()
        offsets = arrays.list_offsets(term_lists)
        mean_length = self.words / self.documents if self.words else 1.0
        return _QueryBlock(
            query_keys,
            term_indices.astype(np.int32),
            offsets,
            terms,
            idf,
            mean_length,
            k,
            k1,
            b,
        )

    def _search_blocks(self, blocks: Iterable[_QueryBlock]) -> DataFrame:
        """Write all hits to one table, so the query plan and intermediate tables don't grow with the block count."""
        spark = self.shards.sparkSession
        output_dir = create_working_dir(spark)
        for block_id, block in enumerate(blocks):
            with working_scope(spark):
                write_parquet(
                    self._search_block(block), f"{output_dir}/block={block_id}"
                )
        return spark.read.schema(_RANKED_SCHEMA).parquet(output_dir)

    def _search_block(self, block: _QueryBlock) -> DataFrame:
        """Search the shards one wave at a time. Later waves return only hits that reach the k-th best score so far."""
        top_k_df = self.shards.sparkSession.createDataFrame([], _RANKED_SCHEMA).limit(0)
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "doc_id")
        )
        for wave in self.waves:
            kth_hits = top_k_df.where(col("rank") == block.k).toArrow()
            min_scores = np.zeros(len(block.queries))
            min_scores[block.queries.searchsorted(kth_hits["query"].to_numpy())] = (
                kth_hits["score"].to_numpy()
            )
            search_fn = partial(_search_shards, block=block, floors=min_scores)
            hits = map_batches(
                self.shards.where(col("wave") == wave), search_fn, _HITS_SCHEMA
            ).union(top_k_df.drop("rank"))
            top_k_df = materialize(
                hits.withColumn("rank", rank).where(col("rank") <= block.k)
            )
        return top_k_df


def _in_blocks(parsed_df: DataFrame, k: int, block_terms: int) -> Iterator[DataFrame]:
    """Split the queries into blocks of about `block_terms` terms and hits. Each block reads only its own partition."""
    num_blocks = math.ceil(
        (parsed_df.agg(F.sum(size("terms") + k)).first()[0] or 1) / block_terms
    )
    partitioned_df = parsed_df.withColumn(
        "block", pmod(xxhash64("query"), lit(num_blocks))
    ).repartitionByRange("block", "query")
    stored_df = write_parquet(
        partitioned_df,
        f"{create_working_dir(parsed_df.sparkSession)}/queries",
        ["block"],
    )
    return (stored_df.where(col("block") == block_id) for block_id in range(num_blocks))


def _postings(doc_ids: np.ndarray, texts: pa.Array) -> _Postings:
    words = arrays.split_unicode_words(texts, _TERM_CATEGORIES)
    doc_indices, word_indices, term_freqs = words.bags()
    terms = words.hashes().view(np.int64)[word_indices]
    return _Postings(
        doc_ids,
        np.diff(words.offsets),
        terms,
        doc_indices.astype(np.int32),
        term_freqs.astype(np.int32),
    )


def _build_shards(
    batches: Iterable[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a task's documents into shards, flushing at `most` postings or before exceeding the document limit."""
    buffer: list[_Postings] = []
    chunk_size = _MAX_SHARD_DOCUMENTS // 4
    for batch in batches:
        for chunk in (
            chunk
            for start in range(0, len(batch), chunk_size)
            for chunk in arrays.slice_batch(batch.slice(start, chunk_size))
        ):
            postings = _postings(chunk["doc_id"].to_numpy().copy(), chunk["text"])
            doc_offset = sum(len(entry.doc_ids) for entry in buffer)
            buffer.append(postings._replace(documents=postings.documents + doc_offset))
            if (
                sum(len(entry.terms) for entry in buffer) >= most
                or doc_offset + len(chunk) + chunk_size > _MAX_SHARD_DOCUMENTS
            ):
                yield _build_shard_row(buffer)
                buffer = []
    if buffer:
        yield _build_shard_row(buffer)


def _build_shard_row(chunks: list[_Postings]) -> pa.RecordBatch:
    doc_ids, lengths, terms, doc_indices, term_freqs = map(np.concatenate, zip(*chunks))
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    starts = arrays.run_starts(terms)
    sizes = np.diff(starts, append=len(terms))
    list_cols = {
        "doc_ids": doc_ids,
        "lengths": lengths,
        "terms": terms[starts],
        "sizes": sizes,
    }
    binary_cols = {
        "postings": doc_indices[order].astype(np.uint16),
        "counts": term_freqs[order],
    }
    return pa.record_batch(
        {
            name: arrays.to_lists(values, np.array([0, len(values)]))
            for name, values in list_cols.items()
        }
        | {name: [values.tobytes()] for name, values in binary_cols.items()}
    )


def _load_shard(
    row: dict[str, pa.Scalar], block: _QueryBlock
) -> tuple[Shard, np.ndarray]:
    """Load the shard's posting lists for the block's terms and compute their BM25 impact scores.

    Also return each term's posting list index, or -1 if the term is not in the shard.
    """
    doc_ids, lengths, terms, sizes = (
        row[name].values.to_numpy() for name in ("doc_ids", "lengths", "terms", "sizes")
    )
    _, shard_term_idx, block_term_idx = np.intersect1d(
        terms, block.terms, assume_unique=True, return_indices=True
    )
    positions = arrays.span_indices(
        arrays.prefix_sums(sizes)[shard_term_idx], sizes[shard_term_idx]
    )
    postings = np.frombuffer(row["postings"].as_buffer(), np.uint16)[positions]
    term_freqs = np.frombuffer(row["counts"].as_buffer(), np.int32)[positions]
    saturation = block.k1 * (1 - block.b + block.b * lengths / block.mean_length)
    scaled_impacts = np.repeat(
        block.idf[block_term_idx] * (block.k1 + 1) / _IMPACT_UNIT, sizes[shard_term_idx]
    )
    scaled_impacts *= term_freqs / (term_freqs + saturation[postings])
    term_to_list = np.full(len(block.terms), -1)
    term_to_list[block_term_idx] = np.arange(len(block_term_idx))
    return (
        Shard(
            doc_ids,
            sizes[shard_term_idx],
            postings,
            np.ceil(scaled_impacts) * _IMPACT_UNIT,
        ),
        term_to_list,
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], block: _QueryBlock, floors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits across a task's shards, carrying the pruning threshold from shard to shard."""
    hits = [TopHits()] * len(block.queries)
    for batch in batches:
        for row in zip(*batch.columns):
            shard, term_to_list = _load_shard(dict(zip(batch.column_names, row)), block)
            for query_idx, min_score in enumerate(floors):
                list_indices = term_to_list[
                    block.numbers[
                        block.offsets[query_idx] : block.offsets[query_idx + 1]
                    ]
                ]
                hits[query_idx] = shard.search(
                    list_indices[list_indices >= 0], hits[query_idx], block.k, min_score
                )
    if hits:
        scores, doc_ids = map(np.concatenate, zip(*hits))
        query_keys = np.repeat(
            block.queries, [len(query_hits.scores) for query_hits in hits]
        )
        yield pa.record_batch({"query": query_keys, "doc_id": doc_ids, "score": scores})
