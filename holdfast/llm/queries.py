"""Queries that apply a single operator, with its production settings, to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    to_json,
    when,
)

from holdfast.functions.arithmetic import constant_array
from holdfast.llm.alignment import TokenAligner
from holdfast.llm.byte_pairs import BytePairModel
from holdfast.llm.chat import format_conversations
from holdfast.llm.chat_digests import digest_conversations
from holdfast.llm.exact_duplicates import find_exact_duplicates
from holdfast.llm.jaccard import find_near_duplicates
from holdfast.llm.language_id import LanguageIdentifier
from holdfast.llm.language_model import LanguageModel
from holdfast.llm.link_counts import LinkCounts
from holdfast.llm.mixing import MixturePlan
from holdfast.llm.quality import QualityFilter
from holdfast.llm.search import SearchIndex
from holdfast.llm.sentence_pieces import SentencePieceModel, encode_pieces
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.toxicity import ClassifierChain
from holdfast.llm.vocabulary_files import (
    BYTE_PAIR_MODEL_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_vocabulary_path,
)
from holdfast.llm.whitening import WhiteningModel, quantize_vector
from holdfast.sources.storage import materialize, working_scope
from holdfast.sources.tables import Inputs, resolve_table_path


def read_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(resolve_table_path(spark, inputs, "documents"))


def read_labels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the labels for a subset of the documents: `doc_id`, plus `quality` and `toxic` as 0 or 1."""
    return spark.read.parquet(resolve_table_path(spark, inputs, "labels"))


def fold(num_folds: int) -> Column:
    """Assign a zero-based fold from the CRC32 of `doc_id`, which other tools can reproduce.

    A null id is treated as an empty string.
    """
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds


def sentencepiece_round_trip(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its piece ids and decoded text."""
    model = SentencePieceModel(
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return encode_pieces(read_documents(spark, inputs), model, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2(btrim(to_json("piece_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents over 512 tokens."""
    model = BytePairModel(resolve_vocabulary_path(BYTE_PAIR_MODEL_FILE, tokenizer_dir))
    return count_tokens(read_documents(spark, inputs), model).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def source_mix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's word allocation, with source weights 1, 2, 3, 1, ... and at most three epochs each."""
    return MixturePlan.plan(read_documents(spark, inputs)).allotments()


def language_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus; the rest is flagged `held_out`."""
    docs = read_documents(spark, inputs).withColumn("held_out", fold(4) == 2)
    predictions_df = LanguageIdentifier.fit(docs.where("NOT held_out")).identify(docs)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def quality_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter.

    Thresholds are calibrated per language on the documents labelled as high quality.
    """
    docs = read_documents(spark, inputs)
    evaluated_df = QualityFilter.calibrate(
        docs, read_labels(spark, inputs).where("quality = 1")
    ).judge(docs)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "rule_level", failed_rules
    )


def language_model_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each document's log10 probability with models trained on 90% of the corpus; the rest is `held_out`."""
    docs = read_documents(spark, inputs)
    held_out = fold(10) == 0
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each document's toxicity with a classifier chain over two labels: spam (low quality), then toxic."""
    docs = read_documents(spark, inputs)
    labels = read_labels(spark, inputs).withColumn("spam", 1 - col("quality"))
    scored_df = ClassifierChain.fit(docs, labels, ["spam", "toxic"]).classify(docs)
    return scored_df.select("doc_id", "toxic", "toxic_probability", "spam_probability")


def related_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the corpus's top 10 BM25 matches for the full text of each document whose id is divisible by 100."""
    docs = read_documents(spark, inputs)
    queries = docs.where(col("doc_id") % 100 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    with working_scope(spark) as scope:
        return scope.keep(SearchIndex.build(docs).search(queries))


def near_duplicate_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group near-duplicates by linking documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    return find_near_duplicates(read_documents(spark, inputs), width=3, threshold=0.9)


def conversation_round_trip(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each conversation's turns and of the text its loss mask selects, decoded from the token ids."""
    model = BytePairModel(resolve_vocabulary_path(BYTE_PAIR_MODEL_FILE, tokenizer_dir))
    return digest_conversations(format_conversations(turns, model), model)


def exact_duplicate_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group documents whose texts are identical up to whitespace, and flag the one to keep in each group."""
    return find_exact_duplicates(read_documents(spark, inputs))


def tokenizer_alignment(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score the links by corpus frequency."""
    docs = read_documents(spark, inputs)
    bpe_path, sentencepiece_path = (
        resolve_vocabulary_path(name, tokenizer_dir)
        for name in (BYTE_PAIR_MODEL_FILE, SENTENCEPIECE_MODEL_FILE)
    )
    link_counts = LinkCounts.fit(
        docs,
        TokenAligner(BytePairModel(bpe_path), SentencePieceModel(sentencepiece_path)),
    )
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = (
        when(col("n_groups") > 0, sha2("notation", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored_df = link_counts.score(docs, keep=[*summary_cols, digest, "n_group_links"])
    return scored_df.select(
        *summary_cols, "n_best", "count_sum", "groups_sha256", "n_group_links"
    )


def whitened_embeddings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each embedding's whitened coordinates on the top 32 components, after flooring it to multiples of 1/64.

    `deviation` is null if it overflows a long, which takes tens of millions of vectors.
    """
    embeddings = spark.read.parquet(resolve_table_path(spark, inputs, "embeddings"))
    with working_scope(spark) as scope:
        quantized_df = materialize(
            embeddings.select(
                "vec_id", quantize_vector("embedding", 64, 1_000_000).alias("vector")
            )
        )
        model = WhiteningModel.fit(quantized_df, components=32)
        whitened_df = scope.keep(model.whiten(quantized_df).drop("vector"))
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        get(constant_array(model.explained.tolist()), "pos")
        .cast("double")
        .alias("explained"),
        lit(model.identity_error(whitened_df)).alias("identity_error"),
    )
