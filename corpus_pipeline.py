"""Pipeline that turns a raw corpus into training token ids: filter, deduplicate, mix and encode.

Every stage takes the session, the output of the previous stage, and the directory of the input tables. All stages
except the last preserve the input schema, and all of them accept an empty DataFrame.
"""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from holdfast.llm.frames import sanitize_text
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.language_id import LanguageIdentifier
from holdfast.llm.mixing import MixturePlan
from holdfast.llm.quality import RULES, QualityFilter
from holdfast.llm.queries import read_documents, read_labels
from holdfast.llm.sentence_pieces import SentencePieceModel, encode_pieces
from holdfast.llm.vocabulary_files import (
    SENTENCEPIECE_MODEL_FILE,
    resolve_vocabulary_path,
)
from holdfast.operators.reshape import present
from holdfast.sources.sinks import write_parquet
from holdfast.sources.stages import Stage, StagedJob
from holdfast.sources.storage import resolve_output_dir
from holdfast.sources.tables import compute_table_fingerprints

NEAR_DUPLICATES = {"width": 5, "threshold": 0.8}
QUALITY = {"max_false_rejection": 0.05, "confidence": 0.95, "rules": RULES}
MIX = {"max_epochs": 3, "seed": 0}


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are unambiguously classified as one of the languages labelled in the corpus.

    Texts that are null, empty, without letters, or too short or too mixed to classify are dropped. Rows with a null
    `lang` are excluded from training and filled with the predicted language; if every `lang` is null, all rows are
    dropped. Long texts are not truncated, and duplicate rows get the same result.
    """
    identified = (
        LanguageIdentifier.fit(docs)
        .identify(_pack_rows(docs, "text"))
        .where("NOT ambiguous")
    )
    labelled_row = col("original").withField(
        "lang", coalesce("original.lang", "lang_pred")
    )
    return _unpack_rows(identified.withColumn("original", labelled_row))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, with thresholds calibrated per language on documents labelled good.

    Null and empty texts are dropped. A null `lang` is treated as a separate stratum. Long texts are not truncated,
    and duplicate rows get the same result.
    """
    quality_filter = QualityFilter.calibrate(
        docs, read_labels(spark, sf_dir).where("quality = 1"), **QUALITY
    )
    return _unpack_rows(
        quality_filter.judge(_pack_rows(docs, "text", "lang")).where("kept")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows form one cluster. Null and empty texts never match and are kept. Long texts are not truncated.
    """
    return drop_near_duplicates(docs, **NEAR_DUPLICATES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights 1, 2, 3, 1, ...

    Each source's last document is truncated to fit its budget; no other text is truncated, regardless of length. An
    `n_chars` column, if present, is updated to match. Null and empty texts are dropped. A null source is treated as a
    separate source, and duplicate rows are counted individually.
    """
    updated_row = col("original")
    text_columns = present(docs, ["text", "n_chars"])
    packed = _pack_rows(docs, "doc_id", "source", *text_columns)
    mixed = MixturePlan.plan(packed, **MIX).mixture(packed)
    for name in text_columns:
        updated_row = updated_row.withField(name, col(name))
    return _unpack_rows(mixed.withColumn("original", updated_row))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `piece_ids`, `n_tokens` and `lossless` (whether the ids decode back to the exact text).

    Null and empty texts produce no ids, and long texts are not truncated. Duplicate rows are preserved, and existing
    columns with those three names are overwritten.
    """
    packed = docs.select(struct("*").dropFields("text").alias("original"), "text")
    encoded = encode_pieces(
        packed,
        SentencePieceModel(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE)),
        decode=True,
    )
    row = (
        col("original")
        .withField("piece_ids", col("piece_ids"))
        .withField("n_tokens", col("n_tokens"))
    )
    return _unpack_rows(
        encoded.withColumn(
            "original", row.withField("lossless", col("decoded") == sanitize_text())
        )
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet under `output` for the next stage to read.

    If `output` holds an earlier run, the pipeline resumes from the first stage that is incomplete, or whose input
    files, settings or vocabulary have changed.
    """

    def run_stage(
        transform: Callable[..., DataFrame],
        path: str,
        upstream_df: DataFrame | None = None,
    ) -> DataFrame:
        docs = read_documents(spark, sf_dir) if upstream_df is None else upstream_df
        return write_parquet(transform(spark, docs, sf_dir), path)

    input_fingerprints = compute_table_fingerprints(
        spark, sf_dir, "documents", "labels"
    )
    vocab_hash = hashlib.sha256(
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE).read_bytes()
    ).hexdigest()
    stage_settings = {
        "quality_rules": QUALITY,
        "near_duplicates": NEAR_DUPLICATES,
        "source_mix": MIX,
        "sentencepiece": vocab_hash,
    }
    stages: dict[str, Stage] = {}
    for name, transform in STAGES:
        stages[name] = Stage(
            partial(run_stage, transform),
            reads=list(stages)[-1:],
            settings=(input_fingerprints, stage_settings.get(name)),
        )
    job = StagedJob(spark, resolve_output_dir(spark, output, "corpus"), stages)
    return job.table(job.run())


def _pack_rows(docs: DataFrame, *inputs: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct so the operator can't overwrite its columns."""
    return docs.select(struct("*").alias("original"), *inputs)


def _unpack_rows(packed: DataFrame) -> DataFrame:
    return packed.select("original.*")
