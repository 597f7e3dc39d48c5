"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits. Each bit splits the languages into two classes, and a binary naive
Bayes classifier over character 1- to 4-grams is trained on that split. The predicted language is the one whose codeword
has the lowest weighted loss against the classifier margins, with each classifier weighted by its accuracy on that
language. See Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output coding", 2008.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.llm import arrays
from holdfast.llm.frames import sum_over_partitions, sanitize_text, with_kernel_columns
from holdfast.llm.parameters import load_parameters, save_parameters

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 16
# Sentinel bucket for n-grams that would extend past the end of a word. It is never counted and has zero weight.
_NULL_NGRAM_BUCKET = 1 << _BUCKET_BITS
# Interpolation weight for smoothing each language's n-gram distribution toward the mean of all languages.
_SMOOTHING = 0.02
# N-gram count (about one word's worth) at which a text's margins are shrunk to half those of a long text.
_HALF_EVIDENCE = 20
_LOSS_SLOPE = 2.0
_SCORE_SHARPNESS = 6.0


def build_code_matrix(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code if short, else the best separated of 200 random codes."""
    code_length = math.ceil(10 * math.log2(max(n_languages, 1)))
    if (n_splits := 2 ** max(n_languages - 1, 0) - 1) <= code_length:
        return 1 - 2 * (
            np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1
        )
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(np.resize([1, -1], (n_languages, 1)), code_length)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """An ECOC language classifier.

    `code` is the code matrix and `trust` holds the decoding weights, both indexed by language and bit. `weights` holds
    the n-gram weights of each bit's classifier.
    """

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = 256) -> Self:
        """Train on the full `text` of every row that contains a letter and has a `lang` label other than `und`.

        Languages are weighted equally, regardless of how many texts they have. Model size depends only on the number
        of languages. Raises `ValueError` if there are more than `max_languages`.
        """
        examples = docs.where(col("lang") != UNDETERMINED).select(
            "lang", sanitize_text().alias("text")
        )
        labels = sorted(
            row.lang
            for row in examples.select("lang")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
        if len(labels) > max_languages:
            raise ValueError(f"There are more than {max_languages} languages")

        def count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            for label_index, words in _group_words_by_language(batch, labels):
                buckets, offsets = _hash_ngrams(words.distinct)
                occurrences = np.repeat(
                    np.bincount(words.numbers), np.diff(offsets)
                ).astype(float)
                yield label_index, sum(
                    np.bincount(row, occurrences, _NULL_NGRAM_BUCKET + 1)
                    for row in buckets
                )[:_NULL_NGRAM_BUCKET]

        counts = sum_over_partitions(
            examples, count_ngrams, (len(labels), _NULL_NGRAM_BUCKET)
        )
        has_text = counts.any(axis=1)
        languages = list(compress(labels, has_text))
        code = build_code_matrix(len(languages))
        if len(languages) < 2:
            return cls(
                languages,
                code,
                np.zeros((0, _NULL_NGRAM_BUCKET + 1)),
                np.zeros(code.shape),
            )
        model = cls(
            languages,
            code,
            _compute_bit_weights(counts[has_text], code),
            np.ones(code.shape),
        )

        def count_correct_bits(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray]]:
            for language_index, words in _group_words_by_language(batch, languages):
                yield language_index, (
                    model.margins(words) * code[language_index] > 0
                ).sum(axis=0)

        correct_counts = (
            sum_over_partitions(examples, count_correct_bits, code.shape) + 1
        )
        return replace(
            model, trust=correct_counts / correct_counts.sum(axis=1, keepdims=True)
        )

    def identify(self, docs: DataFrame, min_lead: float = 0.1) -> DataFrame:
        """Add `lang_pred`, a confidence `score` from 0 to 1, and an `ambiguous` flag, based only on the full text.

        A prediction is ambiguous if the loss gap between the two nearest codewords is less than `min_lead`; the gap is
        about 1 for a long monolingual text. Ties resolve to the first language in code point order. Null, empty and
        letterless texts are labelled `und` with score 0 and flagged as ambiguous, as are all texts if the model has no
        languages. Rows are classified independently, so duplicates get identical results. Empty input returns an empty
        result.
        """

        def predict_batch(texts: pa.Array) -> list[np.ndarray]:
            nearest, score, loss_gap = self.decode(
                self.margins(arrays.split_unicode_words(texts))
            )
            is_classifiable = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            ) & bool(self.languages)
            labels = np.array([*self.languages, UNDETERMINED], object)
            return [
                labels[np.where(is_classifiable, nearest, -1)],
                score * is_classifiable,
                ~is_classifiable | (loss_gap < min_lead),
            ]

        return with_kernel_columns(
            docs,
            sanitize_text(),
            predict_batch,
            "lang_pred string, score double, ambiguous boolean",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory at `path`."""
        languages = pa.array(self.languages, pa.string())
        save_parameters(
            spark, f"{path}/parameters", **vars(self) | {"languages": languages}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        params = load_parameters(spark, f"{path}/parameters")
        return cls(params.pop("languages").to_pylist(), **params)

    def margins(self, words: arrays.Words) -> np.ndarray:
        """Return the classifier margin for each text and bit, about +1 or -1 for a long monolingual text."""
        buckets, offsets = _hash_ngrams(words.distinct)

        def sum_per_text(position_values: np.ndarray) -> np.ndarray:
            return arrays.list_sums(
                arrays.list_sums(position_values, offsets).astype(float)[words.numbers],
                words.offsets,
            )

        normalizer = (
            sum_per_text((buckets != _NULL_NGRAM_BUCKET).sum(axis=0)) + _HALF_EVIDENCE
        )
        sums = [
            sum_per_text(weights.take(buckets).sum(axis=0)) for weights in self.weights
        ]
        return np.reshape(sums, (len(sums), len(normalizer))).T / normalizer[:, None]

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's nearest codeword index, its softmax probability, and the loss gap to the second nearest."""
        if len(self.languages) < 2:
            return (
                np.zeros(len(margins), int),
                np.ones(len(margins)),
                np.full(len(margins), np.inf),
            )
        distances = sum(
            np.logaddexp(0, -sign * _LOSS_SLOPE * margins)
            @ (self.trust * (self.code == sign)).T
            for sign in (1, -1)
        )
        loss_gaps = distances - distances.min(axis=1, keepdims=True)
        return (
            distances.argmin(axis=1),
            1 / np.exp(-_SCORE_SHARPNESS * loss_gaps).sum(axis=1),
            np.sort(loss_gaps)[:, 1],
        )


def _group_words_by_language(
    batch: pa.RecordBatch, languages: Sequence[str]
) -> Iterator[tuple[int, arrays.Words]]:
    """Yield the index and tokenized texts of each of `languages` that appears in the batch."""
    for language in set(batch["lang"].unique().to_pylist()) & set(languages):
        yield languages.index(language), arrays.split_unicode_words(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram order and position in the space-padded words, plus the word offsets."""
    code_points, offsets = arrays.code_points(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    buckets = np.empty((_MAX_NGRAM_ORDER, len(code_points)), np.intp)
    hashes = np.zeros(len(code_points), np.uint32)
    for step in range(_MAX_NGRAM_ORDER):
        # Fibonacci (golden ratio multiplicative) hashing: the high bits depend on every character so far.
        hashes = (hashes + np.roll(code_points, -step)) * np.uint32(0x9E3779B1)
        buckets[step] = hashes >> (32 - _BUCKET_BITS)
        buckets[step, offsets[1:, None] - 1 - np.arange(step)] = _NULL_NGRAM_BUCKET
    return buckets, offsets


def _compute_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return each bit's n-gram log-likelihood ratios, scaled so that the mean margins of its two classes differ by 2."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * (
        frequencies.mean(axis=0) + 1 / _NULL_NGRAM_BUCKET
    ) / 2
    positive_probs, negative_probs = (
        ((code == sign) / (code == sign).sum(axis=0)).T @ smoothed for sign in (1, -1)
    )
    log_ratios = np.log(positive_probs / negative_probs)
    half_gaps = np.maximum(
        ((positive_probs - negative_probs) * log_ratios).sum(axis=1, keepdims=True) / 2,
        1e-9,
    )
    return np.pad(log_ratios / half_gaps, [(0, 0), (0, 1)]).astype(np.float32)
