"""Multi-label toxicity classification with a classifier chain.

Each category has a linear model whose features are word presence, text length, and the probabilities of all earlier
categories. A model is overconfident on its own training rows, so later models are trained on out-of-fold
probabilities: each comes from a model whose feature selection and fitting excluded that row. See Read et al.,
"Classifier chains for multi-label classification", 2011.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    log,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from holdfast.functions.draws import uniform
from holdfast.llm import arrays
from holdfast.llm.families import deduplicate_by_fingerprint, with_fingerprints
from holdfast.llm.frames import (
    broadcast_if_small,
    map_batches,
    sanitize_text,
    with_kernel_columns,
)
from holdfast.llm.logistic import CooMatrix, fit_logistic, sigmoid
from holdfast.llm.parameters import load_parameters, save_parameters
from holdfast.sources.storage import materialize, working_scope

# Critical value of the G-test at a significance level of 0.001.
_G_TEST_CRITICAL_VALUE = 10.83


class _BagOfWords(NamedTuple):
    """Each text's vocabulary indices and its distinct word count, including out-of-vocabulary words."""

    words: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category. `weights` are ordered as words, intercept, length, then earlier categories.

    `word_scales` holds each word's feature value: its absolute log-count ratio, or 0 if this model doesn't use it.
    """

    word_scales: np.ndarray
    weights: np.ndarray

    def probabilities(
        self, bags: _BagOfWords, previous_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the predicted probability of the category for each text."""
        return sigmoid(
            _build_features(bags, self.word_scales, previous_probs).times(self.weights)
        )


@dataclass(frozen=True)
class ClassifierChain:
    """One `CategoryClassifier` per category, in prediction order."""

    categories: Sequence[str]
    vocabulary: pa.Array
    links: Sequence[CategoryClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        folds: int = 3,
        max_training_rows: int = 50_000,
        penalty: float = 0.5,
        seed: int = 0,
    ) -> Self:
        """Train on a random sample of at most `max_training_rows` distinct labelled texts.

        `labels` has `doc_id` and a 0/1 column per category. A null label excludes the document from that category
        only. Conflicting labels for an id or a text resolve to the maximum; if an id has several texts, the one with
        the lowest digest is used. Near-duplicates with the same labels add no evidence, so they are deduplicated. A
        category with no positive examples gets probability 0.
        """
        fold = pmod(xxhash64(lit(seed), "text"), lit(folds))
        with working_scope(docs.sparkSession):
            examples_df = _sample_examples(
                docs, labels, categories, max_training_rows, seed
            ).withColumn("fold", fold)
            vocabulary, scales = _select_vocabulary(examples_df, len(categories), folds)

            def encode(texts: pa.Array) -> list[pa.Array | np.ndarray]:
                words, offsets, sizes = _encode(texts, vocabulary)
                return [arrays.to_lists(words, offsets), sizes]

            encoded = with_kernel_columns(
                examples_df, col("text"), encode, "words array<int>, size long"
            ).drop("text")
            encoded = encoded.toArrow().sort_by("digest")
        return cls(categories, vocabulary, _fit_chain(encoded, scales, penalty))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `<category>_probability`, scored on the full text, and `<category>`, true if it exceeds `threshold`.

        Text with no letters, including null or empty text, has probability 0 in all categories. Rows are scored
        independently without a shuffle, so duplicates get identical results and empty input produces empty output.
        """
        vocabulary = self.vocabulary
        classifiers = self.links

        def predict_batch(texts: pa.Array) -> list[np.ndarray]:
            bags = _encode(texts, vocabulary)
            category_probs = []
            for classifier in classifiers:
                category_probs.append(classifier.probabilities(bags, category_probs))
            return [probs * (bags.sizes > 0) for probs in category_probs]

        schema = StructType(
            [
                StructField(f"{name}_probability", DoubleType())
                for name in self.categories
            ]
        )
        scored_df = with_kernel_columns(docs, sanitize_text(), predict_batch, schema)
        return scored_df.withColumns(
            {name: col(f"{name}_probability") > threshold for name in self.categories}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier chain to a directory."""
        save_parameters(
            spark,
            f"{path}/parameters",
            categories=pa.array(self.categories, pa.string()),
            vocabulary=self.vocabulary,
            word_scales=np.array([classifier.word_scales for classifier in self.links]),
            **{
                f"weights_{i}": classifier.weights
                for i, classifier in enumerate(self.links)
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier chain written by `save`."""
        params = load_parameters(spark, f"{path}/parameters")
        classifiers = [
            CategoryClassifier(scales, params[f"weights_{i}"])
            for i, scales in enumerate(params["word_scales"])
        ]
        return cls(params["categories"].to_pylist(), params["vocabulary"], classifiers)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int, seed: int
) -> DataFrame:
    """Sample up to `most` distinct labelled texts with their `digest` and `targets` (-1 marks a missing label)."""

    def max_labels(label_cols: Iterable[Column]) -> Column:
        return array(*[coalesce(F.max(label), lit(-1)) for label in label_cols]).alias(
            "targets"
        )

    labels_by_id = labels.where(isnotnull("doc_id")).groupBy("doc_id")
    targets_df = materialize(
        labels_by_id.agg(max_labels(col(name).cast("int") for name in categories))
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    joined_df = with_fingerprints(
        texts_df.join(broadcast_if_small(targets_df), "doc_id")
    )
    sketch = struct(sha2("text", 256).alias("digest"), "marks", "lot").alias("sketch")
    by_document = joined_df.select("doc_id", "targets", sketch).groupBy(
        "doc_id", "targets"
    )
    sketches_df = by_document.agg(F.min("sketch").alias("sketch"))
    # Deduplicate before sampling so duplicates don't displace other texts. Text isn't shuffled until after sampling.
    targets = max_labels(col("targets")[i] for i in range(len(categories)))
    distinct_df = sketches_df.groupBy("sketch").agg(
        F.min("doc_id").alias("doc_id"), targets
    )
    deduplicated_df = deduplicate_by_fingerprint(
        distinct_df.select("doc_id", "targets", "sketch.*"),
        "targets",
        ["digest", "doc_id"],
    )
    sample_df = materialize(
        deduplicated_df.orderBy(uniform(["digest"], seed, "chain"), "digest").limit(
            most
        )
    )
    matched_df = texts_df.join(broadcast_if_small(sample_df), "doc_id").withColumn(
        "own_digest", sha2("text", 256)
    )
    matched_df = materialize(matched_df.dropDuplicates(["doc_id", "own_digest"]))
    return matched_df.where("own_digest = digest").drop("doc_id", "own_digest")


def _encode(texts: pa.Array, vocabulary: pa.Array) -> _BagOfWords:
    words = arrays.split_unicode_words(texts)
    row_indices, word_ids, _ = words.bags()
    vocab_ids = (
        pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy()[word_ids]
    )
    in_vocab_counts = np.bincount(row_indices[vocab_ids >= 0], minlength=len(texts))
    return _BagOfWords(
        vocab_ids[vocab_ids >= 0],
        arrays.prefix_sums(in_vocab_counts),
        np.bincount(row_indices, minlength=len(texts)),
    )


def _build_features(
    bags: _BagOfWords, word_scales: np.ndarray, previous_probs: Sequence[np.ndarray]
) -> CooMatrix:
    selected = np.flatnonzero(word_scales[bags.words])
    vocab_ids = bags.words[selected].astype(np.intp)
    shape = (len(bags.sizes), len(word_scales))
    word_features = CooMatrix(
        arrays.parent_indices(bags.offsets)[selected],
        vocab_ids,
        word_scales[vocab_ids],
        shape,
    )
    return word_features.beside(
        np.column_stack([np.ones(shape[0]), np.log1p(bags.sizes), *previous_probs])
    )


def _fit_chain(
    examples: pa.Table, scales: np.ndarray, penalty: float
) -> list[CategoryClassifier]:
    """Fit the chain. `scales[category, fold]` are the word scales with that fold held out; the last use all folds."""
    words = examples["words"].combine_chunks()
    row_folds = examples["fold"].to_numpy()
    bags = _BagOfWords(
        words.flatten().to_numpy(),
        arrays.list_offsets(words),
        examples["size"].to_numpy(),
    )
    all_targets = (
        pc.list_flatten(examples["targets"]).to_numpy().reshape(-1, len(scales)).T
    )
    classifiers, oof_probs = [], []

    def fit_classifier(category: int, holdout_fold: int) -> CategoryClassifier:
        targets = all_targets[category]
        word_scales = scales[category, holdout_fold]
        train_mask = (targets >= 0) & (row_folds != holdout_fold)
        weights = fit_logistic(
            _build_features(bags, word_scales, oof_probs),
            targets > 0,
            train_mask.astype(float),
            penalty,
        )
        if not targets[train_mask].any():
            weights[len(word_scales)] = -np.inf
        return CategoryClassifier(word_scales, weights)

    folds = scales.shape[1] - 1
    for category in range(len(scales)):
        classifiers.append(fit_classifier(category, folds))
        if category + 1 < len(scales):
            fold_probs = np.array(
                [
                    fit_classifier(category, fold).probabilities(bags, oof_probs)
                    for fold in range(folds)
                ]
            )
            oof_probs.append(fold_probs[row_folds, np.arange(len(row_folds))])
    return classifiers


def _select_vocabulary(
    examples_df: DataFrame, num_categories: int, folds: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the words selected by any model, and their scales indexed by category and held-out fold.

    Each model selects the words that are significantly associated with its category in its own training rows.
    """
    cells = list(product(range(num_categories), range(folds), (0, 1)))
    count_cols = {cell: "n_{}_{}_{}".format(*cell) for cell in cells}

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words, row_folds = (
                arrays.split_unicode_words(batch["text"]),
                batch["fold"].to_numpy(),
            )
            row_indices, word_ids, _ = words.bags()
            targets = (
                batch["targets"]
                .flatten()
                .to_numpy()
                .reshape(-1, num_categories)
                .clip(max=1)
            )
            cell_masks = (
                (targets[:, category] == label) & (row_folds == fold)
                for category, fold, label in cells
            )
            counts = [
                np.bincount(word_ids[mask[row_indices]], minlength=len(words.distinct))
                for mask in cell_masks
            ]
            yield pa.record_batch(
                [words.distinct, *counts], ["word", *count_cols.values()]
            )

    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in count_cols.values()]
    schema = ", ".join(
        ["word string", *(f"{name} long" for name in count_cols.values())]
    )
    counts_df = materialize(
        map_batches(examples_df, count_words, schema).groupBy("word").agg(*sum_exprs)
    )
    totals = counts_df.agg(*sum_exprs).first()

    def select_significant_words(category: int, holdout_fold: int) -> dict[str, float]:
        class_cols = [
            [
                count_cols[category, fold, label]
                for fold in range(folds)
                if fold != holdout_fold
            ]
            for label in (0, 1)
        ]
        class_totals = [sum(totals[name] for name in cols) for cols in class_cols]
        if not all(class_totals):
            return {}
        g_statistic, scale = _association_stats(
            [sum(map(col, cols)) for cols in class_cols],
            [n / sum(class_totals) for n in class_totals],
        )
        return dict(
            counts_df.where(g_statistic > _G_TEST_CRITICAL_VALUE)
            .select("word", scale)
            .collect()
        )

    scales_by_model = [
        select_significant_words(category, holdout_fold)
        for category, holdout_fold in product(range(num_categories), range(folds + 1))
    ]
    vocabulary = sorted(set().union(*scales_by_model))
    scales = np.array(
        [
            [word_scales.get(word, 0.0) for word in vocabulary]
            for word_scales in scales_by_model
        ]
    )
    return pa.array(vocabulary, pa.string()), scales.reshape(
        num_categories, folds + 1, len(vocabulary)
    )


def _association_stats(
    counts: Sequence[Column], proportions: Sequence[float]
) -> tuple[Column, Column]:
    """Return the G statistic and smoothed absolute log ratio of a word's class counts, given expected proportions."""
    total = sum(counts)
    terms = [
        when(n > 0, n * log(n / (total * p))).otherwise(0)
        for n, p in zip(counts, proportions)
    ]
    negative, positive = (n / p + 2 for n, p in zip(counts, proportions))
    return 2 * sum(terms), F.abs(log(positive / negative))
