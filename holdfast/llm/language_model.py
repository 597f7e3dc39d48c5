"""An open-vocabulary hidden Markov language model, trained on every token of a corpus.

Texts are tokenized into words, with A-Z lowercased, followed by an end-of-text token. Each hidden state emits a symbol,
which in turn emits a token. The most frequent tokens have dedicated symbols. The rest are hashed to shared symbols by
their first and last letters, and are emitted in proportion to their smoothed counts. A text's probability is therefore
the forward algorithm's likelihood of its symbols times one factor per token, and the matrix sizes are independent of
the vocabulary size.

The vocabulary table holds exact counts for all tokens. A bounded set of the most frequent tokens is sent to every task.
The remaining tokens are looked up with a join, which avoids skew because the hot keys are already excluded.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from holdfast.llm import arrays
from holdfast.llm.frames import (
    map_batches,
    sum_over_partitions,
    sanitize_text,
    with_kernel_columns,
)
from holdfast.llm.markov import HiddenMarkovModel
from holdfast.llm.parameters import load_parameters, save_parameters
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import (
    materialize,
    read_json_document,
    working_scope,
    write_json_document,
)

log = logging.getLogger(__name__)

# Additive smoothing pseudocount, applied to both seen and unseen tokens.
SMOOTHING = 0.1

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_MAX_SYMBOLS = 1 << 16
_MAX_FREQUENT_TOKEN_BYTES = 64


class _TokenBatch(NamedTuple):
    """A batch of tokenized texts, with each distinct token's symbol and training count (0 unless it is frequent)."""

    words: arrays.Words
    symbols: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _Lexicon:
    """The vocabulary data sent to every task: the frequent tokens and the total smoothed count of each symbol."""

    frequent: pa.Array
    counts: np.ndarray
    symbol_totals: np.ndarray
    shared_symbols: int

    def look_up(self, texts: pa.Array) -> _TokenBatch:
        words = _tokenize(texts)
        rank = pc.index_in(words.distinct, self.frequent).fill_null(-1).to_numpy()
        has_dedicated_symbol = (rank >= 0) & (
            rank < len(self.symbol_totals) - self.shared_symbols
        )
        symbols = np.where(
            has_dedicated_symbol,
            self.shared_symbols + rank,
            _hash_to_shared_symbols(words.distinct, self.shared_symbols),
        )
        return _TokenBatch(
            words, symbols.astype(np.uint16), np.append(self.counts, 0)[rank]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model: the `vocabulary` table (`token`, `count`), its totals, and the HMM over symbols."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    markov: HiddenMarkovModel
    _lexicon: _Lexicon

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 12,
        iterations: int = 5,
        frequent_tokens: int = 200_000,
        seed: int = 0,
        own_symbols: int = 4096,
        shared_symbols: int = 4096,
    ) -> Self:
        """Build the vocabulary from all rows, then run `iterations` rounds of Baum-Welch over the full texts.

        Null texts are treated as empty and contribute only the end-of-text token. Duplicate rows are counted each
        time. Empty input produces an empty vocabulary. `frequent_tokens` limits the number of tokens sent to tasks, of
        which the top `own_symbols` get dedicated symbols. All other tokens are hashed into `shared_symbols` buckets
        and keep their exact counts in the vocabulary table. More symbols let the states distinguish more words, but
        require more training data.
        """
        if own_symbols < 0 or not 0 < shared_symbols <= _MAX_SYMBOLS - own_symbols:
            raise ValueError(
                f"There must be a shared symbol, and no more than {_MAX_SYMBOLS} symbols in all"
            )
        texts = docs.select(sanitize_text().alias("text"))
        count_tokens = partial(_count_tokens, shared_symbols=shared_symbols)
        batch_counts = map_batches(
            texts, count_tokens, "token string, symbol int, count long"
        )
        vocabulary = materialize(
            batch_counts.groupBy("token", "symbol").agg(F.sum("count").alias("count"))
        )
        lexicon, train_tokens, distinct_tokens = _summarize_vocabulary(
            vocabulary, frequent_tokens, own_symbols, shared_symbols
        )
        symbol_probs = lexicon.symbol_totals / lexicon.symbol_totals.sum()

        def encode_symbols(batch: pa.Array) -> list[pa.Array]:
            words, symbols, _ = lexicon.look_up(batch)
            return [
                arrays.from_bytes(
                    symbols[words.numbers], words.offsets * symbols.itemsize
                )
            ]

        hmm = HiddenMarkovModel.initial(symbol_probs, states, seed)
        with working_scope(docs.sparkSession):
            sequences = with_kernel_columns(
                texts, col("text"), encode_symbols, "symbols binary"
            ).select("symbols")
            # Sort by length so that similar-length sequences are batched together and share time steps.
            sequences = materialize(sequences.sortWithinPartitions(length("symbols")))
            for iteration in range(iterations):
                log.info("Baum-Welch iteration %d of %d", iteration + 1, iterations)
                expected_counts = _compute_expected_counts(
                    sequences, hmm.in_single_precision()
                )
                hmm = HiddenMarkovModel.from_counts(expected_counts, symbol_probs)
        return cls(vocabulary, train_tokens, distinct_tokens, hmm, lexicon)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

        Both scores are log10 probabilities of the full text: `score` under this model and `base_score` under a
        smoothed unigram baseline. Null and empty texts are scored as a single end-of-text token. Rows with duplicate or
        null ids are scored independently. Empty input returns an empty result. Other columns are ignored.
        """
        lexicon, hmm = self._lexicon, self.markov

        def score_frequent_tokens(texts: pa.Array) -> list[np.ndarray | pa.Array]:
            (distinct, token_ids, offsets), symbols, counts = lexicon.look_up(texts)
            is_rare = (counts == 0)[token_ids]
            log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
            log_totals = arrays.list_sums(
                np.log10(lexicon.symbol_totals)[symbols][token_ids], offsets
            )
            return [
                np.diff(offsets),
                arrays.list_sums(log_counts[token_ids], offsets),
                hmm.log10_likelihoods(symbols[token_ids], offsets) - log_totals,
                arrays.to_lists(
                    distinct.take(token_ids[is_rare]),
                    arrays.prefix_sums(is_rare)[offsets],
                ),
            ]

        with working_scope(docs.sparkSession) as scope:
            schema = "n_tokens long, log_counts double, log_symbols double, rare array<string>"
            partial_scores = with_kernel_columns(
                docs.select("doc_id", "text"),
                sanitize_text(),
                score_frequent_tokens,
                schema,
            ).drop("text")
            partial_scores = partial_scores.withColumns(
                {"row": monotonically_increasing_id(), "n_rare": F.size("rare")}
            )
            partial_scores = materialize(partial_scores)
            rare_tokens = partial_scores.select(
                "row", explode("rare").alias("token")
            ).join(self.vocabulary, "token", "left")
            rare_sums = rare_tokens.groupBy("row").agg(
                count("count").alias("rare_known"),
                F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("rare_log_counts"),
            )
            log_counts = col("log_counts") + zeroifnull("rare_log_counts")
            log_total = math.log10(
                self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
            )
            scores = partial_scores.join(rare_sums, "row", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_tokens") - col("n_rare") + zeroifnull("rare_known")).alias(
                    "n_known"
                ),
                (log_counts - col("n_tokens") * log_total).alias("base_score"),
                (log_counts + col("log_symbols")).alias("score"),
            )
            return scope.keep(scores)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory at `path`. Until saved, the vocabulary is only a temporary working table."""
        write_parquet(self.vocabulary, f"{path}/vocabulary")
        save_parameters(spark, f"{path}/markov", **vars(self.markov))
        lexicon_overrides = {"shared_symbols": np.array([self._lexicon.shared_symbols])}
        save_parameters(
            spark, f"{path}/lexicon", **vars(self._lexicon) | lexicon_overrides
        )
        totals = {
            "train_tokens": self.train_tokens,
            "distinct_tokens": self.distinct_tokens,
        }
        write_json_document(spark, f"{path}/totals.json", totals)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`. The vocabulary is read lazily from `path`."""
        lexicon_params = load_parameters(spark, f"{path}/lexicon")
        return cls(
            spark.read.parquet(f"{path}/vocabulary"),
            markov=HiddenMarkovModel(**load_parameters(spark, f"{path}/markov")),
            _lexicon=_Lexicon(
                **lexicon_params
                | {"shared_symbols": lexicon_params["shared_symbols"].item()}
            ),
            **read_json_document(spark, f"{path}/totals.json"),
        )


def _tokenize(texts: pa.Array) -> arrays.Words:
    distinct, token_ids, offsets = arrays.split_words(texts)
    with_end_token = pa.concat_arrays(
        [distinct.cast(pa.string()), pa.array([_END_TOKEN])]
    )
    return arrays.Words(
        with_end_token,
        np.insert(token_ids, offsets[1:], len(distinct)),
        offsets + np.arange(len(offsets)),
    )


def _hash_to_shared_symbols(tokens: pa.Array, n_symbols: int) -> np.ndarray:
    """Hash each token's first byte and last two bytes, which are good indicators of its language and part of speech."""
    data, offsets = arrays.to_bytes(tokens)
    padded = np.append(data, [0, 0]).astype(np.uint64)
    lengths = np.diff(offsets)
    first = padded[offsets[:-1]]
    last = padded[offsets[1:] - 1]
    second_last = padded[offsets[1:] - 2]
    affix_key = (first << 16 | last << 8) * (lengths > 0) | second_last * (lengths > 1)
    return (arrays.mix_hash64(affix_key) % n_symbols).astype(np.int32)


def _count_tokens(
    batches: Iterator[pa.RecordBatch], shared_symbols: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        distinct, token_ids, _ = _tokenize(batch["text"])
        symbols = _hash_to_shared_symbols(distinct, shared_symbols)
        yield pa.record_batch(
            {"token": distinct, "symbol": symbols, "count": np.bincount(token_ids)}
        )


def _summarize_vocabulary(
    vocabulary: DataFrame, most: int, own_symbols: int, shared_symbols: int
) -> tuple[_Lexicon, int, int]:
    """Return a lexicon of up to `most` frequent tokens, the total token count, and the distinct token count."""
    # Take whole log-count bins, highest first. This avoids a global sort and bounds the row count before collecting.
    short_tokens = vocabulary.where(octet_length("token") <= _MAX_FREQUENT_TOKEN_BYTES)
    count_bin = floor(16 * log2("count"))
    histogram = sorted(short_tokens.groupBy(count_bin).count().collect(), reverse=True)
    selected_bins = [
        bin_id
        for (bin_id, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= most
    ]
    frequent = short_tokens.where(
        count_bin >= min(selected_bins, default=math.inf)
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    counts = frequent["count"].to_numpy()

    symbol_stats = (
        vocabulary.groupBy("symbol").agg(F.sum("count"), count("*")).toArrow()
    )
    symbols, token_counts, distinct_counts = (
        column.to_numpy() for column in symbol_stats.columns
    )
    dedicated_totals = counts[:own_symbols] + SMOOTHING
    # Each shared symbol's total includes the pseudocount of one unseen token and excludes tokens with dedicated symbols.
    shared_totals = (
        np.bincount(symbols, token_counts + SMOOTHING * distinct_counts, shared_symbols)
        + SMOOTHING
    )
    shared_totals -= np.bincount(
        frequent["symbol"].to_numpy()[:own_symbols], dedicated_totals, shared_symbols
    )
    lexicon = _Lexicon(
        frequent["token"].combine_chunks(),
        counts,
        np.append(shared_totals, dedicated_totals),
        shared_symbols,
    )
    return lexicon, int(token_counts.sum()), int(distinct_counts.sum())


def _compute_expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel
) -> np.ndarray:
    def compute_batch_counts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        data, offsets = arrays.to_bytes(batch["symbols"])
        return enumerate(hmm.expected_counts(data.view(np.uint16), offsets // 2))

    n_symbols, n_states = hmm.emissions.shape
    return sum_over_partitions(
        sequences, compute_batch_counts, (n_states, 1 + n_states + n_symbols)
    )
