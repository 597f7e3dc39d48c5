"""Quality rules with cutoffs calibrated to bound the false rejection rate. Uses only built-in Spark functions.

The rules tighten together over a sequence of strictness levels, fixed before any labels are seen. In each stratum, the
documents labelled good form a holdout set. Each level is tested on it with an exact binomial test, under the null
hypothesis that its false rejection rate exceeds the limit. Levels are tested from most to least lenient, stopping at
the first failure, which needs no multiple-testing correction (fixed-sequence testing). The significance level is
divided among the strata (Bonferroni correction). See Angelopoulos et al., "Learn then Test", 2021.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.families import deduplicate_by_fingerprint, with_fingerprints
from holdfast.llm.frames import (
    NON_SPACE_PATTERN,
    WORD_PATTERN,
    broadcast_if_small,
    let,
    sanitize_text,
    with_struct_fields,
)
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import (
    materialize,
    read_json_document,
    working_scope,
    write_json_document,
)

NUM_LEVELS = 12
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW_SIZE = 5


@dataclass(frozen=True)
class QualityRule:
    """Rejects texts whose `signal`, a SQL expression over the text metrics, is beyond a positive cutoff.

    The cutoff is interpolated geometrically from `lenient` at level 1 to `strict` at the last level.
    """

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a level, or null for level 0, which rejects nothing."""
        cutoffs = [
            self.lenient * (self.strict / self.lenient) ** (step / (NUM_LEVELS - 1))
            for step in range(NUM_LEVELS)
        ]
        return get(lit([round(cutoff, 6) for cutoff in cutoffs]), level - 1)

    def rejects(self, level: Column) -> Column:
        """Return whether a text's metrics fail the rule at the given level."""
        signal = expr(self.signal)
        cutoff = self.cutoff(level)
        return coalesce(
            signal > cutoff if self.strict < self.lenient else signal < cutoff,
            lit(False),
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", lenient=2.0, strict=0.1),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", lenient=0.9, strict=0.3
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", lenient=30.0, strict=10.0
    ),
    QualityRule(
        "short_words", "try_divide(word_chars, n_words)", lenient=1.5, strict=3.0
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars)", lenient=0.9, strict=0.3
    ),
    QualityRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", lenient=0.9, strict=0.3
    ),
)


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add metrics computed over each full text, and `base_failed`. Null text is treated as empty, with all counts 0.

    `n_words` counts words delimited by ASCII whitespace and `word_chars` counts their code points. `n_symbols`,
    `n_capitals` and `n_non_letters` count characters within those words. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by word 5-grams that
    occur more than once. `base_failed` flags texts with fewer than 10 words or more than 20% repeated words.
    """
    text = sanitize_text()

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _REPEAT_WINDOW_SIZE, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_SPACE_PATTERN)
    )
    metrics_df = with_struct_fields(
        docs,
        let(
            all_words,
            lambda words: let(
                non_blank_lines, lambda lines: build_metrics(words, lines)
            ),
        ),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


@dataclass(frozen=True)
class QualityFilter:
    """Quality rules and the strictest level that each stratum's holdout set supports.

    `levels` has one row for each stratum in which any level passed, with the columns `stratum`, `level`, `n_holdout`,
    `n_rejected`, `p_value` and the per-rule `cutoffs`.
    """

    rules: Sequence[QualityRule]
    stratum: str
    levels: DataFrame

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        good_ids: DataFrame,
        stratum: str = "lang",
        max_false_rejection: float = 0.05,
        confidence: float = 0.95,
        rules: Sequence[QualityRule] = RULES,
    ) -> Self:
        """Calibrate a level per stratum on all documents whose `doc_id` is in `good_ids`.

        With the given `confidence`, simultaneously across strata, the rules reject at most `max_false_rejection` of
        the good texts that pass the base check. Near-duplicates are not independent samples, so they are deduplicated
        within each stratum. Null is a valid stratum. Strata with no labels, or too few to reach significance, are
        filtered by the base check only.
        """
        with working_scope(docs.sparkSession) as scope:
            good_df = docs.join(
                broadcast_if_small(good_ids.select("doc_id")), "doc_id", "left_semi"
            )
            holdout_df = with_text_metrics(
                good_df.select("text", col(stratum).cast("string").alias("stratum"))
            )
            all_levels = sequence(lit(1), lit(NUM_LEVELS))
            n_levels_passed = size(
                F.filter(
                    all_levels, lambda level: size(_failed_rules(rules, level)) == 0
                )
            )
            eligible_df = holdout_df.where("NOT base_failed").select(
                "stratum", "text", n_levels_passed.alias("passed")
            )
            deduplicated_df = deduplicate_by_fingerprint(
                with_fingerprints(eligible_df), "stratum", ["passed"]
            )
            counts_df = materialize(
                deduplicated_df.groupBy("stratum", "passed").count()
            )
            alpha = (1 - confidence) / max(
                1, counts_df.select("stratum").distinct().count()
            )

            rejected_count = when(col("passed") < col("level"), col("count")).otherwise(
                0
            )
            tests_df = (
                counts_df.withColumn("level", explode(all_levels))
                .groupBy("stratum", "level")
                .agg(
                    F.sum("count").alias("n_holdout"),
                    F.sum(rejected_count).alias("n_rejected"),
                )
                .withColumn(
                    "p_value",
                    binomial_cdf(
                        col("n_rejected"), col("n_holdout"), max_false_rejection
                    ),
                )
            )
            # Rejections and p-values never decrease with the level, so the passing levels always form a prefix.
            strictest_level = F.max("level").over(Window.partitionBy("stratum"))
            passing_df = tests_df.where(col("p_value") <= alpha).withColumn(
                "strictest", strictest_level
            )
            cutoffs = struct(
                *[rule.cutoff(col("level")).alias(rule.name) for rule in rules]
            )
            levels_df = (
                passing_df.where("level = strictest")
                .drop("strictest")
                .withColumn("cutoffs", cutoffs)
            )
            return cls(rules, stratum, scope.keep(levels_df))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the `with_text_metrics` columns, the stratum's `rule_level`, the names of the `failed_rules`, and `kept`.

        A text is kept if it passes the base check and every rule; a value exactly at a cutoff passes. Null and empty
        texts fail the base check. Rows are evaluated independently, so duplicates get the same result and an empty
        input gives an empty result.
        """
        levels_df = broadcast_if_small(
            self.levels.select(_stratum_key("stratum"), "level")
        )
        joined_df = docs.select(
            struct("*").alias("row"), _stratum_key(self.stratum)
        ).join(levels_df, "stratum_key", "left")
        row_with_level = col("row").withField("rule_level", coalesce("level", lit(0)))
        metrics_df = with_text_metrics(
            joined_df.select(row_with_level.alias("row")).select("row.*")
        )
        evaluated_df = metrics_df.withColumn(
            "failed_rules", _failed_rules(self.rules, col("rule_level"))
        )
        return evaluated_df.withColumn(
            "kept", ~col("base_failed") & (size("failed_rules") == 0)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules and the calibrated levels, including their test statistics, to a directory."""
        write_parquet(self.levels, f"{path}/levels")
        write_json_document(
            spark,
            f"{path}/rules.json",
            {"stratum": self.stratum, "rules": list(map(asdict, self.rules))},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved filter. The guarantee holds for corpora whose good texts are distributed like the holdout."""
        config = read_json_document(spark, f"{path}/rules.json")
        return cls(
            [QualityRule(**rule) for rule in config["rules"]],
            config["stratum"],
            spark.read.parquet(f"{path}/levels"),
        )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most `successes` in `trials`, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_total = greatest(acc["total"], log_term) + log1p(
            exp(-F.abs(acc["total"] - log_term))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_prob_zero = trials * log1p(lit(-probability))
    k_values = array_remove(sequence(lit(0), successes), 0)
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return aggregate(k_values, initial, add_term, lambda acc: exp(acc["total"]))


def _stratum_key(column: str) -> Column:
    """Return a fixed-width, null-safe join key for the stratum column."""
    return xxhash64(col(column).cast("string"), isnull(column)).alias("stratum_key")


def _failed_rules(rules: Sequence[QualityRule], level: Column) -> Column:
    return array_compact(
        array(*[when(rule.rejects(level), rule.name) for rule in rules])
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Most texts have no duplicate n-gram hashes and skip the sort."""
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW_SIZE)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_REPEAT_WINDOW_SIZE)]

    def find_repeated_starts(ngrams: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                get(ngrams, index - 1)["words"], get(ngrams, index + 1)["words"]
            )

        return sort_array(F.filter(ngrams, has_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        new_word_counts = transform(
            repeated_starts,
            lambda start, i: least(
                lit(_REPEAT_WINDOW_SIZE), start - get(repeated_starts, i - 1)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    def count_from_hashes(hashes: Column) -> Column:
        def build_entry(ngram_hash: Column, start: Column) -> Column:
            return struct(
                ngram_hash.alias("hash"),
                concat_ws(" ", *get_ngram(start)).alias("words"),
                start.alias("start"),
            )

        exact_count = let(
            let(sort_array(transform(hashes, build_entry)), find_repeated_starts),
            count_covered_words,
        )
        return when(size(array_distinct(hashes)) < size(hashes), exact_count).otherwise(
            0
        )

    return let(
        transform(starts, lambda start: xxhash64(*get_ngram(start))), count_from_hashes
    )
