"""Unicode-aware text expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from string import Template
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    format_string,
    left,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    translate,
    upper,
    when,
)
from pyspark.sql.types import StringType

from holdfast.functions.arithmetic import ColumnLike, as_column, is_true

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Letters, digits and the underscore. Java's lookbehind only steps by full code points if the pattern itself
# contains a supplementary (non-BMP) character, so the class explicitly includes one such letter.
WORD_CHARACTER = "[\\p{L}\\p{N}_\N{DESERET CAPITAL LETTER LONG I}]"

# Maps typographic dashes and quotes to their ASCII replacements.
ASCII_PUNCTUATION_MAP = {"–": "-", "—": "-", "‘": '"', "’": '"', "“": '"', "”": '"'}


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace, unlike `trim`, which only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_to_null(text: ColumnLike) -> Column:
    """Strip the text and return null if the result is empty."""
    return nullif(strip(text), lit(""))


def contains_any(text: ColumnLike, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases as a substring. Null text returns false."""
    return is_true(
        reduce(
            or_, [as_column(text).contains(phrase) for phrase in phrases], lit(False)
        )
    )


def word_count(text: ColumnLike) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(r"\P{IsWhite_Space}+"))


def words(text: ColumnLike) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return transform(tokens, lambda token: lower(token))


def title_case(text: ColumnLike) -> Column:
    """Uppercase the first letter in each run of letters and lowercase the rest: `ab2cd` becomes `Ab2Cd`."""
    segments = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)

    def capitalize(segment: Column) -> Column:
        capitalized = concat(
            upper(left(segment, lit(1))), lower(substr(segment, lit(2)))
        )
        return when(segment.rlike(r"\A\p{L}"), capitalized).otherwise(segment)

    return array_join(transform(segments, capitalize), "")


def normalize_text(text: ColumnLike) -> Column:
    """Normalize the text to Unicode NFC and replace typographic dashes and quotes with ASCII.

    Spark has no built-in for NFC. Text entirely below U+0300 is already normalized, so it isn't sent to the UDF.
    """

    @pandas_udf(StringType())
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    text = as_column(text)
    normalized = coalesce(
        normalize_nfc(when(text.rlike(r"[^\x00-\x{2FF}]"), text)), text
    )
    return translate(
        normalized,
        "".join(ASCII_PUNCTUATION_MAP),
        "".join(ASCII_PUNCTUATION_MAP.values()),
    )


class RewriteRule(NamedTuple):
    """A rule that replaces a literal phrase, ignoring ASCII case, wherever it has no adjacent word character."""

    phrase: str
    replacement: str
    whole_text_only: bool = False

    @property
    def pattern(self) -> str:
        """The regex for the phrase. Lookbehind is slow, so it only runs after the phrase has matched."""
        phrase = re.escape(self.phrase)
        if self.whole_text_only:
            return rf"(?i)\A{phrase}\z"
        return f"(?i){phrase}(?!{WORD_CHARACTER})(?<!{WORD_CHARACTER}{phrase})"


def rewrite_phrases(text: ColumnLike, rules: Sequence[RewriteRule]) -> Column:
    """Apply the rewrite rules in order, each to the output of the previous one.

    A combined regex acts as a prefilter, so text without any of the phrases is scanned once instead of once per rule.
    """
    text = rewritten = as_column(text)
    for rule in rules:
        replacement = re.sub(r"[\\$]", r"\\\g<0>", rule.replacement)
        rewritten = regexp_replace(rewritten, rule.pattern, replacement)
    any_phrase = "|".join(re.escape(rule.phrase) for rule in rules)
    return when(
        text.rlike(rf"(?i)(?:\A|\W)(?:{any_phrase})(?!\w)"), rewritten
    ).otherwise(text)


def fill_template(
    template: str, values: Mapping[str, ColumnLike], missing: str = ""
) -> Column:
    """Substitute columns for a template's `$name` placeholders. Nulls render as `missing`, and `$$` as a literal `$`."""
    format_specifiers = {
        name: f"%{position}$s" for position, name in enumerate(values, 1)
    }
    format_args = [
        coalesce(as_column(value).cast("string"), lit(missing))
        for value in values.values()
    ]
    return format_string(
        Template(template.replace("%", "%%")).substitute(format_specifiers),
        *format_args,
    )
