"""Exact token counts for sizing a corpus and finding documents that exceed a context window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from holdfast.llm.byte_pairs import BytePairModel
from holdfast.llm.frames import sanitize_text, with_kernel_columns


def count_tokens(
    docs: DataFrame, model: BytePairModel, max_tokens: int = 512
) -> DataFrame:
    """Add `n_tokens`, `n_bytes` (UTF-8) and `over_limit` (more than `max_tokens` tokens) for each document.

    Pre-tokens known to encode as a single token are counted directly; only the rest go through BPE merges. No special
    tokens are added and texts are never truncated. Null or empty text has a count of 0. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input produces empty output.
    """
    counts_df = with_kernel_columns(
        docs, sanitize_text(), lambda texts: [model.count(texts)], "n_tokens long"
    )
    n_bytes = octet_length(sanitize_text()).cast("long")
    return counts_df.withColumns(
        {"n_bytes": n_bytes, "over_limit": col("n_tokens") > max_tokens}
    )
