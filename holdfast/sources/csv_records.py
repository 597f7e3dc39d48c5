"""Record boundary detection for large CSV files whose quoted fields contain newlines.

A task that starts mid-file cannot tell whether it is inside a quoted field. Ignoring escaped (doubled) quotes, a quote
at the start of a field *flips* that state, and any other quote *resets* it to unquoted: it either closes a field or is
a literal, as in `5" pipe`. The state at any position is therefore the parity of the flips since the last reset, which
can be computed as a prefix sum: first over each file's per-split summaries, then over the lines within each split.
"""

import codecs
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    count_if,
    decode,
    element_at,
    every,
    isnotnull,
    isnull,
    lag,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from holdfast.functions.arithmetic import flag, is_true
from holdfast.sources.bucketed import read_bucketed, write_bucketed
from holdfast.sources.storage import materialize, plain_path, create_working_dir

_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_SPLIT_KEY = ["file", "split"]


def find_multiline_files(raw_df: DataFrame, encoding: str) -> dict[str, bool]:
    """Find the files in a text scan that have multiline quoted fields, mapped to whether Spark splits the file.

    Raises `ValueError` if a file ends inside a quoted field, which means it is truncated or missing a quote.
    """
    split_states = _compute_split_states(
        _parse_lines(raw_df.where(col("value").contains('"')), encoding)
    )
    agg_exprs = (
        F.max("is_split"),
        F.max("has_flips").alias("is_open"),
        max_by("ends_inside", "split"),
    )
    files = (
        split_states.groupBy("file")
        .agg(*agg_exprs)
        .where("is_open")
        .drop("is_open")
        .collect()
    )
    if unclosed_paths := sorted(
        plain_path(file) for file, _, ends_inside in files if ends_inside
    ):
        raise ValueError(f"{unclosed_paths[0]} ends inside a quoted field")
    return {plain_path(file): is_split for file, is_split, _ in files}


def read_multiline_records(
    spark: SparkSession, paths: Sequence[str], encoding: str, line_sep: str = "\n"
) -> DataFrame:
    """Read each raw CSV record into a `record` column, dropping headers, blank lines and record terminators.

    Records are reassembled within their input splits. Only the `overhang` is shuffled: the lines of a split's last
    record that continue into later splits.
    """
    # Spark recomputes split sizes for each job from the available executors. Persist the lines to pin the boundaries.
    path = f"{create_working_dir(spark)}/lines"
    write_bucketed(
        _parse_lines(spark.read.text(list(paths), lineSep=line_sep), encoding),
        path,
        _SPLIT_KEY,
    )
    lines = read_bucketed(spark, path)
    tagged_df = lines.join(_find_continuation_splits(lines), _SPLIT_KEY, "left")
    is_overhang = isnotnull("continues") & (
        isnull("first_close") | (col("line") <= col("first_close"))
    )
    joined_text = array_join(
        sort_array(collect_list(struct("split", "line", "text")))["text"], line_sep
    )
    overhangs = materialize(
        tagged_df.where(is_overhang)
        .groupBy("file", "continues")
        .agg(joined_text.alias("overhang"))
    )
    window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    record = concat_ws(line_sep, "beginning", when(col("is_open"), col("overhang")))
    return (
        _with_quote_state(tagged_df.where(~is_overhang), window)
        .where(col("ends_inside") | ~col("text").isin("", "\r"))
        .withColumn(
            "number",
            count_if(~col("ends_inside")).over(
                window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
            ),
        )
        .where("split > 0 OR number > 0")
        .groupBy(*_SPLIT_KEY, "number")
        .agg(joined_text.alias("beginning"), every("ends_inside").alias("is_open"))
        .join(overhangs.withColumnRenamed("continues", "split"), _SPLIT_KEY, "left")
        .select(rtrim(record, lit("\r")).alias("record"))
    )


def _parse_lines(raw_df: DataFrame, encoding: str) -> DataFrame:
    """Return each line's position and decoded `text`, and whether it `resets` and then `flips` the quote state."""
    is_utf8 = codecs.lookup(encoding).name == "utf-8"
    text = (
        make_valid_utf8("value")
        if is_utf8
        else decode(col("value").cast("binary"), encoding)
    )
    lines = raw_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        (col("_metadata.file_block_length") < col("_metadata.file_size")).alias(
            "is_split"
        ),
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        when(
            col("value").contains('"'), split(replace(text, lit('""')), '[^,]"')
        ).alias("stretches"),
    )
    transition_cols = {
        "resets": is_true(array_size("stretches") > 1),
        "flips": is_true(regexp_count(element_at("stretches", -1), lit('"')) % 2 == 1),
    }
    return lines.withColumns(transition_cols).drop("stretches")


def _with_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the `ends_inside` quote state, assuming each window partition starts outside a quoted field."""
    running_window = window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
    flips_at_reset = F.max(
        when(col("resets"), col("all_flips") - flag(col("flips")))
    ).over(running_window)
    counted_df = transitions_df.withColumn(
        "all_flips", count_if("flips").over(running_window)
    )
    return counted_df.withColumn(
        "ends_inside", (col("all_flips") - zeroifnull(flips_at_reset)) % 2 == 1
    )


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's `ends_inside` state and `first_close`, the line that would end a carried-over record."""
    line = col("line")
    summaries = lines.groupBy("file", "split", "is_split").agg(
        F.max("resets").alias("resets"),
        F.max("flips").alias("has_flips"),
        F.max(when(col("resets"), line)).alias("last_reset"),
        collect_list(when(col("flips"), line)).alias("flips"),
        F.min(when(col("resets") != col("flips"), line)).alias("first_close"),
    )
    has_odd_flips = (
        size(F.filter("flips", lambda flip_line: flip_line >= zeroifnull("last_reset")))
        % 2
        == 1
    )
    return _with_quote_state(
        summaries.withColumn("flips", has_odd_flips),
        Window.partitionBy("file").orderBy("split"),
    )


def _find_continuation_splits(lines: DataFrame) -> DataFrame:
    """Find splits that start mid-record, with that record's first split (`continues`) and last line (`first_close`)."""
    window = Window.partitionBy("file").orderBy("split")
    begins_record = ~col("starts_inside") | isnotnull("first_close")
    return materialize(
        _compute_split_states(lines)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(window))
        .withColumn(
            "continues",
            F.max(when(begins_record, col("split"))).over(
                window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
            ),
        )
        .where("starts_inside")
        .select("file", "split", "first_close", "continues")
    )
