"""Question-answer pairing for conversations logged as alternating turns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from holdfast.functions.arithmetic import integer_divide
from holdfast.operators.sequences import OrderedGroups
from holdfast.operators.skew import HotKeys, hot_keys
from holdfast.sources.tables import Inputs, read_deduplicated, read_table


def pair_turns(turns: DataFrame, skewed_keys: HotKeys | None = None) -> DataFrame:
    """Pair each conversation's turns by position (1 with 2, 3 with 4). An unpaired final turn gets a null answer."""
    numbered = (
        OrderedGroups.of(turns, ["conv_id"], ["turn", "role", "text"], skewed_keys)
        .numbered("position")
        .rows
    )
    side_conditions = {
        "question": col("position") % 2 == 1,
        "answer": col("position") % 2 == 0,
    }
    aggregations = [
        F.max(when(is_side, col(source_column))).alias(output_column)
        for side, is_side in side_conditions.items()
        for source_column, output_column in (("turn", f"{side}_turn"), ("text", side))
    ]
    pair_no = integer_divide(col("position") + 1, lit(2)).cast("int")
    return numbered.groupBy("conv_id", pair_no.alias("pair_no")).agg(*aggregations)


def flatten_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot the output of `pair_turns` to one row per `conv_id` and `position`, with its `turn` and `text`."""
    stack_expr = "stack(2, 2 * pair_no - 1, question_turn, question, 2 * pair_no, answer_turn, answer)"
    return pairs.selectExpr("conv_id", f"{stack_expr} AS (position, turn, text)").where(
        isnotnull("turn")
    )


def conversation_turn_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each conversation's question-answer pairs, excluding system messages and rows with a null `turn`."""
    turns = read_deduplicated(
        spark,
        inputs,
        "conversations",
        isnotnull("turn") & ~col("role").eqNullSafe("system"),
    )
    return pair_turns(
        turns, hot_keys(read_table(spark, inputs, "conversations"), ["conv_id"])
    )
