"""Revenue at risk: expected versus actual premium income and cash value lost to lapses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from holdfast.functions.arithmetic import decode
from holdfast.functions.dates import month_index
from holdfast.operators.quantiles import decile_edges, decile_label
from holdfast.operators.ranking import keep_first_per_key
from holdfast.plans.lapse.cases import read_cases
from holdfast.plans.lapse.score_reports import SCORE_COLUMN
from holdfast.plans.lapse.terms import HORIZON_MONTHS, NET_VALUE_SQL, POLICY_MONTH_KEY
from holdfast.sources.storage import materialize
from holdfast.sources.tables import Inputs

PAYMENTS_PER_YEAR = {"A": 1, "S": 2, "Q": 4, "M": 12}


def point_in_time_lapse_rates(
    cases: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute the cumulative lapse rate (`chance`) per `month` and `decile`, using only outcomes known by that month."""
    monthly = cases.groupBy("month", month_index("val_dt").alias("number"), "decile")
    monthly = monthly.agg(count("*").alias("cases"), F.sum("target").alias("lapses"))
    window = (
        Window.partitionBy("decile")
        .orderBy("number")
        .rangeBetween(Window.unboundedPreceding, -horizon)
    )
    return monthly.select(
        "month",
        "decile",
        (F.sum("lapses").over(window) / F.sum("cases").over(window)).alias("chance"),
    )


def revenue_at_risk(
    cases: DataFrame, score_col: str, group_col: str = "prod_grp"
) -> DataFrame:
    """Compute expected and actual lapses, annual premium lost and cash value lost per month and group of scored cases.

    Scores are calibrated rather than used directly: a case's lapse probability is its decile's rate from
    `point_in_time_lapse_rates`. Cases are deduplicated to the latest snapshot per policy and month. Only those with a
    non-null probability count as `rated` and contribute to the sums.
    """
    annual_premium = col("modal_prem_bld") * decode("prem_mode", PAYMENTS_PER_YEAR)
    amounts = zeroifnull(annual_premium).alias("premium"), greatest(
        expr(NET_VALUE_SQL), lit(0.0)
    ).alias("cash")
    cases = materialize(
        cases.select(
            "snapshot_id",
            *POLICY_MONTH_KEY,
            "val_dt",
            group_col,
            score_col,
            "target",
            *amounts
        )
    )
    cases = cases.withColumn(
        "decile", decile_label(score_col, decile_edges(cases, score_col))
    )
    # Safe to broadcast: one row per calendar month and decile, regardless of the number of cases.
    lapse_rates = broadcast(point_in_time_lapse_rates(cases))
    lapse_prob = zeroifnull("chance")
    outcome = when(isnotnull("chance"), col("target")).otherwise(0)
    return (
        keep_first_per_key(cases, POLICY_MONTH_KEY, [desc("snapshot_id")])
        .join(lapse_rates, ["month", "decile"])
        .groupBy("month", group_col)
        .agg(
            count("*").alias("policies"),
            count("chance").alias("rated"),
            F.sum(lapse_prob).alias("expected_lapses"),
            F.sum(lapse_prob * col("premium")).alias("premium_at_risk"),
            F.sum(lapse_prob * col("cash")).alias("cash_at_risk"),
            F.sum(outcome).alias("lapses"),
            F.sum(outcome * col("premium")).alias("premium_lost"),
            F.sum(outcome * col("cash")).alias("cash_lost"),
        )
    )


def lapse_revenue_at_risk(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report expected versus actual losses of premium income and cash value per month and product group."""
    return revenue_at_risk(read_cases(spark, inputs), SCORE_COLUMN)
