"""Build service request lifecycles from raw notes and report on complaints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    replace,
    when,
)

from holdfast.functions.arithmetic import flag, is_true, percent
from holdfast.functions.dates import month_key
from holdfast.functions.parsing import parse_request_date
from holdfast.functions.text import strip, strip_to_null
from holdfast.operators.ranking import top_k_overall
from holdfast.operators.sequences import OrderedGroups
from holdfast.sources.sinks import write_csv
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs, read_table

LIFECYCLE_KEY = ["policy_nbr", "sr_category"]
ROLLUP_COLUMNS = [
    *LIFECYCLE_KEY,
    "month",
    "create_dt",
    "close_dt",
    "closed",
    "num_sr_catg",
    "max_sr_time",
]
_COUNT_COLUMNS = ["all_rows", "complaints", "open_cases", "closed_cases"]


def clean_notes(notes: DataFrame) -> DataFrame:
    """Parse each note's policy, category, dates and complaint flag, dropping notes with a null policy or category."""
    return notes.select(
        strip_to_null("policy_nbr").alias("policy_nbr"),
        replace(strip_to_null("sr_type_catg"), lit(" ")).alias("sr_category"),
        parse_request_date(strip("sr_create_dt")).alias("create_dt"),
        parse_request_date(strip("sr_close_dt")).alias("close_dt"),
        is_true(strip("sub_type") == "Complaint").alias("is_complaint"),
    ).dropna(subset=LIFECYCLE_KEY)


def build_request_lifecycles(notes: DataFrame) -> DataFrame:
    """Aggregate all notes to one row per policy and category, with the earliest create date and latest close date."""
    return merge_lifecycles(clean_notes(notes))


def merge_lifecycles(parts: DataFrame) -> DataFrame:
    """Merge cleaned notes or partial lifecycles. Every aggregate is a min or max, so duplicates have no effect."""
    return (
        parts.groupBy(*LIFECYCLE_KEY)
        .agg(
            F.min("create_dt").alias("create_dt"),
            F.max("close_dt").alias("close_dt"),
            F.max("is_complaint").alias("is_complaint"),
        )
        .withColumns(
            {
                "closed": flag(isnotnull("close_dt")),
                "time_to_close": datediff("close_dt", "create_dt"),
            }
        )
    )


def dated_lifecycles(parts: DataFrame) -> DataFrame:
    """Merge lifecycles and add their start `month`, or `undated`. A late-arriving note can move that month earlier."""
    return merge_lifecycles(parts).withColumn(
        "month", coalesce(month_key("create_dt"), lit("undated"))
    )


def longest_requests(lifecycles: DataFrame) -> DataFrame:
    """Return the longest lifecycles per policy and start month, keeping ties, or all of them if none is closed."""
    dated_df = lifecycles.where(isnotnull("create_dt")).withColumn(
        "month", month_key("create_dt")
    )
    return (
        OrderedGroups.of(
            materialize(dated_df), ["policy_nbr", "month"], ["sr_category"]
        )
        .summarized(num_sr_catg=count("*"), max_sr_time=F.max("time_to_close"))
        .rows.where(col("time_to_close").eqNullSafe(col("max_sr_time")))
    )


def read_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the raw notes and return the longest requests per policy and month."""
    return longest_requests(
        build_request_lifecycles(read_table(spark, inputs, "service_requests"))
    )


def service_notes_cleaned(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return deduplicated service notes with text trimmed, spaces removed from category names and dates parsed."""
    notes = read_table(spark, inputs, "service_requests")
    cleaned = {name: strip_to_null(name) for name in notes.columns}
    cleaned |= {
        name: replace(cleaned[name], lit(" "))
        for name in ("sr_type_catg", "sr_type_desc", "sub_type")
    }
    cleaned |= {
        name: parse_request_date(strip(name))
        for name in ("sr_create_dt", "sr_close_dt")
    }
    return notes.withColumns(cleaned).distinct()


def _count_complaints(rollup: DataFrame, group_col: str) -> DataFrame:
    is_complaint = col("is_complaint")
    is_closed = col("closed") == 1
    return rollup.groupBy(group_col).agg(
        count("*").alias("all_rows"),
        count_if(is_complaint).alias("complaints"),
        count_if(is_complaint & ~is_closed).alias("open_cases"),
        count_if(is_complaint & is_closed).alias("closed_cases"),
        avg(when(is_complaint & is_closed, col("max_sr_time"))).alias("mean_days"),
    )


def _with_complaint_percent(counts: DataFrame, group_col: Column | str) -> DataFrame:
    return counts.select(
        group_col,
        *_COUNT_COLUMNS,
        percent("complaints", "all_rows").alias("percent"),
        "mean_days",
    )


def request_monthly_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize complaints among each month's longest requests. The `total` row's mean weights months equally."""
    monthly = _count_complaints(read_rollup(spark, inputs), "month")
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    with_total = monthly.rollup("month").agg(*sums, avg("mean_days").alias("mean_days"))
    return _with_complaint_percent(
        with_total, coalesce("month", lit("total")).alias("month")
    )


def request_top_categories(
    spark: SparkSession, inputs: Inputs, output: str | None = None, top: int = 10
) -> DataFrame:
    """Return the request categories with the most complaints, and export all categories as CSV."""
    counts = _count_complaints(read_rollup(spark, inputs), "sr_category")
    categories = materialize(_with_complaint_percent(counts, "sr_category"))
    write_csv(categories, f"{resolve_output_dir(spark, output, 'requests')}/categories")
    return top_k_overall(categories, "complaints", "sr_category", top)


def request_complaint_comparison(
    spark: SparkSession, inputs: Inputs, top: int = 20
) -> DataFrame:
    """Compare mean days to close for complaints and other requests in the categories with the most complaints."""
    is_complaint = col("is_complaint")
    days_to_close = col("time_to_close")
    categories = (
        build_request_lifecycles(read_table(spark, inputs, "service_requests"))
        .where(isnotnull("create_dt"))
        .groupBy("sr_category")
        .agg(
            count_if(is_complaint).alias("complaints"),
            avg(when(is_complaint, days_to_close)).alias("complaint_days"),
            count_if(~is_complaint).alias("other_requests"),
            avg(when(~is_complaint, days_to_close)).alias("other_days"),
        )
    )
    return top_k_overall(
        categories.where(col("complaints") > 0), "complaints", "sr_category", top
    )
