"""Forecasts of the monthly series in the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, trunc

from holdfast.operators.forecast import (
    forecast_records,
    forecast_series,
    forecast_summary,
)
from holdfast.operators.reshape import melt, union_by_name
from holdfast.operators.smoothing import backtest_series, smoothing_forecast
from holdfast.sources.schemas import MACRO_LEVELS
from holdfast.sources.sinks import write_json_records, write_parquet
from holdfast.sources.storage import materialize, resolve_output_dir
from holdfast.sources.tables import Inputs, read_deduplicated, read_table

_SERIES_KEY = ["source", "series"]


def _read_plan_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return (
        read_deduplicated(spark, inputs, "policy_snapshots")
        .where(isnotnull("pln_id"))
        .groupBy("pln_id", trunc("val_dt", "month").alias("ds"))
        .agg(F.sum("mpt_tot_act_val").alias("y"))
    )


def _read_indicator_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    levels = melt(
        read_table(spark, inputs, "macro_months"),
        MACRO_LEVELS,
        "double",
        keep=["macro_date"],
    )
    return levels.toDF("ds", "indicator", "y").select("indicator", "ds", "y")


def _read_all_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    sources = {
        "plan": _read_plan_series(spark, inputs),
        "macro": _read_indicator_series(spark, inputs),
    }
    return union_by_name(
        df.toDF("series", "ds", "y").withColumn("source", lit(name))
        for name, df in sources.items()
    )


def monthly_series_forecast(
    spark: SparkSession, inputs: Inputs, output: str | None = None, horizon: int = 24
) -> DataFrame:
    """Forecast each plan's total cash value with the trend and seasonal methods, and write it as Parquet and JSON."""
    output_dir = resolve_output_dir(spark, output, "forecast")
    forecast = write_parquet(
        forecast_series(_read_plan_series(spark, inputs), "pln_id", horizon),
        f"{output_dir}/forecast",
    )
    write_json_records(
        forecast_records(forecast, "pln_id"), f"{output_dir}/forecast_records"
    )
    return forecast


def macro_forecast_summary(
    spark: SparkSession, inputs: Inputs, horizon: int = 24
) -> DataFrame:
    """Return each economic indicator's quarterly trend forecast and its direction."""
    return forecast_summary(_read_indicator_series(spark, inputs), "indicator", horizon)


def forecast_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backtest each forecasting method on every plan and indicator series, and select the smoothing parameters."""
    return backtest_series(_read_all_series(spark, inputs), _SERIES_KEY)


def seasonal_trend_forecast(
    spark: SparkSession, inputs: Inputs, output: str | None = None, horizon: int = 24
) -> DataFrame:
    """Forecast every plan's cash value and every indicator with Holt-Winters, using parameters chosen by backtest.

    The backtest and the forecast are written as Parquet, and the forecast also as JSON records.
    """
    output_dir = resolve_output_dir(spark, output, "forecast")
    series = materialize(_read_all_series(spark, inputs))
    best_params = write_parquet(
        backtest_series(series, _SERIES_KEY), f"{output_dir}/backtest"
    ).where("is_chosen")
    forecast = write_parquet(
        smoothing_forecast(series, _SERIES_KEY, best_params, horizon),
        f"{output_dir}/seasonal_forecast",
    )
    write_json_records(
        forecast_records(forecast, _SERIES_KEY, ["forecast"]),
        f"{output_dir}/seasonal_forecast_records",
    )
    return forecast
