"""Fire-risk bands and alerts from weather readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    hour,
    minute,
    struct,
    to_date,
    when,
    window,
)

from holdfast.sources.storage import resolve_output_dir
from holdfast.sources.tables import Inputs
from holdfast.streaming.upserts import (
    AVAILABLE_NOW,
    Pace,
    upsert_reduced_stream,
    stream_table,
)

ALERT_SCORE_THRESHOLD = 70

_MINUTES_PER_DAY = 24 * 60


def build_risk_band_columns() -> dict[str, Column]:
    """Return risk band columns for the score, temperature (°F), humidity (%) and wind (mph), plus an alert flag."""
    score, temperature, humidity, wind = map(
        col, ("score", "temperature", "humidity", "wind")
    )
    return {
        "risk_level": when(score < 30, "LOW")
        .when(score < ALERT_SCORE_THRESHOLD, "MODERATE")
        .otherwise("HIGH"),
        "temperature_risk": when(temperature > 85, "HIGH")
        .when(temperature > 75, "MODERATE")
        .otherwise("LOW"),
        "humidity_risk": when(humidity < 20, "CRITICAL")
        .when(humidity < 40, "HIGH")
        .otherwise("MODERATE"),
        "wind_risk": when(wind > 30, "HIGH")
        .when(wind > 15, "MODERATE")
        .otherwise("LOW"),
        "alert": score >= ALERT_SCORE_THRESHOLD,
    }


def band_latest_readings(
    readings_df: DataFrame, window_duration: str = "5 minutes"
) -> DataFrame:
    """Return the latest reading per site and tumbling window, with its risk bands."""
    reading_struct = struct(
        "ts", "event_id", "score", "temperature", "humidity", "wind"
    )
    return (
        readings_df.dropna(subset=["site", "ts", "score"])
        .groupBy("site", window("ts", window_duration))
        .agg(F.max(reading_struct).alias("latest"))
        .select("site", col("window.start").alias("window_start"), "latest.*")
        .withColumns(build_risk_band_columns())
    )


def upsert_weather_alerts(
    readings_df: DataFrame,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    period_minutes: int = 60,
) -> DataFrame:
    """Upsert each site's five-minute risk bands into a table from a stream of readings.

    The table has one partition per `period_minutes` of each day, such as `period=2024-03-01T1200`. A micro-batch reads only
    the partitions containing its windows, and rewrites those in which a site's latest reading changes. For a very large
    number of sites, set `period_minutes=5` to give each window its own partition.
    """
    if not 0 < period_minutes <= _MINUTES_PER_DAY:
        raise ValueError(
            f"A period lasts from a minute to a day, not {period_minutes} minutes"
        )
    minute_of_day = hour("window_start") * 60 + minute("window_start")
    start_minute = minute_of_day - minute_of_day % period_minutes
    period = format_string(
        "%sT%02d%02d",
        to_date("window_start").cast("string"),
        floor(start_minute / 60),
        start_minute % 60,
    )

    def reduce_readings(df: DataFrame) -> DataFrame:
        return band_latest_readings(df).withColumn("period", period)

    output_dir = (
        f"{resolve_output_dir(readings_df.sparkSession, output, 'stream')}/risk_alerts"
    )
    alerts_df = upsert_reduced_stream(
        readings_df,
        reduce_readings,
        ["site", "window_start"],
        "period",
        output_dir,
        pace,
    )
    return alerts_df.select(
        "site", "window_start", "event_id", "score", *build_risk_band_columns()
    )


def weather_alert_stream(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    period_minutes: int = 60,
) -> DataFrame:
    """Compute fire-risk bands and alerts from each site's latest weather reading in every five-minute window."""
    return upsert_weather_alerts(
        stream_table(spark, inputs, "weather_readings", pace),
        output,
        pace,
        period_minutes,
    )
