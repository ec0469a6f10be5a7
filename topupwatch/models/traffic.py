"""Hourly order volume baselines and forecasts per province."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, sqrt, when

from topupwatch.functions.numbers import div
from topupwatch.functions.times import (
    HOUR_MS,
    format_hour,
    hour_number,
    instant_ms,
    format_instant,
)
from topupwatch.operators.fitting import fit_margins
from topupwatch.operators.records import notifications, with_province
from topupwatch.storage import materialize

_SEASONAL_KEYS = ["province", "hour_of_day", "weekend"]
_CLIPPED_REFITS = 2


def with_expected_volume(hours: DataFrame, learn_from: Column) -> DataFrame:
    """Add the ``expected`` hourly volume, fitted on the rows that match ``learn_from``.

    The input must have ``province``, ``hour_no`` and ``cnt``, with no missing hours. The estimate is the
    province's base level times an hour-of-day factor and a weekend factor. Both factors are shared across
    provinces, which keeps estimates stable for small ones. One-off spikes are clipped.
    """
    seasonal_cols = {
        "hour_of_day": col("hour_no") % 24,
        "weekend": div("hour_no", 24) % 7 >= 5,
    }
    fitted_df = hours.withColumns(
        {**seasonal_cols, "exposure": lit(1), "clipped": when(learn_from, col("cnt"))}
    )
    upper_bound = 1.5 * col("expected") + 3 * sqrt("expected") + 1
    for _ in range(1 + _CLIPPED_REFITS):
        fitted_df = fit_margins(
            fitted_df, _SEASONAL_KEYS, seed="exposure", observed="clipped", sweeps=1
        )
        fitted_df = fitted_df.withColumn(
            "clipped", when(col("clipped").isNotNull(), least("cnt", upper_bound))
        )
    return fitted_df.drop("exposure", "clipped", *seasonal_cols)


def fill_missing_hours(counts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return a row per hour from ``first`` to ``last`` of each province's spans, filling missing counts with 0."""
    calendar = spans.select(
        "province",
        explode(sequence("first", "last").cast("array<long>")).alias("hour_no"),
    )
    return calendar.join(counts, ["province", "hour_no"], "left").fillna(0, ["cnt"])


def hourly_orders(
    log: DataFrame, provinces: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    """Count orders per ``province`` and ``hour_no``, from ``first_hour`` to ``last_hour`` inclusive.

    Request IDs sort by start time, so filtering on them directly lets the scan skip files outside the range.
    """
    start, end = (
        format_instant(datetime.min + timedelta(hours=hour))
        for hour in (max(first_hour, 0), last_hour + 1)
    )
    records = notifications(
        log.where((col("requestId") >= start) & (col("requestId") < end))
    )
    counts = (
        with_province(records, provinces)
        .groupBy("province", "hour")
        .agg(count("*").alias("cnt"))
    )
    return counts.select("province", hour_number("hour").alias("hour_no"), "cnt")


def forecast_province_load(
    log: DataFrame,
    provinces: DataFrame,
    cutoff: datetime,
    history_hours: int = 264,
    horizon_hours: int = 72,
) -> DataFrame:
    """Return forecast and actual hourly order counts per province, starting at ``cutoff``.

    Training uses only the ``history_hours`` before ``cutoff``, which must cover at least one week.
    """
    if history_hours < 7 * 24:
        raise ValueError("A forecast needs at least one week of history.")
    cutoff_hour = instant_ms(cutoff) // HOUR_MS
    first_hour = cutoff_hour - history_hours
    last_hour = cutoff_hour + horizon_hours - 1
    counts = materialize(hourly_orders(log, provinces, first_hour, last_hour))
    is_history = col("hour_no") < cutoff_hour
    active_provinces = counts.where(is_history).select("province").distinct()
    hours = fill_missing_hours(
        counts,
        active_provinces.withColumns(
            {"first": lit(first_hour), "last": lit(last_hour)}
        ),
    )
    forecast_df = with_expected_volume(hours, learn_from=is_history).where(~is_history)
    return forecast_df.select(
        "province",
        format_hour("hour_no").alias("hour"),
        col("cnt").alias("actual"),
        F.round("expected", 6).alias("forecast"),
    )
