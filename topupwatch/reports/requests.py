"""Reports on the requests that the platform forwards to the provinces.

Each is a roll-up of :func:`request_totals`, so a job can build several from one scan of the log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from topupwatch.functions.numbers import format_rate, sum_if
from topupwatch.functions.times import hour_key
from topupwatch.operators.records import accepted_requests, with_province


def request_aggregates() -> list[Column]:
    """Return the aggregate expressions shared by all request reports. ``money`` sums successful requests only."""
    return [
        count("*").alias("requests"),
        count_if(~col("success")).alias("fail_cnt"),
        count_if("success").alias("recharge_cnt"),
        sum_if("success", "fee").alias("money"),
    ]


def request_totals(log: DataFrame, provinces: DataFrame, *periods: str) -> DataFrame:
    """Aggregate request, failure and success counts and amounts per province. Supports streaming input.

    ``periods`` adds ``day``, ``hour`` or ``minute`` to the grouping key.
    """
    return (
        with_province(accepted_requests(log), provinces)
        .groupBy(*periods, "province")
        .agg(*request_aggregates())
    )


def request_failures(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the request failure count and rate per province; a province without failures shows 0."""
    return _failure_report(request_totals(log, provinces))


def requests_by_minute(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the count and total amount of successful requests per province and minute."""
    return _success_report(request_totals(log, provinces, "minute"), "minute")


def requests_by_hour(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the count and total amount of successful requests per province and hour."""
    return _success_report(request_totals(log, provinces, "hour"), "hour")


def reports_from_minutes(
    minute_totals: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the failure, per-minute and hourly reports from minute-level :func:`request_totals`."""
    sums = [
        F.sum(name).alias(name)
        for name in ("requests", "fail_cnt", "recharge_cnt", "money")
    ]
    hourly_totals = minute_totals.groupBy(
        "province", hour_key("minute").alias("hour")
    ).agg(*sums)
    return (
        _failure_report(minute_totals.groupBy("province").agg(*sums)),
        _success_report(minute_totals, "minute"),
        _success_report(hourly_totals, "hour"),
    )


def _failure_report(totals: DataFrame) -> DataFrame:
    return totals.select(
        "province", "fail_cnt", format_rate("fail_cnt", "requests").alias("fail_rate")
    )


def _success_report(totals: DataFrame, period: str) -> DataFrame:
    return totals.where(col("recharge_cnt") > 0).select(
        "province", period, "recharge_cnt", "money"
    )
