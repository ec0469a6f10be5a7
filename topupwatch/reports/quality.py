"""Business quality metrics: failures, success rates and revenue per province and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from topupwatch.functions.numbers import format_rate
from topupwatch.functions.predicates import failed, succeeded
from topupwatch.functions.times import day_number, hour_number
from topupwatch.operators.records import notifications, with_province

LEADERBOARD_SIZE = 10


def hourly_province_failures(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count failed top-ups per hour and province, omitting groups without failures. Supports streaming."""
    failures = with_province(notifications(log.where(failed())), provinces)
    return failures.groupBy("hour", "province").agg(count("*").alias("cnt"))


def success_aggregates() -> list[Column]:
    """Return the leaderboard aggregates: ``successRate`` and the order count ``cnt``."""
    return [
        format_rate(count_if("success"), count("*")).alias("successRate"),
        count("*").alias("cnt"),
    ]


def province_success(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate all-time orders, successes and success rate per province. Supports streaming."""
    orders = with_province(notifications(log), provinces)
    return orders.groupBy("province").agg(
        *success_aggregates(), count_if("success").alias("successes")
    )


def leaders(totals: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``k`` provinces by order count, regardless of success rate, breaking ties by name."""
    return totals.orderBy(desc("cnt"), "province").limit(k)


def top_provinces(
    log: DataFrame, provinces: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` provinces by order count, with success rates. Supports streaming in complete mode."""
    return leaders(province_success(log, provinces).drop("successes"), k)


def hourly_recharge(log: DataFrame) -> DataFrame:
    """Aggregate successful top-ups and revenue per hour, regardless of province. Supports streaming."""
    return aggregate_revenue(notifications(log.where(succeeded())), "hour")


def aggregate_revenue(successes: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the record count (``cnt``) and total fees (``money``), grouped by ``keys``."""
    return successes.groupBy(*keys).agg(
        count("*").alias("cnt"), F.sum("fee").alias("money")
    )


def daily_top_provinces(
    log: DataFrame, provinces: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each day's top ``k`` provinces by order count, with their rank on the previous calendar day."""
    totals = (
        with_province(notifications(log), provinces)
        .groupBy("day", "province")
        .agg(*success_aggregates())
    )
    rank = row_number().over(Window.partitionBy("day").orderBy(desc("cnt"), "province"))
    previous_day_window = (
        Window.partitionBy("province").orderBy(day_number("day")).rangeBetween(-1, -1)
    )
    return (
        totals.withColumn("position", rank)
        .withColumn("previous_position", F.max("position").over(previous_day_window))
        .where(col("position") <= k)
        .select(
            "day", "province", "position", "cnt", "successRate", "previous_position"
        )
    )


def hourly_period_comparison(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compare each province's hourly revenue day over day and week over week.

    A ratio is null when the earlier hour's revenue is missing, zero or negative.
    """
    hourly_revenue = aggregate_revenue(
        with_province(notifications(log.where(succeeded())), provinces),
        "province",
        "hour",
    )
    province_window = Window.partitionBy("province").orderBy("hour_no")

    def lag_revenue(lag_hours: int) -> Column:
        return F.max("money").over(province_window.rangeBetween(-lag_hours, -lag_hours))

    def ratio_to(baseline_col: str) -> Column:
        return when(col(baseline_col) > 0, try_divide("money", baseline_col))

    return (
        hourly_revenue.withColumn("hour_no", hour_number("hour"))
        .withColumns(
            {"money_day_before": lag_revenue(24), "money_week_before": lag_revenue(168)}
        )
        .withColumns(
            {
                "day_ratio": ratio_to("money_day_before"),
                "week_ratio": ratio_to("money_week_before"),
            }
        )
        .drop("hour_no")
    )
