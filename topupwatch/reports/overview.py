"""Business overview metrics: orders, successes, revenue and processing time per day and minute.

These reports match the notification service name case-sensitively; all other reports ignore
case. :func:`topupwatch.reports.reconciliation.report_reconciliation` quantifies the difference.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from topupwatch.functions.numbers import div, sum_if, decimal_sum
from topupwatch.functions.times import minute_of_day
from topupwatch.operators.records import notifications

# Field names of the daily metrics, as read by the dashboards.
ORDERS_FIELD = "rechargeCount"
SUCCESSES_FIELD = "successRechargeCount"
MONEY_FIELD = "rechargeMoney"
RAW_TIME_FIELD = "rechargeTime"
ELAPSED_MS_FIELD = "rechargeTimeMs"

_MINUTES_PER_DAY = 1440
# Format doubles at full precision without scientific notation; a cast would render ten million as 1.0E7.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def overview_aggregates() -> list[Column]:
    """Return the four aggregates for the daily hash. Processing time includes failures; revenue does not.

    The time total is a wide decimal because a few stale dates can overflow a 64-bit sum.
    """
    return [
        count("*").alias(ORDERS_FIELD),
        count_if("success").alias(SUCCESSES_FIELD),
        sum_if("success", "fee").alias(MONEY_FIELD),
        decimal_sum("elapsed_raw").alias(RAW_TIME_FIELD),
    ]


def daily_overview(log: DataFrame) -> DataFrame:
    """Aggregate orders, successes, revenue and total processing time per day. Supports streaming."""
    grouped_by_day = notifications(log, exact_case=True).groupBy("day")
    return grouped_by_day.agg(
        *overview_aggregates(), decimal_sum("elapsed_ms").alias(ELAPSED_MS_FIELD)
    )


def daily_orders(log: DataFrame) -> DataFrame:
    """Count orders per day, including failures."""
    return daily_overview(log).select("day", ORDERS_FIELD)


def daily_successes(log: DataFrame) -> DataFrame:
    """Count successful orders per day."""
    return daily_overview(log).select("day", SUCCESSES_FIELD)


def daily_money(log: DataFrame) -> DataFrame:
    """Sum the fees of successful orders per day."""
    return daily_overview(log).select("day", MONEY_FIELD)


def daily_time(log: DataFrame) -> DataFrame:
    """Sum processing time per day, as a raw numeric timestamp difference and in elapsed milliseconds."""
    return daily_overview(log).select("day", RAW_TIME_FIELD, ELAPSED_MS_FIELD)


def orders_per_minute(log: DataFrame) -> DataFrame:
    """Count orders per day and ``HHmm``, omitting minutes without orders. Supports streaming."""
    grouped_by_minute = notifications(log, exact_case=True).groupBy(
        "day", minute_of_day("requestId").alias("minute")
    )
    return grouped_by_minute.agg(count("*").alias("cnt"))


def overview_hash(log: DataFrame) -> DataFrame:
    """Return the overview as one hash per day, in ``day``, ``field``, ``value`` rows. Supports streaming.

    The day and minute grains share one aggregation, so streaming needs only one query and one state store.
    """
    orders = notifications(log, exact_case=True)
    both_grains = orders.withColumn(
        "minute", explode(array(lit(""), minute_of_day("requestId")))
    )
    return to_hash_fields(
        both_grains.groupBy("day", "minute").agg(*overview_aggregates())
    )


def to_hash_fields(metrics: DataFrame) -> DataFrame:
    """Unpivot :func:`overview_aggregates` results per ``day`` and ``minute`` into hash fields.

    A row with an empty minute holds the daily totals. The success and money fields are omitted
    for days without successes.
    """
    formatted_money = call_function(
        "format_number", col(MONEY_FIELD), lit(_PLAIN_DECIMAL_FORMAT)
    )

    def build_entry(field: Column, metric_name: str, is_present: Column) -> Column:
        value = (
            formatted_money
            if metric_name == MONEY_FIELD
            else col(metric_name).cast("string")
        )
        return struct(
            field.alias("field"), value.alias("value"), is_present.alias("present")
        )

    is_daily_total = col("minute") == ""
    has_successes = is_daily_total & (col(SUCCESSES_FIELD) > 0)
    entries = array(
        build_entry(col("minute"), ORDERS_FIELD, ~is_daily_total),
        build_entry(lit(ORDERS_FIELD), ORDERS_FIELD, is_daily_total),
        build_entry(lit(SUCCESSES_FIELD), SUCCESSES_FIELD, has_successes),
        build_entry(lit(MONEY_FIELD), MONEY_FIELD, has_successes),
        build_entry(lit(RAW_TIME_FIELD), RAW_TIME_FIELD, is_daily_total),
    )
    return metrics.select("day", inline(entries)).where("present").drop("present")


def typed_hash_fields(hashes: DataFrame) -> DataFrame:
    """Cast hash values to ``money`` (double) for the money field and ``total`` (wide decimal) for all others."""
    is_money = col("field") == MONEY_FIELD
    return hashes.select(
        "day",
        "field",
        when(~is_money, col("value").try_cast("decimal(38,0)")).alias("total"),
        when(is_money, col("value").try_cast("double")).alias("money"),
    )


def orders_per_minute_curve(log: DataFrame, smoothing_minutes: int = 15) -> DataFrame:
    """Gap-fill each day with orders to all 1,440 minutes, adding a running total and a trailing average."""
    day_window = Window.partitionBy("day").orderBy("index")
    hhmm = col("minute").cast("long")
    minute_index = col("index")
    # Each minute with orders generates rows for the gap after it; the day's first also covers the gap before it.
    fill_start = when(row_number().over(day_window) == 1, 0).otherwise(minute_index)
    fill_end = lead(minute_index, default=_MINUTES_PER_DAY).over(day_window) - 1
    filled_counts = (
        orders_per_minute(log)
        .withColumn("index", div(hhmm, 100) * 60 + hhmm % 100)
        .select(
            "day",
            "cnt",
            minute_index.alias("own_index"),
            sequence(fill_start, fill_end).alias("indices"),
        )
        .withColumn("index", explode("indices"))
        .withColumn(
            "cnt", when(minute_index == col("own_index"), col("cnt")).otherwise(0)
        )
    )
    return filled_counts.select(
        "day",
        format_string("%02d%02d", div(minute_index, 60), minute_index % 60).alias(
            "minute"
        ),
        "cnt",
        F.sum("cnt").over(day_window).alias("running_cnt"),
        avg("cnt")
        .over(day_window.rowsBetween(1 - smoothing_minutes, 0))
        .alias("moving_avg"),
    )


def deduplicated_overview(log: DataFrame) -> DataFrame:
    """Compare daily metrics before and after deduplicating to one notification per attempt.

    Keeps the notification with the latest notify time, breaking ties by highest ``record_id``.
    ``conflicting`` counts attempts reported as both a success and a failure.
    """
    revenue = when(col("success"), col("fee")).alias("earned")
    attempts = (
        notifications(log, exact_case=True)
        .groupBy("requestId", "day")
        .agg(
            count("*").alias("records"),
            sum_if("success", "fee").alias("logged_money"),
            F.max(struct("receiveNotifyTime", "record_id", revenue))["earned"].alias(
                "earned"
            ),
            (bool_or("success") & ~bool_and("success")).alias("conflicting"),
        )
    )
    return attempts.groupBy("day").agg(
        F.sum("records").alias("records"),
        F.sum("logged_money").alias("logged_money"),
        count("*").alias("tries"),
        count("earned").alias("successes"),
        coalesce(F.sum("earned"), lit(0.0)).alias("money"),
        count_if("conflicting").alias("conflicting"),
    )
