"""Order reports: outcomes, conversion funnel, retries and double charges.

An order has one or more attempts. Each attempt has a request ID and logs a request and usually a
notification. Duplicate records do not affect these reports.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from topupwatch.functions.numbers import div, sum_if
from topupwatch.functions.predicates import failed, non_empty, succeeded
from topupwatch.functions.times import day_key, duration_ms, format_time
from topupwatch.operators.lookups import broadcast_if_small
from topupwatch.operators.records import accepted_records, notifications, with_province


def order_outcomes(log: DataFrame) -> DataFrame:
    """Return each order's attempt count, final status and time from first attempt to first success.

    An order with a notification is *succeeded* or *failed*. Without one, it is *pending* if a
    request was forwarded and *refused* otherwise.
    """
    is_notification = col("is_notification")
    is_success = col("success")
    orders = (
        accepted_records(log)
        .where(non_empty("orderId"))
        .groupBy(col("orderId").alias("orderid"))
        .agg(
            count_distinct("requestId").alias("tries"),
            F.min("start_ms").alias("first_ms"),
            F.min(when(is_success, col("notify_ms"))).alias("settled_ms"),
            bool_or(~is_notification).alias("requested"),
            bool_or(is_notification).alias("answered"),
            bool_or(~is_notification & is_success).alias("forwarded"),
        )
    )
    status = (
        when(col("settled_ms").isNotNull(), "succeeded")
        .when(col("answered"), "failed")
        .when(col("forwarded"), "pending")
        .otherwise("refused")
    )
    return orders.select(
        "orderid",
        "tries",
        format_time("first_ms").alias("first_start"),
        "requested",
        status.alias("status"),
        (col("settled_ms") - col("first_ms")).alias("settle_ms"),
    )


def province_funnel(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count requested, forwarded, answered and successful attempts per day and province.

    Notifications are matched to requests by request ID alone, regardless of province.
    """
    is_notification = col("is_notification")
    is_success = col("success")
    records = with_province(accepted_records(log), provinces, keep_unknown=True)
    # Pre-aggregate so each window partition has at most one row per province, even for a hot request ID.
    stage_flags = records.groupBy("requestId", "province").agg(
        bool_or(~is_notification).alias("requested"),
        bool_or(~is_notification & is_success).alias("forwarded"),
        bool_or(is_notification).alias("answered"),
        bool_or(is_notification & is_success).alias("succeeded"),
    )
    request_window = Window.partitionBy("requestId")
    attempts = stage_flags.withColumns(
        {
            stage: col("forwarded") & bool_or(stage).over(request_window)
            for stage in ("answered", "succeeded")
        }
    )
    return (
        attempts.where(col("requested") & col("province").isNotNull())
        .groupBy(day_key("requestId").alias("day"), "province")
        .agg(
            count("*").alias("requested"),
            *[
                count_if(stage).alias(stage)
                for stage in ("forwarded", "answered", "succeeded")
            ],
        )
    )


def retry_recovery(
    log: DataFrame, within: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count failed, retried and recovered attempts per failure code, with the mean recovery time.

    An attempt counts as retried if its order has a later attempt, and as recovered if a later
    attempt starts ``within`` the given time and has a success notification.
    """
    log = log.where(non_empty("orderId"))
    failures = (
        accepted_records(log.where(failed()))
        .groupBy("orderId", "start_ms", col("bussinessRst").alias("code"))
        .agg(count_distinct("requestId").alias("tries"))
    )
    successes = notifications(log.where(succeeded()))
    latest_attempts = (
        accepted_records(log)
        .groupBy("orderId")
        .agg(F.max("start_ms").alias("start_ms"), lit(True).alias("is_last"))
    )
    failed_attempts = _with_recovery(failures, successes, duration_ms(within)).join(
        latest_attempts, ["orderId", "start_ms"], "left"
    )
    recovered_count = sum_if(col("recovery_ms").isNotNull(), "tries")
    return failed_attempts.groupBy("code").agg(
        F.sum("tries").alias("failed_tries"),
        sum_if(col("is_last").isNull(), "tries").alias("retried"),
        recovered_count.alias("recovered"),
        try_divide(F.sum(col("recovery_ms") * col("tries")), recovered_count).alias(
            "mean_recovery_ms"
        ),
    )


def double_charged_orders(log: DataFrame) -> DataFrame:
    """Find orders with multiple successful requests and compute the refund for all charges after the first.

    Notifications are deduplicated to one charge per request, keeping the highest fee. The first pass finds
    the few affected orders and their first request, so the second can sum the remaining charges directly.
    """
    successes = notifications(
        log.where(succeeded() & non_empty("orderId"))
    ).withColumnRenamed("orderId", "orderid")
    first_id = F.min("requestId")
    last_id = F.max("requestId")
    orders = successes.groupBy("orderid").agg(
        first_id.alias("first_requestid"), (first_id != last_id).alias("repeated")
    )
    charges = (
        successes.join(broadcast_if_small(orders.where("repeated")), "orderid")
        .groupBy("orderid", "first_requestid", "requestId")
        .agg(F.max("fee").alias("worth"))
    )
    totals = charges.groupBy("orderid", "first_requestid").agg(
        count("*").alias("charges"),
        F.sum("worth").alias("money"),
        sum_if(col("requestId") != col("first_requestid"), "worth").alias("refund"),
    )
    return totals.select("orderid", "charges", "money", "first_requestid", "refund")


def _with_recovery(
    failures: DataFrame, successes: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Add ``recovery_ms``, the time until the order's next successful attempt starts, if within ``tolerance_ms``.

    Uses a time-bucketed as-of join to spread a hot order across tasks. Successes within the
    tolerance of the previous bucket are replicated into it.
    """
    bucket_ms = 4 * tolerance_ms
    start_ms = col("start_ms")
    target_buckets = array_distinct(
        array(div(start_ms - tolerance_ms, bucket_ms), div(start_ms, bucket_ms))
    )
    success_events = successes.select(
        "orderId", start_ms, explode(target_buckets).alias("slice")
    ).distinct()
    timeline = failures.withColumn("slice", div(start_ms, bucket_ms)).unionByName(
        success_events, allowMissingColumns=True
    )
    lookahead_window = (
        Window.partitionBy("orderId", "slice")
        .orderBy(start_ms.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    delay_ms = (
        F.min(when(col("code").isNull(), start_ms)).over(lookahead_window) - start_ms
    )
    return timeline.withColumn(
        "recovery_ms", when(delay_ms <= tolerance_ms, delay_ms)
    ).where(col("code").isNotNull())
