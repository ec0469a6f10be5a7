"""Streaming alerts on per-province failure rates."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.predicates import NOTIFICATION_SERVICE
from topupwatch.functions.times import (
    duration_ms,
    format_time,
    minute_key,
    timestamp_ms,
    to_timestamp,
)
from topupwatch.operators.records import notifications, with_province
from topupwatch.sinks.base import DELETED, Store
from topupwatch.sinks.tables import FAILURE_ALERTS
from topupwatch.sources.decoding import decode_service
from topupwatch.streaming.runtime import Run


def start_failure_alerts(
    messages: DataFrame,
    provinces: DataFrame,
    store: Store,
    run: Run,
    length: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    min_failures: int = 3,
    min_rate: Fraction = Fraction(3, 10),
) -> StreamingQuery:
    """Upsert an alert for each province and sliding window that reaches ``min_failures`` and ``min_rate``.

    Windows use the request start time. An alert is deleted if late successes push the rate below
    ``min_rate``. Failure counts never decrease, so a window below ``min_failures`` has no alert to delete.
    """
    orders = with_province(
        notifications(decode_service(messages, "payload", NOTIFICATION_SERVICE)),
        provinces,
    )
    window = F.window(
        "started",
        f"{duration_ms(length)} milliseconds",
        f"{duration_ms(slide)} milliseconds",
    )
    total_count = col("cnt")
    failure_count = col("failures")
    alert_updates = (
        orders.withColumn("started", to_timestamp("start_ms"))
        .groupBy("province", window)
        .agg(count("*").alias("cnt"), count_if(~col("success")).alias("failures"))
        .where(failure_count >= min_failures)
        .withColumns(
            {
                "window_start": minute_key(format_time(timestamp_ms("window.start"))),
                "failure_rate": failure_count / total_count,
                DELETED: failure_count * min_rate.denominator
                < total_count * min_rate.numerator,
            }
        )
    )
    return run.start(alert_updates, store.table(FAILURE_ALERTS).upsert)
