"""Streaming aggregations, with one query per report.

The queries reuse the batch report aggregations. There is no watermark, so late records always count,
and state grows only with periods and provinces. Totals are written as absolute values, not deltas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, hll_sketch_agg, hll_sketch_estimate, when
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.predicates import (
    NOTIFICATION_SERVICE,
    REQUEST_SERVICE,
    non_empty,
)
from topupwatch.functions.times import hour_key
from topupwatch.operators.records import notifications
from topupwatch.reports.clients import SKETCH_PRECISION
from topupwatch.reports.overview import overview_hash
from topupwatch.reports.quality import (
    hourly_province_failures,
    hourly_recharge,
    aggregate_revenue,
)
from topupwatch.reports.requests import request_totals
from topupwatch.sinks import tables
from topupwatch.sinks.base import Store
from topupwatch.sources.decoding import decode_service
from topupwatch.streaming.runtime import Run, State, deduplicate_stream


def start_overview_hashes(
    messages: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Publish the business overview as one hash per day."""
    log_df = decode_service(messages, "payload", NOTIFICATION_SERVICE)
    return run.start(overview_hash(log_df), store.table(tables.OVERVIEW).upsert)


def start_province_failures(
    messages: DataFrame, provinces: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Upsert failure counts by hour and province."""
    log_df = decode_service(messages, "payload", NOTIFICATION_SERVICE)
    return run.start(
        hourly_province_failures(log_df, provinces),
        store.table(tables.PROVINCE_FAILURES).upsert,
    )


def start_hourly_recharge(
    messages: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Upsert hourly counts and revenue for successful top-ups."""
    log_df = decode_service(messages, "payload", NOTIFICATION_SERVICE)
    return run.start(
        hourly_recharge(log_df), store.table(tables.HOURLY_RECHARGE).upsert
    )


def start_unique_recharges(
    messages: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Upsert hourly totals of successful top-ups, deduplicated by request ID and fee.

    Duplicates can arrive arbitrarily late, so every top-up's ID and fee stay in the state store.
    """
    successful_df = notifications(
        decode_service(messages, "payload", NOTIFICATION_SERVICE)
    ).where("success")
    # Adding zero normalizes a fee of -0.0 to 0.0; the state store would otherwise treat them as distinct keys.
    deduplicated_df = deduplicate_stream(
        successful_df.select("requestId", (col("fee") + 0.0).alias("fee"))
    )
    hourly_totals_df = aggregate_revenue(
        deduplicated_df, hour_key("requestId").alias("hour")
    )
    return run.start(
        hourly_totals_df,
        store.table(tables.UNIQUE_RECHARGES).upsert,
        state=State.PER_RECORD,
    )


def start_order_estimates(
    messages: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Upsert daily record counts and HyperLogLog estimates of distinct orders. State is 32 KB per day."""

    def estimate_distinct_orders(condition: Column) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(condition, col("orderId")), SKETCH_PRECISION)
        )

    daily_estimates_df = (
        notifications(
            decode_service(messages, "payload", NOTIFICATION_SERVICE, ["orderId"])
        )
        .groupBy("day")
        .agg(
            count("*").alias("records"),
            estimate_distinct_orders(non_empty("orderId")).alias("est_orders"),
            estimate_distinct_orders(non_empty("orderId") & col("success")).alias(
                "est_succeeded"
            ),
        )
    )
    return run.start(daily_estimates_df, store.table(tables.ORDER_ESTIMATES).upsert)


def start_daily_requests(
    lines: DataFrame, provinces: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Aggregate a stream of log lines, e.g. from a file source, into request totals by day and province."""
    log_df = decode_service(lines, "line_text", REQUEST_SERVICE)
    return run.start(
        request_totals(log_df, provinces, "day"),
        store.table(tables.DAILY_REQUESTS).upsert,
    )
