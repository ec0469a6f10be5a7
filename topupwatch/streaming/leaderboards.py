"""Streaming queries that publish each province's running order count and success rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.predicates import NOTIFICATION_SERVICE
from topupwatch.operators.records import notifications, with_province
from topupwatch.reports.quality import (
    LEADERBOARD_SIZE,
    leaders,
    success_aggregates,
    top_provinces,
)
from topupwatch.sinks.base import Store
from topupwatch.sinks.tables import BATCH_TOP_PROVINCES, PROVINCE_UPDATES, TOP_PROVINCES
from topupwatch.sources.decoding import decode_service
from topupwatch.streaming.runtime import Run


def start_top_provinces(
    messages: DataFrame,
    provinces: DataFrame,
    store: Store,
    run: Run,
    k: int = LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Overwrite the leaderboard with the overall top ``k`` provinces after each batch."""
    log = decode_service(messages, "payload", NOTIFICATION_SERVICE)
    return run.start(
        top_provinces(log, provinces, k),
        store.table(TOP_PROVINCES).replace,
        mode="complete",
    )


def start_batch_leaders(
    messages: DataFrame,
    provinces: DataFrame,
    store: Store,
    run: Run,
    k: int = LEADERBOARD_SIZE,
    dated: bool = True,
) -> StreamingQuery:
    """Upsert the top ``k`` of the provinces updated in each batch.

    Rows are never deleted, so the table can exceed ``k`` rows and contain stale ones. ``batch_date`` shows
    their age; ``dated=False`` omits it to match the dashboards' three-column schema. Prefer
    :func:`start_top_provinces` unless a downstream consumer depends on this behaviour.
    """
    table = store.table(BATCH_TOP_PROVINCES if dated else TOP_PROVINCES)
    return run.start(
        _compute_running_totals(messages, provinces),
        lambda batch, token: table.upsert(leaders(batch, k), token),
    )


def start_province_updates(
    messages: DataFrame, provinces: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Append the new totals of every province updated in a batch to a change log."""
    return run.start(
        _compute_running_totals(messages, provinces),
        store.table(PROVINCE_UPDATES).append,
    )


def _compute_running_totals(messages: DataFrame, provinces: DataFrame) -> DataFrame:
    orders = with_province(
        notifications(decode_service(messages, "payload", NOTIFICATION_SERVICE)),
        provinces,
    )
    return orders.groupBy("province").agg(
        *success_aggregates(), F.max("arrived_at").cast("date").alias("batch_date")
    )
