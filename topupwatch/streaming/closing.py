"""Finalized hourly totals: each hour is published once, and late records go to a separate table.

A watermark would also close hours, but it silently drops late rows. Instead, the few open hours are
kept in a small table, and the latest of them tracks the stream's event-time progress.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.predicates import NOTIFICATION_SERVICE
from topupwatch.functions.times import format_hour, hour_number
from topupwatch.operators.records import notifications
from topupwatch.reports.quality import aggregate_revenue
from topupwatch.sinks.base import Store, run_parallel_writes
from topupwatch.sinks.tables import CLOSED_HOURS, LATE_RECHARGES, OPEN_HOURS
from topupwatch.sources.decoding import decode_service
from topupwatch.storage import materialize
from topupwatch.streaming.runtime import Run, State


def start_closed_hours(
    messages: DataFrame, store: Store, run: Run, grace_hours: int = 2
) -> StreamingQuery:
    """Append an hour's success count and revenue once a start time ``grace_hours`` past its end is seen.

    Hours close at the end of a batch. Successes for an already closed hour go to the late recharges table.
    """
    successes = notifications(
        decode_service(messages, "payload", NOTIFICATION_SERVICE)
    ).where("success")
    recharges = successes.select("hour", "requestId", "arrived_at", "fee")
    return run.start(
        recharges,
        _ClosedHoursWriter(store, grace_hours),
        mode="append",
        state=State.NONE,
    )


def read_closed_hours(store: Store) -> DataFrame:
    """Return each closed hour's published totals with the count and revenue of its late recharges."""
    late_totals = aggregate_revenue(store.table(LATE_RECHARGES).read(), "hour")
    late_totals = late_totals.withColumnsRenamed(
        {"cnt": "late_cnt", "money": "late_money"}
    )
    return store.table(CLOSED_HOURS).read().join(late_totals, "hour", "full").fillna(0)


class _ClosedHoursWriter:
    """Writes each batch of successful recharges to the open hours, closed hours and late recharges tables."""

    def __init__(self, store: Store, grace_hours: int):
        self._open, self._closed, self._late = map(
            store.table, (OPEN_HOURS, CLOSED_HOURS, LATE_RECHARGES)
        )
        self._grace_start = format_hour(
            greatest(hour_number(F.max("hour")) - grace_hours, lit(0))
        )
        self._open_hours = self._open.read()
        self._first_open = self._open_hours.agg(self._grace_start).first()[0]

    def __call__(self, batch: DataFrame, token: str) -> None:
        if token == self._open.last_token():
            return
        is_on_time = col("hour") >= self._first_open
        combined = batch.selectExpr("hour", "1L AS cnt", "fee AS money").unionByName(
            self._open_hours
        )
        totals = combined.groupBy("hour").agg(
            F.sum("cnt").alias("cnt"), F.sum("money").alias("money")
        )
        # This is the only scan of the batch unless it has late records. The result has one row per hour.
        hourly_totals = materialize(totals).coalesce(1)
        min_hour_aggs = F.min("hour"), F.min(when(is_on_time, col("hour")))
        [(first_open_hour, first_hour, first_on_time_hour)] = hourly_totals.agg(
            self._grace_start, *min_hour_aggs
        ).collect()
        is_open = col("hour") >= first_open_hour
        writes = []
        if first_on_time_hour and first_on_time_hour < first_open_hour:
            writes.append(
                partial(
                    self._closed.append,
                    hourly_totals.where(is_on_time & ~is_open),
                    token,
                )
            )
        if first_hour != first_on_time_hour:
            writes.append(partial(self._late.append, batch.where(~is_on_time), token))
        run_parallel_writes(batch.sparkSession, *writes)
        # Write the open hours last, so a batch interrupted before this point is retried with the same cutoff.
        self._open.replace(hourly_totals.where(is_open), token)
        self._open_hours, self._first_open = (
            hourly_totals.where(is_open),
            first_open_hour,
        )
