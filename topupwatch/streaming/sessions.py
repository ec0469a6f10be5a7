"""Streaming sessionization by client IP.

Spark's ``session_window`` either drops late records or rewrites all sessions after every micro-batch,
and it sorts all of a gateway's requests in one task. Instead, each micro-batch is pre-aggregated into
partial sessions, which are merged with the stored sessions for the same days; no other days are read.
A session that spans midnight is stored as one row per day, and those rows are merged on read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.numbers import div, sum_if
from topupwatch.functions.predicates import REQUEST_SERVICE, non_empty
from topupwatch.functions.times import duration_ms, format_time
from topupwatch.operators.intervals import with_island
from topupwatch.operators.records import accepted_requests
from topupwatch.sinks.base import DELETED, Store
from topupwatch.sinks.tables import CLIENT_SESSIONS
from topupwatch.sources.decoding import decode_service
from topupwatch.storage import cached
from topupwatch.streaming.runtime import Run, State

SESSION_GAP = timedelta(minutes=30)

_METRIC_COLUMNS = ("requests", "failures", "money")


def start_client_sessions(
    messages: DataFrame, store: Store, run: Run, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain sessions per client IP, grouping consecutive requests that start at most ``gap`` apart.

    A request can extend a session or merge two sessions, however late it arrives.
    """
    table = store.table(CLIENT_SESSIONS)
    gap_ms = duration_ms(gap)

    def upsert_sessions(batch_df: DataFrame, token: str) -> None:
        with cached(
            _aggregate_partial_sessions(batch_df, gap_ms)
        ) as partial_sessions_df:
            days = [
                day for (day,) in partial_sessions_df.select("day").distinct().collect()
            ]
            existing_df = table.read_slices(days).join(
                partial_sessions_df, ["day", "clientIp"], "left_semi"
            )
            table.upsert(_merge(partial_sessions_df, existing_df, gap_ms), token)

    requests_df = accepted_requests(
        decode_service(messages, "payload", REQUEST_SERVICE, ["clientIp"])
    ).where(non_empty("clientIp"))
    events_df = requests_df.select("day", "clientIp", "start_ms", "success", "fee")
    return run.start(events_df, upsert_sessions, mode="append", state=State.NONE)


def read_client_sessions(store: Store, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return all sessions, including open ones, with first and last request start times as 17-digit timestamps."""
    daily_sessions_df = with_island(
        store.table(CLIENT_SESSIONS).read(),
        "clientIp",
        "first_ms",
        "last_ms",
        duration_ms(gap),
    )
    bounds = format_time(F.min("first_ms")).alias("first_start"), format_time(
        F.max("last_ms")
    ).alias("last_start")
    metric_sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    return (
        daily_sessions_df.groupBy("clientIp", "island")
        .agg(*bounds, *metric_sums)
        .drop("island")
    )


def _aggregate_partial_sessions(events_df: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate by day, client IP and time bucket. Buckets are ``gap_ms`` wide, so none spans two sessions."""
    return (
        events_df.groupBy("day", "clientIp", div("start_ms", gap_ms).alias("slot"))
        .agg(
            F.min("start_ms").alias("first_ms"),
            F.max("start_ms").alias("last_ms"),
            count("*").alias("requests"),
            count_if(~col("success")).alias("failures"),
            sum_if("success", "fee").alias("money"),
        )
        .drop("slot")
    )


def _merge(
    partial_sessions_df: DataFrame, existing_df: DataFrame, gap_ms: int
) -> DataFrame:
    """Return upserts for new or changed sessions, and tombstones for the existing sessions they replace."""
    combined_df = partial_sessions_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    interval_col = struct("first_ms", "last_ms")
    sessions_df = (
        combined_df.withColumn("owner", struct("day", "clientIp"))
        .transform(with_island, "owner", "first_ms", "last_ms", gap_ms)
        .groupBy("owner", "island")
        .agg(
            struct(
                F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
            ).alias("merged"),
            collect_list(when(~col("is_new"), interval_col)).alias("absorbed"),
            bool_or("is_new").alias("changed"),
            *[F.sum(name).alias(name) for name in _METRIC_COLUMNS],
        )
    )
    changes_df = sessions_df.where("changed").withColumn(
        "span", explode(array_union(array("merged"), "absorbed"))
    )
    return changes_df.select(
        "owner.*",
        "span.*",
        *_METRIC_COLUMNS,
        (col("span") != col("merged")).alias(DELETED),
    )
