"""Streaming queries for recharge attempts and orders: matched pairs, overdue requests and current status."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.numbers import div
from topupwatch.functions.predicates import (
    NOTIFICATION_SERVICE,
    is_accepted,
    is_service,
    non_empty,
    succeeded,
)
from topupwatch.functions.times import duration_ms, format_time, timestamp_micros
from topupwatch.operators.records import accepted_records
from topupwatch.operators.skew import grid_join
from topupwatch.sinks.arrivals import ArrivalLog, get_arrival_range
from topupwatch.sinks.base import DELETED, Store
from topupwatch.sinks.tables import (
    MATCHED_ATTEMPTS,
    ORDER_STATUS,
    OVERDUE_REQUESTS,
    WAITING_REQUESTS,
)
from topupwatch.sources.decoding import decode_log
from topupwatch.storage import cached
from topupwatch.streaming.runtime import Run, State

_ARRIVAL_COLUMNS = "requestId string, arrived_at timestamp_ntz, is_notification boolean, result string, batch string"


def start_attempt_matching(
    messages: DataFrame,
    store: Store,
    run: Run,
    within: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Append request/notification pairs that share a request ID and arrive at most ``within`` apart.

    A stream-stream join would need a watermark to bound its state, which would drop messages from
    lagging partitions. Instead, deduplicated arrivals are logged in the checkpoint directory, and each
    batch is matched against only the log entries near its time range.
    """
    matches_table = store.table(MATCHED_ATTEMPTS)
    arrival_log = ArrivalLog(
        messages.sparkSession, f"{run.checkpoint}/arrivals", _ARRIVAL_COLUMNS
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        with cached(batch.distinct()) as arrivals:
            arrival_range = get_arrival_range(arrivals)
            if arrival_range is None:
                return
            new_arrivals = arrivals.join(
                arrival_log.during(arrival_range), arrivals.columns, "left_anti"
            )
            arrival_log.append(new_arrivals.withColumn("batch", lit(token)))
        candidates = arrival_log.during(arrival_range, margin=within).withColumn(
            "is_new", col("batch") == token
        )
        matches_table.append(
            _match_new_pairs(candidates, 1000 * duration_ms(within)), token
        )

    result = (
        when(col("is_notification"), col("bussinessRst")).otherwise("").alias("result")
    )
    records = accepted_records(decode_log(messages, "payload")).select(
        "requestId", "arrived_at", "is_notification", result
    )
    return run.start(records, write_batch, mode="append", state=State.NONE)


def start_overdue_requests(
    messages: DataFrame,
    store: Store,
    run: Run,
    patience: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Track forwarded requests with no notification within the ``patience`` timeout, measured in stream time.

    A late notification updates the overdue row; one that turns out to have met the deadline deletes it.
    The state store holds each attempt's first request and first notification. Pending requests are kept
    in a small table so that later batches can report them once stream time passes their deadline.
    """
    overdue_table = store.table(OVERDUE_REQUESTS)
    waiting_table = store.table(WAITING_REQUESTS)
    deadline = timestamp_micros("request_arrived") + 1000 * duration_ms(patience)
    answered_in_time = (timestamp_micros("answered_at") <= deadline).eqNullSafe(True)

    def write_batch(batch: DataFrame, token: str) -> None:
        # Most attempts are forwarded and answered within one batch, so they affect neither table.
        updates = batch.where(
            col("request_arrived").isNotNull()
            & (col("asked_earlier") | ~answered_in_time)
        )
        pending = waiting_table.read().select(
            "requestId", col("request_arrived").alias("waiting_since")
        )
        requested_at = coalesce("request_arrived", "waiting_since")
        with cached(
            updates.join(pending, "requestId", "full").withColumn(
                "request_arrived", requested_at
            )
        ) as candidates:
            stream_time = candidates.agg(F.max("clock")).first()[0]
            if stream_time is None:
                return
            attempts = candidates.where(col("requestId").isNotNull())
            # A pending attempt was never written as overdue, so an on-time notification needs no delete.
            needs_upsert = (deadline < stream_time) & (
                ~answered_in_time | col("waiting_since").isNull()
            )
            overdue_table.upsert(
                attempts.where(needs_upsert).withColumn(DELETED, answered_in_time),
                token,
            )
            waiting_table.replace(
                attempts.where((deadline >= stream_time) & ~answered_in_time), token
            )

    return run.start(_get_first_arrivals(messages), write_batch, state=State.PER_RECORD)


def start_order_status(messages: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Upsert each order's current status, using a max aggregate so out-of-order records cannot revert it.

    The record with the latest start time determines the status. Ties prefer notifications over
    requests, then the later notification time, then success over failure.
    """
    records = accepted_records(decode_log(messages, "payload", ["orderId"])).where(
        non_empty("orderId")
    )
    orders = records.groupBy("orderId").agg(
        F.max(struct("start_ms", "is_notification", "notify_ms", "success")).alias(
            "last"
        ),
        count("*").alias("records"),
    )
    notified = col("last.is_notification")
    success = col("last.success")
    status = (
        when(notified & success, "succeeded")
        .when(notified, "failed")
        .when(success, "forwarded")
        .otherwise("refused")
    )
    order_statuses = orders.withColumns(
        {"status": status, "last_start": format_time("last.start_ms")}
    )
    return run.start(
        order_statuses, store.table(ORDER_STATUS).upsert, state=State.PER_RECORD
    )


def _match_new_pairs(arrivals: DataFrame, within_micros: int) -> DataFrame:
    """Return request/notification pairs from deduplicated ``arrivals`` where at least one side ``is_new``.

    The join key includes a time bucket to distribute request IDs that are reused for days. If one ID
    still skews a bucket, on either or both sides of the join, its pairs are split across several tasks.
    """
    bucket_micros = 6 * within_micros
    arrival_micros = timestamp_micros("arrived_at")
    candidate_buckets = array(
        div(arrival_micros - within_micros, bucket_micros),
        div(arrival_micros + within_micros, bucket_micros),
    )
    requests = arrivals.where(~col("is_notification")).withColumn(
        "slice", explode(array_distinct(candidate_buckets))
    )
    notifications = arrivals.where("is_notification").withColumn(
        "slice", div(arrival_micros, bucket_micros)
    )
    join_key = concat_ws(":", "slice", "requestId").alias("meeting")
    keyed_requests = requests.select(
        join_key,
        "requestId",
        col("arrived_at").alias("request_arrived"),
        col("is_new").alias("new_request"),
    )
    keyed_notifications = notifications.select(
        join_key,
        col("arrived_at").alias("notify_arrived"),
        col("is_new").alias("new_notification"),
        "result",
    )
    wait_micros = timestamp_micros("notify_arrived") - timestamp_micros(
        "request_arrived"
    )
    return (
        grid_join(keyed_notifications, keyed_requests, "meeting")
        .where(
            (col("new_request") | col("new_notification"))
            & (F.abs(wait_micros) <= within_micros)
        )
        .withColumn("wait_ms", div(wait_micros, 1000))
    )


def _get_first_arrivals(messages: DataFrame) -> DataFrame:
    """Return the arrival times of the first forwarded request and first notification per request ID.

    Every message is also aggregated as a request with a null ID, so that row's ``clock`` is the latest
    arrival time overall. ``asked_earlier`` is true if the request arrived before the current batch.
    """
    is_notification = is_service(NOTIFICATION_SERVICE)
    arrived_at = col("arrived_at")
    tracked_id = when(is_accepted() & (is_notification | succeeded()), col("requestId"))
    is_response = col("requestId").isNotNull() & col("is_notification")
    return (
        decode_log(messages, "payload")
        .select(
            explode(array_distinct(array(lit(None), tracked_id))).alias("requestId"),
            is_notification.alias("is_notification"),
            current_timestamp().alias("batch_time"),
            arrived_at,
        )
        .groupBy("requestId")
        .agg(
            F.min(when(~is_response, arrived_at)).alias("request_arrived"),
            F.min(when(is_response, arrived_at)).alias("answered_at"),
            timestamp_micros(F.max(arrived_at)).alias("clock"),
            (F.min(when(~is_response, col("batch_time"))) != F.max("batch_time")).alias(
                "asked_earlier"
            ),
        )
    )
