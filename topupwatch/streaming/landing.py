"""Write messages exactly once to a landing table partitioned by arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.predicates import is_accepted
from topupwatch.sinks.arrivals import ArrivalLog, get_arrival_range
from topupwatch.sinks.landed import LandedMessagesTable
from topupwatch.sources.decoding import decode_log
from topupwatch.storage import cached
from topupwatch.streaming.runtime import Run, State

_MESSAGE_KEY = ["topic", "partition_no", "offset_no"]


def get_landed_messages_table(spark: SparkSession, folder: str) -> LandedMessagesTable:
    """Return the table written by :func:`start_landing`."""
    return LandedMessagesTable(spark, folder)


def with_status(messages: DataFrame) -> DataFrame:
    """Add ``status`` and ``requestId`` columns for the landing table, keeping the raw payload."""
    status = (
        when(col("malformed"), "malformed")
        .when(is_accepted(), "accepted")
        .otherwise("other")
    )
    return decode_log(messages, "payload").select(
        *messages.columns, status.alias("status"), "requestId"
    )


def start_landing(messages: DataFrame, folder: str, run: Run) -> StreamingQuery:
    """Append each message to the landing table in ``folder``."""
    return start_deduplicated_append(
        with_status(messages),
        get_landed_messages_table(messages.sparkSession, folder),
        run,
    )


def start_deduplicated_append(
    df: DataFrame, table: ArrivalLog, run: Run
) -> StreamingQuery:
    """Append one row per message. ``df`` must include the message key, and duplicates must be identical rows.

    Each batch is deduplicated against the target table. This needs no streaming state, however far apart
    duplicates arrive, and lets a retry complete a partially written batch.
    """

    def append_new_rows(batch: DataFrame, _token: str) -> None:
        if table.is_empty():
            table.append(batch.distinct())
            return
        with cached(batch.distinct()) as deduplicated:
            if arrival_range := get_arrival_range(deduplicated):
                table.append(
                    deduplicated.join(
                        table.during(arrival_range), _MESSAGE_KEY, "left_anti"
                    )
                )

    return run.start(df, append_new_rows, mode="append", state=State.NONE)
