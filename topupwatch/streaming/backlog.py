"""Process a backlog of captured messages with a per-partition rate limit.

Spark's sources only cap the total batch size, so a busy partition would use the quota of low-volume ones.
Instead, the backlog is staged as batches up front and then fed to the stream one batch at a time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    expr,
    format_string,
    row_number,
    shiftright,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.numbers import div, sum_if
from topupwatch.functions.predicates import earned_fee
from topupwatch.functions.reuse import built_once
from topupwatch.operators.lookups import materialize_lookup
from topupwatch.operators.ranges import build_position_bitmaps
from topupwatch.sinks.base import Store
from topupwatch.sinks.tables import BATCH_LOG
from topupwatch.sources.decoding import decode_log
from topupwatch.sources.messages import (
    BATCH_SECONDS,
    MESSAGE_SCHEMA,
    MESSAGES_PER_SECOND,
)
from topupwatch.streaming.replay import StagedFeed
from topupwatch.streaming.runtime import Run, State

_PARTITION_KEY = ["topic", "partition_no"]
_BLOCK_KEY = [*_PARTITION_KEY, "block"]
_BLOCK_BITS = 16


def process_backlog(
    messages: DataFrame,
    store: Store,
    run: Run,
    messages_per_second: int = MESSAGES_PER_SECOND,
    batch_seconds: int = BATCH_SECONDS,
) -> None:
    """Stream deduplicated ``messages`` in offset order, logging each batch's offset range and revenue per partition.

    Each batch reads the next ``messages_per_second * batch_seconds`` messages of every partition; offset
    gaps do not count toward the quota. Batches run back to back. Setting ``run.shutdown`` stops after the
    current batch, and calling again with the same checkpoint resumes the originally staged backlog.
    """
    feed = StagedFeed(messages.sparkSession, f"{run.checkpoint}/backlog")
    batch_log = store.table(BATCH_LOG)
    if not feed.is_staged():
        quota = messages_per_second * batch_seconds
        block_stats = materialize_lookup(_compute_block_stats(messages))
        batches = _assign_batches(messages, block_stats, quota)
        avg_batch_size = (
            block_stats.agg(
                try_divide(F.sum("size"), ceil(F.max("total") / quota))
            ).first()[0]
            or 0
        )
        feed.stage(
            batches.withColumn("portion", format_string("%012d", "batch_no")),
            avg_batch_size,
        )

    def write_batch(batch: DataFrame, token: str) -> None:
        batch_log.append(_summarize_batch(batch), token)

    def start_query(stream: DataFrame, replay_run: Run) -> StreamingQuery:
        return replay_run.start(
            _extract_earned_fees(stream), write_batch, "append", State.NONE
        )

    feed.play(start_query, run, f"{MESSAGE_SCHEMA}, batch_no bigint, remaining bigint")


def _with_offset_block(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block", shiftright("offset_no", _BLOCK_BITS))


def _compute_block_stats(messages: DataFrame) -> DataFrame:
    """Return each offset block's ``size``, the message count ``before`` it and its partition's ``total``."""
    bitmaps = build_position_bitmaps(
        _with_offset_block(messages), _BLOCK_KEY, "offset_no"
    )
    block_sizes = bitmaps.groupBy(*_BLOCK_KEY).agg(
        F.sum(bit_count("bits")).alias("size")
    )
    partition_window = Window.partitionBy(*_PARTITION_KEY)
    preceding_count = F.sum("size").over(partition_window.orderBy("block")) - col(
        "size"
    )
    return block_sizes.select(
        "*",
        preceding_count.alias("before"),
        F.sum("size").over(partition_window).alias("total"),
    )


def _assign_batches(
    messages: DataFrame, block_stats: DataFrame, quota: int
) -> DataFrame:
    """Add each message's ``batch_no`` and the number of messages ``remaining`` after it in its partition.

    Messages are ranked within offset blocks, so only the block sizes need a window over a whole partition.
    """
    rank = col("before") + row_number().over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("offset_no")
    )
    ranked = (
        _with_offset_block(messages)
        .distinct()
        .join(block_stats, _BLOCK_KEY)
        .withColumn("rank", rank)
    )
    batch_no = div(col("rank") - 1, quota) + 1
    return ranked.select(
        *messages.columns, batch_no.alias("batch_no"), expr("total - rank AS remaining")
    )


def _extract_earned_fees(stream: DataFrame) -> DataFrame:
    records = decode_log(stream, "payload")
    return records.select(
        "batch_no",
        *_PARTITION_KEY,
        "offset_no",
        "remaining",
        earned_fee().alias("earned"),
    )


def _summarize_batch(batch: DataFrame) -> DataFrame:
    # Interrupted staging may have written a message twice. The quota bounds the rows per partition, so a
    # single shuffle on the partition key covers both deduplication and aggregation.
    return (
        batch.repartition(*_PARTITION_KEY)
        .distinct()
        .groupBy("batch_no", *_PARTITION_KEY)
        .agg(*_batch_aggregates())
    )


@built_once
def _batch_aggregates() -> tuple[Column, ...]:
    earned = col("earned")
    return (
        F.min("offset_no").alias("from_offset"),
        (F.max("offset_no") + 1).alias("until_offset"),
        count("*").alias("messages"),
        F.min("remaining").alias("remaining"),
        count(earned).alias("successes"),
        sum_if(earned.isNotNull(), earned).alias("money"),
    )
