"""The offset store: each consumer group's committed offset per partition.

A query resumes from its own checkpoint. The store exposes the group's progress to other tools
and provides starting offsets for queries without a checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.numbers import sum_if
from topupwatch.functions.predicates import earned_fee
from topupwatch.reports.broker import ingest_progress
from topupwatch.sinks.base import Store, Table
from topupwatch.sinks.parquet import ParquetTable
from topupwatch.sinks.tables import OFFSETS, PARTITION_PROGRESS
from topupwatch.sources.decoding import decode_log
from topupwatch.sources.messages import MessageSource, parse_topics, topic_partition
from topupwatch.storage import cached
from topupwatch.streaming.runtime import Run


def store_offsets(
    offsets_table: Table, group: str, next_offsets: DataFrame, token: str
) -> None:
    """Upsert the group's ``until_offset`` per ``topic_partition``, recording the batch token in ``written_by``."""
    offsets_table.upsert(
        next_offsets.withColumns(
            {"consumer_group": lit(group), "written_by": lit(token)}
        ),
        token,
    )


def get_starting_offsets(
    offsets_table: Table,
    group: str,
    run: Run,
    recover: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Return the group's non-null offsets as of the first use of this checkpoint.

    The stored offsets advance while the query runs, so a snapshot is kept in the checkpoint directory.
    This ensures a replayed batch reads the same messages. For a new checkpoint, ``recover`` is called
    first to bring the store up to date.
    """
    snapshot = ParquetTable(
        offsets_table.spark, OFFSETS, f"{run.checkpoint}/starting_offsets"
    )
    if snapshot.last_token() is None:
        recover()
        is_valid_group_offset = (col("consumer_group") == group) & col(
            "until_offset"
        ).isNotNull()
        snapshot.replace(
            offsets_table.read().where(is_valid_group_offset), token="first-start"
        )
    return snapshot.read().select("topic_partition", "until_offset")


def start_offset_tracking(
    messages: DataFrame, group: str, store: Store, run: Run
) -> StreamingQuery:
    """After each batch, store the group's next offset for the partitions that had messages."""
    offsets_table = store.table(OFFSETS)
    next_offsets = ingest_progress(messages).select(topic_partition(), "until_offset")
    return run.start(
        next_offsets,
        lambda batch, token: store_offsets(offsets_table, group, batch, token),
    )


def start_from_stored_offsets(
    spark: SparkSession,
    source: MessageSource,
    topics: str,
    group: str,
    store: Store,
    run: Run,
) -> StreamingQuery:
    """Consume the comma-separated ``topics`` from the group's stored offsets and aggregate per partition.

    Each batch's totals are written before its offsets, so the offsets never advance past the totals.
    """
    offsets_table = store.table(OFFSETS)
    progress_table = store.table(PARTITION_PROGRESS)
    starting_offsets = get_starting_offsets(offsets_table, group, run)
    has_earned_fee = col("earned").isNotNull()
    partition_totals = (
        decode_log(
            source.stream(spark, parse_topics(topics), starting_offsets), "payload"
        )
        .withColumn("earned", earned_fee())
        .groupBy("topic", "partition_no")
        .agg(
            F.min("offset_no").alias("lowest"),
            (F.max("offset_no") + 1).alias("until_offset"),
            count("*").alias("messages"),
            count_if(has_earned_fee).alias("successes"),
            sum_if(has_earned_fee, "earned").alias("money"),
        )
        .select("*", topic_partition())
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        with cached(batch):
            progress = batch.join(
                starting_offsets.withColumnRenamed("until_offset", "stored"),
                "topic_partition",
                "left",
            )
            progress_table.upsert(
                progress.withColumn("from_offset", coalesce("stored", "lowest")), token
            )
            store_offsets(offsets_table, group, batch, token)

    return run.start(partition_totals, write_batch)
