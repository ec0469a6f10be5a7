"""Replay captured messages through a streaming job in caller-defined micro-batches."""

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col
from pyspark.sql.streaming import StreamingQuery

from topupwatch.sources.files import UNLIMITED_FILE_AGE
from topupwatch.sources.messages import MESSAGE_SCHEMA
from topupwatch.storage import Folder, create_append_writer, temporary_folder
from topupwatch.streaming.runtime import Run

QueryStarter = Callable[[DataFrame, Run], StreamingQuery]

_MIN_MESSAGES_PER_FILE = 5000


class StagedFeed:
    """Stages captured messages partitioned by ``portion`` and moves partitions to ``inbox`` on demand.

    Each partition is a directory with files sized to give at least one per core, so it is read in parallel.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._staged = Folder(spark, f"{folder}/staged")
        self._finished = Folder(spark, f"{folder}/finished/{uuid.uuid4().hex}")
        self.inbox = Folder(spark, f"{folder}/inbox")
        self.inbox.create()

    def is_staged(self) -> bool:
        """Return whether :meth:`stage` has completed in this directory."""
        return self._staged.has("_STAGED")

    def stage(
        self, messages: DataFrame, avg_partition_rows: float | None = None
    ) -> None:
        """Write messages partitioned by ``portion``, whose values must sort lexicographically in delivery order.

        If ``avg_partition_rows`` is omitted, computing it takes an extra pass over the messages.
        """
        if avg_partition_rows is None:
            avg_partition_rows = (
                messages.groupBy("portion").count().agg(avg("count")).first()[0] or 0
            )
        rows_per_file = max(
            _MIN_MESSAGES_PER_FILE,
            int(avg_partition_rows / self._spark.sparkContext.defaultParallelism),
        )
        create_append_writer(messages).option(
            "maxRecordsPerFile", rows_per_file
        ).partitionBy("portion").parquet(self._staged.path)
        self._staged.touch("_STAGED")

    def pending(self) -> list[str]:
        """Return the ``portion`` values of undelivered partitions, in ascending order."""
        return [
            name.removeprefix("portion=")
            for name in self._staged.names()
            if name.startswith("portion=")
        ]

    def deliver(self, partition: str) -> None:
        """Move a staged partition to the inbox. Does nothing if the partition has no messages."""
        if self._staged.has(f"portion={partition}"):
            self._staged.move(f"portion={partition}", self.inbox)

    def play(
        self, start_query: QueryStarter, run: Run, schema: str = MESSAGE_SCHEMA
    ) -> None:
        """Run ``start_query`` with one micro-batch per pending partition, stopping early if ``run.shutdown`` is set.

        Any partition that a previous run delivered but did not finish is processed first. The file source
        lists the whole inbox on every micro-batch, so processed partitions are archived.
        """
        reader = self._spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        stream_df = reader.parquet(self.inbox.path)
        uninterruptible_run = Run(run.checkpoint, batch_seconds=0)

        def drain_inbox(process_available: Callable[[], object]) -> None:
            if partition_dirs := self.inbox.names():
                process_available()
            for name in partition_dirs:
                self.inbox.move(name, self._finished)

        def replay_partitions(process_available: Callable[[], object]) -> None:
            self._finished.create()
            drain_inbox(process_available)
            for partition in self.pending():
                if run.shutdown.is_set():
                    return
                self.deliver(partition)
                drain_inbox(process_available)

        if not self.inbox.moves_atomically():
            # A running query could read a partially moved partition, so only run it between moves.
            replay_partitions(
                lambda: start_query(
                    stream_df, replace(uninterruptible_run, batch_seconds=None)
                ).awaitTermination()
            )
            return
        query = start_query(stream_df, uninterruptible_run)
        try:
            replay_partitions(query.processAllAvailable)
        finally:
            query.stop()


def replay_by_date(messages: DataFrame, start_query: QueryStarter) -> None:
    """Replay messages through ``start_query`` with one micro-batch per arrival date, in date order."""
    with temporary_folder(messages.sparkSession) as folder:
        feed = StagedFeed(messages.sparkSession, folder)
        feed.stage(messages.withColumn("portion", col("arrived_at").cast("date")))
        feed.play(start_query, Run(f"{folder}/checkpoint"))
