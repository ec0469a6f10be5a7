"""Streaming query startup and graceful shutdown."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from enum import Enum, auto

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topupwatch.sources.messages import BATCH_SECONDS
from topupwatch.storage import Folder

BatchWriter = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.2
_SETTINGS_LOCK = threading.Lock()

_log = logging.getLogger(__name__)


class State(Enum):
    """Expected size of a query's state in Spark's state store."""

    NONE = auto()
    PER_PERIOD = auto()
    PER_RECORD = auto()


class ShutdownRequested(Exception):
    """Raised to abort a micro-batch that starts after a shutdown request; the next run replays it."""


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming query.

    With ``batch_seconds=None`` the query processes all available data and then terminates, as in a
    backfill. Setting ``shutdown`` requests a graceful shutdown; see :meth:`wait`.
    """

    checkpoint: str
    batch_seconds: float | None = BATCH_SECONDS
    shutdown: threading.Event = field(
        default_factory=threading.Event, compare=False, repr=False
    )

    def start(
        self,
        rows: DataFrame,
        batch_writer: BatchWriter,
        mode: str = "update",
        state: State = State.PER_PERIOD,
    ) -> StreamingQuery:
        """Start a query that calls ``batch_writer(batch_df, token)`` for every micro-batch.

        A replayed micro-batch gets the same idempotency token.
        """
        spark = rows.sparkSession

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.shutdown.is_set():
                raise ShutdownRequested
            start_time = time.monotonic()
            # Batch IDs reset with a new checkpoint, but the query ID changes too, so tokens stay unique.
            batch_writer(
                batch_df,
                f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
            )
            _log.info(
                "%s: batch %d took %.1f s",
                self.checkpoint,
                batch_id,
                time.monotonic() - start_time,
            )

        stream_writer = rows.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{self.checkpoint}/query"
        )
        if self.batch_seconds is None:
            stream_writer = stream_writer.trigger(availableNow=True)
        else:
            stream_writer = stream_writer.trigger(
                processingTime=f"{self.batch_seconds} seconds"
            )
        with _settings(
            spark,
            _state_settings(spark, state)
            | _checkpoint_settings(spark, self.checkpoint),
        ):
            return stream_writer.foreachBatch(write_batch).start()

    def wait(
        self, query: StreamingQuery, should_stop: Callable[[], bool] = lambda: False
    ) -> None:
        """Block until the query terminates, ``shutdown`` is set or ``should_stop`` returns True.

        Calling ``query.stop()`` directly could interrupt a micro-batch between writes. Instead, the
        in-flight micro-batch is written and committed first, and no further ones are processed.
        """
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if should_stop():
                    self.shutdown.set()
                if self.shutdown.is_set() and not query.status["isTriggerActive"]:
                    query.stop()
        except StreamingQueryException as error:
            if not (
                self.shutdown.is_set() and ShutdownRequested.__name__ in str(error)
            ):
                raise


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Spark's streaming deduplication shuffles all copies of a row to the same task. Deduplicating each
    Arrow batch before the shuffle limits the skew caused by heavily duplicated rows.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates()


def get_aggregation_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count for aggregations by period and province.

    Partial aggregation leaves few rows to shuffle, and each partition adds files to every micro-batch.
    """
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions")) // 32)


def _state_settings(spark: SparkSession, state: State) -> dict[str, str]:
    if state is State.PER_PERIOD:
        return {
            "spark.sql.shuffle.partitions": str(get_aggregation_partition_count(spark))
        }
    if state is State.PER_RECORD:
        # Keep large state off-heap in RocksDB, and checkpoint only each micro-batch's changelog.
        prefix = "spark.sql.streaming.stateStore"
        return {
            f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
            f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        }
    # Let AQE size a cached micro-batch's partitions, which also determines the output file sizes.
    return {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def _checkpoint_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    # On a mounted file system, the default checkpoint file manager spawns several processes per file rename.
    if not Folder(spark, checkpoint).uri().startswith("file:"):
        return {}
    manager_class = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    return {"spark.sql.streaming.checkpointFileManagerClass": manager_class}


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them when it starts."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
