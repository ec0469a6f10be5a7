"""Streaming message sources: live from Kafka or replayed from a captured table.

Both sources produce :data:`MESSAGE_SCHEMA`, so every streaming job can run on either.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from topupwatch.operators.lookups import materialize_lookup
from topupwatch.sources.files import UNLIMITED_FILE_AGE, backlog_batch_bytes

MESSAGE_SCHEMA = "topic string, partition_no int, offset_no bigint, arrived_at timestamp_ntz, payload string"

# Micro-batch interval and per-partition rate limit for live streams.
BATCH_SECONDS = 10
MESSAGES_PER_SECOND = 120
MESSAGES_PER_BATCH = BATCH_SECONDS * MESSAGES_PER_SECOND

_EARLIEST_OFFSET = -2


def parse_topics(setting: str) -> list[str]:
    """Parse a comma-separated setting into a list of unique topics."""
    topics = [topic.strip() for topic in setting.split(",") if topic.strip()]
    if not topics:
        raise ValueError(f"{setting!r} names no topic.")
    return list(dict.fromkeys(topics))


def topic_partition() -> Column:
    """Build the ``<topic>-<partition>`` key used by the offset store.

    Stored keys are compared with this value and never parsed, so topics may contain hyphens
    and a malformed key simply matches nothing.
    """
    return concat_ws("-", "topic", col("partition_no").cast("string")).alias(
        "topic_partition"
    )


def broker_partitions(properties: Mapping[str, str]) -> dict[str, int]:
    """Fetch each topic's partition count from the brokers using the connector's Kafka client."""
    jvm = SparkSession.active()._jvm
    client = getattr(jvm, "org.apache.kafka.clients.admin.AdminClient").create(
        dict(properties)
    )
    try:
        topics = (
            client.describeTopics(client.listTopics().names().get())
            .allTopicNames()
            .get()
        )
        return {name: topics[name].partitions().size() for name in topics}
    finally:
        client.close()


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka streaming source. Requires the ``spark-sql-kafka-0-10`` connector.

    ``options``, such as ``kafka.security.protocol``, are passed through to the connector. Spark limits
    the total batch size and requires a starting offset for every partition, so both are derived at
    each startup by calling ``find_partitions`` with the client properties.
    """

    brokers: str
    messages_per_batch: int = MESSAGES_PER_BATCH
    options: Mapping[str, str] = field(default_factory=dict)
    find_partitions: Callable[[Mapping[str, str]], Mapping[str, int]] = (
        broker_partitions
    )

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None = None,
        offsets: DataFrame | None = None,
    ) -> DataFrame:
        """Subscribe to ``topics`` (default: all), starting from ``offsets`` (default: earliest)."""
        # By default each Kafka partition maps to one task, regardless of skew.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka(reader.options(**self.reader_options(topics, offsets)).load())

    def reader_options(
        self, topics: Sequence[str] | None, offsets: DataFrame | None
    ) -> dict[str, str]:
        """Build the connector options. ``offsets`` has ``topic_partition`` and ``until_offset`` columns."""
        config = {
            key.removeprefix("kafka."): self.options[key]
            for key in self.options
            if key.startswith("kafka.")
        }
        partition_counts = self.find_partitions(
            {"bootstrap.servers": self.brokers, **config}
        )
        topics = list(topics or partition_counts)
        if unknown_topics := [
            topic for topic in topics if topic not in partition_counts
        ]:
            raise ValueError(
                f"The brokers have no such topic: {', '.join(unknown_topics)}."
            )
        topic_partitions = [
            f"{topic}-{p}" for topic in topics for p in range(partition_counts[topic])
        ]
        stored_offsets = {}
        if offsets is not None:
            valid_df = offsets.where(
                col("topic_partition").isin(topic_partitions)
                & (col("until_offset") >= 0)
            )
            stored_offsets = dict(
                valid_df.select("topic_partition", "until_offset").take(
                    len(topic_partitions)
                )
            )
        starting_offsets = {
            topic: {
                p: stored_offsets.get(f"{topic}-{p}", _EARLIEST_OFFSET)
                for p in range(partition_counts[topic])
            }
            for topic in topics
        }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(topics),
            "startingOffsets": (
                json.dumps(starting_offsets) if stored_offsets else "earliest"
            ),
            "maxOffsetsPerTrigger": str(
                self.messages_per_batch * len(topic_partitions)
            ),
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the connector's columns to :data:`MESSAGE_SCHEMA`. Arrival times use the session time zone."""
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class CapturedSource:
    """A source that streams captured messages directly from a Parquet file or folder, picking up new files.

    Each micro-batch reads whole files: up to ``files_per_batch``, or by default enough to keep the
    cluster busy.
    """

    path: str
    files_per_batch: int | None = None

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None = None,
        offsets: DataFrame | None = None,
    ) -> DataFrame:
        """Subscribe to ``topics`` (default: all), starting from ``offsets`` (default: earliest)."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", backlog_batch_bytes(spark))
        # A file stream rejects a path to a single file but accepts a glob that matches it.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        messages = reader.parquet(f"{parent}{separator}{{{name}}}")
        if topics:
            messages = messages.where(col("topic").isin(list(topics)))
        return (
            messages if offsets is None else filter_unread_messages(messages, offsets)
        )


def filter_unread_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``until_offset``. Partitions without one are kept in full."""
    offset_lookup = materialize_lookup(
        offsets.select("topic_partition", "until_offset")
    )
    return (
        messages.select("*", topic_partition())
        .join(offset_lookup, "topic_partition", "left")
        .where(col("until_offset").isNull() | (col("offset_no") >= col("until_offset")))
        .select(*messages.columns)
    )


MessageSource = KafkaSource | CapturedSource
