"""Broker health metrics: ingest progress, partition load, consumer lag, offset gaps, rewinds and lateness.

``messages`` follows :data:`topupwatch.sources.messages.MESSAGE_SCHEMA`. ``commits`` has one row per
write to the offset store: ``commit_id``, ``consumer_group``, ``topic_partition`` and
``until_offset``, the next offset to read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    min_by,
    struct,
)

from topupwatch.functions.numbers import div
from topupwatch.functions.predicates import NOTIFICATION_SERVICE, earned_fee
from topupwatch.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    timestamp_ms,
    to_timestamp,
)
from topupwatch.operators.lookups import broadcast_if_small, materialize_lookup
from topupwatch.operators.ranges import (
    find_gaps,
    prefilter_by_ranges,
    pair_with_previous,
    build_position_bitmaps,
    range_sums,
)
from topupwatch.operators.records import notifications
from topupwatch.sources.decoding import decode_log, decode_service
from topupwatch.sources.messages import (
    BATCH_SECONDS,
    MESSAGES_PER_BATCH,
    topic_partition,
)
from topupwatch.storage import materialize

_PARTITION_KEYS = ["topic", "partition_no"]
_OFFSET_STORE_KEYS = ["consumer_group", "topic_partition"]


def ingest_progress(messages: DataFrame) -> DataFrame:
    """Return the next offset to read for each non-empty partition. Supports streaming."""
    return messages.groupBy(*_PARTITION_KEYS).agg(
        (F.max("offset_no") + 1).alias("until_offset")
    )


def current_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset for each consumer group and partition."""
    return commits.groupBy(*_OFFSET_STORE_KEYS).agg(
        max_by("until_offset", "commit_id").alias("until_offset")
    )


def arrival_lateness(messages: DataFrame) -> DataFrame:
    """Summarize notification delay, from request start to broker arrival, per topic and arrival date."""
    arrivals = notifications(
        decode_service(messages, "payload", NOTIFICATION_SERVICE)
    ).select(
        "topic",
        col("arrived_at").cast("date").alias("arrival_date"),
        (timestamp_ms("arrived_at") - col("start_ms")).alias("late_ms"),
    )
    thresholds = {"over_minute": MINUTE_MS, "over_hour": HOUR_MS, "over_day": DAY_MS}
    return arrivals.groupBy("topic", "arrival_date").agg(
        count("*").alias("cnt"),
        *[
            count_if(col("late_ms") > threshold_ms).alias(name)
            for name, threshold_ms in thresholds.items()
        ],
        F.max("late_ms").alias("max_late_ms"),
    )


def partition_load(
    messages: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute each partition's share of its topic's messages and its peak count per batch interval.

    ``peak_rate`` is that peak in messages per second. A lower rate limit causes the monitor to lag.
    """
    batch_ms = 1000 * batch_seconds
    bucketed_messages = messages.withColumn(
        "interval", div(timestamp_ms("arrived_at"), batch_ms)
    )
    partition_stats = (
        build_position_bitmaps(
            bucketed_messages, [*_PARTITION_KEYS, "interval"], "offset_no"
        )
        .groupBy(*_PARTITION_KEYS, "interval")
        .agg(F.sum(bit_count("bits")).alias("size"))
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.sum("size").alias("messages"),
            F.max("size").alias("peak_messages"),
            max_by("interval", struct("size", -col("interval"))).alias("peak_interval"),
        )
    )
    return partition_stats.select(
        *_PARTITION_KEYS,
        "messages",
        (col("messages") / F.sum("messages").over(Window.partitionBy("topic"))).alias(
            "topic_share"
        ),
        "peak_messages",
        to_timestamp(col("peak_interval") * batch_ms).alias("peak_at"),
        (col("peak_messages") / batch_seconds).alias("peak_rate"),
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, batch_size: int = MESSAGES_PER_BATCH
) -> DataFrame:
    """Compute the lag per consumer group and partition, in messages and in batches.

    Committed offsets split each partition into a few ranges. Messages are counted once per range,
    regardless of the number of groups, and a group's lag is the sum of the ranges from its offset on.
    """
    committed_offsets = materialize(
        current_offsets(commits).withColumnRenamed("until_offset", "stored_offset")
    )
    offset_ranges = materialize(_aggregate_offset_ranges(messages, committed_offsets))
    consumer_positions = (
        offset_ranges.groupBy(*_PARTITION_KEYS)
        .agg((F.max("offset") + 1).alias("end_offset"))
        .select(
            "*",
            topic_partition(),
            committed_offsets.agg(collect_set("consumer_group"))
            .scalar()
            .alias("consumer_group"),
        )
        .withColumn("consumer_group", explode("consumer_group"))
        .join(committed_offsets, _OFFSET_STORE_KEYS, "left")
        .withColumn("offset", col("stored_offset"))
    )
    backlog_window = Window.partitionBy(*_PARTITION_KEYS).orderBy(
        desc_nulls_last("offset")
    )
    return (
        consumer_positions.unionByName(offset_ranges, allowMissingColumns=True)
        .select(
            "consumer_group",
            *_PARTITION_KEYS,
            "stored_offset",
            "end_offset",
            coalesce(F.sum("size").over(backlog_window), lit(0)).alias("unread"),
            F.min("oldest").over(backlog_window).alias("oldest_unread"),
        )
        .where(col("consumer_group").isNotNull())
        .withColumn("batches_needed", div(col("unread") + batch_size - 1, batch_size))
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges, with the arrival times of the captured messages on either side."""
    gap_bounds = find_gaps(messages, _PARTITION_KEYS, "offset_no").withColumn(
        "offset_no", explode(array("before", "after"))
    )
    gaps_with_times = (
        messages.join(broadcast_if_small(gap_bounds), [*_PARTITION_KEYS, "offset_no"])
        .groupBy(*_PARTITION_KEYS, "before", "after")
        .agg(
            min_by("arrived_at", "offset_no").alias("before_at"),
            max_by("arrived_at", "offset_no").alias("after_at"),
        )
    )
    return gaps_with_times.select(
        *_PARTITION_KEYS,
        (col("before") + 1).alias("gap_start"),
        (col("after") - 1).alias("gap_end"),
        (col("after") - col("before") - 1).alias("missing"),
        "before_at",
        "after_at",
    )


def offset_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that rewound an offset, with the count and revenue of the replayed messages."""
    offset_changes = pair_with_previous(
        commits,
        _OFFSET_STORE_KEYS,
        "commit_id",
        head="until_offset",
        tail="until_offset",
    )
    rewinds = offset_changes.where(col("after") < col("before"))
    ranges = materialize(rewinds.withColumnsRenamed({"after": "low", "before": "high"}))
    replay_candidates = materialize(rewound_messages(messages, ranges))
    range_totals = range_sums(
        replay_candidates, ranges, "topic_partition", "offset_no", ["replayed", "money"]
    )
    return (
        ranges.join(
            broadcast_if_small(range_totals), ["topic_partition", "low", "high"], "left"
        )
        .fillna(0, ["replayed", "money"])
        .withColumnsRenamed({"low": "until_offset", "high": "previous_offset"})
        .select(
            "commit_id",
            *_OFFSET_STORE_KEYS,
            "until_offset",
            "previous_offset",
            "replayed",
            "money",
        )
    )


def rewound_messages(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Parse and deduplicate only the messages in or near ``ranges``, returning their revenue as ``money``."""
    keyed_messages = messages.select(topic_partition(), "offset_no", "payload")
    return (
        decode_log(
            prefilter_by_ranges(keyed_messages, ranges, "topic_partition", "offset_no"),
            "payload",
        )
        .groupBy("topic_partition", "offset_no")
        .agg(lit(1).cast("long").alias("replayed"), F.max(earned_fee()).alias("money"))
    )


def _aggregate_offset_ranges(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Compute the ``size``, ``oldest`` arrival and maximum ``offset`` of each range between committed offsets."""
    boundaries = committed_offsets.groupBy("topic_partition").agg(
        collect_set("stored_offset").alias("cuts")
    )
    range_start = array_max(
        F.filter("cuts", lambda boundary: boundary <= col("offset_no"))
    )
    with_boundaries = messages.select("*", topic_partition()).join(
        materialize_lookup(boundaries), "topic_partition", "left"
    )
    bitmaps = build_position_bitmaps(
        with_boundaries.withColumn("stretch", range_start),
        [*_PARTITION_KEYS, "stretch"],
        "offset_no",
        F.min("arrived_at").alias("oldest"),
        F.max("offset_no").alias("offset"),
    )
    return bitmaps.groupBy(*_PARTITION_KEYS, "stretch").agg(
        F.sum(bit_count("bits")).alias("size"),
        F.min("oldest").alias("oldest"),
        F.max("offset").alias("offset"),
    )
