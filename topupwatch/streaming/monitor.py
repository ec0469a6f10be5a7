"""The live monitor: one message stream feeds the overview, the quality tables and the offset store.

Separate queries would each fetch and parse every message and commit at different times, so the
monitor runs as a single query. For each batch it

1. parses the messages once and stores the rejected ones,
2. adds the rest to its running counters in a single idempotent write,
3. publishes the updated counters as absolute values, and
4. commits the next offsets.

The counters, which include the offsets, are stored in a table outside the checkpoint. Losing the
checkpoint is therefore safe at any point: the monitor republishes the last counted batch and resumes
from there. If no counters exist, they are bootstrapped from the totals already in the stores.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.numbers import sum_if
from topupwatch.functions.times import day_key, hour_key
from topupwatch.operators.lookups import materialize_lookup
from topupwatch.reports import overview
from topupwatch.sinks.base import Store, Table, run_parallel_writes, with_deletions
from topupwatch.sinks.tables import (
    HOURLY_RECHARGE,
    MONITOR_COUNTERS,
    OFFSETS,
    OVERVIEW,
    PROVINCE_FAILURES,
    REJECTED_MESSAGES,
    TOP_PROVINCES,
)
from topupwatch.sources.files import read_provinces
from topupwatch.sources.messages import MessageSource, parse_topics
from topupwatch.storage import cached, materialize
from topupwatch.streaming import counters
from topupwatch.streaming.offsets import get_starting_offsets, store_offsets
from topupwatch.streaming.runtime import Run, State, get_aggregation_partition_count

_BOOTSTRAP_TOKEN = "adopted"


@dataclass(frozen=True)
class MonitorSettings:
    """Source and sink settings for the monitor.

    ``topics`` is comma-separated; ``None`` means all topics of the source. ``hashes`` stores the
    overview and the offsets, ``reports`` the three quality tables, and ``work`` the monitor's internal
    counters and the rejected messages. They may all be the same store.
    """

    source: MessageSource
    topics: str | None
    group: str
    province_file: str
    hashes: Store
    reports: Store
    work: Store


def start_monitor(
    spark: SparkSession, settings: MonitorSettings, run: Run
) -> StreamingQuery:
    """Start the monitor from its checkpoint, falling back to the group's offsets, then the earliest message."""
    writer = MonitorWriter(spark, settings)
    starting_offsets = get_starting_offsets(
        settings.hashes.table(OFFSETS), settings.group, run, writer.recover
    )
    topics = None if settings.topics is None else parse_topics(settings.topics)
    messages = settings.source.stream(spark, topics, starting_offsets)
    return run.start(messages, writer, mode="append", state=State.NONE)


def backfill_monitor(
    settings: MonitorSettings, history: DataFrame, first_day: str, last_day: str
) -> None:
    """Overwrite a stopped monitor's totals for a date range with values recomputed from a decoded log.

    The counters are overwritten first, so late messages add to the corrected totals. Other days, the
    all-time leaderboard and the offsets are unchanged. A completed or interrupted backfill is safe to rerun.
    """
    spark = history.sparkSession
    counters_table = settings.work.table(MONITOR_COUNTERS)
    _bootstrap_counters(settings)
    # A day's files include some records from other days, which must not overwrite those days' complete totals.
    log = history.where(col("requestId").between(first_day, f"{last_day}~"))
    recomputed = materialize(
        counters.build_counters_from_history(
            log, read_provinces(spark, settings.province_file)
        )
    )

    def overwrite_date_range(target: Table, df: DataFrame, period_col: str) -> None:
        keys = list(target.spec.keys)
        existing_keys = (
            target.read()
            .where(day_key(period_col).between(first_day, last_day))
            .select(*keys)
        )
        target.upsert(
            with_deletions(df, materialize(existing_keys.join(df, keys, "left_anti")))
        )

    overwrite_date_range(counters_table, recomputed, "bucket")
    run_parallel_writes(
        spark,
        lambda: overwrite_date_range(
            settings.hashes.table(OVERVIEW),
            counters.build_overview_fields(recomputed),
            "day",
        ),
        lambda: overwrite_date_range(
            settings.reports.table(PROVINCE_FAILURES),
            counters.build_province_failures(recomputed),
            "hour",
        ),
        lambda: overwrite_date_range(
            settings.reports.table(HOURLY_RECHARGE),
            counters.hourly_recharge(recomputed),
            "hour",
        ),
    )


def read_monitor(settings: MonitorSettings) -> DataFrame:
    """Return all published rows as ``target``, ``bucket``, ``item``, ``total``, ``money`` and ``rate``."""
    column_mapping = {
        "day": "bucket",
        "hour": "bucket",
        "consumer_group": "bucket",
        "field": "item",
        "province": "item",
        "topic_partition": "item",
        "cnt": "total",
        "until_offset": "total",
        "successRate": "rate",
    }
    published = {
        OVERVIEW: overview.typed_hash_fields(settings.hashes.table(OVERVIEW).read()),
        OFFSETS: settings.hashes.table(OFFSETS)
        .read()
        .where(col("consumer_group") == settings.group),
        **{
            spec: settings.reports.table(spec).read()
            for spec in (PROVINCE_FAILURES, TOP_PROVINCES, HOURLY_RECHARGE)
        },
    }
    normalized = [
        df.withColumnsRenamed(column_mapping).withColumn("target", lit(spec.name))
        for spec, df in published.items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        normalized,
    )
    return combined.fillna("", ["bucket", "item"]).select(
        "target", "bucket", "item", "total", "money", "rate"
    )


def read_daily_totals(settings: MonitorSettings) -> DataFrame:
    """Return the published orders, failures, successes and revenue per day, for verifying a restart."""
    target = col("target")
    is_orders = (target == OVERVIEW.name) & (col("item") == overview.ORDERS_FIELD)
    is_failures = target == PROVINCE_FAILURES.name
    is_revenue = target == HOURLY_RECHARGE.name
    # A day whose only orders are failures excluded from every report appears only in the counters.
    order_counters = (
        settings.work.table(MONITOR_COUNTERS)
        .read()
        .where(col("report") == counters.ALL_ORDERS)
    )
    return (
        read_monitor(settings)
        .where(is_orders | is_failures | is_revenue)
        .unionByName(order_counters.select("bucket"), allowMissingColumns=True)
        .groupBy(day_key("bucket").alias("day"))
        .agg(
            sum_if(is_orders, "total").cast("long").alias(overview.ORDERS_FIELD),
            sum_if(is_failures, "total").cast("long").alias("failures"),
            sum_if(is_revenue, "total").cast("long").alias("successes"),
            sum_if(is_revenue, "money").alias("money"),
        )
    )


def read_hourly_totals(settings: MonitorSettings) -> DataFrame:
    """Return the published orders, failures, successes and revenue per hour, for verifying a backfill."""
    target = col("target")
    is_orders = (target == OVERVIEW.name) & col("item").rlike(r"\A\d{4}\z")
    is_failures = target == PROVINCE_FAILURES.name
    is_revenue = target == HOURLY_RECHARGE.name
    return (
        read_monitor(settings)
        .where(is_orders | is_failures | is_revenue)
        .groupBy(hour_key(concat("bucket", "item")).alias("hour"))
        .agg(
            sum_if(is_orders, "total").cast("long").alias("orders"),
            sum_if(is_failures, "total").cast("long").alias("failures"),
            sum_if(is_revenue, "total").cast("long").alias("successes"),
            sum_if(is_revenue, "money").alias("money"),
        )
    )


def _bootstrap_counters(settings: MonitorSettings) -> None:
    """Initialize the counters from a previous deployment's published totals, unless they already exist."""
    counters_table = settings.work.table(MONITOR_COUNTERS)
    if counters_table.last_token() is None:
        report_tables = map(
            settings.reports.table, (PROVINCE_FAILURES, HOURLY_RECHARGE, TOP_PROVINCES)
        )
        published = [
            table.read() for table in (settings.hashes.table(OVERVIEW), *report_tables)
        ]
        if not reduce(
            DataFrame.union, [df.select(lit(1)) for df in published]
        ).isEmpty():
            counters_table.replace(
                counters.build_counters_from_published(*published), _BOOTSTRAP_TOKEN
            )


class MonitorWriter:
    """Writes a batch of messages to all stores. Retrying the same batch is idempotent."""

    def __init__(self, spark: SparkSession, settings: MonitorSettings):
        _bootstrap_counters(settings)
        self._spark = spark
        self._group = settings.group
        self._provinces = materialize_lookup(
            read_provinces(spark, settings.province_file)
        )
        self._counters = settings.work.table(MONITOR_COUNTERS)
        self._rejected = settings.work.table(REJECTED_MESSAGES)
        self._overview = settings.hashes.table(OVERVIEW)
        self._offsets = settings.hashes.table(OFFSETS)
        self._failures = settings.reports.table(PROVINCE_FAILURES)
        self._leaders = settings.reports.table(TOP_PROVINCES)
        self._hours = settings.reports.table(HOURLY_RECHARGE)

    def __call__(self, messages: DataFrame, token: str) -> None:
        if token == self._counters.last_token():
            self.recover()
            return
        with cached(counters.validate_messages(messages, self._provinces)) as validated:
            self._rejected.append(
                validated.where(col("rejected").isNotNull()).select("rejected.*"), token
            )
            months = counters.get_month_partitions(validated)
            totals = counters.increment_counters(
                self._counters.read_slices(months), counters.summarize(validated), token
            )
            self._counters.upsert(totals, token)
        self._publish(self._counters.read_slices(months), token)

    def recover(self) -> None:
        """Republish the last counted batch in case publishing was interrupted."""
        if (token := self._counters.last_token()) not in (None, _BOOTSTRAP_TOKEN):
            self._publish(self._counters.read(), token)

    def _publish(self, current_counters: DataFrame, token: str) -> None:
        required_counters = current_counters.where(
            (col("written_by") == token) | (col("month") == "")
        )
        with cached(
            required_counters.coalesce(get_aggregation_partition_count(self._spark))
        ) as required_counters:
            self._write_stores(required_counters, token)

    def _write_stores(self, current_counters: DataFrame, token: str) -> None:
        updated_counters = current_counters.where(col("written_by") == token)
        run_parallel_writes(
            self._spark,
            lambda: self._overview.upsert(
                counters.build_overview_fields(updated_counters), token
            ),
            lambda: self._failures.upsert(
                counters.build_province_failures(updated_counters), token
            ),
            lambda: self._hours.upsert(
                counters.hourly_recharge(updated_counters), token
            ),
            lambda: self._leaders.replace(
                counters.top_provinces(current_counters), token
            ),
        )
        store_offsets(
            self._offsets,
            self._group,
            counters.get_next_offsets(updated_counters),
            token,
        )
