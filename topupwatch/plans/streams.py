"""Run the streaming jobs until all captured messages have been processed."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from topupwatch.functions.times import instant_ms, timestamp_ms
from topupwatch.models.outcomes import split_at_cutoff, train_failure_model
from topupwatch.operators.records import accepted_requests
from topupwatch.plans.sandbox import CONSUMER_GROUP, Sandbox
from topupwatch.reports.overview import overview_hash, typed_hash_fields
from topupwatch.sinks import tables
from topupwatch.sources.files import read_lines, read_provinces
from topupwatch.sources.messages import CapturedSource
from topupwatch.storage import temporary_folder
from topupwatch.streaming import (
    alerts,
    attempts,
    backlog,
    closing,
    landing,
    leaderboards,
    monitor,
    offsets,
    scoring,
    sessions,
    totals,
)
from topupwatch.streaming.replay import StagedFeed, replay_by_date
from topupwatch.streaming.runtime import Run

TOPICS = "topup,topup-east"
SECOND_WEEK = datetime(2024, 3, 4)
RESTATED_DAYS = "20240228", "20240303"


def live_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live monitor and return all its output: daily hashes, three quality tables and offsets."""
    sandbox = Sandbox(spark, folder)
    settings = _monitor_settings(sandbox, sandbox.archive.message_source())
    monitor.start_monitor(spark, settings, sandbox.run()).awaitTermination()
    return monitor.read_monitor(settings).withColumn(
        "total", col("total").try_cast("long")
    )


def live_monitor_restart(
    spark: SparkSession, folder: str, stop_at: datetime = SECOND_WEEK
) -> DataFrame:
    """Return the monitor's daily totals after stopping at ``stop_at`` and again after resuming."""
    sandbox = Sandbox(spark, folder)
    with _stopped_monitor(sandbox, stop_at) as settings:
        totals_at_stop = monitor.read_daily_totals(settings)
        monitor.start_monitor(spark, settings, sandbox.run()).awaitTermination()
    return _union_phases(
        stopped=totals_at_stop, resumed=monitor.read_daily_totals(settings)
    )


def live_monitor_backfill(
    spark: SparkSession, folder: str, stop_at: datetime = SECOND_WEEK
) -> DataFrame:
    """Return the monitor's hourly totals after backfilling five days and again after resuming."""
    sandbox = Sandbox(spark, folder)
    with _stopped_monitor(sandbox, stop_at) as settings:
        monitor.backfill_monitor(settings, sandbox.archive.log(), *RESTATED_DAYS)
        restated_totals = monitor.read_hourly_totals(settings)
        monitor.start_monitor(spark, settings, sandbox.run()).awaitTermination()
    return _union_phases(
        restated=restated_totals, resumed=monitor.read_hourly_totals(settings)
    )


def live_monitor_takeover(spark: SparkSession, folder: str) -> DataFrame:
    """Resume from an earlier deployment's stored offsets and return its updated daily hashes and hourly tables."""
    sandbox = Sandbox(spark, folder)
    sandbox.store.table(tables.OVERVIEW).replace(overview_hash(sandbox.archive.log()))
    sandbox.copy_stored("stored_failprovince", tables.PROVINCE_FAILURES)
    sandbox.copy_stored("stored_recharge_hour", tables.HOURLY_RECHARGE)
    sandbox.copy_offsets()
    settings = _monitor_settings(sandbox, sandbox.archive.message_source())
    monitor.start_monitor(spark, settings, sandbox.run()).awaitTermination()
    seeded_tables = [
        spec.name
        for spec in (tables.OVERVIEW, tables.PROVINCE_FAILURES, tables.HOURLY_RECHARGE)
    ]
    return (
        monitor.read_monitor(settings)
        .where(col("target").isin(seeded_tables))
        .drop("rate")
    )


def stream_backlog_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Process the full message backlog under the per-partition rate limit and return the batch log."""
    sandbox = Sandbox(spark, folder)
    with temporary_folder(spark) as checkpoint_dir:
        backlog.process_backlog(
            sandbox.archive.messages(), sandbox.store, Run(checkpoint_dir)
        )
    return sandbox.read(tables.BATCH_LOG)


def stream_overview_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming overview and return its daily hash fields."""
    sandbox = Sandbox(spark, folder)
    totals.start_overview_hashes(
        sandbox.stream(), sandbox.store, sandbox.run()
    ).awaitTermination()
    return typed_hash_fields(sandbox.read(tables.OVERVIEW)).withColumn(
        "total", col("total").try_cast("long")
    )


def stream_province_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures per hour and province from the stream."""
    sandbox = Sandbox(spark, folder)
    provinces = read_provinces(spark, sandbox.province_file)
    totals.start_province_failures(
        sandbox.stream(), provinces, sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.PROVINCE_FAILURES)


def stream_hourly_recharge(spark: SparkSession, folder: str) -> DataFrame:
    """Compute successful top-up counts and amounts per hour from the stream."""
    sandbox = Sandbox(spark, folder)
    totals.start_hourly_recharge(
        sandbox.stream(), sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.HOURLY_RECHARGE)


def stream_unique_recharges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly totals from the deduplicated notification stream."""
    sandbox = Sandbox(spark, folder)
    totals.start_unique_recharges(
        sandbox.stream(), sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.UNIQUE_RECHARGES)


def stream_approx_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders per day from the stream."""
    sandbox = Sandbox(spark, folder)
    totals.start_order_estimates(
        sandbox.stream(), sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.ORDER_ESTIMATES)


def stream_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests by day and province, using the log folder as a streaming file source."""
    sandbox = Sandbox(spark, folder)
    with sandbox.log_files() as log_dir:
        lines = read_lines(spark, log_dir, streaming=True)
        totals.start_daily_requests(
            lines, sandbox.archive.provinces(), sandbox.store, sandbox.run()
        ).awaitTermination()
    return sandbox.read(tables.DAILY_REQUESTS)


def stream_top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming leaderboard of the top ten provinces by volume."""
    sandbox = Sandbox(spark, folder)
    provinces = read_provinces(spark, sandbox.province_file)
    leaderboards.start_top_provinces(
        sandbox.stream(), provinces, sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.TOP_PROVINCES)


def stream_batch_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Replay one batch per date and return the upsert-only leaderboard of each batch's top provinces."""
    sandbox = Sandbox(spark, folder)
    replay_by_date(
        sandbox.archive.messages(),
        lambda stream, run_config: leaderboards.start_batch_leaders(
            stream, sandbox.archive.provinces(), sandbox.store, run_config
        ),
    )
    return sandbox.read(tables.BATCH_TOP_PROVINCES)


def stream_province_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Replay one batch per date and return the change log of running totals per province."""
    sandbox = Sandbox(spark, folder)
    replay_by_date(
        sandbox.archive.messages(),
        lambda stream, run_config: leaderboards.start_province_updates(
            stream, sandbox.archive.provinces(), sandbox.store, run_config
        ),
    )
    return sandbox.read(tables.PROVINCE_UPDATES)


def stream_closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Replay one batch per date and report each hour's finalized metrics and late-arriving data."""
    sandbox = Sandbox(spark, folder)
    replay_by_date(
        sandbox.archive.messages(),
        lambda stream, run_config: closing.start_closed_hours(
            stream, sandbox.store, run_config
        ),
    )
    return closing.read_closed_hours(sandbox.store)


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return active failure rate alerts over ten-minute sliding windows."""
    sandbox = Sandbox(spark, folder)
    alerts.start_failure_alerts(
        sandbox.stream(), sandbox.archive.provinces(), sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.FAILURE_ALERTS)


def stream_offset_store(
    spark: SparkSession, folder: str, group: str = CONSUMER_GROUP
) -> DataFrame:
    """Return the offset store after ``group`` has consumed all messages, flagging the entries it wrote."""
    sandbox = Sandbox(spark, folder)
    sandbox.copy_offsets()
    offsets.start_offset_tracking(
        sandbox.stream(), group, sandbox.store, sandbox.run()
    ).awaitTermination()
    return (
        sandbox.read(tables.OFFSETS)
        .withColumn("written", col("written_by").isNotNull())
        .drop("written_by")
    )


def resume_from_offsets(
    spark: SparkSession, folder: str, topics: str = TOPICS, group: str = CONSUMER_GROUP
) -> DataFrame:
    """Resume ``group`` from its stored offsets and return its progress per partition."""
    sandbox = Sandbox(spark, folder)
    sandbox.copy_offsets()
    source = sandbox.archive.message_source()
    offsets.start_from_stored_offsets(
        spark, source, topics, group, sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.PARTITION_PROGRESS)


def stream_land_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated messages to the landing table by arrival date and return them."""
    sandbox = Sandbox(spark, folder)
    landing.start_landing(
        sandbox.stream(), f"{sandbox.path}/landed", sandbox.run()
    ).awaitTermination()
    landed_messages = landing.get_landed_messages_table(
        spark, f"{sandbox.path}/landed"
    ).read()
    return landed_messages.select(
        "topic", "partition_no", "offset_no", "arrival_date", "status", "requestId"
    )


def stream_match_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Join requests to the notifications that arrived within ten minutes of them."""
    sandbox = Sandbox(spark, folder)
    attempts.start_attempt_matching(
        sandbox.stream(), sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.MATCHED_ATTEMPTS)


def stream_overdue_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find forwarded requests that received no notification within five minutes."""
    sandbox = Sandbox(spark, folder)
    attempts.start_overdue_requests(
        sandbox.stream(), sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.OVERDUE_REQUESTS)


def stream_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current status of every order."""
    sandbox = Sandbox(spark, folder)
    attempts.start_order_status(
        sandbox.stream(), sandbox.store, sandbox.run()
    ).awaitTermination()
    return sandbox.read(tables.ORDER_STATUS)


def stream_client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize activity per client address, splitting on inactivity gaps longer than 30 minutes."""
    sandbox = Sandbox(spark, folder)
    sessions.start_client_sessions(
        sandbox.stream(), sandbox.store, sandbox.run()
    ).awaitTermination()
    return sessions.read_client_sessions(sandbox.store)


def stream_score_requests(
    spark: SparkSession, folder: str, cutoff: datetime = SECOND_WEEK
) -> DataFrame:
    """Score streamed requests from ``cutoff`` onward with a model trained on earlier records."""
    sandbox = Sandbox(spark, folder)
    model_path = f"{sandbox.path}/model"
    scores_path = f"{sandbox.path}/scores"
    training_log, _ = split_at_cutoff(sandbox.archive.log(), cutoff)
    train_failure_model(accepted_requests(training_log)).save(spark, model_path)
    scoring.start_request_scoring(
        sandbox.stream(), model_path, scores_path, sandbox.run(), since=cutoff
    ).awaitTermination()
    return (
        scoring.request_scores(spark, scores_path)
        .read()
        .drop("arrived_at", "arrival_date")
    )


def _monitor_settings(box: Sandbox, source: CapturedSource) -> monitor.MonitorSettings:
    return monitor.MonitorSettings(
        source,
        topics=None,
        group=CONSUMER_GROUP,
        province_file=box.province_file,
        hashes=box.store,
        reports=box.store,
        work=box.store,
    )


@contextmanager
def _stopped_monitor(
    box: Sandbox, stop_at: datetime
) -> Iterator[monitor.MonitorSettings]:
    """Run the monitor on messages arriving before ``stop_at``, queue the rest for its restart, and yield its settings."""
    portion = when(
        timestamp_ms("arrived_at") < instant_ms(stop_at), "earlier"
    ).otherwise("later")
    with temporary_folder(box.spark) as staging_dir:
        feed = StagedFeed(box.spark, staging_dir)
        feed.stage(box.archive.messages().withColumn("portion", portion))
        settings = _monitor_settings(box, CapturedSource(feed.inbox.path))
        feed.deliver("earlier")
        monitor.start_monitor(box.spark, settings, box.run()).awaitTermination()
        feed.deliver("later")
        yield settings


def _union_phases(**snapshots: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.select(lit(phase).alias("phase"), "*") for phase, df in snapshots.items()],
    )
