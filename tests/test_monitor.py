"""Tests for the streaming monitor: crash recovery, shutdown and all three stores. The malformed payload is synthetic."""

import uuid
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FAILED,
    CrashingStore,
    at,
    make_df,
    make_log_df,
    notification,
    rows_of,
)
from tests.fake_redis import file_backed_redis
from tests.test_core_reports import RECORDS
from topupwatch.reports import overview, quality
from topupwatch.sinks import tables
from topupwatch.sinks.jdbc import JdbcStore
from topupwatch.sinks.redis import RedisStore
from topupwatch.streaming.monitor import (
    MonitorSettings,
    MonitorWriter,
    backfill_monitor,
    start_monitor,
)
from topupwatch.streaming.runtime import Run

FIRST_BATCH = RECORDS[:5]
SECOND_BATCH = [*RECORDS[5:], notification(provinceCode="999")]


@pytest.fixture
def settings(feed, province_file, store):
    return MonitorSettings(
        feed.source,
        "topup",
        "monitor",
        province_file,
        hashes=store,
        reports=store,
        work=store,
    )


@pytest.fixture(scope="module")
def expected(spark, provinces):
    log_df = make_log_df(spark, FIRST_BATCH + SECOND_BATCH)
    return [
        rows_of(overview.overview_hash(log_df)),
        rows_of(quality.hourly_province_failures(log_df, provinces)),
        rows_of(quality.top_provinces(log_df, provinces)),
        rows_of(quality.hourly_recharge(log_df)),
    ]


def read_published_tables(settings):
    quality_specs = (
        tables.PROVINCE_FAILURES,
        tables.TOP_PROVINCES,
        tables.HOURLY_RECHARGE,
    )
    output_tables = [
        settings.hashes.table(tables.OVERVIEW),
        *map(settings.reports.table, quality_specs),
    ]
    return [rows_of(table.read()) for table in output_tables]


def read_next_offsets(settings):
    return [row[:3] for row in rows_of(settings.hashes.table(tables.OFFSETS).read())]


@pytest.mark.parametrize("after_writes", [1, 2, 4, 7])
def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    spark, feed, store, settings, expected, after_writes
):
    feed.add(*FIRST_BATCH)
    start_monitor(spark, settings, feed.run()).awaitTermination()

    feed.add(*SECOND_BATCH, "{cut off")
    crashing_store = CrashingStore(store, after_writes)
    crash_settings = replace(
        settings, hashes=crashing_store, reports=crashing_store, work=crashing_store
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_monitor(spark, crash_settings, feed.run()).awaitTermination()
    assert read_next_offsets(settings) == [
        ("monitor", "topup-0", 17 if after_writes == 7 else 5)
    ]

    start_monitor(spark, settings, feed.run()).awaitTermination()
    assert read_published_tables(settings) == expected
    assert read_next_offsets(settings) == [("monitor", "topup-0", 17)]
    rejected_rows = rows_of(
        store.table(tables.REJECTED_MESSAGES)
        .read()
        .select("offset_no", "reject_reason", "payload")
    )
    assert [row[:2] for row in rejected_rows] == [
        (15, "unknown_province"),
        (16, "malformed_json"),
    ]
    assert rejected_rows[1][2] == "{cut off"


def test_graceful_shutdown_stops_after_current_batch(
    spark, feed, settings, expected, monkeypatch
):
    feed.add(*FIRST_BATCH)
    feed.add(*SECOND_BATCH)
    run_config = Run(feed.checkpoint, batch_seconds=0)
    batch_ids = []
    original_write = MonitorWriter.__call__

    def request_shutdown_and_write(writer, messages_df, token):
        run_config.shutdown.set()
        batch_ids.append(token.rpartition("-")[2])
        original_write(writer, messages_df, token)

    monkeypatch.setattr(MonitorWriter, "__call__", request_shutdown_and_write)
    run_config.wait(start_monitor(spark, settings, run_config))
    assert batch_ids == ["0"]
    assert read_next_offsets(settings) == [("monitor", "topup-0", 5)]

    start_monitor(spark, settings, feed.run()).awaitTermination()
    assert batch_ids == ["0", "1"]
    assert read_published_tables(settings) == expected


def test_redis_and_jdbc_totals_survive_checkpoint_loss(
    spark, feed, settings, expected, tmp_path
):
    key_patterns = {
        tables.OVERVIEW.name: tables.OVERVIEW_HASH_PATTERN,
        tables.OFFSETS.name: "monitor",
    }
    settings = replace(
        settings,
        hashes=RedisStore(spark, file_backed_redis(tmp_path / "redis"), key_patterns),
        reports=JdbcStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"),
    )
    for checkpoint, records in {"old": FIRST_BATCH, "new": SECOND_BATCH}.items():
        feed.add(*records, feed.message(notification(), topic="unsubscribed"))
        start_monitor(
            spark, settings, Run(str(tmp_path / checkpoint), batch_seconds=None)
        ).awaitTermination()
    assert read_published_tables(settings) == expected
    assert (tmp_path / "redis" / "20170412" / "rechargeCount").read_text() == "5"
    assert (tmp_path / "redis" / "monitor" / "topup-0").read_text() == "18"


@pytest.mark.parametrize("after_writes", [2, 4])
def test_crash_before_offset_commit_does_not_double_count_after_checkpoint_loss(
    spark, feed, store, settings, tmp_path, after_writes
):
    feed.add(*[notification()] * 5)
    crashing_store = CrashingStore(store, after_writes)
    crash_settings = replace(
        settings, hashes=crashing_store, reports=crashing_store, work=crashing_store
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_monitor(spark, crash_settings, feed.run()).awaitTermination()
    start_monitor(
        spark, settings, Run(str(tmp_path / "new"), batch_seconds=None)
    ).awaitTermination()
    assert read_published_tables(settings)[-1] == [("2024030112", 5, 5000.0)]
    assert read_next_offsets(settings) == [("monitor", "topup-0", 5)]


def test_monitor_resumes_from_existing_totals_and_offsets(
    spark, feed, store, settings, tmp_path
):
    fields = {
        "1200": "4",
        "rechargeCount": "9",
        "rechargeTime": str(2**70),
        "note": "kept",
    }
    existing_rows = {
        tables.OVERVIEW: [("20240301", *field) for field in fields.items()],
        tables.PROVINCE_FAILURES: [
            ("2024030112", "Alpha", None),
            ("2024030113", "Alpha", 6),
        ],
        tables.HOURLY_RECHARGE: [("2024030112", None, 0.5), ("2024030113", 8, None)],
        tables.TOP_PROVINCES: [("Alpha", "0.5", 8)],
        tables.OFFSETS: [("monitor", "topup-0", 1, None)],
    }
    for spec, rows in existing_rows.items():
        store.table(spec).replace(make_df(spark, rows, spec.columns))
    feed.add(
        notification(), notification(), notification(at(hours=1), bussinessRst=FAILED)
    )
    for checkpoint in ("first", "second"):
        start_monitor(
            spark, settings, Run(str(tmp_path / checkpoint), batch_seconds=None)
        ).awaitTermination()
        overview_rows, failures, top_provinces, hourly_totals = read_published_tables(
            settings
        )
        assert {field: value for _, field, value in overview_rows} == {
            "1200": "5",
            "1300": "1",
            "rechargeCount": "11",
            "successRechargeCount": "1",
            "rechargeMoney": "1000",
            "rechargeTime": str(2**70 + 1000),
            "note": "kept",
        }
        assert failures == [("2024030112", "Alpha", None), ("2024030113", "Alpha", 7)]
        assert top_provinces == [("Alpha", "0.5", 10)]
        assert hourly_totals == [("2024030112", 1, 1000.5), ("2024030113", 8, None)]


def test_late_message_increments_backfilled_hour(spark, feed, settings, provinces):
    next_day_record = notification(at(days=1), bussinessRst=FAILED)
    feed.add(
        *[notification()] * 10,
        notification(at(hours=2), bussinessRst=FAILED),
        next_day_record,
    )
    start_monitor(spark, settings, feed.run()).awaitTermination()
    history_df = make_log_df(
        spark, [notification()] * 100 + [notification(at(hours=12))]
    )
    for _ in range(2):
        backfill_monitor(settings, history_df, "20240301", "20240301")
    feed.add(notification())
    start_monitor(spark, settings, feed.run()).awaitTermination()

    overview_rows, failures, _, hourly_totals = read_published_tables(settings)
    assert hourly_totals == [("2024030112", 101, 101_000.0)]
    assert failures == [("2024030212", "Alpha", 1)]
    assert overview_rows == rows_of(
        overview.overview_hash(
            make_log_df(spark, [notification()] * 101 + [next_day_record])
        )
    )
