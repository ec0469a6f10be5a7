"""Tests for streaming jobs across micro-batches, restarts and crashes."""

from pathlib import Path

import pytest

from tests.builders import (
    FAILED,
    NOON,
    at,
    make_df,
    make_log_df,
    notification,
    request,
    rows_of,
)
from tests.test_core_reports import RECORDS
from topupwatch.functions.times import format_instant
from topupwatch.reports import overview, quality
from topupwatch.sinks import tables
from topupwatch.sources.files import read_lines
from topupwatch.sources.messages import MESSAGE_SCHEMA
from topupwatch.storage import Folder
from topupwatch.streaming import (
    alerts,
    attempts,
    closing,
    landing,
    leaderboards,
    offsets,
    sessions,
    totals,
)
from topupwatch.streaming.replay import replay_by_date
from topupwatch.streaming.runtime import Run


def read_stored_rows(store, spec):
    return rows_of(store.table(spec).read())


@pytest.mark.parametrize(
    "start, report, spec, by_province",
    [
        (totals.start_overview_hashes, overview.overview_hash, tables.OVERVIEW, False),
        (
            totals.start_hourly_recharge,
            quality.hourly_recharge,
            tables.HOURLY_RECHARGE,
            False,
        ),
        (
            totals.start_province_failures,
            quality.hourly_province_failures,
            tables.PROVINCE_FAILURES,
            True,
        ),
        (
            leaderboards.start_top_provinces,
            quality.top_provinces,
            tables.TOP_PROVINCES,
            True,
        ),
    ],
)
def test_stream_matches_batch_report_after_restart_and_crash(
    spark, feed, provinces, store, start, report, spec, by_province
):
    lookups = [provinces] if by_province else []
    feed.add(*RECORDS[:5])
    feed.catch_up(start, *lookups, store)
    feed.add(*RECORDS, None, notification(chargefee="abc"))
    feed.crash_and_catch_up(start, *lookups, store)
    assert read_stored_rows(store, spec) == rows_of(
        report(make_log_df(spark, RECORDS[:5] + RECORDS), *lookups)
    )


def test_starting_stream_preserves_session_config(spark, feed, store):
    original_conf = spark.conf.getAll
    feed.catch_up(totals.start_hourly_recharge, store)
    feed.catch_up(attempts.start_order_status, store)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "start, spec, expected",
    [
        (
            leaderboards.start_top_provinces,
            tables.TOP_PROVINCES,
            {"Alpha": 3, "Gamma": 4},
        ),
        (
            leaderboards.start_batch_leaders,
            tables.BATCH_TOP_PROVINCES,
            {"Alpha": 3, "Beta": 2, "Gamma": 4},
        ),
    ],
)
def test_only_global_top_k_evicts_outranked_province(
    feed, provinces, store, start, spec, expected
):
    feed.add(
        *[
            notification(provinceCode=code)
            for code in ["100"] * 3 + ["200"] * 2 + ["300"]
        ]
    )
    feed.add(*[notification(provinceCode="300")] * 3)
    feed.catch_up(start, provinces, store, k=2)
    assert {row[0]: row[2] for row in read_stored_rows(store, spec)} == expected


def test_batch_replay_does_not_duplicate_change_log_rows(feed, provinces, store):
    feed.add(notification(), notification(provinceCode="200"))
    feed.add(feed.message(notification(bussinessRst=FAILED), at(days=1)))
    feed.crash_and_catch_up(leaderboards.start_province_updates, provinces, store)
    assert read_stored_rows(store, tables.PROVINCE_UPDATES) == [
        (NOON.date(), "Alpha", "1.0", 1),
        (NOON.date(), "Beta", "1.0", 1),
        (at(days=1).date(), "Alpha", "0.5", 2),
    ]


def test_replay_by_date_works_without_atomic_rename(
    spark, feed, provinces, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "moves_atomically", lambda _: False)
    messages_df = make_df(
        spark,
        [feed.message(notification(), at(days=days)) for days in (9, 0, 9, 0)],
        MESSAGE_SCHEMA,
    )
    replay_by_date(
        messages_df,
        lambda df, config: leaderboards.start_province_updates(
            df, provinces, store, config
        ),
    )
    updates = read_stored_rows(store, tables.PROVINCE_UPDATES)
    assert [(row[0], row[3]) for row in updates] == [
        (NOON.date(), 2),
        (at(days=9).date(), 4),
    ]


def test_later_successes_retract_failure_alert(feed, provinces, store):
    feed.add(*[notification(bussinessRst=FAILED)] * 3)
    feed.catch_up(alerts.start_failure_alerts, provinces, store)
    assert [row[1] for row in read_stored_rows(store, tables.FAILURE_ALERTS)] == [
        "202403011155",
        "202403011200",
    ]
    feed.add(*[notification()] * 7, notification(at(minutes=5)))
    feed.catch_up(alerts.start_failure_alerts, provinces, store)
    assert read_stored_rows(store, tables.FAILURE_ALERTS) == [
        ("Alpha", "202403011155", 10, 3, 0.3)
    ]


def test_deduplicates_recharges_across_restarts(feed, store):
    feed.add(*[notification()] * 50, notification(chargefee="0"))
    feed.catch_up(totals.start_unique_recharges, store)
    feed.add(
        notification(chargefee="1e3", took_ms=9),
        notification(chargefee="-0"),
        notification(serial=2),
    )
    feed.crash_and_catch_up(totals.start_unique_recharges, store)
    assert read_stored_rows(store, tables.UNIQUE_RECHARGES) == [
        ("2024030112", 3, 2000.0)
    ]


def test_order_estimates_persist_across_restarts(feed, store):
    feed.add(
        notification(orderId="a", bussinessRst=FAILED),
        notification(orderId="b"),
        notification(at(days=1)),
    )
    feed.catch_up(totals.start_order_estimates, store)
    feed.add(
        notification(orderId="b"), notification(orderId=""), notification(orderId="c")
    )
    feed.catch_up(totals.start_order_estimates, store)
    assert read_stored_rows(store, tables.ORDER_ESTIMATES) == [
        ("20240301", 5, 3, 2),
        ("20240302", 1, 0, 0),
    ]


def test_each_log_file_is_read_once(spark, feed, provinces, store, tmp_path):
    (tmp_path / "logs").mkdir()
    for filename in ("a.log", "b.log"):
        (tmp_path / "logs" / filename).write_text(feed.message(request())[-1])
        lines_df = read_lines(spark, str(tmp_path / "logs"), streaming=True)
        totals.start_daily_requests(
            lines_df, provinces, store, feed.run()
        ).awaitTermination()
    assert read_stored_rows(store, tables.DAILY_REQUESTS) == [
        ("20240301", "Alpha", 2, 0, 2, 2000.0)
    ]


def test_consumer_group_restores_and_commits_offsets(spark, feed, store, tmp_path):
    def consume(config):
        offsets.start_from_stored_offsets(
            spark, feed.source, "topup-east", "monitor", store, config
        ).awaitTermination()

    initial_offsets = [
        ("audit", "topup-east-0", 0, None),
        ("monitor", "topup-east-0", 2, None),
        ("monitor", "x", 9, None),
    ]
    store.table(tables.OFFSETS).replace(
        make_df(spark, initial_offsets, tables.OFFSETS.columns)
    )
    messages = [feed.message(notification(), topic="topup-east") for _ in range(6)]
    feed.add(*messages[:3], messages[4], feed.message(notification(), topic="other"))
    consume(feed.run())
    feed.add(messages[3])
    consume(feed.run())
    assert read_stored_rows(store, tables.PARTITION_PROGRESS) == [
        ("topup-east", 0, 2, 5, 3, 3, 3000.0)
    ]
    assert [row[2] for row in read_stored_rows(store, tables.OFFSETS)] == [0, 5, 9]

    feed.add(messages[5])
    consume(Run(str(tmp_path / "new-checkpoint"), batch_seconds=None))
    assert read_stored_rows(store, tables.PARTITION_PROGRESS) == [
        ("topup-east", 0, 5, 6, 1, 1, 1000.0)
    ]


def test_landing_deduplicates_messages_after_checkpoint_loss(spark, feed, tmp_path):
    landing_dir = str(tmp_path / "landed")
    next_day = at(days=1, microseconds=1)
    messages = [
        feed.message(notification()),
        feed.message(notification()),
        feed.message(None, next_day),
    ]
    feed.add(messages[0], messages[0])
    feed.add(messages[2])
    feed.catch_up(landing.start_landing, landing_dir)
    feed.add(*messages)
    landing.start_landing(
        feed.stream(), landing_dir, Run(str(tmp_path / "new"), batch_seconds=None)
    ).awaitTermination()
    assert [
        row[:5]
        for row in rows_of(landing.get_landed_messages_table(spark, landing_dir).read())
    ] == messages
    assert Path(landing_dir, "arrival_date=2024-03-02").is_dir()


def test_requests_join_notifications_exactly_once_across_batches(feed, store):
    feed.add(
        feed.message(request(), NOON), feed.message(notification(), at(minutes=-10))
    )
    feed.catch_up(attempts.start_attempt_matching, store)
    feed.add(
        feed.message(request(), NOON),
        feed.message(notification(bussinessRst=FAILED), at(minutes=10)),
        feed.message(notification(), at(minutes=10, microseconds=1)),
        feed.message(notification(serial=2), NOON),
    )
    feed.crash_and_catch_up(attempts.start_attempt_matching, store)
    feed.add(feed.message(request(serial=3), at(days=3)))
    feed.add(
        feed.message(request(serial=2), at(microseconds=1500)),
        feed.message(notification(serial=2), NOON),
    )
    feed.catch_up(attempts.start_attempt_matching, store)
    matches = [row[3:] for row in read_stored_rows(store, tables.MATCHED_ATTEMPTS)]
    assert matches == [("0000", -600_000), (FAILED, 600_000), ("0000", -1)]


@pytest.mark.parametrize(
    "asked, answered",
    [
        ((-300, 0, 500), range(-900, 900, 3)),
        (range(-900, 900, 3), (-300, 0, 500)),
        (range(0, 900, 7),) * 2,
    ],
)
def test_join_on_skewed_request_id_emits_each_pair_once(feed, store, asked, answered):
    feed.add(
        *[feed.message(request(), at(seconds=second)) for second in asked],
        *[feed.message(notification(), at(seconds=second)) for second in answered],
    )
    feed.catch_up(attempts.start_attempt_matching, store)
    latencies_ms = [
        1000 * (end - start)
        for start in asked
        for end in answered
        if abs(end - start) <= 600
    ]
    assert sorted(
        row[4] for row in read_stored_rows(store, tables.MATCHED_ATTEMPTS)
    ) == sorted(latencies_ms)


@pytest.mark.parametrize("after_writes", [1, 2])
def test_request_becomes_overdue_when_stream_time_exceeds_deadline(
    feed, store, after_writes
):
    def read_overdue_requests():
        return [
            (int(row[0][17:]), row[2])
            for row in read_stored_rows(store, tables.OVERDUE_REQUESTS)
        ]

    feed.add(
        *[request(serial=serial) for serial in (1, 2, 3, 4)],
        feed.message(None, at(minutes=5)),
    )
    feed.catch_up(attempts.start_overdue_requests, store)
    assert read_overdue_requests() == []

    feed.add(
        feed.message(notification(serial=1), at(minutes=5)),
        feed.message(None, at(minutes=6)),
    )
    feed.crash_and_catch_up(
        attempts.start_overdue_requests, store, after_writes=after_writes
    )
    assert read_overdue_requests() == [(2, None), (3, None), (4, None)]

    feed.add(feed.message(notification(serial=2), at(minutes=7)))
    feed.add(
        feed.message(notification(serial=3), at(minutes=1)),
        feed.message(request(serial=5), at(minutes=1)),
    )
    feed.catch_up(attempts.start_overdue_requests, store)
    assert read_overdue_requests() == [(2, at(minutes=7)), (4, None), (5, None)]
    assert read_stored_rows(store, tables.WAITING_REQUESTS) == []


def test_out_of_order_record_does_not_revert_order_status(feed, store):
    feed.add(notification(at(minutes=1), orderId="a"), request(orderId="b"))
    feed.catch_up(attempts.start_order_status, store)
    feed.add(
        notification(NOON, took_ms=10**6, orderId="a", bussinessRst=FAILED),
        request(at(minutes=1), orderId="a", bussinessRst=FAILED),
        notification(orderId="b", bussinessRst=FAILED),
    )
    feed.crash_and_catch_up(attempts.start_order_status, store)
    assert read_stored_rows(store, tables.ORDER_STATUS) == [
        ("a", "succeeded", format_instant(at(minutes=1)), 3),
        ("b", "failed", format_instant(NOON), 2),
    ]


def test_late_request_merges_two_sessions(feed, store):
    def make_request(minutes, client_ip="192.0.2.1"):
        return request(at(hours=11, minutes=minutes), clientIp=client_ip)

    def read_sessions():
        rows = rows_of(sessions.read_client_sessions(store))
        return [
            (client_ip[-1], start[8:12], end[8:12], count)
            for client_ip, start, end, count, *_ in rows
        ]

    feed.add(
        make_request(30),
        make_request(90),
        make_request(200),
        make_request(60, "192.0.2.2"),
    )
    feed.catch_up(sessions.start_client_sessions, store)
    assert len(read_sessions()) == 4
    feed.add(make_request(60), make_request(200))
    feed.crash_and_catch_up(sessions.start_client_sessions, store)
    assert read_sessions() == [
        ("1", "2330", "0030", 3),
        ("1", "0220", "0220", 2),
        ("2", "0000", "0000", 1),
    ]


@pytest.mark.parametrize("after_writes", [1, 3])
def test_late_records_do_not_change_closed_hour_totals(feed, store, after_writes):
    feed.add(notification(at(hours=-3)), notification(at(hours=-2)), notification(NOON))
    feed.catch_up(closing.start_closed_hours, store)
    assert read_stored_rows(store, tables.CLOSED_HOURS) == [("2024030109", 1, 1000.0)]

    feed.add(*[notification(at(hours=hours)) for hours in (-4, -3, -2, 1)])
    feed.crash_and_catch_up(
        closing.start_closed_hours, store, after_writes=after_writes
    )
    assert rows_of(closing.read_closed_hours(store)) == [
        ("2024030108", 0, 0.0, 1, 1000.0),
        ("2024030109", 1, 1000.0, 1, 1000.0),
        ("2024030110", 2, 2000.0, 0, 0.0),
    ]
    assert [row[0] for row in read_stored_rows(store, tables.OPEN_HOURS)] == [
        "2024030112",
        "2024030113",
    ]
