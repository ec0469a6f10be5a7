"""Idempotency and crash recovery of load, replay, backlog and retention jobs. Malformed lines are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FAILED,
    NOON,
    CrashingStore,
    at,
    make_df,
    notification,
    request,
    rows_of,
)
from topupwatch.jobs import loading, quarantine, retention
from topupwatch.jobs.request_reports import run_request_reports
from topupwatch.sinks import tables
from topupwatch.sinks.parquet import ParquetTable, PartitionedParquetTable
from topupwatch.sources.messages import MESSAGE_SCHEMA
from topupwatch.streaming import landing
from topupwatch.streaming.backlog import process_backlog


def write_files(folder: Path, files: dict[str, list]) -> str:
    folder.mkdir()
    for name, lines in files.items():
        serialized_lines = [
            line if isinstance(line, str) else json.dumps(line) for line in lines
        ]
        (folder / name).write_text("".join(f"{text}\n" for text in serialized_lines))
    return str(folder)


def test_redelivered_file_replaces_only_its_own_rows_in_all_outputs(
    spark, store, tmp_path
):
    other_service_line = '{"serviceName":"otherReq"}'
    initial_files = {
        "a+b %41.log": [
            request(),
            request(),
            notification(at(days=1), provinceCode="999"),
            "",
            other_service_line,
        ],
        "changed.log": [request(), "{cut off"],
        "emptied.log": [request()],
    }
    updated_files = {
        "changed.log": [
            request(at(days=2), bussinessRst=FAILED),
            request(chargefee="x"),
        ],
        "emptied.log": [],
    }
    loading.load_delivery(
        spark, write_files(tmp_path / "first", initial_files), store, 1
    )
    redelivery_dir = write_files(tmp_path / "second", updated_files)
    for _ in range(2):
        loading.load_delivery(spark, redelivery_dir, store, 2)

    assert rows_of(loading.build_load_report(store)) == [
        ("a+b %41.log", "malformed", "", 1, 1, 0.0),
        ("a+b %41.log", "notification", "20240302", 1, 1, 1000.0),
        ("a+b %41.log", "other", "", 1, 1, 0.0),
        ("a+b %41.log", "request", "20240301", 1, 2, 2000.0),
        ("changed.log", "other", "", 2, 1, 0.0),
        ("changed.log", "request", "20240303", 2, 1, 0.0),
    ]
    expected_ledger = [
        ("a+b %41.log", 1, 5),
        ("changed.log", 2, 2),
        ("emptied.log", 2, 0),
    ]
    assert rows_of(store.table(tables.LOAD_LEDGER).read()) == expected_ledger
    assert rows_of(loading.read_excluded_lines(store).drop("file_name")) == [
        ("", "malformed_json"),
        (json.dumps(request(chargefee="x")), "bad_fee"),
    ]
    assert rows_of(loading.read_excluded_lines(store, loading.OTHER)) == [
        ("a+b %41.log", other_service_line, None)
    ]
    assert loading.read_loaded_records(store).count() == 4


@pytest.mark.parametrize("after_writes", [1, 3])
def test_interrupted_quarantine_replay_resumes_without_double_counting(
    spark, store, tmp_path, province_file, after_writes
):
    lines = [
        request(),
        *[request(provinceCode=code) for code in ("110", "110", "400", "999")],
        "{cut off",
    ]
    run_request_reports(
        spark, write_files(tmp_path / "logs", {"a.log": lines}), province_file, store
    )
    Path(province_file).write_text(
        f"{Path(province_file).read_text()}\n110\tAlpha\n400\tDelta"
    )
    with pytest.raises(OSError, match="power cut"):
        quarantine.replay_quarantine(
            spark, province_file, CrashingStore(store, after_writes)
        )
    for _ in range(2):
        quarantine.replay_quarantine(spark, province_file, store)
    expected_hourly_rows = [
        ("Alpha", "2024030112", 3, 3000.0),
        ("Delta", "2024030112", 1, 1000.0),
    ]
    assert rows_of(store.table(tables.REQUEST_HOURS).read()) == expected_hourly_rows
    assert [row[2] for row in rows_of(store.table(tables.REQUEST_MINUTES).read())] == [
        3,
        1,
    ]
    quarantined_lines = rows_of(
        store.table(tables.REJECTED_LINES).read().select("line_text")
    )
    assert quarantined_lines == [(json.dumps(lines[4]),), ("{cut off",)]


def test_backlog_enforces_partition_rate_limit_across_shutdown_and_crash(
    spark, feed, store, monkeypatch
):
    hot_partition_rows = [
        ("topup", 0, offset, NOON, json.dumps(notification()))
        for offset in (-3, 5, 6, 70_000, 2**40)
    ]
    messages_df = make_df(
        spark,
        [*hot_partition_rows, hot_partition_rows[1], ("topup", 1, 9, NOON, None)],
        MESSAGE_SCHEMA,
    )
    rate_limit = {"messages_per_second": 1, "batch_seconds": 2}
    run = feed.run()
    original_append = ParquetTable.append
    with monkeypatch.context() as patch:
        patch.setattr(
            ParquetTable,
            "append",
            lambda *args: (run.shutdown.set(), original_append(*args)),
        )
        process_backlog(messages_df, store, run, **rate_limit)
    assert store.table(tables.BATCH_LOG).read().count() == 2
    with pytest.raises(StreamingQueryException, match="power cut"):
        process_backlog(messages_df, CrashingStore(store, 1), feed.run(), **rate_limit)
    process_backlog(messages_df, store, feed.run(), **rate_limit)
    assert rows_of(store.table(tables.BATCH_LOG).read()) == [
        (1, "topup", 0, -3, 6, 2, 3, 2, 2000.0),
        (1, "topup", 1, 9, 10, 1, 0, 0, 0.0),
        (2, "topup", 0, 6, 70_001, 2, 1, 2, 2000.0),
        (3, "topup", 0, 2**40, 2**40 + 1, 1, 0, 1, 1000.0),
    ]


def test_backlog_inbox_contains_only_current_batch(spark, feed, store, monkeypatch):
    messages_df = make_df(
        spark, [feed.message(notification()) for _ in range(4)], MESSAGE_SCHEMA
    )
    inbox_entry_counts = []
    original_append = ParquetTable.append

    def append_spy(*args):
        inbox_entry_counts.append(
            len(list(Path(feed.checkpoint, "backlog/inbox").iterdir()))
        )
        original_append(*args)

    monkeypatch.setattr(ParquetTable, "append", append_spy)
    process_backlog(
        messages_df, store, feed.run(), messages_per_second=1, batch_seconds=1
    )
    assert inbox_entry_counts == [1, 1, 1, 1]
    expected_log = [
        (offset + 1, "topup", 0, offset, offset + 1, 1, 3 - offset, 1, 1000.0)
        for offset in range(4)
    ]
    assert rows_of(store.table(tables.BATCH_LOG).read()) == expected_log


def test_expires_only_old_consumed_messages_and_keeps_concurrent_appends(
    spark, feed, store, tmp_path, monkeypatch
):
    landed_table = landing.get_landed_messages_table(spark, str(tmp_path / "landed"))
    original_replace = PartitionedParquetTable.replace_slices

    def append_messages(*day_offsets):
        messages = [
            feed.message(notification(), at(days=day_offset))
            for day_offset in day_offsets
        ]
        landed_table.append(
            landing.with_status(make_df(spark, messages, MESSAGE_SCHEMA))
        )

    def run_retention(committed_offset):
        offset_rows = [
            ("monitor", "topup-0", committed_offset, None),
            ("audit", "topup-0", 99, None),
        ]
        store.table(tables.OFFSETS).replace(
            make_df(spark, offset_rows, tables.OFFSETS.columns)
        )
        retention.expire_messages(landed_table, store, "monitor")
        return [
            (row[2].day, *row[3:])
            for row in rows_of(retention.build_retention_report(landed_table))
        ]

    append_messages(0, 1)
    append_messages(0, 1, 8)
    with monkeypatch.context() as patch:
        patch.setattr(
            PartitionedParquetTable,
            "replace_slices",
            lambda *args: (append_messages(1), original_replace(*args)),
        )
        unexpired_rows = [(2, 0, 3, 1, 3, 3000.0), (9, 0, 1, 4, 1, 1000.0)]
        assert run_retention(committed_offset=2) == [
            (1, 1, 1, 2, 2, 2000.0),
            *unexpired_rows,
        ]
    for _ in range(2):
        assert run_retention(committed_offset=6) == [
            (1, 2, 0, None, 2, 2000.0),
            *unexpired_rows,
        ]

    for path in filter(
        Path.is_file,
        (Path(path.removeprefix("file:")) for path in landed_table.superseded_paths()),
    ):
        path.unlink()
    assert [row[0] for row in rows_of(landed_table.read().select("offset_no"))] == [
        1,
        3,
        4,
        5,
    ]
    assert sum("kind=message" in file for file in landed_table.read().inputFiles()) == 2
