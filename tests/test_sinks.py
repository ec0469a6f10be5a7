"""Tests for the table stores. JDBC tests use embedded Derby and Redis tests use a fake client."""

import uuid
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from tests.builders import NOON, arrow_table, at, make_df, rows_of
from tests.fake_redis import file_backed_redis
from topupwatch.sinks import parquet
from topupwatch.sinks.arrivals import ArrivalLog
from topupwatch.sinks.base import TableSpec, with_deletions
from topupwatch.sinks.jdbc import MYSQL, JdbcStore, build_merge_statements
from topupwatch.sinks.redis import RedisStore
from topupwatch.sinks.tables import OFFSETS
from topupwatch.storage import Folder

SPEC = TableSpec(
    "hourlyTotals",
    "hour string, province string, cnt bigint, note string",
    ("hour", "province"),
)
SLICED_SPEC = replace(SPEC, partition_by=("hour",), sliced=True)


@pytest.fixture
def database(spark):
    return JdbcStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SPEC.columns)


def test_upsert_inserts_updates_and_deletes_rows(any_store, rows):
    table = any_store.table(SPEC)
    assert rows_of(table.read()) == []
    table.upsert(rows(("01", "a", 1, "x"), ("01", "A", 2, "é'"), ("02", "a", 3, None)))
    deleted_keys_df = rows(("02", "a", 0, ""), ("99", "never", 0, "")).select(
        *SPEC.keys
    )
    table.upsert(
        with_deletions(
            rows(("01", "a", None, None), ("03", "b", 4, "y")), deleted_keys_df
        )
    )
    table.upsert(rows())
    assert rows_of(any_store.table(SPEC).read()) == [
        ("01", "A", 2, "é'"),
        ("01", "a", None, None),
        ("03", "b", 4, "y"),
    ]


def test_append_is_idempotent_per_token_after_reopening(any_store, rows):
    keyless_spec = replace(SPEC, keys=())
    row = ("01", "a", 1, "")
    for token in ("q-0", "q-0", "q-1", "q-1"):
        any_store.table(keyless_spec).append(rows(row, row), token)
    assert rows_of(any_store.table(keyless_spec).read()) == [row] * 4


def test_replace_overwrites_all_rows(any_store, rows):
    table = any_store.table(SPEC)
    table.upsert(rows(("01", "a", 1, "")))
    table.replace(rows(("02", "b", 2, "")))
    assert rows_of(table.read()) == [("02", "b", 2, "")]
    table.replace(rows())
    assert rows_of(table.read()) == []


def test_failed_write_commits_neither_rows_nor_token(any_store, rows):
    table = any_store.table(SPEC)
    table.replace(rows(("01", "a", 1, "")), "q-0")
    new_df = rows(("02", "b", 2, ""), ("03", "c", 3, ""))
    with pytest.raises(Exception, match="boom"):
        table.replace(
            new_df.repartition(2).withColumn(
                "note", when(col("cnt") == 3, raise_error("boom"))
            ),
            "q-1",
        )
    assert rows_of(table.read()) == [("01", "a", 1, "")]
    table.replace(new_df, "q-1")
    assert rows_of(table.read()) == rows_of(new_df)


def test_column_types_round_trip(spark, any_store):
    spec = TableSpec(
        "kinds", "k int, d date, t timestamp_ntz, m double, b boolean", ("k",)
    )
    values = [
        (1, date(2024, 3, 10), datetime(2024, 3, 10, 2, 30, 0, 123456), 0.1, True),
        (2, None, None, None, None),
    ]
    any_store.table(spec).upsert(make_df(spark, values, spec.columns))
    assert rows_of(any_store.table(spec).read()) == values


def test_parquet_compaction_keeps_earlier_snapshots_readable(store, rows, monkeypatch):
    monkeypatch.setattr(parquet, "COMPACT_AFTER_WRITES", 2)
    table = store.table(SPEC)
    table.upsert(rows(("01", "a", 1, "")), "q-0")
    snapshot_df = table.read()
    table.upsert(rows(("02", "a", 2, "")), "q-1")
    table.upsert(rows(("01", "a", 3, "")), "q-2")

    reopened_table = store.table(SPEC)
    assert rows_of(reopened_table.read()) == [("01", "a", 3, ""), ("02", "a", 2, "")]
    assert reopened_table.last_token() == "q-2"
    (data_dir,) = {
        Path(file).parent.name for file in reopened_table.read().inputFiles()
    }
    assert store.superseded_paths() and not any(
        data_dir in path for path in store.superseded_paths()
    )
    assert rows_of(snapshot_df) == [("01", "a", 1, "")]


@pytest.fixture
def listed(monkeypatch):
    """Record every directory entry returned by ``Folder.names``."""
    entries, original_names = [], Folder.names

    def record_listing(folder):
        entries.extend(names := original_names(folder))
        return names

    monkeypatch.setattr(Folder, "names", record_listing)
    return entries


def test_write_lists_only_recent_commit_markers_regardless_of_history_size(
    store, rows, listed
):
    marker_counts = []
    for num_commits in (1_010, 30_010):
        table = store.table(
            replace(SPEC, name=f"aged{num_commits}", keys=(), bulky=True)
        )
        for version in range(num_commits):
            compaction_suffix = f"_1_{version - 9:012d}" if version % 10 == 9 else ""
            marker = Path(
                table.path,
                "_done",
                f"{version // 1000:09d}",
                f"{version:012d}_append_00000000_q{compaction_suffix}",
            )
            marker.parent.mkdir(parents=True, exist_ok=True)
            marker.touch()
        listed.clear()
        table.append(rows(("01", "a", 1, "")), "next")
        marker_counts.append(sum("_" in name for name in listed))
    assert marker_counts[0] == marker_counts[1] < 50


def test_large_table_compacts_recent_writes_and_preserves_tombstones(
    store, rows, monkeypatch
):
    monkeypatch.setattr(parquet, "COMPACT_AFTER_WRITES", 1)
    table = store.table(replace(SPEC, bulky=True))
    for i in range(8):
        deleted_keys_df = rows((str(i - 4), "a", 0, "")).select(*SPEC.keys)
        table.upsert(
            with_deletions(rows((str(i), "a", i, "")), deleted_keys_df), f"q-{i}"
        )
    assert rows_of(table.read()) == [(str(i), "a", i, "") for i in range(4, 8)]
    data_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(data_dirs) == 2 and table.last_token() == "q-7"
    assert not data_dirs & {Path(path).name for path in store.superseded_paths()}


def test_partition_io_is_independent_of_other_partitions(
    store, rows, listed, monkeypatch
):
    monkeypatch.setattr(parquet, "COMPACT_AFTER_WRITES", 2)
    table, io_counts = store.table(SLICED_SPEC), []
    for hour in ("01", "02", "03"):
        for count in range(4):
            table.upsert(rows((hour, "a", count, "")))
        listed.clear()
        io_counts.append((len(table.read_slices([hour]).inputFiles()), len(listed)))
    assert io_counts == [(2, 6)] * 3
    assert rows_of(table.read()) == [(hour, "a", 3, "") for hour in ("01", "02", "03")]


def test_multi_partition_overwrite_is_atomic(store, rows, monkeypatch):
    table = store.table(SLICED_SPEC)
    initial_rows = [("", "a", 1, ""), ("1/2 %3A", "a", 2, ""), ("kept", "a", 3, "")]
    table.upsert(rows(*initial_rows))
    with pytest.raises(ValueError, match="hour=kept"):
        table.replace_slices(rows(initial_rows[2]), [""])
    with monkeypatch.context() as crash_before_commit:
        crash_before_commit.setattr(parquet.ParquetTable, "_commit", lambda *_: None)
        table.replace_slices(rows(("", "lost", 0, "")), ["", "kept"])
    assert rows_of(table.read()) == initial_rows
    table.replace_slices(rows(("", "b", 4, "")), ["", "1/2 %3A"])
    assert rows_of(table.read()) == [("", "b", 4, ""), initial_rows[2]]


def test_arrival_log_time_range_is_inclusive(spark, tmp_path):
    log = ArrivalLog(spark, str(tmp_path / "log"), "arrived_at timestamp_ntz")
    times = [
        datetime.min,
        at(microseconds=-1),
        NOON,
        at(days=1),
        at(days=1, microseconds=1),
        datetime.max,
    ]
    log.append(make_df(spark, zip(times), log.columns))
    assert [row[0] for row in rows_of(log.during((NOON, at(days=1))))] == times[2:4]
    assert [
        row[0]
        for row in rows_of(log.during((times[0], times[-1]), margin=timedelta(days=1)))
    ] == times


def test_arrival_log_ignores_uncommitted_task_output(spark, tmp_path):
    log = ArrivalLog(spark, str(tmp_path / "log"), "arrived_at timestamp_ntz")
    # Hadoop stages a completed task's output here until the job commits.
    staging_dir = (
        tmp_path
        / "log/_temporary/0/task_202403011200_0001_m_000000/arrival_date=2024-03-01"
    )
    staging_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table([(NOON,)], log.columns), staging_dir / "part-00000.parquet"
    )
    log.append(make_df(spark, [(NOON,)], log.columns))
    assert rows_of(log.read()) == [(NOON, NOON.date())]


def test_jdbc_write_rolls_back_on_failure(database, rows):
    table = database.table(SPEC)
    table.replace(rows(("01", "a", 1, "")))
    with pytest.raises(Exception, match="duplicate key"):
        table.replace(rows(("02", "b", 2, ""), ("02", "b", 3, "")))
    assert rows_of(table.read()) == [("01", "a", 1, "")]


def test_rows_staged_twice_by_task_retry_are_written_once(database, rows):
    pending_inserts = [
        """INSERT INTO "hourlyTotals_staging" VALUES ('01', 'a', 1, '', false)"""
    ]

    def run_transaction(statements):
        database.execute(statements)
        if statements[0].startswith("TRUNCATE") and pending_inserts:
            database.execute([pending_inserts.pop()])

    table = replace(database, run_transaction=run_transaction).table(
        replace(SPEC, keys=())
    )
    table.append(rows(("01", "a", 1, "")))
    assert not pending_inserts
    assert rows_of(table.read()) == [("01", "a", 1, "")]


def test_mysql_upsert_statement():
    assert build_merge_statements(
        MYSQL, "upsert", "t", "t_staging", ["hour", "cnt"], ["hour"]
    )[-1] == (
        "INSERT INTO `t` (`hour`, `cnt`) SELECT s.`hour`, s.`cnt` FROM `t_staging` s"
        " WHERE NOT s.`is_deleted` ON DUPLICATE KEY UPDATE `cnt` = s.`cnt`"
    )


def test_redis_upsert_overwrites_hash_values(spark, tmp_path):
    table = RedisStore(
        spark, file_backed_redis(tmp_path / "redis"), {OFFSETS.name: "monitor"}
    ).table(OFFSETS)
    entries = [("monitor", f"topup-{i}", i, "q-0") for i in range(1500)] + [
        ("audit", "x", 1, "q-0")
    ]
    table.upsert(make_df(spark, entries, OFFSETS.columns).coalesce(1))
    updates_df = make_df(spark, [("monitor", "topup-0", 9, "q-1")], OFFSETS.columns)
    table.upsert(
        with_deletions(updates_df, make_df(spark, entries[2:-1], OFFSETS.columns))
    )
    (tmp_path / "redis" / "monitor" / "broken").write_text("n/a")

    assert (tmp_path / "redis" / "audit" / "x").read_text() == "1"
    assert rows_of(table.read()) == [
        ("monitor", "broken", None, None),
        ("monitor", "topup-0", 9, None),
        ("monitor", "topup-1", 1, None),
    ]


@pytest.mark.parametrize(
    "hours, largest",
    [
        ([f"{n:03}" for n in range(80)], 10),
        (["", " ", "A", "a", "a ", "o'clock", "x\\", "é"], 4),
        ([], 0),
    ],
)
def test_range_partitioned_jdbc_read_returns_each_row_once(
    database, rows, hours, largest
):
    table = database.table(replace(SLICED_SPEC, bulky=True))
    table.append(rows(*[(hour, f"p{n}", 1, None) for n, hour in enumerate(hours)]))
    actual = table.read().select("hour", spark_partition_id().alias("task")).collect()
    assert sorted(row.hour for row in actual) == hours
    assert max(Counter(row.task for row in actual).values(), default=0) <= largest
    assert [row[0] for row in rows_of(table.read_slices(hours[-1:]))] == hours[-1:]
