"""Test data builders and helpers. All records, names and addresses are synthetic."""

import json
import os
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topupwatch.functions.times import format_instant
from topupwatch.sources.archive import SCHEMAS
from topupwatch.sources.decoding import CORE_FIELDS, EXTRA_FIELDS
from topupwatch.sources.files import build_province_lookup
from topupwatch.sources.messages import MESSAGE_SCHEMA, CapturedSource
from topupwatch.streaming.runtime import Run

# Code 300 is redefined, and codes 200 and 210 share a name.
PROVINCE_LINES = ["100\tAlpha", "200\tBeta", "210\tBeta", "300\tObsolete", "300\tGamma"]
NOON = datetime(2024, 3, 1, 12)
FAILED = "1001"


def at(**offset) -> datetime:
    return NOON + timedelta(**offset)


def request(start=NOON, serial=1, **fields) -> dict:
    return {
        "serviceName": "sendRechargeReq",
        "interFacRst": "0000",
        "bussinessRst": "0000",
        "provinceCode": "100",
        "requestId": f"{format_instant(start)}{serial:04d}",
        "chargefee": "1000",
        **fields,
    }


def notification(start=NOON, serial=1, took_ms=500, **fields) -> dict:
    notify_time = format_instant(start + timedelta(milliseconds=took_ms))
    return request(
        start,
        serial,
        **{
            "serviceName": "reChargeNotifyReq",
            "receiveNotifyTime": notify_time,
            **fields,
        },
    )


def arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, rows, schema: str):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_log_df(spark, records):
    schema = "record_id bigint, " + ", ".join(
        f"{name} string" for name in (*CORE_FIELDS, *EXTRA_FIELDS)
    )
    return make_df(
        spark,
        [{"record_id": index, **record} for index, record in enumerate(records)],
        schema,
    )


def make_provinces_df(spark, lines=PROVINCE_LINES):
    return build_province_lookup(
        make_df(spark, enumerate(lines), SCHEMAS["province_lines"])
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def rows_of(result) -> list[tuple]:
    return sorted_rows(row.values() for row in result.toArrow().to_pylist())


def measure_shuffle_write(spark, action) -> tuple[int, int]:
    """Run ``action`` and return the total shuffle records and bytes written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def connect_duckdb(folder: str):
    """Open an in-process DuckDB connection with a view for each captured table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


class MessageFeed:
    """File-based streaming source for tests. Each added file becomes one micro-batch."""

    def __init__(self, spark, folder: Path):
        self._spark = spark
        self._files = 0
        self._next_offset = 0
        self.folder = folder / "messages"
        self.folder.mkdir()
        self.checkpoint = str(folder / "checkpoint")
        self.source = CapturedSource(str(self.folder), files_per_batch=1)

    def message(self, record, arrived_at=NOON, topic="topup", partition_no=0) -> tuple:
        self._next_offset += 1
        payload = json.dumps(record) if isinstance(record, dict) else record
        return topic, partition_no, self._next_offset - 1, arrived_at, payload

    def add(self, *items) -> None:
        """Add one micro-batch of records, raw payloads or message tuples."""
        messages = [
            item if isinstance(item, tuple) else self.message(item) for item in items
        ]
        self._files += 1
        path = self.folder / f"{self._files:04d}.parquet"
        pq.write_table(arrow_table(messages, MESSAGE_SCHEMA), path)
        os.utime(path, (self._files, self._files))

    def stream(self):
        return self.source.stream(self._spark)

    def run(self) -> Run:
        return Run(self.checkpoint, batch_seconds=None)

    def catch_up(self, start, *args, **options) -> None:
        """Start a streaming job from the checkpoint and wait for it to process all available messages."""
        start(self.stream(), *args, self.run(), **options).awaitTermination()

    def crash_and_catch_up(self, start, *args, after_writes=1, **options) -> None:
        """Run ``catch_up``, inject a failure after a write, then retry. The store must be last in ``args``."""
        with pytest.raises(StreamingQueryException, match="power cut"):
            self.catch_up(
                start, *args[:-1], CrashingStore(args[-1], after_writes), **options
            )
        self.catch_up(start, *args, **options)


class CrashingStore:
    """Store wrapper that raises once ``after_writes`` writes have completed and rejects all later writes."""

    def __init__(self, store, after_writes: int):
        self._store = store
        self._writes_left = after_writes

    def table(self, spec):
        table = self._store.table(spec)
        for method in ("append", "upsert", "replace"):
            setattr(table, method, self._guarded(getattr(table, method)))
        return table

    def _guarded(self, write):
        def wrapper(*args, **options):
            if self._writes_left > 0:
                self._writes_left -= 1
                write(*args, **options)
            if self._writes_left <= 0:
                raise OSError("power cut")

        return wrapper
