"""End-to-end batch job runs, from source data (text files where applicable) to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from topupwatch.functions.predicates import REQUEST_SERVICE
from topupwatch.jobs import backfill, ingest, loading, retention
from topupwatch.jobs.request_reports import read_request_reports, run_request_reports
from topupwatch.plans.sandbox import CONSUMER_GROUP, Sandbox
from topupwatch.reports import clients, requests
from topupwatch.sinks import tables
from topupwatch.sinks.base import TableSpec
from topupwatch.sources.decoding import decode_service
from topupwatch.sources.files import read_lines, read_provinces
from topupwatch.streaming import landing

# The two nightly deliveries cover overlapping file ranges, so some files are delivered twice.
FIRST_DELIVERY_BEFORE = "recharge-2024-03-05"
SECOND_DELIVERY_FROM = "recharge-2024-03-04-node001"

_LANDING_APPENDS = 3


def load_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Load the code-to-name lookup from the tab-separated province file."""
    return read_provinces(spark, Sandbox(spark, folder).province_file)


def decode_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decode log lines into a typed table partitioned by day."""
    sandbox = Sandbox(spark, folder)
    ingest.write_typed_lines(sandbox.archive.table("recharge_lines"), sandbox.store)
    return sandbox.read(tables.TYPED_LINES).drop("load")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine log lines that would break a report and return them with their rejection reasons."""
    sandbox = Sandbox(spark, folder)
    ingest.validate_and_route_lines(
        sandbox.archive.table("recharge_lines"),
        sandbox.archive.provinces(),
        sandbox.store,
    )
    return ingest.read_quarantined_lines(sandbox.store).select(
        "line_id", "file_name", "reject_reason"
    )


def nightly_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load two overlapping deliveries and summarize all stored lines by file, status and day."""
    sandbox = Sandbox(spark, folder)
    file_name = col("file_name")
    for load_no, file_filter in enumerate(
        (file_name < FIRST_DELIVERY_BEFORE, file_name >= SECOND_DELIVERY_FROM), start=1
    ):
        with sandbox.log_files(file_filter) as delivery_dir:
            loading.load_delivery(spark, delivery_dir, sandbox.store, load_no)
    return loading.build_load_report(sandbox.store)


def expire_landed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Apply one-week retention to landed messages and report those expired and retained per partition and date."""
    sandbox = Sandbox(spark, folder)
    sandbox.copy_offsets()
    landing_table = landing.get_landed_messages_table(spark, f"{sandbox.path}/landed")
    for batch_index in range(_LANDING_APPENDS):
        messages = sandbox.archive.messages().where(
            pmod("offset_no", lit(_LANDING_APPENDS)) == batch_index
        )
        landing_table.append(landing.with_status(messages).distinct())
    retention.expire_messages(landing_table, sandbox.store, CONSUMER_GROUP)
    return retention.build_retention_report(landing_table)


def request_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three request reports in a single pass over the log files."""
    sandbox = Sandbox(spark, folder)
    with sandbox.log_files() as log_dir:
        run_request_reports(spark, log_dir, sandbox.province_file, sandbox.store)
    return read_request_reports(sandbox.store)


def request_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute request failure counts and rates per province from the log files."""
    return _run_request_report(
        Sandbox(spark, folder), requests.request_failures, tables.REQUEST_FAILURES
    )


def request_minute_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute successful request counts and amounts per province and minute from the log files."""
    return _run_request_report(
        Sandbox(spark, folder), requests.requests_by_minute, tables.REQUEST_MINUTES
    )


def request_hour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute successful request counts and amounts per province and hour from the log files."""
    return _run_request_report(
        Sandbox(spark, folder), requests.requests_by_hour, tables.REQUEST_HOURS
    )


def backfill_province_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the stored failure table and return it with each row's change type."""
    sandbox = Sandbox(spark, folder)
    sandbox.copy_stored("stored_failprovince", tables.PROVINCE_FAILURES)
    changes = backfill.backfill_province_failures(
        sandbox.archive.log(), sandbox.archive.provinces(), sandbox.store
    )
    return (
        sandbox.read(tables.PROVINCE_FAILURES)
        .join(changes, ["hour", "province"], "left")
        .fillna({"change": "kept"})
    )


def restate_hourly_recharge(spark: SparkSession, folder: str) -> DataFrame:
    """Restate days in a copy of the stored hourly table and return it with the restated rows flagged."""
    sandbox = Sandbox(spark, folder)
    sandbox.copy_stored("stored_recharge_hour", tables.HOURLY_RECHARGE)
    restated = backfill.restate_hourly_recharge(
        sandbox.archive.log(), sandbox.store
    ).withColumn("restated", lit(True))
    return (
        sandbox.read(tables.HOURLY_RECHARGE)
        .join(restated, "hour", "left")
        .fillna({"restated": False})
    )


def approx_rolling_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct client addresses per province from stored sketches."""
    sandbox = Sandbox(spark, folder)
    backfill.upsert_client_sketches(
        sandbox.archive.log(), sandbox.archive.provinces(), sandbox.store
    )
    return clients.rolling_clients(sandbox.read(tables.CLIENT_SKETCHES))


def _run_request_report(
    sandbox: Sandbox,
    build_report: Callable[[DataFrame, DataFrame], DataFrame],
    spec: TableSpec,
) -> DataFrame:
    with sandbox.log_files() as log_dir:
        log = decode_service(
            read_lines(sandbox.spark, log_dir), "line_text", REQUEST_SERVICE
        )
        sandbox.store.table(spec).append(
            build_report(log, read_provinces(sandbox.spark, sandbox.province_file))
        )
    return sandbox.read(spec)
