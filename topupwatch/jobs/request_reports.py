"""Batch job that builds the three request reports from the log files and the province file."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from topupwatch.functions.numbers import parse_fee
from topupwatch.functions.predicates import (
    REQUEST_SERVICE,
    interface_ok,
    is_service,
    succeeded,
)
from topupwatch.functions.times import minute_key
from topupwatch.operators.records import with_reject_reason
from topupwatch.reports.requests import reports_from_minutes, request_aggregates
from topupwatch.sinks.base import Store, TableSpec, run_parallel_writes
from topupwatch.sinks.tables import (
    REJECTED_LINES,
    REQUEST_FAILURES,
    REQUEST_HOURS,
    REQUEST_MINUTES,
)
from topupwatch.sources.decoding import decode_log
from topupwatch.sources.files import read_lines, read_provinces
from topupwatch.storage import materialize


def run_request_reports(
    spark: SparkSession,
    log_folder: str,
    province_file: str,
    store: Store,
    overwrite: bool = False,
) -> None:
    """Append the failure, minute and hour reports and the rejected lines to their tables.

    With ``overwrite``, the tables are replaced so that a rerun does not duplicate rows.
    """
    summary = materialize(
        _summarize(read_lines(spark, log_folder), read_provinces(spark, province_file))
    )
    is_rejected = col("reject_reason").isNotNull()
    failures, minutes, hours = reports_from_minutes(summary.where(~is_rejected))
    outputs = {
        REQUEST_FAILURES: failures,
        REQUEST_MINUTES: minutes,
        REQUEST_HOURS: hours,
        REJECTED_LINES: summary.where(is_rejected).withColumnRenamed(
            "requests", "copies"
        ),
    }

    def write_table(spec: TableSpec) -> None:
        table = store.table(spec)
        (table.replace if overwrite else table.append)(outputs[spec])

    run_parallel_writes(spark, *[partial(write_table, spec) for spec in outputs])


def read_request_reports(store: Store) -> DataFrame:
    """Union the three stored reports into a common schema, with a ``report`` column identifying the source."""
    column_mapping = {
        "minute": "bucket",
        "hour": "bucket",
        "fail_cnt": "cnt",
        "recharge_cnt": "cnt",
    }
    failures, minutes, hours = (
        store.table(spec)
        .read()
        .withColumnsRenamed(column_mapping)
        .withColumn("report", lit(spec.name))
        for spec in (REQUEST_FAILURES, REQUEST_MINUTES, REQUEST_HOURS)
    )
    reports = minutes.unionByName(hours).unionByName(
        failures.withColumn("bucket", lit("")), allowMissingColumns=True
    )
    return reports.select("report", "province", "bucket", "cnt", "money", "fail_rate")


def _summarize(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Aggregate requests by province and minute, and rejected lines by text, in a single pass.

    Parsing dominates the runtime, so all four outputs share this pass without caching the log.
    """
    validated = with_reject_reason(decode_log(lines, "line_text"), provinces)
    is_rejected = col("reject_reason").isNotNull()
    return (
        validated.where(is_rejected | (is_service(REQUEST_SERVICE) & interface_ok()))
        .withColumns(
            {
                "success": succeeded(),
                "fee": parse_fee("chargefee"),
                "minute": minute_key("requestId"),
            }
        )
        .groupBy(
            "reject_reason",
            *[
                when(is_rejected, col(name)).alias(name)
                for name in ("file_name", "line_text")
            ],
            *[
                when(~is_rejected, col(name)).alias(name)
                for name in ("province", "minute")
            ],
        )
        .agg(*request_aggregates())
    )
