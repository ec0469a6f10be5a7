"""Replay quarantined requests into the request reports once their province code is known."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from topupwatch.functions.predicates import REQUEST_SERVICE
from topupwatch.operators.records import accepted_requests, with_province
from topupwatch.sinks.base import Store
from topupwatch.sinks.tables import (
    REJECTED_LINES,
    RELEASED_REQUESTS,
    REQUEST_HOURS,
    REQUEST_MINUTES,
)
from topupwatch.sources.decoding import decode_service
from topupwatch.sources.files import read_provinces


def replay_quarantine(spark: SparkSession, province_file: str, store: Store) -> None:
    """Move successful requests that match the corrected province file into the minute and hour reports.

    The source logs are not reread. Released lines are first appended to a write-ahead journal under a new
    idempotency token, which is then used for each table write. The next run therefore completes an
    interrupted replay without double counting. The failure report is not updated because it stores only
    rounded rates.
    """
    journal = store.table(RELEASED_REQUESTS)
    _apply_latest_replay(store)
    released = with_province(
        read_quarantined_requests(store), read_provinces(spark, province_file)
    )
    if not released.isEmpty():
        token = uuid.uuid4().hex
        journal.append(released.withColumn("replay", lit(token)), token)
        _apply_latest_replay(store)


def read_quarantined_requests(store: Store) -> DataFrame:
    """Return the successful requests quarantined for an unknown province, with their ``copies`` count."""
    lines = (
        store.table(REJECTED_LINES)
        .read()
        .where(col("reject_reason") == "unknown_province")
    )
    return accepted_requests(decode_service(lines, "line_text", REQUEST_SERVICE)).where(
        "success"
    )


def to_report_rows(records: DataFrame, period: str) -> DataFrame:
    """Convert records to rows of the ``minute`` or ``hour`` report, weighted by ``copies``."""
    return records.selectExpr(
        "province", period, "copies AS recharge_cnt", "copies * fee AS money"
    )


def _apply_latest_replay(store: Store) -> None:
    journal = store.table(RELEASED_REQUESTS)
    quarantine = store.table(REJECTED_LINES)
    if (token := journal.last_token()) == quarantine.last_token():
        return
    released = journal.read().where(col("replay") == token)
    for period, spec in {"minute": REQUEST_MINUTES, "hour": REQUEST_HOURS}.items():
        report = store.table(spec)
        grouped = (
            report.read()
            .unionByName(to_report_rows(released, period))
            .groupBy("province", period)
        )
        report.replace(
            grouped.agg(
                F.sum("recharge_cnt").alias("recharge_cnt"),
                F.sum("money").alias("money"),
            ),
            token,
        )
    quarantine.replace(
        quarantine.read().exceptAll(released.select(*quarantine.schema.names)), token
    )
