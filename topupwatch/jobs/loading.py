"""Incremental load of delivered log files.

Typed records, quarantined lines and all other lines are three partitions of one table that is sliced
by source file. Each load therefore parses its lines once and overwrites a redelivered file in all three
partitions in a single write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from topupwatch.functions.numbers import sum_if
from topupwatch.functions.predicates import (
    NOTIFICATION_SERVICE,
    is_accepted,
    is_service,
    reject_reason,
    succeeded,
)
from topupwatch.functions.times import day_key
from topupwatch.reports.facts import typed_fields
from topupwatch.sinks.parquet import ParquetStore
from topupwatch.sinks.tables import LOAD_LEDGER, LOADED_LINES
from topupwatch.sources.decoding import EXTRA_FIELDS, decode_log
from topupwatch.sources.files import read_log_folder

RECORDS = "records"
QUARANTINE = "quarantine"
OTHER = "other"


def load_delivery(
    spark: SparkSession, folder: str, store: ParquetStore, load_no: int
) -> None:
    """Load the files in ``folder``, overwriting existing data by file name, and record them in the load ledger.

    Data from other files is unaffected. An interrupted load is safe to rerun.
    """
    file_names, lines = read_log_folder(spark, folder)
    if not file_names:
        return
    table = store.table(LOADED_LINES)
    table.replace_slices(_classify_lines(lines), file_names)
    delivered = spark.createDataFrame(
        [(name, load_no) for name in file_names], "file_name string, load_no int"
    )
    line_counts = (
        table.read_slices(file_names)
        .groupBy("file_name")
        .agg(count("*").alias("lines"))
    )
    store.table(LOAD_LEDGER).upsert(
        delivered.join(line_counts, "file_name", "left").fillna(0, ["lines"])
    )


def read_loaded_records(store: ParquetStore) -> DataFrame:
    """Return the accepted records as typed columns. Filtering on ``day`` or ``file_name`` prunes the files read."""
    return _read_output(store, RECORDS).drop("line_text", "reject_reason")


def read_excluded_lines(store: ParquetStore, output: str = QUARANTINE) -> DataFrame:
    """Return the raw :data:`QUARANTINE` lines with their reject reason, or the benign :data:`OTHER` lines."""
    return _read_output(store, output).select("file_name", "line_text", "reject_reason")


def build_load_report(store: ParquetStore) -> DataFrame:
    """Reconcile all stored lines: line count and revenue per file, status and day, with the file's latest load."""
    lines = store.table(LOADED_LINES).read().fillna("", ["day"])
    totals = lines.groupBy("file_name", "status", "day").agg(
        count("*").alias("lines"), sum_if(succeeded(), "chargefee").alias("money")
    )
    loads = store.table(LOAD_LEDGER).read().select("file_name", "load_no")
    return totals.join(loads, "file_name", "left").select(
        "file_name", "status", "day", "load_no", "lines", "money"
    )


def _read_output(store: ParquetStore, output: str) -> DataFrame:
    return (
        store.table(LOADED_LINES).read().where(col("output") == output).drop("output")
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    # The load accepts any province, so a placeholder value bypasses the unknown-province check.
    log = decode_log(lines, "line_text", EXTRA_FIELDS).withColumn("province", lit(""))
    log = log.withColumns(
        {"accepted": is_accepted().eqNullSafe(True), "reject_reason": reject_reason()}
    )
    accepted = col("accepted")
    service = when(is_service(NOTIFICATION_SERVICE), "notification").otherwise(
        "request"
    )
    return log.select(
        "file_name",
        when(accepted, RECORDS)
        .when(col("reject_reason").isNull(), OTHER)
        .otherwise(QUARANTINE)
        .alias("output"),
        when(accepted, service)
        .when(col("malformed"), "malformed")
        .otherwise("other")
        .alias("status"),
        when(accepted, day_key("requestId")).alias("day"),
        *[when(accepted, value).alias(name) for name, value in typed_fields().items()],
        when(~accepted, col("line_text")).alias("line_text"),
        "reject_reason",
    )
