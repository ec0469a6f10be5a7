"""Retention and compaction for the landed messages table."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from topupwatch.functions.numbers import sum_if
from topupwatch.functions.predicates import earned_fee
from topupwatch.operators.lookups import materialize_lookup
from topupwatch.sinks.base import Store
from topupwatch.sinks.landed import (
    FILE,
    MESSAGE,
    TOTALS,
    LandedMessagesTable,
    relative_name,
)
from topupwatch.sinks.tables import OFFSETS
from topupwatch.sources.decoding import decode_log
from topupwatch.sources.messages import topic_partition
from topupwatch.storage import partition_value

RETENTION_DAYS = 7

_GROUP_COLUMNS = ["topic", "partition_no", "arrival_date"]
_TOTAL_COLUMNS = ["expired", "successes", "money"]


def expire_messages(
    landed: LandedMessagesTable,
    offset_store: Store,
    consumer_group: str,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Roll up expired messages into totals and compact the files of the remaining messages.

    A message expires if ``consumer_group`` has consumed it and it arrived more than ``retention_days``
    before the table's latest date. Every date partition with expired messages or new files is rewritten
    without the expired messages in a single write, so a repeated or interrupted run neither loses nor
    duplicates data. Safe to run concurrently with the landing job.
    """
    if not (dates := landed.dates()):
        return
    committed_offsets = (
        offset_store.table(OFFSETS)
        .read()
        .where(col("consumer_group") == consumer_group)
    )
    committed_offsets = materialize_lookup(
        committed_offsets.select("topic_partition", "until_offset")
    )
    is_past_retention = datediff(lit(dates[-1]), "arrival_date") > retention_days
    is_expired = (
        is_past_retention & (col("offset_no") < col("until_offset"))
    ).eqNullSafe(True)

    def with_offsets(messages: DataFrame) -> DataFrame:
        return messages.select("*", topic_partition()).join(
            committed_offsets, "topic_partition", "left"
        )

    new_files, compacted_files = landed.appended_files(dates)
    expired_dates = (
        with_offsets(landed.settled_rows(MESSAGE, dates).where(is_past_retention))
        .where(is_expired)
        .select("arrival_date")
    )
    affected_dates = sorted(
        {
            *map(_parse_partition_date, new_files),
            *(day.isoformat() for (day,) in expired_dates.distinct().collect()),
        }
    )
    if not affected_dates:
        return

    appended = landed.read_paths(new_files)
    messages = with_offsets(
        appended.unionByName(
            landed.settled_rows(MESSAGE, affected_dates).select(*appended.columns)
        )
    )
    expired_totals = (
        _aggregate_revenue(messages.where(is_expired))
        .withColumnRenamed("messages", "expired")
        .select(*_GROUP_COLUMNS, *_TOTAL_COLUMNS)
    )
    totals = expired_totals.unionByName(
        landed.settled_rows(TOTALS, affected_dates).select(*expired_totals.columns)
    )
    files = [
        path
        for path in new_files + compacted_files
        if _parse_partition_date(path) in affected_dates
    ]
    manifest = {
        "file_name": pa.array(map(relative_name, files), pa.string()),
        "arrival_date": pa.array(
            [date.fromisoformat(_parse_partition_date(path)) for path in files],
            pa.date32(),
        ),
    }
    output = messages.where(~is_expired).withColumn("kind", lit(MESSAGE))
    for kind, df in (
        (TOTALS, _sum_by_group(totals, _TOTAL_COLUMNS)),
        (FILE, landed.spark.createDataFrame(pa.table(manifest))),
    ):
        output = output.unionByName(
            df.withColumn("kind", lit(kind)), allowMissingColumns=True
        )
    landed.settled.replace_slices(
        output.hint("rebalance", "arrival_date", "kind"), affected_dates
    )


def build_retention_report(landed: LandedMessagesTable) -> DataFrame:
    """Return the ``expired`` and ``kept`` message counts and their total revenue per partition and arrival date."""
    retained = _aggregate_revenue(landed.read()).withColumnRenamed("messages", "kept")
    expired = landed.settled_rows(TOTALS, landed.dates()).select(
        *_GROUP_COLUMNS, *_TOTAL_COLUMNS
    )
    combined = retained.unionByName(expired, allowMissingColumns=True).fillna(
        0, ["expired", "kept"]
    )
    return _sum_by_group(
        combined, ["expired", "kept", "first_offset", "successes", "money"]
    ).withColumnRenamed("first_offset", "first_kept")


def _parse_partition_date(path: str) -> str:
    return partition_value(path.split("/")[-2])


def _sum_by_group(df: DataFrame, metric_columns: list[str]) -> DataFrame:
    return df.groupBy(*_GROUP_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )


def _aggregate_revenue(messages: DataFrame) -> DataFrame:
    revenue = col("earned")
    return (
        decode_log(messages.select(*_GROUP_COLUMNS, "offset_no", "payload"), "payload")
        .withColumn("earned", earned_fee())
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("*").alias("messages"),
            F.min("offset_no").alias("first_offset"),
            count(revenue).alias("successes"),
            sum_if(revenue.isNotNull(), revenue).alias("money"),
        )
    )
