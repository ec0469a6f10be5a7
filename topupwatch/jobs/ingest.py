"""Ingestion jobs that parse raw log lines into typed columns and quarantine invalid lines.

Lines are ingested in named loads. Re-ingesting a load overwrites it without affecting other loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from topupwatch.operators.records import with_reject_reason
from topupwatch.reports.facts import typed_lines
from topupwatch.sinks.parquet import ParquetStore
from topupwatch.sinks.tables import SCREENED_LINES, TYPED_LINES
from topupwatch.sources.decoding import decode_log

CLEAN = "clean"
QUARANTINE = "quarantine"


def write_typed_lines(lines: DataFrame, store: ParquetStore, load_id: str = "") -> None:
    """Parse the lines once and write them to a typed table partitioned by day.

    No shuffle is needed: log files are in time order, so each task writes only a few day partitions.
    """
    store.table(TYPED_LINES).replace_slices(
        typed_lines(lines).withColumn("load", lit(load_id)), [load_id]
    )


def validate_and_route_lines(
    lines: DataFrame,
    provinces: DataFrame,
    store: ParquetStore,
    strict: bool = False,
    load_id: str = "",
) -> None:
    """Route each raw line to the clean output or to quarantine with a reject reason, in a single pass.

    With ``strict``, the first rejected line fails the job and nothing is published.
    """
    validated = with_reject_reason(decode_log(lines, "line_text"), provinces)
    on_reject = lit(QUARANTINE)
    if strict:
        on_reject = raise_error(
            format_string("Line %s of %s: %s", "line_id", "file_name", "reject_reason")
        )
    output = when(col("reject_reason").isNull(), CLEAN).otherwise(on_reject)
    store.table(SCREENED_LINES).replace_slices(
        validated.withColumns({"output": output, "load": lit(load_id)}), [load_id]
    )


def read_quarantined_lines(store: ParquetStore) -> DataFrame:
    """Return the lines rejected by :func:`validate_and_route_lines`, with their reject reason."""
    return (
        store.table(SCREENED_LINES)
        .read()
        .where(col("output") == QUARANTINE)
        .drop("load", "output")
    )


def read_clean_lines(store: ParquetStore) -> DataFrame:
    """Return the lines that passed validation in :func:`validate_and_route_lines`."""
    return (
        store.table(SCREENED_LINES)
        .read()
        .where(col("output") == CLEAN)
        .drop("load", "output", "reject_reason")
    )
