"""Audits of the reports, the log and the message feed."""

from pyspark.sql import DataFrame, SparkSession

from topupwatch.reports import broker, reconciliation
from topupwatch.sources.archive import Archive


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down daily discrepancies between the overview, hourly and province reports by cause."""
    archive = Archive(spark, folder)
    return reconciliation.report_reconciliation(archive.log(), archive.provinces())


def unknown_province_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report codes missing from the province file and the data dropped as a result."""
    archive = Archive(spark, folder)
    return reconciliation.unknown_province_codes(archive.log(), archive.provinces())


def unmatched_tries(spark: SparkSession, folder: str) -> DataFrame:
    """Report attempts forwarded but never answered, or credited but never forwarded, per day."""
    return reconciliation.unmatched_tries(Archive(spark, folder).log())


def rejection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute message rejection counts and rates per arrival date, topic and reason."""
    archive = Archive(spark, folder)
    return reconciliation.rejection_rates(archive.messages(), archive.provinces())


def fee_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize discounts and overcharges by day and sales channel."""
    return reconciliation.fee_reconciliation(Archive(spark, folder).log())


def sample_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted audit sample stratified by province and outcome."""
    archive = Archive(spark, folder)
    return reconciliation.sample_by_province(archive.log(), archive.provinces())


def archive_feed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find payloads whose counts differ between the log files and the message stream."""
    archive = Archive(spark, folder)
    return reconciliation.archive_feed_diff(
        archive.table("recharge_lines"), archive.messages()
    )


def log_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON keys and types in the messages."""
    return reconciliation.log_schema_profile(Archive(spark, folder).messages())


def ingest_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next offset to read in each partition."""
    return broker.ingest_progress(Archive(spark, folder).messages())


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure notification arrival delay per topic and date."""
    return broker.arrival_lateness(Archive(spark, folder).messages())


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partition's share of topic traffic and peak ten-second load, for tuning the rate limit."""
    return broker.partition_load(Archive(spark, folder).messages())


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset ranges missing from the captured stream."""
    return broker.offset_gaps(Archive(spark, folder).messages())


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lag per consumer group and partition."""
    archive = Archive(spark, folder)
    return broker.consumer_lag(archive.messages(), archive.table("offset_commits"))


def offset_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Report commits that rewound an offset and the messages reprocessed as a result."""
    archive = Archive(spark, folder)
    return broker.offset_rewinds(archive.messages(), archive.table("offset_commits"))
