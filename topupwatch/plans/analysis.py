"""Failure, latency, order and client analysis over the parsed records."""

from pyspark.sql import DataFrame, SparkSession

from topupwatch.reports import clients, failures, latency, orders
from topupwatch.sources.archive import Archive


def failure_code_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent failure codes per province."""
    archive = Archive(spark, folder)
    return failures.failure_code_ranking(archive.log(), archive.provinces())


def failure_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find province, channel and system combinations with unusually high failure rates."""
    archive = Archive(spark, folder)
    return failures.failure_hotspots(archive.log(), archive.provinces())


def failure_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each combination's failures with those expected from the separate effects of its three dimensions."""
    archive = Archive(spark, folder)
    return failures.failure_attribution(archive.log(), archive.provinces())


def failure_spike_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly rows per province, flagging those where the failure rate more than doubled."""
    archive = Archive(spark, folder)
    return failures.failure_spike_hours(archive.log(), archive.provinces())


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive outage hours per province, with each episode's most frequent failure code."""
    archive = Archive(spark, folder)
    return failures.outage_episodes(archive.log(), archive.provinces())


def interface_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize interface errors and call durations by hour, service and system."""
    return failures.interface_error_rates(Archive(spark, folder).log())


def processing_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact processing time percentiles per day and province."""
    archive = Archive(spark, folder)
    return latency.processing_time_percentiles(archive.log(), archive.provinces())


def approx_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate processing time quantiles per day and system."""
    return latency.approx_time_quantiles(Archive(spark, folder).log())


def slowest_recharges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty slowest attempts per province."""
    archive = Archive(spark, folder)
    return latency.slowest_recharges(archive.log(), archive.provinces())


def peak_open_recharges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent pending attempts per province and day."""
    archive = Archive(spark, folder)
    return latency.peak_open_recharges(archive.log(), archive.provinces())


def clipped_time_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline processing time and alert threshold per province."""
    archive = Archive(spark, folder)
    return latency.clipped_time_baseline(archive.log(), archive.provinces())


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each order's attempts, final status and time to success."""
    return orders.order_outcomes(Archive(spark, folder).log())


def province_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count requested, forwarded, answered and successful attempts per day and province."""
    archive = Archive(spark, folder)
    return orders.province_funnel(archive.log(), archive.provinces())


def retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recovery rate and time to recovery of failed attempts per failure code."""
    return orders.retry_recovery(Archive(spark, folder).log())


def double_charged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders charged more than once, with their refund amounts."""
    return orders.double_charged_orders(Archive(spark, folder).log())


def client_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find client addresses that start five or more attempts within ten minutes."""
    return clients.client_bursts(Archive(spark, folder).log())


def approx_heavy_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Find client addresses that send over one percent of a day's requests."""
    return clients.approx_heavy_clients(Archive(spark, folder).log())


def linked_client_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of client addresses linked by shared orders."""
    return clients.linked_client_groups(Archive(spark, folder).log())
