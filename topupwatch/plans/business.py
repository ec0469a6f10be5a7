"""Overview, quality and fact reports over the parsed records."""

from pyspark.sql import DataFrame, SparkSession

from topupwatch.reports import facts, overview, quality
from topupwatch.sources.archive import Archive


def daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order count, success count, amount and processing time per day."""
    return overview.daily_overview(Archive(spark, folder).log())


def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per day."""
    return overview.daily_orders(Archive(spark, folder).log())


def daily_successes(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful orders per day."""
    return overview.daily_successes(Archive(spark, folder).log())


def daily_money(spark: SparkSession, folder: str) -> DataFrame:
    """Sum successful order amounts per day."""
    return overview.daily_money(Archive(spark, folder).log())


def daily_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total processing time per day."""
    return overview.daily_time(Archive(spark, folder).log())


def orders_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per day and minute."""
    return overview.orders_per_minute(Archive(spark, folder).log())


def overview_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the daily overview hash fields from historical records."""
    return overview.typed_hash_fields(
        overview.overview_hash(Archive(spark, folder).log())
    )


def orders_per_minute_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Build each day's gap-filled order time series, with a running total and a moving average."""
    return overview.orders_per_minute_curve(Archive(spark, folder).log())


def deduplicated_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily metrics using only the final notification for each attempt."""
    return overview.deduplicated_overview(Archive(spark, folder).log())


def hourly_province_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed top-ups per hour and province."""
    archive = Archive(spark, folder)
    return quality.hourly_province_failures(archive.log(), archive.provinces())


def province_success(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the all-time order count and success rate per province."""
    archive = Archive(spark, folder)
    return quality.province_success(archive.log(), archive.provinces())


def top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten provinces by order count, with their success rates."""
    archive = Archive(spark, folder)
    return quality.top_provinces(archive.log(), archive.provinces())


def hourly_recharge(spark: SparkSession, folder: str) -> DataFrame:
    """Compute successful top-up counts and amounts per hour."""
    return quality.hourly_recharge(Archive(spark, folder).log())


def daily_top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten provinces by volume, with their previous-day rank."""
    archive = Archive(spark, folder)
    return quality.daily_top_provinces(archive.log(), archive.provinces())


def hourly_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hourly revenue per province day over day and week over week."""
    archive = Archive(spark, folder)
    return quality.hourly_period_comparison(archive.log(), archive.provinces())


def enrich_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table underlying all reports, with one row per accepted record."""
    archive = Archive(spark, folder)
    return facts.enrich_records(archive.log(), archive.provinces())


def recharge_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate metrics for every combination of day, province and channel."""
    archive = Archive(spark, folder)
    return facts.recharge_cube(archive.log(), archive.provinces())
