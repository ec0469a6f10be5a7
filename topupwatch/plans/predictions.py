"""Train models on the parsed records and evaluate them on held-out days."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from topupwatch.models import anomalies, outcomes, segments, traffic
from topupwatch.sources.archive import Archive

HOLDOUT_START = datetime(2024, 3, 8)


def predict_recharge_failure(
    spark: SparkSession, folder: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted failure probability and actual outcome for each held-out notification."""
    return outcomes.predict_recharge_failure(Archive(spark, folder).log(), cutoff)


def predict_processing_time(
    spark: SparkSession, folder: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual processing time for each held-out notification."""
    return outcomes.predict_processing_time(Archive(spark, folder).log(), cutoff)


def forecast_province_load(
    spark: SparkSession, folder: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual hourly order counts per province for three held-out days."""
    archive = Archive(spark, folder)
    return traffic.forecast_province_load(archive.log(), archive.provinces(), cutoff)


def detect_traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of anomalous volume, failure rate or processing time, per province or overall."""
    archive = Archive(spark, folder)
    return anomalies.detect_traffic_anomalies(archive.log(), archive.provinces())


def client_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each client address and assign it to one of five segments."""
    return segments.client_segments(Archive(spark, folder).log())
