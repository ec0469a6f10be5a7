"""Test anomaly detection on short incidents, platform-wide outages, traffic gaps and outlier dates."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.builders import FAILED, make_log_df, notification, rows_of
from topupwatch.models.anomalies import detect_traffic_anomalies
from topupwatch.sources.archive import Archive

MONDAY = datetime(2024, 1, 1)


def make_steady_traffic(days, per_hour=3, **fields):
    hours = [
        MONDAY + timedelta(days=day, hours=hour) for day in days for hour in range(24)
    ]
    offsets = [timedelta(minutes=59 * i // per_hour) for i in range(per_hour)]
    return [
        notification(hour + offset, **fields) for hour in hours for offset in offsets
    ]


def test_detects_exactly_the_injected_anomalies(spark, provinces):
    rng = random.Random(3)
    records = [notification(datetime(1999, 5, 5))]
    volume_spike = ("100", 30)
    traffic_gap = ("200", 60)
    failure_spike = ("300", 85)
    latency_spike = ("100", 110)
    for province_code in ("100", "200", "300"):
        for hour in range(8 * 24):
            province_hour = province_code, hour
            baseline = 40 if 8 <= hour % 24 < 20 else 12
            for _ in range(
                {volume_spike: 5 * baseline, traffic_gap: 0}.get(
                    province_hour, baseline + rng.randint(-3, 3)
                )
            ):
                latency_ms = rng.lognormvariate(8, 0.5) * (
                    6 if province_hour == latency_spike else 1
                )
                result_code = (
                    FAILED
                    if rng.random() < (0.8 if province_hour == failure_spike else 0.1)
                    else "0000"
                )
                start = MONDAY + timedelta(hours=hour)
                records.append(
                    notification(
                        start,
                        took_ms=int(latency_ms),
                        provinceCode=province_code,
                        bussinessRst=result_code,
                    )
                )
    anomalies = detect_traffic_anomalies(make_log_df(spark, records), provinces)
    assert rows_of(
        anomalies.select("province", "hour", "metric", col("score") > 0)
    ) == [
        ("Alpha", "2024010206", "volume", True),
        ("Alpha", "2024010514", "processing_time", True),
        ("Beta", "2024010312", "volume", False),
        ("Gamma", "2024010413", "failure_rate", True),
    ]


@pytest.mark.parametrize("day", ["20240306", "20240310"])
def test_detects_platform_wide_outage_on_any_day(spark, large_tables, day):
    archive = Archive(spark, large_tables)
    is_outage_day = col("requestId").startswith(day)
    log = archive.log().where(
        ~is_outage_day | (pmod(F.hash("record_id"), lit(20)) == 0)
    )
    log = log.withColumn(
        "bussinessRst", when(is_outage_day, FAILED).otherwise(col("bussinessRst"))
    )
    anomalies = detect_traffic_anomalies(log, archive.provinces()).toArrow().to_pandas()
    outage_anomalies = anomalies[
        anomalies.hour.str.startswith(day) & (anomalies.province == "*")
    ]
    assert (
        outage_anomalies[
            (outage_anomalies.metric == "volume") & (outage_anomalies.score < 0)
        ].hours.sum()
        >= 20
    )
    assert (
        outage_anomalies[
            (outage_anomalies.metric == "failure_rate") & (outage_anomalies.score > 0)
        ].hours.sum()
        >= 16
    )
    assert (anomalies[~anomalies.hour.str.startswith(day)].score > 0).all()


def test_reports_long_traffic_gap_once_and_ignores_outlier_dates(spark, provinces):
    date_outliers = [
        notification(MONDAY + timedelta(days=days))
        for days in (-20_000, -400, -30, -2, 900)
    ]
    anomalies = detect_traffic_anomalies(
        make_log_df(
            spark, make_steady_traffic([*range(5), *range(25, 30)]) + date_outliers
        ),
        provinces,
    )
    assert rows_of(anomalies.drop("expected", "score")) == [
        ("*", "2024010600", 480, 0, "volume", 0.0)
    ]


def test_detects_low_volume_failures_over_multi_hour_windows(spark, provinces):
    failed_records = make_steady_traffic([4], per_hour=1, bussinessRst=FAILED)
    log = make_log_df(
        spark,
        make_steady_traffic([*range(4), *range(5, 21)], per_hour=1) + failed_records,
    )
    anomalies = rows_of(
        detect_traffic_anomalies(log, provinces).select(
            "province", "hour", "hours", "metric"
        )
    )
    assert anomalies == [
        ("Alpha", f"20240105{hour:02d}", 6, "failure_rate") for hour in (0, 6, 12, 18)
    ]
