"""Detect periods in which volume, failure rate or processing time deviates from its baseline.

Each province and hour produces three *cells*, one per metric, holding additive statistics. Cells are
scored individually, then aggregated over longer periods and across provinces. This detects faults
that are too mild or too widely spread to show up in a single hour of a single province.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    inline,
    least,
    lit,
    median,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from topupwatch.functions.numbers import div
from topupwatch.functions.times import DAY_MS, HOUR_MS, format_hour, hour_number
from topupwatch.models.traffic import fill_missing_hours, with_expected_volume
from topupwatch.operators.lookups import materialize_lookup
from topupwatch.operators.ranges import pair_with_previous
from topupwatch.operators.records import notifications, with_province
from topupwatch.reports.facts import ALL_VALUES
from topupwatch.storage import materialize

VOLUME = "volume"
FAILURE_RATE = "failure_rate"
PROCESSING_TIME = "processing_time"
PERIOD_HOURS = (1, 6, 24)

_SUM_COLUMNS = ("records", "trials", "observed", "expected", "variance")
_NORMAL_DAY_SHARE = 0.1
# Cap on an hour's mean-time deviation, in standard deviations, so a single hung top-up is not flagged.
_MAX_TIME_DEVIATIONS = 2.5
_MAD_SCALE_FACTOR = 0.6745


def detect_traffic_anomalies(
    log: DataFrame, provinces: DataFrame, min_score: float = 4.5, min_ratio: float = 2.0
) -> DataFrame:
    """Return one row per anomalous ``province`` (``*`` for all), period and ``metric``.

    A period starts at ``hour`` and lasts ``hours``. The metrics are ``volume``, ``failure_rate`` and
    ``processing_time`` (geometric mean, in milliseconds). ``score`` is the deviation from the baseline
    in standard deviations, negative for a drop. It uses sampling noise or the province's own
    dispersion, whichever is larger. To be reported, ``observed`` must also differ from ``expected`` by
    a factor of ``min_ratio``. Coarser aggregates exclude hours already reported at a finer level.
    Consecutive days without records are reported as a single anomaly.

    Every record is scored, but low volume is not flagged on dates outside the log's time span, which
    only contain records with a stale or incorrect date.
    """
    counts = materialize(_aggregate_hourly(log, provinces))
    days = materialize(_classify_days(counts))
    hours = materialize(
        _with_baseline_duration(
            _with_baseline_failure_rate(_with_baseline_volume(counts, days))
        )
    )
    cells = _cells(hours)
    anomaly_dfs = [_find_missing_days(hours, days).where(F.abs("score") >= min_score)]
    for period_hours in PERIOD_HOURS:
        for scope in (col("province"), lit(ALL_VALUES)):
            scoped_cells = cells.withColumns(
                {"scope": scope, "period": div("hour_no", period_hours) * period_hours}
            )
            anomalies = materialize_lookup(
                _find_anomalies(scoped_cells, min_score, min_ratio)
            )
            anomaly_dfs.append(anomalies.withColumn("hours", lit(period_hours)))
            cells = scoped_cells.join(anomalies, ["scope", "period", "metric"], "anti")
    return reduce(DataFrame.unionByName, anomaly_dfs).select(
        col("scope").alias("province"),
        format_hour("period").alias("hour"),
        "hours",
        "records",
        "metric",
        *[F.round(name, 4).alias(name) for name in ("observed", "expected", "score")],
    )


def _aggregate_hourly(log: DataFrame, provinces: DataFrame) -> DataFrame:
    return (
        with_province(notifications(log), provinces)
        .withColumn("log_ms", F.log("elapsed_ms"))
        .groupBy("province", "hour")
        .agg(
            count("*").alias("cnt"),
            count_if(~col("success")).alias("failures"),
            count("log_ms").alias("timed"),
            avg("log_ms").alias("log_mean"),
            var_pop("log_ms").alias("log_variance"),
            F.min("start_ms").alias("first_ms"),
            F.max("start_ms").alias("last_ms"),
        )
        .withColumn("hour_no", hour_number("hour"))
        .drop("hour")
    )


def _classify_days(counts: DataFrame) -> DataFrame:
    """Return each ``day`` with records, whether its volume is ``normal``, and the log's time span.

    The span runs from the first normal day to the last and extends through any consecutive days with
    records that follow. Their volume does not matter, as low volume may indicate an ongoing outage.
    """
    cnt = col("cnt").cast("double")
    day = col("day")
    days = counts.groupBy(div("hour_no", 24).alias("day")).agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("cnt").alias("cnt"),
    )
    # Weight the mean daily volume by record count so that sparse, misdated days barely affect it.
    typical_volume = days.agg(F.sum(cnt * cnt) / F.sum(cnt)).first()[0] or 0
    days = materialize(
        days.withColumn("normal", cnt >= _NORMAL_DAY_SHARE * typical_volume)
    )
    first_ms, last_normal_day = (
        days.where("normal").agg(F.min("first_ms"), F.max(day)).first()
    )
    days_before_gap = days.where(day >= last_normal_day).join(
        days.select((day - 1).alias("day")), "day", "anti"
    )
    span = {
        "from_ms": first_ms,
        "to_ms": days_before_gap.agg(F.min("last_ms")).first()[0],
    }
    return days.select(
        "day",
        "normal",
        *[lit(value).cast("long").alias(name) for name, value in span.items()],
    )


def _with_baseline_volume(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Fill in each province's missing hours on days with records and add the ``expected`` volume."""
    start_ms = col("hour_no") * HOUR_MS
    coverage = (
        least(start_ms + HOUR_MS, col("to_ms") + 1) - greatest(start_ms, "from_ms")
    ) / HOUR_MS
    provinces = materialize_lookup(
        counts.select("province", lit(True).alias("in_span")).distinct()
    )
    span_days = (
        days.withColumn("in_span", _in_span())
        .join(provinces, "in_span")
        .select("province", "day")
    )
    all_days = (
        counts.select("province", div("hour_no", 24).alias("day"))
        .union(span_days)
        .distinct()
    )
    hours = fill_missing_hours(
        counts,
        all_days.selectExpr("province", "24 * day AS first", "24 * day + 23 AS last"),
    )
    hours = hours.join(materialize_lookup(days), div("hour_no", 24) == col("day"))
    hours = with_expected_volume(hours, learn_from=col("normal") & (coverage == 1))
    # For a partially covered hour, accept any count between the prorated and the full-hour expectation.
    min_expected = col("expected") * greatest(coverage, lit(0.0))
    return hours.withColumn(
        "usual_cnt", greatest(min_expected, least("cnt", "expected"))
    )


def _in_span() -> Column:
    return col("day").between(div("from_ms", DAY_MS), div("to_ms", DAY_MS))


def _with_baseline_failure_rate(hours: DataFrame) -> DataFrame:
    """Add each province's baseline failure rate (``usual_rate``), re-estimated without outlier hours."""
    by_province = Window.partitionBy("province")
    is_inlier, expected = lit(True), col("usual_rate") * col("cnt")
    for _ in range(2):
        failures, cnt = (
            F.sum(when(is_inlier, col(name))).over(by_province)
            for name in ("failures", "cnt")
        )
        hours = hours.withColumn("usual_rate", (failures + 0.5) / (cnt + 1))
        score = _binomial_score(col("failures"), expected, col("cnt"))
        is_inlier = (score < 3) | (col("failures") < 1.5 * expected)
    return hours


def _with_baseline_duration(hours: DataFrame) -> DataFrame:
    """Add each province's median hourly log duration (``usual_log``) and per-record RMS deviation (``spread``)."""
    window = Window.partitionBy("province")
    weight = when(col("normal"), col("timed"))
    sum_squares = weight * (
        col("log_variance") + (col("log_mean") - col("usual_log")) ** 2
    )
    hours = hours.withColumn(
        "usual_log", median(when(col("normal"), col("log_mean"))).over(window)
    )
    return hours.withColumn(
        "spread",
        sqrt(try_divide(*[F.sum(x).over(window) for x in (sum_squares, weight)])),
    )


def _cells(hours: DataFrame) -> DataFrame:
    def build_cell(
        metric: str,
        trials: Column,
        observed: Column,
        expected: Column,
        variance: Column,
    ) -> Column:
        stats = zip(_SUM_COLUMNS, (col("cnt"), trials, observed, expected, variance))
        return struct(
            lit(metric).alias("metric"),
            *[value.cast("double").alias(name) for name, value in stats],
        )

    cnt = col("cnt")
    log_baseline = col("usual_log")
    unused = lit(0)
    # A record with a wrong start date has no meaningful processing time.
    timed_cnt = when(_in_span(), col("timed"))
    # Down-weight outlier hours by inflating their variance until the deviation equals the cap.
    stddev = greatest(
        "spread", F.abs(col("log_mean") - log_baseline) / _MAX_TIME_DEVIATIONS
    )
    cells = array(
        build_cell(VOLUME, greatest(cnt, "usual_cnt"), cnt, col("usual_cnt"), unused),
        build_cell(FAILURE_RATE, cnt, col("failures"), cnt * col("usual_rate"), unused),
        build_cell(
            PROCESSING_TIME,
            timed_cnt,
            timed_cnt * col("log_mean"),
            timed_cnt * log_baseline,
            timed_cnt * stddev**2,
        ),
    )
    return hours.select("province", "hour_no", inline(cells)).where(
        "trials > 0 AND expected IS NOT NULL"
    )


def _find_anomalies(cells: DataFrame, min_score: float, min_ratio: float) -> DataFrame:
    """Aggregate cells by ``scope``, ``period`` and metric, and keep the groups that meet both thresholds."""
    sums = cells.groupBy("scope", "period", "metric").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
    observed = col("observed")
    expected = col("expected")
    trials = col("trials")

    def by_metric(
        volume: Column, failure_rate: Column, processing_time: Column
    ) -> Column:
        metric = col("metric")
        return (
            when(metric == VOLUME, volume)
            .when(metric == FAILURE_RATE, failure_rate)
            .otherwise(processing_time)
        )

    score = by_metric(
        _poisson_score(observed, expected),
        _binomial_score(observed, expected, trials),
        try_divide(observed - expected, sqrt("variance")),
    )
    by_series = Window.partitionBy("scope", "metric")
    overdispersion = greatest(
        (median(F.abs("score")).over(by_series) / _MAD_SCALE_FACTOR) ** 2 - 1, lit(0.0)
    )
    # Overdispersion grows with sample size, so scale it down for periods with fewer trials than the median.
    score_scale = sqrt(
        1 + overdispersion * least(trials / median(trials).over(by_series), lit(1.0))
    )
    outputs = {
        name: by_metric(sums[name], sums[name] / trials, exp(sums[name] / trials))
        for name in _SUM_COLUMNS[2:4]
    }
    return (
        sums.withColumn("score", score)
        .withColumns({"score": col("score") / score_scale, **outputs})
        .where(F.abs("score") >= min_score)
        .where(greatest(observed, expected) >= min_ratio * least(observed, expected))
        .select(
            "scope",
            "period",
            "metric",
            col("records").cast("long"),
            observed,
            expected,
            "score",
        )
    )


def _find_missing_days(hours: DataFrame, days: DataFrame) -> DataFrame:
    """Find runs of consecutive days with no records within the log's time span."""
    hourly_volume = (
        hours.where("normal")
        .agg(try_divide(F.sum("expected"), count_distinct("hour_no")))
        .first()[0]
    )
    pairs = pair_with_previous(
        days.where(_in_span()).withColumn("scope", lit(ALL_VALUES)),
        ["scope"],
        "day",
        "day",
        "day",
    )
    gaps = pairs.selectExpr(
        "scope", "24 * (before + 1) AS period", "24 * (after - before - 1) AS hours"
    )
    stats = {
        "records": lit(0),
        "observed": lit(0.0),
        "expected": col("hours") * (hourly_volume or 0.0),
    }
    gaps = gaps.where("hours > 0").withColumns({"metric": lit(VOLUME), **stats})
    return gaps.withColumn("score", _poisson_score(col("observed"), col("expected")))


def _poisson_score(observed: Column, expected: Column) -> Column:
    return _signed_root_deviance(observed - expected, _deviance(observed, expected))


def _binomial_score(observed: Column, expected: Column, trials: Column) -> Column:
    deviance = _deviance(observed, expected) + _deviance(
        trials - observed, trials - expected
    )
    return _signed_root_deviance(observed - expected, deviance)


def _deviance(observed: Column, expected: Column) -> Column:
    """Compute the Poisson deviance, a likelihood-ratio statistic that, unlike a z-score, suits small counts."""
    log_ratio_term = coalesce(
        observed * F.log(try_divide(observed, expected)), lit(0.0)
    )
    return 2 * (log_ratio_term - observed + expected)


def _signed_root_deviance(residual: Column, deviance: Column) -> Column:
    return signum(residual) * sqrt(greatest(deviance, lit(0.0)))
