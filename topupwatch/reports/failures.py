"""Top-up failure analysis: failure codes, hotspots, spikes, outages and interface errors."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from topupwatch.functions.numbers import decimal_product
from topupwatch.functions.predicates import (
    NOTIFICATION_SERVICE,
    REQUEST_SERVICE,
    failed,
    interface_ok,
    is_service,
)
from topupwatch.functions.times import (
    clock_ms,
    hour_key,
    hour_number,
    is_valid_time,
    starts_with_valid_time,
)
from topupwatch.operators.fitting import fit_margins
from topupwatch.operators.intervals import with_island
from topupwatch.operators.ranking import top_per_group
from topupwatch.operators.records import (
    channel_key,
    notifications,
    system_key,
    with_province,
)
from topupwatch.reports.facts import ALL_VALUES
from topupwatch.storage import materialize

_DIMENSIONS = ["province", "channel", "system"]


def failure_code_ranking(log: DataFrame, provinces: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent raw failure codes per province, with their share of its failures."""
    failures = with_province(notifications(log.where(failed())), provinces)
    code_counts = failures.groupBy("province", col("bussinessRst").alias("code")).agg(
        count("*").alias("cnt")
    )
    province_totals = code_counts.groupBy("province").agg(
        F.sum("cnt").alias("failures")
    )
    return (
        top_per_group(code_counts, ["province"], [desc("cnt"), "code"], k)
        .join(province_totals, "province")
        .select(
            "province",
            "code",
            "position",
            "cnt",
            (col("cnt") / col("failures")).alias("share"),
        )
    )


def failure_hotspots(
    log: DataFrame,
    provinces: DataFrame,
    min_failures: int = 5,
    min_share: Fraction = Fraction(1, 200),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find province, channel and system combinations whose failure rate is well above the overall rate.

    ``lift`` is the ratio of the two rates, and ``min_share`` is a fraction of all failures. A rolled-up
    dimension shows ``*`` and sets its bit in ``level``: province 4, channel 2, system 1.
    """
    cube = materialize(
        _cells(log, provinces)
        .cube(*_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("cnt").alias("cnt"),
            F.sum("failures").alias("failures"),
        )
    )
    is_grand_total = col("level") == 2 ** len(_DIMENSIONS) - 1
    total_records, total_failures = cube.where(is_grand_total).select(
        "cnt", "failures"
    ).first() or (0, 0)
    failures = col("failures")
    has_min_support = (failures >= min_failures) & (
        failures * min_share.denominator >= total_failures * min_share.numerator
    )
    has_min_lift = decimal_product(
        failures, lit(total_records * min_lift.denominator)
    ) >= decimal_product("cnt", lit(total_failures * min_lift.numerator))
    lift = try_divide(
        failures / col("cnt"), try_divide(lit(total_failures), lit(total_records))
    )
    return (
        cube.where(~is_grand_total & has_min_support & has_min_lift)
        .fillna(ALL_VALUES, _DIMENSIONS)
        .select("level", *_DIMENSIONS, "cnt", "failures", lift.alias("lift"))
    )


def failure_attribution(
    log: DataFrame, provinces: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compare observed failures per province, channel and system with those expected from main effects alone.

    ``failures`` far above ``expected`` indicates a problem specific to that combination.
    """
    return fit_margins(
        _cells(log, provinces),
        _DIMENSIONS,
        seed="cnt",
        observed="failures",
        sweeps=iterations,
    )


def failure_spike_hours(
    log: DataFrame,
    provinces: DataFrame,
    base_hours: int = 24,
    factor: int = 2,
    min_failures: int = 3,
) -> DataFrame:
    """Return counts per province and hour, flagging failure rates above ``factor`` times the baseline.

    The baseline covers the province's preceding ``base_hours`` clock hours; hours without one are not flagged.
    """
    hourly_counts = (
        with_province(notifications(log), provinces)
        .groupBy("province", "hour")
        .agg(*_outcome_aggregates())
    )
    baseline_window = (
        Window.partitionBy("province").orderBy("hour_no").rangeBetween(-base_hours, -1)
    )
    exceeds_threshold = decimal_product("failures", "base_cnt") > decimal_product(
        col("base_failures") * factor, "cnt"
    )
    return (
        hourly_counts.withColumn("hour_no", hour_number("hour"))
        .withColumns(
            {
                f"base_{name}": coalesce(F.sum(name).over(baseline_window), lit(0))
                for name in ("cnt", "failures")
            }
        )
        .withColumn("spike", (col("failures") >= min_failures) & exceeds_threshold)
        .drop("hour_no")
    )


def outage_episodes(
    log: DataFrame, provinces: DataFrame, min_failures: int = 2
) -> DataFrame:
    """Find runs of consecutive clock hours in which a province's failure rate is at least 50%.

    An hour with no records or fewer than ``min_failures`` failures ends the run.
    """
    failure_code = when(~col("success"), col("bussinessRst")).alias("code")
    orders = with_province(notifications(log), provinces)
    code_counts = materialize(
        orders.groupBy("province", "hour", failure_code).agg(*_outcome_aggregates())
    )
    sum_exprs = [F.sum("cnt").alias("cnt"), F.sum("failures").alias("failures")]
    outage_hours = (
        code_counts.groupBy("province", "hour")
        .agg(*sum_exprs)
        .where((col("failures") >= min_failures) & (col("failures") * 2 >= col("cnt")))
        .withColumn("hour_no", hour_number("hour"))
        .transform(with_island, "province", "hour_no", "hour_no", max_gap=1)
    )
    episodes = outage_hours.groupBy("province", "island").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        count("*").cast("int").alias("hours"),
        *sum_exprs,
    )
    top_codes = (
        code_counts.where(col("code").isNotNull())
        .join(outage_hours.select("province", "hour", "island"), ["province", "hour"])
        .groupBy("province", "island", "code")
        .agg(F.sum("failures").alias("failures"))
        .groupBy("province", "island")
        .agg(min_by("code", struct(-col("failures"), "code")).alias("top_code"))
    )
    return episodes.join(top_codes, ["province", "island"]).drop("island")


def interface_error_rates(log: DataFrame) -> DataFrame:
    """Compute call counts, interface error rates and mean call duration per hour, service and system.

    The business reports filter out interface errors, so this report validates only the start time.
    """
    calls = log.where(
        (is_service(NOTIFICATION_SERVICE) | is_service(REQUEST_SERVICE))
        & col("interFacRst").isNotNull()
        & starts_with_valid_time("requestId")
    )
    start_time = col("startReqTime")
    end_time = col("endReqTime")
    has_valid_times = (
        (end_time >= start_time) & is_valid_time(start_time) & is_valid_time(end_time)
    )
    service = when(is_service(NOTIFICATION_SERVICE), "notify").otherwise("send")
    return calls.groupBy(
        hour_key("requestId").alias("hour"), service.alias("service"), system_key()
    ).agg(
        count("*").alias("calls"),
        count_if(~interface_ok()).alias("errors"),
        (count_if(~interface_ok()) / count("*")).alias("error_rate"),
        avg(
            clock_ms(when(has_valid_times, end_time))
            - clock_ms(when(has_valid_times, start_time))
        ).alias("mean_call_ms"),
    )


def _cells(log: DataFrame, provinces: DataFrame) -> DataFrame:
    return (
        with_province(notifications(log), provinces)
        .groupBy("province", channel_key(), system_key())
        .agg(*_outcome_aggregates())
    )


def _outcome_aggregates() -> list[Column]:
    return [count("*").alias("cnt"), count_if(~col("success")).alias("failures")]
