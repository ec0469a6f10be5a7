"""Client IP reports: bursts, heavy hitters, distinct counts and connected components.

IPs are compared as raw strings, without normalization. A single reseller gateway can be a hot key,
so these reports avoid shuffling all records of an IP to one task.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from topupwatch.functions.predicates import non_empty
from topupwatch.functions.times import (
    day_number,
    duration_ms,
    format_time,
    request_serial,
)
from topupwatch.operators.components import connected_components
from topupwatch.operators.intervals import peak_in_trailing_window
from topupwatch.operators.records import accepted_requests, with_province
from topupwatch.operators.skew import find_hot_keys, salted_join
from topupwatch.storage import materialize

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def client_bursts(
    log: DataFrame, window: timedelta = timedelta(minutes=10), min_tries: int = 5
) -> DataFrame:
    """Find IPs that start at least ``min_tries`` distinct attempts within ``window``, with their peak time."""
    attempts = (
        _client_requests(log)
        .select("clientIp", "start_ms", request_serial("requestId").alias("serial"))
        .distinct()
    )
    weighted_attempts = attempts.withColumn("tries", lit(1))
    peaks = peak_in_trailing_window(
        weighted_attempts,
        "clientIp",
        "start_ms",
        "tries",
        duration_ms(window),
        min_tries,
    )
    return peaks.select(
        col("clientIp").alias("clientip"),
        col("peak").alias("peak_tries"),
        format_time("peak_ms").alias("peak_at"),
        col("total").alias("tries"),
    )


def approx_heavy_clients(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find IPs that send more than ``min_share`` of a day's requests, with estimated counts.

    Tasks shuffle one frequent-items sketch per day instead of raw IPs. The estimation error is
    under a quarter of ``min_share`` and the threshold is lowered by that margin, so no heavy
    hitter is missed and no IP below half of ``min_share`` is returned.
    """
    threshold = 0.75 * min_share
    candidates = call_function(
        "approx_top_k",
        col("clientIp"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(20 / min_share)),
    )
    daily_top_k = (
        _client_requests(log)
        .groupBy("day")
        .agg(candidates.alias("candidates"), count("*").alias("day_requests"))
    )
    estimates = daily_top_k.select(
        "day", inline("candidates").alias("clientip", "est_requests"), "day_requests"
    )
    return estimates.where(col("est_requests") >= threshold * col("day_requests"))


def client_sketches(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count requests and build a storable, mergeable HLL sketch of client IPs per province and day."""
    return (
        with_province(_client_requests(log), provinces)
        .groupBy("province", "day")
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("clientIp", SKETCH_PRECISION).alias("clients"),
        )
    )


def rolling_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct IP counts from the output of :func:`client_sketches`."""
    exploded_sketches = sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    daily_stats = struct(
        "day", "requests", hll_sketch_estimate("clients").alias("day_clients")
    )
    rolling_stats = exploded_sketches.groupBy(
        "province", day_number("day") + col("age")
    ).agg(
        F.max(when(col("age") == 0, daily_stats)).alias("last_day"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("week_clients"),
    )
    return rolling_stats.where(col("last_day").isNotNull()).select(
        "province", "last_day.*", "week_clients"
    )


def linked_client_groups(log: DataFrame) -> DataFrame:
    """Find the connected components of client IPs linked by shared orders.

    Uses every record with an order ID and an IP, accepted or not. Each order links its IPs to one
    representative IP, so the edge count is linear rather than quadratic in the number of IPs.
    """
    order_ips = log.where(non_empty("orderId") & non_empty("clientIp")).select(
        "orderId", "clientIp"
    )
    min_ip = F.min("clientIp")
    max_ip = F.max("clientIp")
    # Prefer the shorter value: it is repeated on each of the order's edges, and proxy chains can be very long.
    representative_ip = when(length(min_ip) <= length(max_ip), min_ip).otherwise(max_ip)
    orders = materialize(
        order_ips.groupBy("orderId").agg(
            representative_ip.alias("node"),
            (min_ip != max_ip).alias("shared"),
            count("*").alias("uses"),
        )
    )
    edges = salted_join(
        order_ips.distinct(),
        orders.where("shared"),
        "orderId",
        find_hot_keys(orders, "orderId", "uses"),
    )
    members = connected_components(
        edges.select(col("clientIp").alias("a"), col("node").alias("b"))
    )
    # An order's IPs all belong to one component, so counting it at its representative counts it exactly once.
    groups = materialize(
        members.join(orders.groupBy("node").count(), "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            count("*").alias("group_size"),
            F.sum("count").alias("group_orders"),
        )
    )
    return salted_join(
        members, groups, "component", find_hot_keys(groups, "component", "group_size")
    ).select(col("node").alias("clientip"), "group_id", "group_size", "group_orders")


def _client_requests(log: DataFrame) -> DataFrame:
    return accepted_requests(log).where(non_empty("clientIp"))
