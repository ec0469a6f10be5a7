"""Tables for downstream tools: typed log lines, a record-level fact table and a drill-down cube."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    when,
)

from topupwatch.functions.numbers import parse_fee, sum_if, parse_int
from topupwatch.functions.predicates import non_empty
from topupwatch.functions.times import day_key, minute_of_day, starts_with_valid_time
from topupwatch.operators.records import (
    accepted_records,
    channel_key,
    notifications,
    with_outcome,
    with_province,
)
from topupwatch.sources.decoding import CORE_FIELDS, EXTRA_FIELDS, decode_log

ALL_VALUES = "*"


def typed_fields() -> dict[str, Column]:
    """Map each decoded log field to a column, parsing amounts and counts as numbers (null if invalid)."""
    numeric_fields = {
        "chargefee": parse_fee("chargefee"),
        "shouldfee": parse_fee("shouldfee"),
        "prodCnt": parse_int("prodCnt"),
    }
    return {name: col(name) for name in (*CORE_FIELDS, *EXTRA_FIELDS)} | numeric_fields


def typed_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines into typed columns. No rows are dropped; an invalid value nulls only its own field."""
    day = when(starts_with_valid_time("requestId"), day_key("requestId"))
    fields = [column.alias(name) for name, column in typed_fields().items()]
    return decode_log(lines, "line_text", EXTRA_FIELDS).select(
        "line_id", "malformed", day.alias("day"), *fields
    )


def enrich_records(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Enrich each accepted record with its service, province, time keys, outcome, fee and processing time.

    Records with an unknown province code are kept with a null province.
    """
    records = with_outcome(
        with_province(accepted_records(log), provinces, keep_unknown=True)
    )
    return records.select(
        "record_id",
        when(col("is_notification"), "notify").otherwise("send").alias("service"),
        "province",
        "day",
        "hour",
        "minute",
        minute_of_day("requestId").alias("minute_of_day"),
        "success",
        "failure",
        "fee",
        "elapsed_raw",
        "elapsed_ms",
    )


def recharge_cube(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Cube records, distinct orders, successes, revenue and mean processing time by day, province and channel.

    A rolled-up dimension shows ``*`` and sets its bit in ``level``: day 4, province 2, channel 1.

    A naive distinct count would shuffle every order eight times. Nearly all orders fall in a single
    cell, so their counts are additive; only multi-cell orders carry their ID into the cube.
    """
    dimensions = ["day", "province", "channel"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("cnt", "successes", "money", "elapsed")
    ]
    order_id = col("orderId")
    order_cells = (
        with_province(notifications(log), provinces)
        .groupBy(
            "day",
            "province",
            channel_key(),
            when(non_empty(order_id), order_id).alias("orderId"),
        )
        .agg(
            count("*").alias("cnt"),
            count_if("success").alias("successes"),
            sum_if("success", "fee").alias("money"),
            F.sum(col("elapsed_ms").cast("double")).alias("elapsed"),
        )
        .withColumn("spread", count("*").over(Window.partitionBy(order_id)) > 1)
    )
    cells = order_cells.groupBy(
        *dimensions, when(col("spread"), order_id).alias("spread_order")
    ).agg(
        *sum_exprs, count_if(order_id.isNotNull() & ~col("spread")).alias("own_orders")
    )
    cube = cells.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        *sum_exprs,
        (F.sum("own_orders") + count_distinct("spread_order")).alias("orders"),
    )
    mean_elapsed = (col("elapsed") / col("cnt")).alias("mean_elapsed_ms")
    return cube.fillna(ALL_VALUES, dimensions).select(
        "level", *dimensions, "cnt", "orders", "successes", "money", mean_elapsed
    )
