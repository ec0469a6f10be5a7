"""The live monitor's running counters and the report rows derived from them.

All reports share one schema. A counter is keyed by ``report``, a time ``bucket`` (empty for all-time totals)
and an ``item`` within it: a minute, province or topic partition. The table is partitioned by ``month``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from topupwatch.functions.numbers import parse_fee, format_rate, sum_if, decimal_sum
from topupwatch.functions.predicates import (
    NOTIFICATION_SERVICE,
    interface_ok,
    is_service,
    succeeded,
)
from topupwatch.functions.times import (
    day_key,
    elapsed_raw,
    hour_key,
    minute_key,
    minute_of_day,
    month_key,
)
from topupwatch.operators.records import (
    notifications,
    with_province,
    with_reject_reason,
)
from topupwatch.reports import overview
from topupwatch.reports.quality import leaders
from topupwatch.sinks.base import TableSpec
from topupwatch.sinks.tables import (
    HOURLY_RECHARGE,
    MONITOR_COUNTERS,
    OFFSETS,
    OVERVIEW,
    PROVINCE_FAILURES,
    TOP_PROVINCES,
)
from topupwatch.sources.decoding import decode_log
from topupwatch.sources.messages import topic_partition

# Counts every order by day, including orders that appear in no published table.
ALL_ORDERS = "all_orders"

_SUM_COLUMNS = ("orders", "successes", "money", "raw_time")


def validate_messages(messages: DataFrame, provinces: DataFrame) -> DataFrame:
    """Parse a batch once, extracting order facts and keeping each invalid message in full in ``rejected``.

    A message with an unknown province is rejected but still counted, since only two reports need the province.
    """
    reject_reason = col("reject_reason")
    is_order_col = col("is_order")
    is_order = (
        is_service(NOTIFICATION_SERVICE)
        & interface_ok()
        & (reject_reason.isNull() | (reject_reason == "unknown_province"))
    )
    validated = with_reject_reason(
        decode_log(messages, "payload"), provinces
    ).withColumn("is_order", is_order)
    return validated.select(
        topic_partition(),
        "offset_no",
        *[
            when(is_order_col, column).alias(name)
            for name, column in _order_fact_columns().items()
        ],
        when(reject_reason.isNotNull(), struct(*messages.columns, reject_reason)).alias(
            "rejected"
        ),
    )


def summarize(validated: DataFrame) -> DataFrame:
    """Aggregate validated messages by topic partition, minute, province and ``exact_case``."""
    return validated.groupBy("topic_partition", "minute", "province", "exact_case").agg(
        count("minute").alias("orders"),
        count_if("success").alias("successes"),
        sum_if("success", "fee").alias("money"),
        decimal_sum("raw_time").alias("raw_time"),
        (F.max("offset_no") + 1).alias("until_offset"),
    )


def get_month_partitions(df: DataFrame) -> list[str]:
    """Return the counter partitions ``df`` affects: the all-time partition and each month in its ``minute`` column."""
    return [
        "",
        *(
            month
            for (month,) in df.select(month_key("minute")).dropna().distinct().collect()
        ),
    ]


def increment_counters(
    counters: DataFrame, summary: DataFrame, token: str
) -> DataFrame:
    """Add ``summary`` to the counters and return only the updated ones, with ``written_by`` set to ``token``."""
    combined = counters.drop("written_by").unionByName(
        _build_counter_increments(summary, token), allowMissingColumns=True
    )
    return _aggregate_counters(combined).where(col("written_by").isNotNull())


def build_counters_from_history(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Build counters for the days in a decoded log, as if the monitor had read only that log."""
    fact_columns = [
        column.alias(name) for name, column in _order_fact_columns().items()
    ]
    null_offset_columns = {
        "topic_partition": lit(None).cast("string"),
        "offset_no": lit(None).cast("long"),
    }
    summary = summarize(
        with_province(notifications(log), provinces, True)
        .select(*fact_columns)
        .withColumns(null_offset_columns)
    )
    return _aggregate_counters(
        _build_counter_increments(summary, "backfill").where(col("bucket") != "")
    )


def build_counters_from_published(
    hashes: DataFrame,
    failures: DataFrame,
    hourly_totals: DataFrame,
    leaderboard: DataFrame,
) -> DataFrame:
    """Build initial counters from published totals, treating nulls as 0.

    The leaderboard stores only rounded rates, so its provinces' earlier success counts are estimates.
    """
    fields = overview.typed_hash_fields(hashes)
    field = col("field")
    is_minute = field.rlike(r"\A\d{4}\z")
    overview_counters = fields.groupBy(
        col("day").alias("bucket"), when(is_minute, field).otherwise("").alias("item")
    ).agg(
        sum_if(is_minute | (field == overview.ORDERS_FIELD), "total")
        .cast("long")
        .alias("orders"),
        sum_if(field == overview.SUCCESSES_FIELD, "total")
        .cast("long")
        .alias("successes"),
        F.sum("money").alias("money"),
        sum_if(field == overview.RAW_TIME_FIELD, "total").alias("raw_time"),
    )
    estimated_successes = (
        "CAST(round(cnt * try_cast(successRate AS double)) AS bigint) AS successes"
    )
    counters_by_report = {
        OVERVIEW: overview_counters,
        PROVINCE_FAILURES: failures.selectExpr(
            "hour AS bucket", "province AS item", "cnt AS orders"
        ),
        HOURLY_RECHARGE: hourly_totals.selectExpr(
            "hour AS bucket", "'' AS item", "cnt AS orders", "cnt AS successes", "money"
        ),
        TOP_PROVINCES: leaderboard.selectExpr(
            "'' AS bucket", "province AS item", "cnt AS orders", estimated_successes
        ),
    }
    labelled = [
        df.withColumn("report", lit(spec.name))
        for spec, df in counters_by_report.items()
    ]
    initial_counters = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
    null_columns = {"until_offset": lit(None), "written_by": lit(None)}
    return initial_counters.fillna(0, list(_SUM_COLUMNS)).withColumns(
        {"month": month_key("bucket"), **null_columns}
    )


def filter_report_counters(counters: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the counters for one published table."""
    return counters.where(col("report") == spec.name)


def build_overview_fields(counters: DataFrame) -> DataFrame:
    """Build the fields of the daily overview hashes."""
    column_mapping = {
        "bucket": "day",
        "item": "minute",
        "orders": overview.ORDERS_FIELD,
        "successes": overview.SUCCESSES_FIELD,
        "money": overview.MONEY_FIELD,
        "raw_time": overview.RAW_TIME_FIELD,
    }
    return overview.to_hash_fields(
        filter_report_counters(counters, OVERVIEW).withColumnsRenamed(column_mapping)
    )


def build_province_failures(counters: DataFrame) -> DataFrame:
    """Return failure counts per hour and province."""
    failure_counters = filter_report_counters(counters, PROVINCE_FAILURES)
    return failure_counters.selectExpr(
        "bucket AS hour", "item AS province", "orders - successes AS cnt"
    )


def hourly_recharge(counters: DataFrame) -> DataFrame:
    """Return the success count and revenue per hour."""
    return filter_report_counters(counters, HOURLY_RECHARGE).selectExpr(
        "bucket AS hour", "successes AS cnt", "money"
    )


def top_provinces(counters: DataFrame) -> DataFrame:
    """Build the leaderboard. ``counters`` must include all provinces, not just the updated ones."""
    totals = filter_report_counters(counters, TOP_PROVINCES).withColumn(
        "successRate", format_rate("successes", "orders")
    )
    return leaders(
        totals.selectExpr("item AS province", "successRate", "orders AS cnt")
    )


def get_next_offsets(counters: DataFrame) -> DataFrame:
    """Return the ``until_offset`` for each ``topic_partition``."""
    return filter_report_counters(counters, OFFSETS).selectExpr(
        "item AS topic_partition", "until_offset"
    )


def _order_fact_columns() -> dict[str, Column]:
    return {
        "minute": minute_key("requestId"),
        "province": col("province"),
        "exact_case": is_service(NOTIFICATION_SERVICE, exact=True),
        "success": succeeded(),
        "fee": parse_fee("chargefee"),
        "raw_time": elapsed_raw("requestId", "receiveNotifyTime"),
    }


def _aggregate_counters(counters: DataFrame) -> DataFrame:
    max_aggs = [F.max(name).alias(name) for name in ("until_offset", "written_by")]
    return counters.groupBy(*MONITOR_COUNTERS.keys).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS], *max_aggs
    )


def _build_counter_increments(summary: DataFrame, token: str) -> DataFrame:
    """Explode each summary row into one row per counter it increments."""

    def counter_struct(
        report: str, bucket: Column, item: Column, condition: Column
    ) -> Column:
        key_columns = (
            lit(report).alias("report"),
            bucket.alias("bucket"),
            item.alias("item"),
        )
        return struct(*key_columns, condition.alias("applies"))

    rollup_key = lit("")
    province = col("province")
    exact_case = col("exact_case")
    orders = col("orders")
    successes = col("successes")
    counters = array(
        counter_struct(OVERVIEW.name, day_key("minute"), rollup_key, exact_case),
        counter_struct(
            OVERVIEW.name, day_key("minute"), minute_of_day("minute"), exact_case
        ),
        counter_struct(
            PROVINCE_FAILURES.name,
            hour_key("minute"),
            province,
            province.isNotNull() & (orders > successes),
        ),
        counter_struct(TOP_PROVINCES.name, rollup_key, province, province.isNotNull()),
        counter_struct(
            HOURLY_RECHARGE.name, hour_key("minute"), rollup_key, successes > 0
        ),
        counter_struct(ALL_ORDERS, day_key("minute"), rollup_key, orders > 0),
        counter_struct(OFFSETS.name, rollup_key, col("topic_partition"), lit(True)),
    )
    increments = (
        summary.select(inline(counters), *_SUM_COLUMNS, "until_offset")
        .where("applies")
        .drop("applies")
    )
    return increments.withColumns(
        {"month": month_key("bucket"), "written_by": lit(token)}
    )
