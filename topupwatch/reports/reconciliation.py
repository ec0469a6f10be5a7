"""Data quality audits: dropped records, cross-report reconciliation and log profiling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    schema_of_variant,
    sha2,
    shiftrightunsigned,
    substring,
    try_parse_json,
    unhex,
    when,
    xxhash64,
)

from topupwatch.functions.numbers import parse_fee, sum_if
from topupwatch.functions.predicates import NOTIFICATION_SERVICE, is_service, non_empty
from topupwatch.functions.times import day_key
from topupwatch.operators.lookups import broadcast_if_small
from topupwatch.operators.ranking import top_per_group
from topupwatch.operators.records import (
    accepted_records,
    channel_key,
    notifications,
    with_province,
    with_reject_reason,
)
from topupwatch.sources.decoding import decode_log


def report_reconciliation(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Reconcile daily totals across the overview, province and hourly reports.

    The overview excludes service names that differ in case, the province reports exclude unknown
    codes, and the hourly report includes both.
    """
    orders = with_province(notifications(log), provinces, keep_unknown=True)
    is_exact_match = is_service(NOTIFICATION_SERVICE, exact=True)
    has_province = col("province").isNotNull()
    is_success = col("success")
    return orders.groupBy("day").agg(
        count_if(is_exact_match).alias("overview_cnt"),
        count_if(~is_exact_match).alias("other_case_cnt"),
        count_if(has_province).alias("province_cnt"),
        count_if(~has_province).alias("unknown_cnt"),
        sum_if(is_success, "fee").alias("hourly_money"),
        sum_if(is_success & is_exact_match, "fee").alias("overview_money"),
        sum_if(is_success & has_province, "fee").alias("province_money"),
    )


def unknown_province_codes(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return codes missing from the province lookup, with the counts and amounts the province reports drop."""
    unmatched = with_province(
        accepted_records(log), provinces, keep_unknown=True
    ).where(col("province").isNull())
    is_notification = col("is_notification")
    daily_totals = unmatched.groupBy(
        coalesce("provinceCode", lit("")).alias("code"), "day"
    ).agg(
        count_if(~is_notification).alias("requests"),
        count_if(is_notification).alias("notifications"),
        sum_if(is_notification & col("success"), "fee").alias("money"),
    )
    return daily_totals.groupBy("code").agg(
        *[F.sum(name).alias(name) for name in ("requests", "notifications", "money")],
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def unmatched_tries(log: DataFrame) -> DataFrame:
    """Return daily counts and amounts of attempts whose requests and notifications do not reconcile.

    An *unanswered* attempt was forwarded but has no notification: the customer may have paid without being credited.
    An *unrequested* attempt succeeded without being forwarded: the customer may have been credited without paying.
    An attempt's amount is the maximum fee of its successful requests or notifications, respectively.
    """
    is_notification = col("is_notification")
    is_success = col("success")
    attempts = (
        accepted_records(log)
        .groupBy("requestId")
        .agg(
            F.max(when(is_success & ~is_notification, col("fee"))).alias("forwarded"),
            F.max(when(is_success & is_notification, col("fee"))).alias("credited"),
            bool_or(is_notification).alias("answered"),
        )
    )
    is_unanswered = col("forwarded").isNotNull() & ~col("answered")
    is_unrequested = col("credited").isNotNull() & col("forwarded").isNull()
    return attempts.groupBy(day_key("requestId").alias("day")).agg(
        count("*").alias("tries"),
        count_if(is_unanswered).alias("unanswered"),
        sum_if(is_unanswered, "forwarded").alias("unanswered_money"),
        count_if(is_unrequested).alias("unrequested"),
        sum_if(is_unrequested, "credited").alias("unrequested_money"),
    )


def rejection_rates(messages: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return rejection counts and rates by reason for each arrival date and topic.

    A spike in a rate is usually the first sign that a producer has changed its format.
    """
    group_keys = ["arrival_date", "topic"]
    return (
        with_reject_reason(decode_log(messages, "payload"), provinces)
        .withColumn("arrival_date", col("arrived_at").cast("date"))
        .groupBy(*group_keys, "reject_reason")
        .agg(count("*").alias("cnt"))
        .withColumn(
            "share", col("cnt") / F.sum("cnt").over(Window.partitionBy(*group_keys))
        )
        .where(col("reject_reason").isNotNull())
    )


def fee_reconciliation(log: DataFrame) -> DataFrame:
    """Return discounts and overcharges relative to list prices, per day and sales channel."""
    sales = (
        notifications(log).where("success").withColumn("price", parse_fee("shouldfee"))
    )
    charged, price = col("fee"), col("price")
    return sales.groupBy("day", channel_key()).agg(
        count("*").alias("cnt"),
        F.sum(charged).alias("money"),
        count_if(price.isNull()).alias("unpriced"),
        count_if(charged < price).alias("discounted"),
        sum_if(charged < price, price - charged).alias("discount"),
        count_if(charged > price).alias("overcharged"),
        sum_if(charged > price, charged - price).alias("excess"),
    )


def archive_feed_diff(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return payloads whose occurrence counts differ between the log archive and the message stream.

    Payloads must match exactly, and messages captured more than once are deduplicated. Counting shuffles
    only SHA-256 digests; the few mismatches are then joined back to their payloads.
    """
    digest = unhex(sha2("log_text", 256))
    archive_df, stream_df = (
        df.withColumnRenamed(column, "log_text")
        .where(non_empty("log_text"))
        .withColumn("digest", digest)
        for df, column in ((lines, "line_text"), (messages, "payload"))
    )
    mismatches = broadcast_if_small(digest_differences(archive_df, stream_df))
    payloads = archive_df.select("digest", "log_text").unionByName(
        stream_df.select("digest", "log_text")
    )
    mismatch_type = (
        when(col("in_stream") == 0, "not_streamed")
        .when(col("in_files") == 0, "not_archived")
        .otherwise("count_differs")
    )
    return (
        payloads.join(mismatches, "digest")
        .drop("digest")
        .distinct()
        .withColumn("verdict", mismatch_type)
    )


def digest_differences(archive_df: DataFrame, stream_df: DataFrame) -> DataFrame:
    """Return digests whose line count (``in_files``) differs from their distinct message count (``in_stream``)."""
    distinct_messages = stream_df.select(
        "topic", "partition_no", "offset_no", "digest"
    ).distinct()
    combined = archive_df.selectExpr("digest", "true AS filed").unionByName(
        distinct_messages.selectExpr("digest", "false AS filed")
    )
    counts = count_if("filed").alias("in_files"), count_if(~col("filed")).alias(
        "in_stream"
    )
    return combined.groupBy("digest").agg(*counts).where("in_files != in_stream")


def log_schema_profile(messages: DataFrame) -> DataFrame:
    """Profile the payloads' top-level JSON keys and types, with their first and last seen dates."""
    entries = try_parse_json("payload").try_cast("map<string, variant>")
    field_values = messages.select(
        col("arrived_at").cast("date").alias("date"),
        explode(entries).alias("field", "value"),
    )
    # Use only the outermost type so that nested schemas do not inflate the grouping cardinality.
    type_prefix = substring(schema_of_variant("value"), 1, 4).alias("kind")
    json_type = (
        when(col("kind") == "STRI", "string")
        .when(col("kind") == "BOOL", "boolean")
        .when(col("kind") == "OBJE", "object")
        .when(col("kind") == "ARRA", "array")
        .when(col("kind") != "VOID", "number")
        .otherwise("null")
    )
    return (
        field_values.groupBy("field", type_prefix, "date")
        .count()
        .groupBy("field", json_type.alias("json_type"))
        .agg(
            F.sum("count").alias("messages"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def sample_by_province(
    log: DataFrame, provinces: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a stratified audit sample of up to ``size`` notifications per province and outcome.

    ``weight`` is the number of records that each sampled record represents. Sampling selects the lowest
    hashes of ``record_id``, so it depends on the seed but not on row order or partitioning.

    A log-scale histogram of the hashes gives a cutoff for each stratum, so only the few records
    below it are shuffled and sorted.
    """
    strata = ["province", "success"]
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "record_id"), 1)
    population = with_province(notifications(log), provinces).select(
        "record_id",
        *strata,
        sample_hash.alias("draw"),
        floor(log1p(sample_hash)).alias("magnitude"),
    )
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("magnitude")) - col(
        "count"
    )
    weight = greatest(F.sum("count").over(stratum_window) / size, lit(1.0))
    histogram = (
        population.groupBy(*strata, "magnitude")
        .count()
        .withColumns({"lower": preceding_count, "weight": weight})
    )
    candidates = population.join(
        broadcast_if_small(histogram.where(col("lower") < size)), [*strata, "magnitude"]
    )
    return top_per_group(candidates, strata, ["draw", "record_id"], size).select(
        "record_id", *strata, "weight"
    )
