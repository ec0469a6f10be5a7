"""Filter and enrich a decoded log to get the accepted records used by batch and streaming reports.

Accepted records keep their original fields and gain the columns below. Spark prunes unused ones.

=================================  ==========================================================
``is_notification``, ``success``   record type and business outcome
``fee``                            charged amount; null for failures without a valid amount
``day``, ``hour``, ``minute``      keys derived from request start time, not arrival time
``start``, ``start_ms``            start time as 17 digits and as clock milliseconds
``notify_ms``                      notification time as clock milliseconds; null for requests
``elapsed_ms``, ``elapsed_raw``    actual and raw decimal processing time; null for requests
=================================  ==========================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from topupwatch.functions import numbers, predicates, times
from topupwatch.functions.reuse import built_once
from topupwatch.operators.lookups import materialize_lookup


def notifications(log: DataFrame, exact_case: bool = False) -> DataFrame:
    """Return accepted notifications. Only the business overview matches the service name case-sensitively."""
    return log.where(predicates.is_accepted_notification(exact_case)).withColumns(
        _derived_columns(predicates.NOTIFICATION_SERVICE)
    )


def accepted_requests(log: DataFrame) -> DataFrame:
    """Return accepted requests."""
    return log.where(predicates.is_accepted_request()).withColumns(
        _derived_columns(predicates.REQUEST_SERVICE)
    )


def accepted_records(log: DataFrame) -> DataFrame:
    """Return accepted requests and notifications."""
    return log.where(predicates.is_accepted()).withColumns(_derived_columns(None))


def with_province(
    records: DataFrame, provinces: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add ``province``. Records with unknown codes are dropped, or get a null name if ``keep_unknown`` is set."""
    return records.join(
        materialize_lookup(provinces),
        "provinceCode",
        "left" if keep_unknown else "inner",
    )


def with_outcome(log: DataFrame) -> DataFrame:
    """Set ``success`` and ``failure`` to 0/1 flags that can be summed."""
    return log.withColumns(
        {
            "success": predicates.succeeded().cast("int"),
            "failure": predicates.failed().cast("int"),
        }
    )


def with_reject_reason(log: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province`` and ``reject_reason`` to every log row. The reason is null unless the row is rejected."""
    return with_province(log, provinces, keep_unknown=True).withColumn(
        "reject_reason", predicates.reject_reason()
    )


def channel_key() -> Column:
    """Return the sales channel grouping key, replacing null with an empty string."""
    return coalesce("channelCode", lit("")).alias("channel")


def system_key() -> Column:
    """Return the handling system grouping key, replacing null with an empty string."""
    return coalesce("sysId", lit("")).alias("system")


@built_once
def _derived_columns(service: str | None) -> dict[str, Column]:
    """Build the derived column expressions for ``service``, or for both services if it is None."""
    is_notification = predicates.is_service(predicates.NOTIFICATION_SERVICE)
    if service is not None:
        is_notification = lit(service == predicates.NOTIFICATION_SERVICE)
    start_time = times.start_time("requestId")
    notify_time = when(is_notification, col("receiveNotifyTime"))
    start_ms = times.clock_ms(start_time)
    notify_ms = times.clock_ms(notify_time)
    return {
        "is_notification": is_notification,
        "success": predicates.succeeded(),
        "fee": numbers.parse_fee("chargefee"),
        "day": times.day_key("requestId"),
        "hour": times.hour_key("requestId"),
        "minute": times.minute_key("requestId"),
        "start": start_time,
        "start_ms": start_ms,
        "notify_ms": notify_ms,
        "elapsed_ms": notify_ms - start_ms,
        "elapsed_raw": times.elapsed_raw("requestId", notify_time),
    }
