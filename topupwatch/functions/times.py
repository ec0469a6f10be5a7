"""Helpers for the log's 17-digit timestamps (``yyyyMMddHHmmssSSS``).

All timestamps share one clock and have no time zone. Durations are computed in *clock milliseconds*:
milliseconds since 0001-01-01 00:00:00. These are non-negative integers, so results do not depend on
the session time zone or daylight saving time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    datediff,
    dayofmonth,
    expr,
    lit,
    lpad,
    month,
    rpad,
    substr,
    substring,
    try_subtract,
    year,
)

from topupwatch.functions.numbers import as_column, div

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_FIRST_DAY = "DATE '0001-01-01'"
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3])[0-5]\d[0-5]\d\d{3}"
_TIME_PATTERN = rf"\A(?!0000)(?:\d{{4}}(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229){_TIME_OF_DAY_PATTERN}"


def is_valid_time(col: Column | str) -> Column:
    """Check whether the string is exactly 17 ASCII digits forming a valid Gregorian timestamp."""
    return as_column(col).rlike(_TIME_PATTERN + r"\z")


def starts_with_valid_time(request_id: Column | str) -> Column:
    """Check whether a request ID starts with a valid timestamp."""
    return as_column(request_id).rlike(_TIME_PATTERN)


def start_time(request_id: Column | str) -> Column:
    """Extract the 17-digit start timestamp from a request ID."""
    return substring(request_id, 1, 17)


def request_serial(request_id: Column | str) -> Column:
    """Extract the serial suffix that follows the start timestamp in a request ID."""
    return substr(request_id, lit(18))


def month_key(col: Column | str) -> Column:
    """Extract ``yyyyMM`` from a log timestamp or request ID."""
    return substring(col, 1, 6)


def day_key(col: Column | str) -> Column:
    """Extract ``yyyyMMdd`` from a log timestamp or request ID."""
    return substring(col, 1, 8)


def hour_key(col: Column | str) -> Column:
    """Extract ``yyyyMMddHH`` from a log timestamp or request ID."""
    return substring(col, 1, 10)


def minute_key(col: Column | str) -> Column:
    """Extract ``yyyyMMddHHmm`` from a log timestamp or request ID."""
    return substring(col, 1, 12)


def minute_of_day(col: Column | str) -> Column:
    """Extract ``HHmm`` from a log timestamp or request ID."""
    return substring(col, 9, 4)


def clock_ms(col: Column | str) -> Column:
    """Convert a valid log timestamp to clock milliseconds.

    Invalid input yields null or a meaningless number but never raises, so Spark can safely
    evaluate this expression before the filter that removes invalid rows.
    """
    digits = as_column(col).try_cast("long")
    months = (div(digits, 10**13) - 1) * 12 + div(digits, 10**11) % 100 - 1
    origin_date = expr(_FIRST_DAY)
    days = (
        datediff(add_months(origin_date, months.cast("int")), origin_date)
        + div(digits, 10**9) % 100
        - 1
    )
    hours = div(digits, 10**7) % 100
    minutes = div(digits, 10**5) % 100
    return days * DAY_MS + hours * HOUR_MS + minutes * MINUTE_MS + digits % 10**5


def format_time(milliseconds: Column | str) -> Column:
    """Format clock milliseconds as a 17-digit timestamp. Inverse of :func:`clock_ms`."""
    milliseconds = as_column(milliseconds)
    date = date_add(expr(_FIRST_DAY), div(milliseconds, DAY_MS).cast("int"))
    date_digits = (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast(
        "long"
    )
    hours = div(milliseconds, HOUR_MS) % 24
    minutes = div(milliseconds, MINUTE_MS) % 60
    digits = (
        date_digits * 10**9 + hours * 10**7 + minutes * 10**5 + milliseconds % MINUTE_MS
    )
    return lpad(digits.cast("string"), 17, "0")


def day_number(day: Column | str) -> Column:
    """Convert a day key to the number of days since 0001-01-01. Day 0 is a Monday."""
    return div(clock_ms(rpad(day, 17, "0")), DAY_MS)


def hour_number(hour: Column | str) -> Column:
    """Convert an hour key to the number of hours since 0001-01-01 00:00."""
    return div(clock_ms(rpad(hour, 17, "0")), HOUR_MS)


def format_hour(hours: Column | str) -> Column:
    """Format an hour number as an hour key. Inverse of :func:`hour_number`."""
    return hour_key(format_time(as_column(hours).cast("long") * HOUR_MS))


def elapsed_ms(request_id: Column | str, notify_time: Column | str) -> Column:
    """Return the elapsed milliseconds from request start to notification. The result may be negative."""
    return clock_ms(notify_time) - clock_ms(start_time(request_id))


def elapsed_raw(request_id: Column | str, notify_time: Column | str) -> Column:
    """Subtract the start timestamp from the notification timestamp, treating both as decimal integers.

    The overview's ``rechargeTime`` metric uses this value. It equals elapsed milliseconds only within the
    same minute: 03:00:59.900 to 03:01:00.100 gives 40200, whereas :func:`elapsed_ms` gives 200.
    """
    return try_subtract(
        as_column(notify_time).try_cast("long"), start_time(request_id).try_cast("long")
    )


def timestamp_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 0001-01-01 00:00:00."""
    return call_function(
        "div", as_column(timestamp) - expr(_ORIGIN), expr("INTERVAL 1 MICROSECOND")
    )


def timestamp_ms(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to clock milliseconds, truncating sub-millisecond precision."""
    return div(timestamp_micros(timestamp), 1000)


def to_timestamp(milliseconds: Column | str) -> Column:
    """Convert clock milliseconds to a ``timestamp_ntz``."""
    return expr(_ORIGIN) + expr("INTERVAL 1 MILLISECOND") * as_column(milliseconds)


def duration_ms(duration: timedelta) -> int:
    """Convert a timedelta to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def instant_ms(dt: datetime) -> int:
    """Convert a naive datetime to clock milliseconds."""
    return duration_ms(dt - datetime.min)


def format_instant(dt: datetime) -> str:
    """Format a naive datetime as a 17-digit timestamp."""
    return f"{dt.year:04d}{dt:%m%d%H%M%S}{dt.microsecond // 1000:03d}"
