"""Sweep-line operations on time intervals and events.

Each key's events are processed in time slices, and only one row per slice is shuffled by key alone.
This spreads a hot key over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from topupwatch.functions.numbers import div
from topupwatch.functions.times import DAY_MS, MINUTE_MS

_SLICE_MS = 10 * MINUTE_MS
# Longer slices duplicate fewer events, but put more of a hot key's events into one task.
_WINDOWS_PER_SLICE = 3


def daily_peak_overlap(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute the peak number of concurrent intervals per key and day, measured at interval starts.

    Intervals are half-open, ``[start_col, end_col)``, in clock milliseconds.
    Returns the key, ``peak`` and ``peak_ms``, the earliest start at which the peak is reached.
    """
    events = _sweep_events_by_slice(intervals, key, start_col, end_col).withColumn(
        "opens", col("change") > 0
    )
    # The range frame includes all events in the same millisecond, so the order of ties does not matter.
    running_total = F.sum("change").over(Window.partitionBy(key, "slice").orderBy("at"))
    slices = (
        events.withColumn("level", running_total)
        .groupBy(key, "slice")
        .agg(
            F.sum("change").alias("change"),
            F.max(when(col("opens"), _peak_sort_key("level", "at"))).alias("best"),
        )
    )
    open_at_slice_start = F.sum("change").over(
        Window.partitionBy(key).orderBy("slice")
    ) - col("change")
    return (
        slices.withColumn("level", open_at_slice_start + col("best.level"))
        .where(col("level").isNotNull())
        .groupBy(key, div("slice", DAY_MS // _SLICE_MS))
        .agg(F.max(struct("level", "best.earliness")).alias("best"))
        .select(key, *_unpack_peak("best"))
    )


def peak_in_trailing_window(
    events: DataFrame,
    key: str,
    time_col: str,
    weight_col: str,
    window_ms: int,
    min_peak: int = 0,
) -> DataFrame:
    """Compute each key's peak total weight in a trailing ``window_ms`` window ending at one of its events.

    The window includes its end, and events may share a millisecond. Returns the keys whose ``peak`` is at
    least ``min_peak``, with ``peak_ms`` (the earliest event that reaches it) and ``total``, the weight
    of all their events.

    A slice spans several windows, and only the events in its last window are replicated to the next slice.
    Each window sum is the difference of two running sums; a sliding frame would recompute it for every row.
    """
    slice_ms = _WINDOWS_PER_SLICE * window_ms
    event_slice = div("at", slice_ms)
    slice_id = explode(sequence(event_slice, div(col("at") + window_ms - 1, slice_ms)))
    sliced_df = events.select(
        key, col(time_col).alias("at"), col(weight_col).alias("weight")
    ).withColumn("slice", slice_id)
    running_window = Window.partitionBy(key, "slice").orderBy("at")
    expired_window = running_window.rangeBetween(Window.unboundedPreceding, -window_ms)
    window_sum = F.sum("weight").over(running_window) - coalesce(
        F.sum("weight").over(expired_window), lit(0)
    )
    candidate = when(col("level") >= min_peak, _peak_sort_key("level", "at"))
    slices = (
        _repartition_by_keys(sliced_df, key, "slice")
        .withColumn("level", window_sum)
        .where((col("slice") == event_slice) & (col("weight") > 0))
        .groupBy(key, "slice")
        .agg(F.max(candidate).alias("best"), F.sum("weight").alias("total"))
    )
    return (
        _repartition_by_keys(slices, key)
        .groupBy(key)
        .agg(F.max("best").alias("best"), F.sum("total").alias("total"))
        .where(col("best").isNotNull())
        .select(key, *_unpack_peak("best"), "total")
    )


def with_island(
    spans: DataFrame, key: str, first: str, last: str, max_gap: int
) -> DataFrame:
    """Assign the same ``island`` ID to spans of a key that are at most ``max_gap`` apart (gaps and islands).

    Each key's spans are sorted in a single task, so pass per-period aggregates rather than raw records.
    """
    window = Window.partitionBy(key).orderBy(first, last)
    max_previous_end = F.max(last).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = coalesce(col(first) - max_previous_end > max_gap, lit(True))
    return spans.withColumn("island", is_island_start).withColumn(
        "island", count_if("island").over(window)
    )


def _sweep_events_by_slice(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Emit a ``change`` of +1 at each interval start and -1 at each end, partitioned by key and ``slice``.

    An interval within one slice is shuffled as its start and ``length``; its end event is rebuilt afterwards.
    """
    length = when(
        div(start_col, _SLICE_MS) == div(end_col, _SLICE_MS),
        col(end_col) - col(start_col),
    )
    endpoints = array(_sweep_event(col(start_col), 1), _sweep_event(col(end_col), -1))
    events = intervals.select(key, length.alias("length"), inline(endpoints)).where(
        "change > 0 OR length IS NULL"
    )
    event_slice = div("at", _SLICE_MS)
    end_event = when(
        col("length").isNotNull(), _sweep_event(col("at") + col("length"), -1)
    )
    return (
        _repartition_by_keys(events, key, event_slice)
        .withColumn("slice", event_slice)
        .select(key, "slice", inline(array(struct("at", "change"), end_event)))
        .where(col("change").isNotNull())
    )


def _repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` using the session's full shuffle partition count.

    Adaptive execution would coalesce partitions by byte size, giving a task too many narrow rows to sort.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _sweep_event(time_ms: Column, delta: int) -> Column:
    return struct(time_ms.alias("at"), lit(delta).alias("change"))


def _peak_sort_key(level_col: str, time_col: str) -> Column:
    """Build a sort key whose maximum is the highest level, with ties broken by earliest time."""
    return struct(col(level_col).alias("level"), (-col(time_col)).alias("earliness"))


def _unpack_peak(peak_col: str) -> list[Column]:
    return [
        col(f"{peak_col}.level").alias("peak"),
        (-col(f"{peak_col}.earliness")).alias("peak_ms"),
    ]
