"""Top-k rows and exact percentiles per group, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, floor, row_number, sqrt, when

from topupwatch.functions.numbers import div, sum_if
from topupwatch.operators.lookups import broadcast_if_small
from topupwatch.storage import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``position``.

    Spark plans a filter on ``row_number`` as a window group limit: each task keeps only its local top
    ``k`` rows per group before the shuffle, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles of a non-negative integer column, per group of non-null ``keys``.

    Returns the keys, ``cnt``, one column per entry of ``percentiles``, and one per entry of ``counts``
    with the number of rows whose value meets its condition.

    Rows are aggregated into a histogram. Cumulative counts per value band locate each target rank, and
    only the bands containing one are sorted. A value's band is the floor of its square root, so both
    the number of bands and their width stay near the square root of the maximum value.
    """
    counts = counts or {}
    histogram = materialize(df.groupBy(*keys, value_col).count()).withColumn(
        "_band", floor(sqrt(value_col))
    )
    group_window = Window.partitionBy(*keys)
    bands = histogram.groupBy(*keys, "_band").agg(
        F.sum("count").alias("_rows"),
        *[sum_if(condition, "count").alias(name) for name, condition in counts.items()],
    )
    band_offsets = bands.select(
        *keys,
        "_band",
        "_rows",
        (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
            "_below"
        ),
        F.sum("_rows").over(group_window).alias("cnt"),
        *[F.sum(name).over(group_window).alias(name) for name in counts],
    )
    ranks = {
        name: div(col("cnt") * percentile + 99, 100)
        for name, percentile in percentiles.items()
    }
    contains_target_rank = exists(
        array(*ranks.values()),
        lambda rank: (rank - col("_below")).between(1, col("_rows")),
    )
    target_bands = broadcast_if_small(
        band_offsets.where(contains_target_rank).drop("_rows")
    )

    cumulative_count = col("_below") + F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        histogram.join(target_bands, [*keys, "_band"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys, "cnt", *counts)
        .agg(
            *[
                F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )
