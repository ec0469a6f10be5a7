"""Segment client IP addresses by request count, active days, failure rate and mean fee."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from topupwatch.functions.predicates import non_empty
from topupwatch.operators.records import accepted_requests
from topupwatch.storage import materialize

_DIMENSIONS = 4
_CELLS_PER_STDDEV = 12
_CELLS_PER_TASK = 100_000
_MAX_INITIALISATIONS = 5
_EARLY_STOP_VARIANCE_RATIO = 0.35


def client_profiles(log: DataFrame) -> DataFrame:
    """Return the request count, active days, failure rate and mean successful fee per client IP."""
    return (
        accepted_requests(log)
        .where(non_empty("clientIp"))
        .groupBy(col("clientIp").alias("clientip"))
        .agg(
            count("*").alias("requests"),
            count_distinct("day").alias("active_days"),
            (count_if(~col("success")) / count("*")).alias("failure_share"),
            coalesce(avg(when(col("success"), col("fee"))), lit(0.0)).alias("mean_fee"),
        )
    )


def client_segments(log: DataFrame, k: int = 5) -> DataFrame:
    """Return :func:`client_profiles` with a k-means ``segment``, numbered from least to most active.

    Standardised profiles are binned into a fine grid, and k-means runs on the cells weighted by client
    count. An iteration therefore costs about the same for a billion addresses as for a million.
    """
    profiles = materialize(client_profiles(log))
    features = _standardise(
        profiles,
        log1p("requests"),
        log1p("active_days"),
        col("failure_share"),
        log1p(greatest("mean_fee", lit(0.0))),
    )
    features_df = profiles.withColumn("point", features)
    centroids = _fit_centroids(features_df, k)
    distances = [
        struct(
            sum((col("point")[axis] - x) ** 2 for axis, x in enumerate(centroid)),
            lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids)
    ]
    segment = array_min(array(*distances))["number"] if centroids else lit(0)
    return features_df.withColumn("segment", segment).drop("point")


def _standardise(df: DataFrame, *features: Column) -> Column:
    moments = df.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    return array(
        *[
            (feature - mean) / stddev if (stddev or 0) > 1e-12 else lit(0.0)
            for feature, (mean, stddev) in zip(features, moments)
        ]
    )


def _fit_centroids(features_df: DataFrame, k: int) -> list[list[float]]:
    """Return the best centroids from several initialisations, stopping early if unexplained variance is low."""
    features = [col("point")[axis] for axis in range(_DIMENSIONS)]
    cell_keys = [floor(x * _CELLS_PER_STDDEV + 0.5) for x in features]
    mean = array(*[F.round(avg(x), 4) for x in features]).alias("point")
    cells = materialize(
        features_df.groupBy(*cell_keys)
        .agg(mean, count("*").alias("count"))
        .select("point", "count")
    )
    num_cells, sum_squares = cells.agg(
        count("*"), F.sum(col("count") * sum(x * x for x in features))
    ).first()
    if num_cells <= k:
        return sorted(row["point"] for row in cells.take(k))
    # MLlib samples initial centroids by row position, so fix the partitioning and order for reproducibility.
    sorted_cells = cells.repartition(
        num_cells // _CELLS_PER_TASK + 1, "point"
    ).sortWithinPartitions("point")
    train_df = sorted_cells.select(
        array_to_vector(col("point")).alias("features"), "count"
    )
    fits = []
    for seed in range(_MAX_INITIALISATIONS):
        model = KMeans(
            k=k, seed=seed, weightCol="count", initSteps=k, maxIter=60, tol=0.002
        ).fit(train_df)
        fits.append(
            (
                model.summary.trainingCost,
                sorted(centroid.tolist() for centroid in model.clusterCenters()),
            )
        )
        if fits[-1][0] <= _EARLY_STOP_VARIANCE_RATIO * sum_squares:
            break
    return min(fits)[1]
