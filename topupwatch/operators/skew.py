"""Salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from topupwatch.operators.lookups import materialize_lookup

MIN_HOT_ROWS = 100


def find_hot_keys(
    key_counts: DataFrame, key_col: str, count_col: str, min_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Return the keys that would overload a task, with the number of salt buckets for each.

    ``key_counts`` has one row per key and should be cheap to read. A hot key has more than half the
    average row count per task, so the result has fewer than two rows per shuffle partition.
    """
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = max(
        min_rows,
        (key_counts.agg(F.sum(count_col)).first()[0] or 0) / (2 * num_partitions),
    )
    hot_keys = key_counts.where(col(count_col) > rows_per_bucket)
    return materialize_lookup(
        hot_keys.select(
            col(key_col).alias("_hot"),
            ceil(col(count_col) / rows_per_bucket).cast("int").alias("_salts"),
        )
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df``, whose rows should be distinct, to ``lookup`` with salting.

    Rows with a key from :func:`find_hot_keys` are distributed across salt buckets, and matching lookup
    rows are replicated to each bucket. The choice of hot keys affects only performance, not the result.
    """
    salted_df, replicated_df = _salt_and_replicate(
        df, lookup, join_key, hot_keys, "_salt"
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def grid_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner-join two DataFrames of distinct rows, handling skew on either or both sides.

    Each hot key gets a grid of salt buckets. Left records are replicated to one grid column and right records
    to one grid row, so each pair matches exactly once. Both inputs are counted first and should be cheap to read.
    """
    left_hot_keys, right_hot_keys = (
        find_hot_keys(df.groupBy(join_key).count(), join_key, "count")
        for df in (left, right)
    )
    left, right = _salt_and_replicate(left, right, join_key, left_hot_keys, "_across")
    right, left = _salt_and_replicate(right, left, join_key, right_hot_keys, "_down")
    return left.join(right, [join_key, "_across", "_down"]).drop("_across", "_down")


def _salt_and_replicate(
    df: DataFrame,
    other_df: DataFrame,
    join_key: str,
    hot_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of ``df`` and replicate each row of ``other_df`` for every salt of its key."""

    def with_salt(input_df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, col(join_key) == col("_hot"), "left")
            .withColumn(salt_col, salt_expr)
            .drop("_hot", "_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    salted_df = with_salt(df, pmod(xxhash64(*df.columns), num_salts).cast("int"))
    return salted_df, with_salt(other_df, explode(sequence(lit(0), num_salts - 1)))
