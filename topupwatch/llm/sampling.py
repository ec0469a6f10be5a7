"""Deterministic samples of bounded size, for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 2**40


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key_col`` hashes, ordered by hash.

    Filtering before the sort keeps the number of shuffled rows close to ``max_rows``, regardless of the
    number of partitions.
    """
    hash_bucket = pmod(xxhash64(key_col), lit(_HASH_BUCKETS))
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(hash_bucket < fraction * _HASH_BUCKETS)
        .orderBy(hash_bucket, key_col)
        .limit(max_rows)
    )
