"""A fixed-size 8 MB Bloom filter, used only to prefilter rows before exact joins."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

_BLOOM_FILTER_WORDS = 2**20


def build_bloom_filter(df: DataFrame, column: str) -> Broadcast:
    """Aggregate a column of 64-bit hashes into a Bloom filter and broadcast it."""
    keys = df.select(col(column).alias("key"))
    bits_expr = "bit_or(shiftleft(1L, CAST(key >> 16 & 63 AS int)) | shiftleft(1L, CAST(key >> 22 & 63 AS int)))"
    words = keys.groupBy(
        expr(f"key >> 28 & {_BLOOM_FILTER_WORDS - 1}").alias("place")
    ).agg(expr(bits_expr).alias("bits"))
    nonzero_words = words.toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bloom_filter)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    hashes = hashes.view(np.int64)
    words = bloom_filter[hashes >> 28 & _BLOOM_FILTER_WORDS - 1]
    return (words >> (hashes >> 16 & 63) & words >> (hashes >> 22 & 63) & 1).astype(
        bool
    )
