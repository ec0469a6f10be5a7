"""Candidate generation for a Jaccard similarity join using the Chosen Path algorithm.

Sets are represented by their MinHash values, called *tokens*. Each *repetition* starts with all sets in
one bucket and splits it recursively: the bucket's path selects a few token positions at random, and sets
with the same tokens at those positions share a child bucket. Small buckets are compared by brute force,
as are buckets with high mean similarity, since splitting would not shrink them. The number of
repetitions is chosen to reach the target recall
(Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", ICDE 2018).

Each recursion level is a single aggregation over all repetitions, on rows holding only a path and an id.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from topupwatch.llm.arrays import counts_to_offsets, concat_ranges, slices, unpack_rows
from topupwatch.llm.shingle_sets import SKETCH_SIZE
from topupwatch.operators.components import label_local_components
from topupwatch.operators.skew import find_hot_keys, salted_join
from topupwatch.storage import stored

LEVELS = 4

_BRANCHES = 2
_DENSITY_BITS = 64
_PAIRS_PER_BATCH = 2**15


def find_candidate_links(
    sets: DataFrame, threshold: float, recall: float, bucket_limit: int, work_dir: str
) -> DataFrame:
    """Return candidates among ``sets`` (``id``, ``sketch``) as star graphs, with edges from leaf ``a`` to centre ``b``.

    Two similar sets share a star with probability ``recall``, so pairs need not be enumerated.
    Oversized buckets are never dropped: a bucket still above ``bucket_limit`` at the last level becomes
    a single star.
    """
    sets = sets.select("id", "sketch")
    num_tokens = _tokens_per_split(threshold)
    # Split the false-negative budget evenly between bucketing and sketch comparison.
    miss_rate = (1 - recall) / 2
    compare = partial(_compare_sketches, _min_agreement(threshold, miss_rate))
    members = _split_buckets(
        sets.withColumn("path", lit(0)),
        required_repetitions(threshold, miss_rate),
        num_tokens,
    )
    small_buckets, star_buckets = [], []
    for level in range(1, LEVELS + 1):
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("id").alias("first")
        )
        buckets = stored(buckets.where("size > 1"), work_dir)
        hot_keys = find_hot_keys(buckets, "path", "size")
        members = stored(salted_join(members, buckets, "path", hot_keys), work_dir)
        small_buckets.append(members.where(col("size") <= bucket_limit))
        large_buckets = members.where(col("size") > bucket_limit)
        if level == LEVELS or large_buckets.isEmpty():
            star_buckets.append(large_buckets)
            break
        similarities = stored(
            _estimate_bucket_similarity(large_buckets.join(sets, "id")), work_dir
        )
        is_dense = col("similarity") >= 0.75 * threshold
        if similarities.where(~is_dense).isEmpty():
            star_buckets.append(large_buckets)
            break
        star_buckets.append(
            salted_join(
                large_buckets,
                similarities.where(is_dense).select("path"),
                "path",
                hot_keys,
            )
        )
        sparse_buckets = salted_join(
            large_buckets,
            similarities.where(~is_dense).select("path"),
            "path",
            hot_keys,
        )
        members = _split_buckets(sparse_buckets.join(sets, "id"), _BRANCHES, num_tokens)

    leaf_buckets = reduce(DataFrame.unionByName, small_buckets).join(sets, "id")
    leaf_buckets = leaf_buckets.groupBy("path").agg(
        collect_list(struct("id", "sketch")).alias("members")
    )
    star_edges = reduce(DataFrame.unionByName, star_buckets).selectExpr(
        "id AS a", "first AS b"
    )
    return (
        leaf_buckets.select("members")
        .mapInArrow(compare, "a bigint, b bigint")
        .unionByName(star_edges)
        .distinct()
    )


def required_repetitions(threshold: float, miss_rate: float) -> int:
    """Return the repetitions needed to miss a pair at the threshold with probability at most ``miss_rate``.

    A pair is missed if it shares no bucket. Assumes the worst case, where buckets are split to the last level.
    """
    collision_probs = (np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE) ** _tokens_per_split(
        threshold
    )
    survival_probs = np.ones_like(collision_probs)
    for _ in range(LEVELS - 1):
        survival_probs = 1 - (1 - collision_probs * survival_probs) ** _BRANCHES
    agreement_probs = _agreement_probabilities(threshold)
    repetitions = 1
    while (
        agreement_probs @ (1 - collision_probs * survival_probs) ** repetitions
        > miss_rate
    ):
        repetitions += 1
    return repetitions


def _tokens_per_split(threshold: float) -> int:
    """Return the number of tokens per split at which a similar pair collides in one branch on average."""
    return max(
        1, min(8, math.floor(math.log(_BRANCHES) / -math.log(min(threshold, 0.99))))
    )


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial probabilities that two sketches match in 0, 1, 2, ... positions."""
    match_counts = np.arange(SKETCH_SIZE + 1)
    coefficients = np.array(
        [float(math.comb(SKETCH_SIZE, count)) for count in match_counts]
    )
    return (
        coefficients * similarity**match_counts * (1 - similarity) ** match_counts[::-1]
    )


def _min_agreement(threshold: float, miss_rate: float) -> int:
    return int(
        np.searchsorted(np.cumsum(_agreement_probabilities(threshold)), miss_rate)
    )


def _split_buckets(members: DataFrame, num_branches: int, num_tokens: int) -> DataFrame:
    """Assign each member to one child bucket per branch by hashing the tokens sampled for that branch."""

    def sample_token(index: int) -> Column:
        position = pmod(xxhash64("path", "branch", lit(index)), lit(SKETCH_SIZE)).cast(
            "int"
        )
        return substring("sketch", 2 * position + 1, 2)

    branched = members.withColumn(
        "branch", explode(sequence(lit(1), lit(num_branches)))
    )
    return branched.select(
        "id",
        xxhash64("path", "branch", *map(sample_token, range(num_tokens))).alias("path"),
    )


def _estimate_bucket_similarity(members: DataFrame) -> DataFrame:
    """Estimate the mean similarity within each bucket from one bit per token, without enumerating pairs.

    With bits encoded as +1 or -1, the expected product of two sets' bits equals their similarity.
    """
    bit_means = [
        f"avg(2 * (crc32(substring(sketch, {2 * n + 1}, 2)) & 1) - 1)"
        for n in range(_DENSITY_BITS)
    ]
    mean_square = f"aggregate(array({', '.join(bit_means)}), 0D, (total, bit) -> total + bit * bit) / {_DENSITY_BITS}"
    return members.groupBy("path").agg(expr(mean_square).alias("similarity"))


def _compare_sketches(
    least_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        members = batch["members"].flatten()
        sketches = unpack_rows(members.field("sketch"), np.uint16, SKETCH_SIZE)
        ids, vertices = np.unique(members.field("id").to_numpy(), return_inverse=True)
        positions = np.arange(len(members))
        pair_counts = np.repeat(counts_to_offsets(sizes)[1:], sizes) - positions - 1
        roots = np.arange(len(ids))
        for chunk in slices(pair_counts, _PAIRS_PER_BATCH):
            left = np.repeat(positions[chunk], pair_counts[chunk])
            right = concat_ranges(positions[chunk] + 1, pair_counts[chunk])
            is_disconnected = roots[vertices[left]] != roots[vertices[right]]
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_similar = (
                np.count_nonzero(sketches[left] == sketches[right], axis=1)
                >= least_agreement
            )
            roots = label_local_components(
                len(ids),
                roots[vertices[left[is_similar]]],
                roots[vertices[right[is_similar]]],
            )[roots]
        yield pa.record_batch({"a": ids, "b": ids[roots]}).filter(ids != ids[roots])
