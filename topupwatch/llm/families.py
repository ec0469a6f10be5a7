"""Down-weighting and deduplication to stop duplicate texts from biasing model training.

A *family* is a group of texts whose shingles have the same two MinHash values. Exact duplicates always
share a family, and near-duplicates usually do. Without weighting, a large family would skew word frequencies.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topupwatch.llm.arrays import mix64, find_runs
from topupwatch.llm.words import Words, make_text_udf
from topupwatch.storage import stored, temporary_folder

_SHINGLE_WORDS = 5
# Multiples of a power of two add up exactly, so sums of weights do not depend on row order.
_WEIGHT_STEP = 2.0**-20


@dataclass(frozen=True)
class FamilyWeights:
    """Sorted hashes of the large ``families``, their per-member ``weights``, and the ``total`` weight of all rows."""

    families: np.ndarray
    weights: np.ndarray
    total: float

    def of(self, terms: Words) -> np.ndarray:
        """Return the weight of each text. Texts outside the large families have weight 1."""
        hashes = _family_hashes(terms)
        indices = self.families.searchsorted(hashes)
        in_large_family = self.families.searchsorted(hashes, "right") > indices
        weights = np.ones(len(hashes))
        weights[in_large_family] = self.weights[indices[in_large_family]]
        return weights


def compute_family_weights(
    docs: DataFrame, max_fraction: float = 1e-5
) -> FamilyWeights:
    """Compute weights that cap each family at one document or ``max_fraction`` of all rows, whichever is larger.

    Fewer than ``1 / max_fraction`` families can exceed the cap, so their weights can be sent to the executors
    without shuffling the texts. Null and empty texts form one family. Empty input has a total weight of zero.
    """
    with temporary_folder(docs.sparkSession) as work_dir:
        family_sizes = stored(
            docs.select(_family_column()).groupBy("family").count(), work_dir
        )
        num_rows = family_sizes.agg(F.sum("count")).first()[0] or 0
        max_family_weight = max(1.0, num_rows * max_fraction)
        large_families = (
            family_sizes.where(col("count") > max_family_weight)
            .toArrow()
            .sort_by("family")
        )
    member_counts = large_families["count"].to_numpy()
    weights = np.ceil(max_family_weight / member_counts / _WEIGHT_STEP) * _WEIGHT_STEP
    return FamilyWeights(
        large_families["family"].to_numpy(),
        weights,
        float(num_rows - member_counts @ (1 - weights)),
    )


def deduplicate_by_family(examples: DataFrame) -> DataFrame:
    """Return the minimum ``text`` of each family. This shuffles the texts, so it is intended for samples."""
    return (
        examples.select(_family_column(), "text")
        .groupBy("family")
        .agg(F.min("text").alias("text"))
        .select("text")
    )


def _family_column() -> Column:
    return make_text_udf(
        lambda texts: pa.array(_family_hashes(Words.terms(texts))), "bigint"
    )("text").alias("family")


def _family_hashes(terms: Words) -> np.ndarray:
    row_indices, shingles = terms.shingles(_SHINGLE_WORDS, keep_short=True)
    hashes = np.zeros(len(terms.counts), np.uint64)
    starts = find_runs(row_indices)[0]
    hashes[row_indices[starts]] = np.minimum.reduceat(
        shingles, starts
    ) + np.minimum.reduceat(mix64(shingles), starts)
    return hashes.view(np.int64)
