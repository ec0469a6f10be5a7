"""Benchmark contamination detection using size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of the item's word shingles that occur in the
document. MinHash only estimates Jaccard similarity, which is near zero for a short item in a long document.
Items are therefore partitioned by size, and for the partition with upper bound ``u`` the documents are split
into passages of ``u`` shingles. For an item with ``q`` shingles and containment ``t``, each MinHash value then
matches some passage with probability at least ``t q / (q + u)``, regardless of where its shingles occur. This
determines the number of hash functions per partition (based on Zhu et al., "LSH Ensemble", VLDB 2016).
Candidates are verified exactly.

The index is broadcast to avoid shuffling the corpus. If the items are too large to broadcast, they stay
distributed and their shingles are joined with the document shingles instead.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, sequence, xxhash64

from topupwatch.llm.arrays import (
    KeyIndex,
    distinct,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    slices,
)
from topupwatch.llm.filters import build_bloom_filter, might_contain
from topupwatch.llm.words import Words, text_chunks
from topupwatch.operators.skew import grid_join
from topupwatch.storage import stored, temporary_folder

BLOCK_BYTES = 8 * 2**20

_MIN_PASSAGE_LENGTH = 16
_ITEM_OVERHEAD_BYTES = 200
_SHINGLES_PER_BATCH = 2**20
_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint, containment double"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99999,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find pairs of a document and an item (``item_id``, ``text``) with containment of at least ``threshold``.

    Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio,
    ``containment``. Each qualifying pair is found with probability at least ``recall``, with no false
    positives. Words are case-insensitive runs of letters and digits, so punctuation does not prevent a match.

    Texts are not truncated. Null texts and texts shorter than one shingle never match. Duplicate documents
    produce duplicate pairs, items are deduplicated, and null ids are passed through. Other columns are
    ignored. The result is empty if either input is empty.

    ``docs`` is scanned once. Items are broadcast if they total at most ``block_bytes``, and joined otherwise.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    docs = docs.select(col("doc_id").cast("long"), "text")
    items = (
        items.select(col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    estimated_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    if estimated_bytes > block_bytes:
        return _find_matches_by_join(docs, items, threshold, shingle_words)
    index = docs.sparkSession.sparkContext.broadcast(
        _build_item_index(items.toArrow(), threshold, shingle_words, recall)
    )
    matches = stored(
        docs.mapInArrow(
            partial(_search_index, index, threshold, shingle_words), _MATCHES_SCHEMA
        )
    )
    index.unpersist()
    return matches


def _find_matches_by_join(
    docs: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Find matches by joining on shingles. Skips candidate generation, as verification would need the same join."""
    with temporary_folder(docs.sparkSession) as work_dir:
        item_shingles = _explode_shingles(items, shingle_words).toDF(
            "item_id", "item", "item_shingles", "shingle"
        )
        item_shingles = stored(item_shingles, work_dir)
        doc_shingles = _explode_shingles(
            docs, shingle_words, build_bloom_filter(item_shingles, "shingle")
        )
        doc_shingles = (
            doc_shingles.groupBy("id", "digest", "shingle")
            .count()
            .toDF("doc_id", "doc", "shingle", "copies")
        )
        pairs = (
            grid_join(stored(doc_shingles, work_dir), item_shingles, "shingle")
            .groupBy("doc_id", "doc", "copies", "item_id", "item", "item_shingles")
            .agg(F.count("*").alias("shared_shingles"))
            .withColumn("containment", col("shared_shingles") / col("item_shingles"))
            .where(col("containment") >= threshold)
            .withColumn("copy", explode(sequence(lit(1), "copies")))
        )
        return stored(
            pairs.select(
                "doc_id", "item_id", "shared_shingles", "item_shingles", "containment"
            )
        )


def _explode_shingles(
    texts: DataFrame, shingle_words: int, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Explode (id, text) rows into one row per distinct ``shingle``, optionally filtered by ``bloom_filter``.

    Each row also has the ``id``, a ``digest`` of the text and the ``size`` of its unfiltered shingle set.
    """

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            row_indices, shingles = _distinct_shingles(chunk["text"], shingle_words)
            sizes = np.bincount(row_indices, minlength=len(chunk))
            mask = (
                might_contain(bloom_filter.value, shingles)
                if bloom_filter
                else slice(None)
            )
            exploded = (
                chunk.select(["id", "digest"])
                .append_column("size", pa.array(sizes))
                .take(row_indices[mask])
            )
            yield exploded.append_column(
                "shingle", pa.array(shingles[mask].view(np.int64))
            )

    hashed_texts = texts.toDF("id", "text").withColumn("digest", xxhash64("text"))
    return hashed_texts.mapInArrow(
        explode_batches, "id bigint, digest bigint, size bigint, shingle bigint"
    )


def _distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, shingle) pairs as two arrays, sorted by row index."""
    row_indices, shingles = Words.terms(texts).shingles(shingle_words)
    order = np.lexsort((shingles, row_indices))
    unique_indices = order[find_runs(row_indices[order], shingles[order])[0]]
    return row_indices[unique_indices], shingles[unique_indices]


def _permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a different permutation of the 64-bit hashes."""
    return mix64(np.arange(count)) | np.uint64(1)


def _build_item_index(
    items: pa.Table, threshold: float, shingle_words: int, recall: float
) -> dict:
    """Build an index of the items' distinct shingles and each size partition's members and MinHash signatures."""
    row_indices, shingles = _distinct_shingles(
        items["text"].combine_chunks(), shingle_words
    )
    sizes = np.bincount(row_indices, minlength=len(items))
    bounds = 2 ** np.ceil(np.log2(np.maximum(sizes, _MIN_PASSAGE_LENGTH))).astype(
        np.int64
    )

    partitions = {}
    for bound in distinct(bounds[sizes > 0]).tolist():
        members = np.flatnonzero((bounds == bound) & (sizes > 0))
        min_size = sizes[members].min()
        num_hashes = math.ceil(
            math.log(1 - recall)
            / math.log(1 - threshold * min_size / (min_size + bound))
        )
        hashes, starts = (
            shingles[bounds[row_indices] == bound],
            counts_to_offsets(sizes[members])[:-1],
        )
        signatures = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in _permutation_multipliers(num_hashes)
        ]
        partitions[bound] = members, np.array(signatures)
    return {
        "ids": items["item_id"].combine_chunks(),
        "sizes": sizes,
        "shingles": shingles,
        "partitions": partitions,
    }


def _search_index(
    index: Broadcast,
    threshold: float,
    shingle_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    items = index.value
    partitions = [
        (bound, members, [KeyIndex(min_hashes) for min_hashes in signatures])
        for bound, (members, signatures) in sorted(items["partitions"].items())
    ]
    if not partitions:
        return
    for chunk in text_chunks(batches):
        row_indices, shingles = Words.terms(chunk["text"]).shingles(shingle_words)
        doc_indices, item_indices = _find_candidates(row_indices, shingles, partitions)
        shared_counts = _count_shared_shingles(
            row_indices, shingles, doc_indices, item_indices, items
        )
        sizes = items["sizes"][item_indices]
        columns = {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "item_id": items["ids"].take(item_indices),
            "shared_shingles": shared_counts,
            "item_shingles": sizes,
            "containment": shared_counts / sizes,
        }
        yield pa.record_batch(columns).filter(columns["containment"] >= threshold)


def _find_candidates(
    row_indices: np.ndarray, shingles: np.ndarray, partitions: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of document-item pairs that share a MinHash value in at least one passage.

    Passages can span document boundaries; a match is attributed to the document that supplied the minimum shingle.
    """
    padded = np.pad(shingles, (0, -len(shingles) % partitions[-1][0]), "edge")
    shingles_by_position = np.ascontiguousarray(
        padded.reshape(-1, _MIN_PASSAGE_LENGTH).T
    )
    packed_pairs = np.empty(0, np.int64)
    for hash_index, multiplier in enumerate(
        _permutation_multipliers(max(len(tables) for _, _, tables in partitions))
    ):
        min_hashes = (shingles_by_position * multiplier).min(axis=0)
        passage_length = _MIN_PASSAGE_LENGTH
        for bound, members, tables in partitions:
            while passage_length < bound:
                min_hashes = np.minimum(min_hashes[0::2], min_hashes[1::2])
                passage_length = 2 * passage_length
            if hash_index < len(tables):
                passage_indices, member_indices = tables[hash_index].matches(min_hashes)
                starts, counts = find_runs(passage_indices)
                min_positions = (
                    padded.reshape(-1, bound)[passage_indices[starts]] * multiplier
                ).argmin(axis=1)
                doc_indices = row_indices[
                    passage_indices * bound + np.repeat(min_positions, counts)
                ]
                packed_pairs = distinct(
                    np.concatenate(
                        [packed_pairs, doc_indices << 32 | members[member_indices]]
                    )
                )
    return np.divmod(packed_pairs, 1 << 32)


def _count_shared_shingles(
    row_indices: np.ndarray,
    shingles: np.ndarray,
    doc_indices: np.ndarray,
    item_indices: np.ndarray,
    items: dict,
):
    """For each candidate pair, count the item's distinct shingles that occur anywhere in the document."""
    is_candidate = np.isin(row_indices, doc_indices)
    shingle_lookup = KeyIndex(
        distinct(shingles[is_candidate] + mix64(row_indices[is_candidate]))
    )
    offsets = counts_to_offsets(items["sizes"])[item_indices]
    sizes = items["sizes"][item_indices]
    shared_counts = np.zeros(len(doc_indices), np.int64)
    for batch in slices(sizes, _SHINGLES_PER_BATCH):
        pair_ids = counts_to_group_ids(sizes[batch])
        keys = (
            items["shingles"][concat_ranges(offsets[batch], sizes[batch])]
            + mix64(doc_indices[batch])[pair_ids]
        )
        shared_counts[batch] = np.bincount(
            pair_ids[shingle_lookup.matches(keys)[0]], minlength=len(sizes[batch])
        )
    return shared_counts
