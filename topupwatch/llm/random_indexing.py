"""Word vectors by random indexing (Sahlgren, "An introduction to random indexing", 2005).

Every word has a sparse *index vector* with a few +1 and -1 entries at positions derived from its hash.
A word's *context vector* is the sum of its neighbours' index vectors over the whole corpus. Words are
hashed into a fixed number of slots, so the table does not grow with the corpus. Rare words contribute
little signal to their slots, so each word *shape* (the character classes of the first character and
the last two) also has its own vectors.
"""

import string
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topupwatch.llm.arrays import mix64, pack_rows, find_runs, unpack_rows
from topupwatch.llm.words import Words, distinct_per_row, ngram_hashes, text_chunks

DIMENSIONS = 64
NUM_FEATURES = 2 * DIMENSIONS + 3
# Downweight the vector dimensions, or they dominate the three summary features and the model overfits to words.
FEATURE_SCALES = np.repeat([DIMENSIONS**-0.25, 1.0], [2 * DIMENSIONS, 3])

_WORD_SLOTS, _SHAPE_SLOTS = 2**16, 2**11
_NUM_SLOTS = _WORD_SLOTS + _SHAPE_SLOTS
_BLOCK_CELLS = 64 * DIMENSIONS
_NONZERO_ENTRIES = 2
_WORDS_PER_BATCH = 4096
# A word adds at most 4 * _NONZERO_ENTRIES to a cell, so this many words use at most half the int32 range.
_WORDS_PER_SUM = 2**30 // (4 * _NONZERO_ENTRIES)
_BLOCKS_SCHEMA = "block int, sums binary"

_CHARACTER_CLASS = np.minimum(np.arange(256), 128)
for _members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _CHARACTER_CLASS[list(_members.encode())] = ord(_members[0])


def build_word_vectors(
    docs: DataFrame, words_per_sum: int = _WORDS_PER_SUM
) -> np.ndarray:
    """Build a 17 MB table of L2-normalised context vectors, one per slot, from the full corpus.

    Tasks emit integer partial sums in blocks of slots and flush after ``words_per_sum`` words to avoid
    overflow. The result is therefore independent of partitioning.
    """
    partial_sums = docs.select("text").mapInArrow(
        partial(_sum_contexts, words_per_sum), _BLOCKS_SCHEMA
    )
    blocks = (
        partial_sums.groupBy("block")
        .applyInArrow(_sum_blocks, _BLOCKS_SCHEMA)
        .toArrow()
    )
    sums = np.zeros((_NUM_SLOTS * DIMENSIONS // _BLOCK_CELLS, _BLOCK_CELLS), np.float32)
    sums[blocks["block"].to_numpy()] = unpack_rows(
        blocks["sums"], np.float32, _BLOCK_CELLS
    )
    vectors = _l2_normalize(sums.reshape(_NUM_SLOTS, DIMENSIONS))
    # Most neighbours are common words, so subtract the mean vector to emphasise how contexts differ.
    used = np.flatnonzero(vectors[:_WORD_SLOTS].any(axis=1))
    vectors[used] = _l2_normalize(
        vectors[used] - vectors[used].sum(axis=0) / max(len(used), 1)
    )
    return vectors


def pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row of :data:`NUM_FEATURES` features per text, all zeros for a text without words.

    The features are the mean word vector, the mean shape vector, and three statistics lost in mean
    pooling: the fraction of words that repeat the previous word, the fraction that end a repeated
    trigram, and ``log1p`` of the word count.
    """
    words = Words(texts)
    word_hashes, shape_hashes = _hash_words_and_shapes(words)
    slots = np.stack(_slots(word_hashes, shape_hashes), axis=1)
    rows = words.rows()
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for row, (first, end) in enumerate(pairwise(words.bounds)):
        for start in range(first, end, _WORDS_PER_BATCH):
            block = vectors.take(
                slots[start : min(start + _WORDS_PER_BATCH, end)], axis=0
            ).reshape(-1, 2 * DIMENSIONS)
            features[row, :-3] += np.ones(len(block), np.float32) @ block

    run_starts, run_lengths = find_runs(rows, word_hashes)
    features[:, -3] = np.bincount(rows[run_starts], run_lengths - 1, len(texts))
    same_row = rows[:-2] == rows[2:]
    distinct_trigram_rows = distinct_per_row(
        rows[2:][same_row], ngram_hashes(word_hashes, 3)[same_row]
    )[0]
    features[:, -2] = np.maximum(words.counts - 2, 0) - np.bincount(
        distinct_trigram_rows, minlength=len(texts)
    )
    features /= np.maximum(words.counts, 1)[:, None]
    features[:, -1] = np.log1p(words.counts)
    return features


def _hash_words_and_shapes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its shape."""
    offsets = words.starts, np.maximum(words.ends - 2, words.starts), words.ends - 1
    first, second_last, last = (
        _CHARACTER_CLASS[words.bytes[offset]] for offset in offsets
    )
    return words.hashes(), mix64(first << 16 | second_last << 8 | last)


def _slots(
    word_hashes: np.ndarray, shape_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (word_hashes >> 32).view(np.int64) % _WORD_SLOTS, _WORD_SLOTS + (
        shape_hashes >> 32
    ).view(np.int64) % _SHAPE_SLOTS


def _sum_contexts(
    words_per_sum: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_NUM_SLOTS * DIMENSIONS, np.int32)
    word_count = 0
    for chunk in text_chunks(batches):
        words = Words(chunk["text"])
        hash_arrays = _hash_words_and_shapes(words)
        slot_offsets = [slots * DIMENSIONS for slots in _slots(*hash_arrays)]
        same_row = np.diff(words.rows()) == 0
        for bits in (
            hashes.view(np.int64) >> 8 * entry
            for hashes in hash_arrays
            for entry in range(_NONZERO_ENTRIES)
        ):
            dims = (bits >> 1) % DIMENSIONS
            signs = (bits & 1).astype(np.int32) * 2 - 1
            for offsets in slot_offsets:
                np.add.at(sums, offsets[:-1] + dims[1:], signs[1:] * same_row)
                np.add.at(sums, offsets[1:] + dims[:-1], signs[:-1] * same_row)
        word_count += len(words.starts)
        if word_count >= words_per_sum:
            yield _pack_used_blocks(sums)
            sums, word_count = np.zeros_like(sums), 0
    yield _pack_used_blocks(sums)


def _pack_used_blocks(sums: np.ndarray) -> pa.RecordBatch:
    blocks = sums.reshape(-1, _BLOCK_CELLS)
    used = np.flatnonzero(blocks.any(axis=1))
    return pa.record_batch(
        {"block": used.astype(np.int32), "sums": pack_rows(blocks[used])}
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1, _BLOCK_CELLS), np.int64)
    for batch in batches:
        block_id = batch["block"][:1]
        total += unpack_rows(batch["sums"], np.int32, _BLOCK_CELLS).sum(
            axis=0, dtype=np.int64
        )
    yield pa.record_batch(
        {"block": block_id, "sums": pack_rows(total.astype(np.float32))}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
