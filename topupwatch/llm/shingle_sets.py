"""MinHash sketches and exact Jaccard similarity for texts represented as sets of word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topupwatch.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    slices,
)
from topupwatch.llm.words import Words, distinct_per_row, text_slices

SKETCH_SIZE = 128

_MAX_CELLS_PER_CHUNK = 2**20
# Enumerating one pair costs as much as this many multiplications in a matrix product.
_MATMUL_SPEEDUP = 400


class ShingleSets:
    """The distinct shingles of up to 65,536 texts, stored as sorted 48-bit hashes.

    Texts are lowercased and split on whitespace. A text with fewer than ``width`` words yields a single
    shingle, and a text without words yields the empty set.
    """

    def __init__(self, texts: pa.Array, width: int):
        rows, hashes = [], []
        for chunk in text_slices(texts):
            chunk_rows, chunk_hashes = Words(pc.utf8_lower(texts[chunk])).shingles(
                width, keep_short=True
            )
            rows.append(chunk_rows + chunk.start)
            hashes.append(chunk_hashes)
        self.rows, self.hashes = distinct_per_row(
            np.concatenate(rows), np.concatenate(hashes)
        )
        self.sizes = np.bincount(self.rows, minlength=len(texts))

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per text. Identical shingle sets have the same fingerprint."""
        sums = np.zeros((2, len(self.sizes)), np.uint64)
        np.add.at(sums[0], self.rows, mix64(self.hashes))
        np.add.at(sums[1], self.rows, mix64(~self.hashes))
        return sums.T

    def sketches(self) -> np.ndarray:
        """Return 16-bit MinHash values per text, whose collision probability is the Jaccard similarity.

        Shingles are hashed into the sketch's bins in rounds, doubling the number of salts until no bin is
        empty. Each bin keeps the minimum hash from the earliest round that fills it (based on Dahlgaard,
        Knudsen and Thorup, "Fast similarity sketching", 2017).
        """
        empty_bin = np.iinfo(np.uint64).max
        min_hashes = np.full((len(self.sizes), SKETCH_SIZE), empty_bin)
        rows = self.rows
        hashes = self.hashes
        round_idx = 0
        while len(rows):
            salts = mix64(np.arange(2**round_idx, 2 ** (round_idx + 1)))
            for chunk in slices(
                np.full(len(rows), len(salts)), _MAX_CELLS_PER_CHUNK // 8
            ):
                salted_hashes = mix64(hashes[chunk, None] ^ salts)
                bins = rows[chunk, None] * SKETCH_SIZE + (
                    salted_hashes % SKETCH_SIZE
                ).view(np.int64)
                np.minimum.at(
                    min_hashes.ravel(),
                    bins.ravel(),
                    (salted_hashes >> 8 | np.uint64(round_idx << 56)).ravel(),
                )
            has_empty_bins = (min_hashes == empty_bin).any(axis=1)[rows]
            rows = rows[has_empty_bins]
            hashes = hashes[has_empty_bins]
            round_idx = round_idx + 1
        return min_hashes.astype(np.uint16)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise Jaccard similarities between the sets indexed by ``left`` and ``right``.

        Intersections are counted by matrix multiplication for frequent shingles and by enumerating pairs
        for rare ones.
        """
        counts = find_runs(self.hashes)[1]
        is_shared = np.repeat(counts > 1, counts)
        rows = self.rows[is_shared]
        shingles = counts_to_group_ids(counts[counts > 1])
        postings = [
            _Postings(members, len(self.sizes), rows, shingles)
            for members in (left, right)
        ]
        pair_counts = postings[0].counts * postings[1].counts
        is_frequent = pair_counts * _MATMUL_SPEEDUP >= len(left) * len(right)

        intersections = np.zeros((len(left), len(right)))
        frequent = np.flatnonzero(is_frequent)
        rare = np.flatnonzero(~is_frequent & (pair_counts > 0))
        for chunk in slices(
            np.full(len(frequent), len(self.sizes)), _MAX_CELLS_PER_CHUNK
        ):
            intersections += postings[0].matrix(frequent[chunk]).T @ postings[1].matrix(
                frequent[chunk]
            )
        for chunk in slices(pair_counts[rare], _MAX_CELLS_PER_CHUNK):
            shingle_idx, left_idx = postings[0].holders(rare[chunk])
            posting_idx, right_idx = postings[1].holders(rare[chunk][shingle_idx])
            np.add.at(
                intersections.ravel(),
                left_idx[posting_idx] * len(right) + right_idx,
                1.0,
            )
        return intersections / (
            self.sizes[left, None] + self.sizes[right] - intersections
        )


class _Postings:
    """Inverted index from each shingle to the member sets that contain it."""

    def __init__(
        self, members: np.ndarray, num_sets: int, rows: np.ndarray, shingles: np.ndarray
    ):
        member_idx = np.full(num_sets, -1)
        member_idx[members] = np.arange(len(members))
        is_member = member_idx[rows] >= 0
        self._width = len(members)
        self._places = member_idx[rows[is_member]]
        self.counts = np.bincount(
            shingles[is_member], minlength=shingles.max(initial=-1) + 1
        )
        self._offsets = counts_to_offsets(self.counts)

    def holders(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts[shingles]
        return (
            counts_to_group_ids(counts),
            self._places[concat_ranges(self._offsets[shingles], counts)],
        )

    def matrix(self, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(shingles), self._width), np.float32)
        matrix[self.holders(shingles)] = 1
        return matrix
