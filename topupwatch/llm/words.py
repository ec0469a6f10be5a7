"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from topupwatch.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    distinct,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    slices,
)

CHUNK_BYTES = 2**20

# A chunk has at most 2^16 rows, so a row index fits in the low bits of a key.
ROW_MASK = np.uint64(2**16 - 1)
_MAX_CHUNK_ROWS = 2**14

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# UTF-8 patterns for non-ASCII punctuation and whitespace in the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = (
    (re.compile(rb"\xc2[\x80-\xbf]"), b"  "),
    (re.compile(rb"\xe2[\x80\x81][\x80-\xbf]"), b"   "),
    (re.compile(rb"\xe3\x80[\x80-\xbf]"), b"   "),
)

WHITE_SPACE = b" \t\n\v\f\r"


def build_word_byte_table(word_bytes: Iterable[int]) -> bytes:
    """Build a translation table that maps ``word_bytes`` to 1 and all other bytes to 0."""
    word_bytes = set(word_bytes)
    return bytes(byte in word_bytes for byte in range(256))


_NOT_SPACE = build_word_byte_table(set(range(256)) - set(WHITE_SPACE))
_ALPHANUMERIC = build_word_byte_table(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)


class Words:
    """A tokenized chunk of texts, with words stored as byte ranges in one buffer. Null texts have no words.

    By default, words are split on ASCII whitespace. They are indexed consecutively across all
    texts; the words of text ``i`` are ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = _NOT_SPACE):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        lines = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(b""), empty, newline
        )
        self.text_offsets = counts_to_offsets(pc.binary_length(lines).to_numpy())
        # Pad the buffer so that an 8-byte load from the start of any word stays in bounds.
        self.raw = normalized = (
            lines.buffers()[2][: self.text_offsets[-1]].to_pybytes() + b" " * 8
        )
        self.bytes = np.frombuffer(self.raw, np.uint8)
        if word_byte_table == _ALPHANUMERIC:
            for pattern, replacement in _UNICODE_PUNCTUATION:
                normalized = pattern.sub(replacement, normalized)
        self._edges = np.flatnonzero(
            np.diff(
                np.frombuffer(normalized.translate(word_byte_table), bool),
                prepend=False,
            )
        )
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase alphanumeric terms."""
        return cls(pc.utf8_lower(texts), _ALPHANUMERIC)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's text."""
        return counts_to_group_ids(self.counts)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        return to_binary_array(self.raw, np.append(self._edges, len(self.raw))).take(
            2 * indices
        )

    def load(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        unaligned = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        return unaligned[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.load(self.starts, lengths)) + lengths.astype(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_block_counts)
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_hashes = mix64(
            self.load(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
            ^ mix64(block_offsets)
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_block_counts)[:-1]
        )
        return hashes

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every shingle of ``width`` words, in order.

        With ``keep_short``, a text with at least one word but fewer than ``width`` yields a single shingle.
        """
        offsets = counts_to_offsets(self.counts + width)
        padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], self.counts)] = self.hashes()
        shingle_counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(keep_short))
        )
        return counts_to_group_ids(shingle_counts), mix64(
            ngram_hashes(padded_hashes, width)[
                concat_ranges(offsets[:-1], shingle_counts)
            ]
        )

    def code_points(self, row_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert buffer byte offsets to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.bytes & 0xC0 == 0x80)
        text_starts = self.text_offsets[row_indices]
        return (
            offsets
            - text_starts
            - (
                continuations.searchsorted(offsets)
                - continuations.searchsorted(text_starts)
            )
        )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_ngrams]
    return combined


def distinct_per_row(
    row_indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row, key) pairs and sort them by key. The :data:`ROW_MASK` bits of each key are cleared."""
    packed_pairs = distinct(keys & ~ROW_MASK | row_indices.astype(np.uint64))
    return (packed_pairs & ROW_MASK).view(np.int64), packed_pairs & ~ROW_MASK


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of ``texts`` small enough to tokenize in memory, without splitting any text."""
    return slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + max_bytes // _MAX_CHUNK_ROWS,
        max_bytes,
    )


def text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any additional columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in text_slices(columns[0])
            ]
        )

    return arrow_udf(apply, return_type)
