"""Exact substring deduplication using super-k-mer partitioning.

A *window* is a fixed number of consecutive words, and its *minimiser* is the shorter n-gram in it with
the lowest hash. Equal windows have equal minimisers, and adjacent windows usually share one. Each such
run of windows is shuffled as a single string, a *super-k-mer*, to its minimiser's bucket, so each word
is shuffled about three times instead of once per window. Within a bucket, windows are sorted by their
actual words, so hash collisions cannot cause false matches (Deorowicz et al., "KMC 2", Bioinformatics 2015).

Most super-k-mers skip that sort. An exact duplicate of an earlier one has all its windows removed at once.
Also, every window contains one of its minimiser's two *flanks* (the minimiser extended left or right by
half of the remaining words), so a super-k-mer that shares no flank with another shares no window.

A hot minimiser, too frequent for one bucket, is *split*: its windows are deduplicated within each
split, and only the earliest occurrences go on to a final comparison across splits.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    octet_length,
    struct,
    substring,
)

from topupwatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    slices,
)
from topupwatch.llm.words import (
    WHITE_SPACE,
    Words,
    ngram_hashes,
    text_chunks,
    make_text_udf,
)
from topupwatch.operators.skew import find_hot_keys, salted_join
from topupwatch.storage import stored, temporary_folder

BUCKET_BYTES = 32 * 2**20

# Small enough for a chunk's per-word arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**18
_MAX_WINDOWS_PER_STRING = 256
_HOT_MINIMISER_ROWS = 16
_DICTIONARY_BYTES = 2**16
_EXCERPTS, _EXCERPT_CHARACTERS = 2000, 2000
_TO_SPACES = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))

# Header shuffled with each super-k-mer. ``tag`` and ``flanks`` are short hashes of its minimiser and the minimiser's
# flanks. A ``recurring`` minimiser occurs at several positions in the super-k-mer, so it has additional flanks.
_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("first", "<i4"),
        ("length", "<i4"),
        ("tag", "<u2"),
        ("flanks", "<u2", 2),
        ("recurring", "?"),
        ("split", "?"),
    ]
)

_PACKED_BLOCK_SCHEMA = "bucket bigint, heads binary, packed binary"
_MATCH_SCHEMA = "doc_id bigint, first int, end int, contested binary"
_CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<first: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    minimiser: int = 3,
    bucket_bytes: int = BUCKET_BYTES,
    keep_layout: bool = True,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Returns one row per input row:
    ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``, ``n_removed``, and ``removed``,
    the removed word index ranges. If ``keep_layout`` is false, the remaining words are joined by single spaces.

    A null text stays null and has no words. A text shorter than a window, or with a null ``doc_id``, keeps
    all its words and does not affect other texts. Long texts are not truncated. Rows sharing a ``doc_id`` count
    as one document and have the same ranges removed. Other columns are ignored, and empty input gives empty output.

    ``minimiser`` (in words) and ``bucket_bytes`` affect only performance, never the result.
    """
    if not 1 <= minimiser <= window:
        raise ValueError(
            "The minimiser needs at least one word and must fit into the window."
        )
    docs = docs.select(col("doc_id").cast("long"), "text")
    valid_docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    partitioning = _plan_buckets(valid_docs, window, minimiser, bucket_bytes)
    # Sort so that a retried task splits the same minimisers.
    blocks = valid_docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        partitioning.send, _PACKED_BLOCK_SCHEMA
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partitioning.judge(batches)

    with temporary_folder(docs.sparkSession) as work:
        matches = stored(
            blocks.groupBy("bucket").applyInArrow(find_duplicates, _MATCH_SCHEMA), work
        )
        duplicates = matches.where("contested IS NULL").unionByName(
            _find_cross_split_duplicates(matches, work)
        )
        cuts = stored(
            duplicates.groupBy("doc_id").agg(
                collect_list(struct("first", "end")).alias("cuts")
            )
        )
    cleaned = make_text_udf(
        partial(_remove_word_ranges, keep_layout=keep_layout), _CLEANED_SCHEMA
    )("text", "cuts")
    return (
        docs.join(cuts, "doc_id", "left")
        .select("doc_id", cleaned.alias("cleaned"))
        .select("doc_id", "cleaned.*")
    )


def _plan_buckets(
    docs: DataFrame, window: int, minimiser: int, bucket_bytes: int
) -> "_Partitioning":
    windows_per_super_kmer = (window - minimiser + 2) / 2
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_bytes = (
        text_bytes * (windows_per_super_kmer + window - 1) / windows_per_super_kmer
    )
    # Use smaller buckets for a small corpus so that every task still gets work.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = math.ceil(
        max(
            1,
            shuffle_bytes / bucket_bytes,
            min(4 * n_partitions, 8 * shuffle_bytes / bucket_bytes),
        )
    )
    return _Partitioning(
        window, minimiser, n_buckets, bucket_bytes, _build_compression_dictionary(docs)
    )


def _build_compression_dictionary(docs: DataFrame) -> bytes:
    """Train a Zstandard dictionary on corpus excerpts so that even small blocks compress well."""
    excerpts = docs.select(
        substring("text", 1, _EXCERPT_CHARACTERS).cast("binary")
    ).take(_EXCERPTS)
    samples = [bytes(excerpt) for (excerpt,) in excerpts]
    if sum(map(len, samples)) < 4 * _DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=6).as_bytes()


def _find_cross_split_duplicates(matches: DataFrame, work: str) -> DataFrame:
    """Return windows that are the earliest occurrence within their split of a hot minimiser, but not globally."""
    candidates = matches.where("contested IS NOT NULL")
    owners = stored(
        candidates.groupBy("contested").agg(
            F.min("doc_id").alias("owner"), count("*").alias("size")
        ),
        work,
    )
    joined = salted_join(
        candidates,
        owners.where("size > 1"),
        "contested",
        find_hot_keys(owners, "contested", "size"),
    )
    return joined.where("doc_id > owner").select(*matches.columns)


@dataclass(frozen=True)
class _Strings:
    """A batch of super-k-mers, each stored as a header and a line of text."""

    heads: np.ndarray
    lines: pa.Array

    @classmethod
    def joined(cls, parts: Sequence["_Strings"]) -> "_Strings":
        return cls(
            np.concatenate([part.heads for part in parts]),
            pa.concat_arrays([part.lines for part in parts]),
        )

    def take(self, indices: np.ndarray) -> "_Strings":
        return _Strings(self.heads.take(indices), self.lines.take(indices))

    def where(self, mask: np.ndarray) -> "_Strings":
        return self.take(np.flatnonzero(mask))

    def sizes(self) -> np.ndarray:
        return pc.binary_length(self.lines).to_numpy()


@dataclass(frozen=True)
class _Partitioning:
    """The map and reduce sides of the shuffle.

    A map task buffers ``bucket_bytes`` of super-k-mers, then emits one compressed *block* per bucket.
    """

    window: int
    minimiser: int
    buckets: int
    bucket_bytes: int
    dictionary: bytes

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into super-k-mers and pack them into blocks by bucket."""
        codec = zstandard.ZstdCompressor(
            1, zstandard.ZstdCompressionDict(self.dictionary), write_dict_id=False
        )
        buffer, buffered_bytes = [], 0
        for chunk in text_chunks(batches, min(self.bucket_bytes, _CHUNK_BYTES)):
            super_kmers, minimisers = self._super_kmers(
                Words(chunk["text"]), chunk["doc_id"].to_numpy()
            )
            buffer.append((super_kmers, minimisers))
            buffered_bytes += super_kmers.sizes().sum()
            if buffered_bytes >= self.bucket_bytes:
                yield self._parcels(*zip(*buffer), codec)
                buffer, buffered_bytes = [], 0
        if buffered_bytes:
            yield self._parcels(*zip(*buffer), codec)

    def judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the duplicates in one bucket, buffering at most about twice ``bucket_bytes``."""
        codec = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        buffer, split_tags = [], np.empty(0, np.uint16)
        for batch in batches:
            sizes = [
                zstandard.frame_content_size(packed.as_buffer())
                for packed in batch["packed"]
            ]
            for part in slices(np.array(sizes), max(self.bucket_bytes // 32, 1)):
                buffer.append(_unpack(batch[part], codec))
                if (
                    sum(super_kmers.lines.nbytes for super_kmers in buffer)
                    > 2 * self.bucket_bytes
                ):
                    super_kmers = _Strings.joined(buffer)
                    split_tags = np.union1d(
                        split_tags, _most_frequent_minimisers(super_kmers.heads["tag"])
                    )
                    flush_mask = np.isin(super_kmers.heads["tag"], split_tags)
                    buffer, super_kmers = [
                        super_kmers.where(~flush_mask)
                    ], super_kmers.where(flush_mask)
                    yield from self._verdicts(super_kmers, split_tags)
        super_kmers = _Strings.joined(buffer)
        buffer.clear()
        yield from self._verdicts(super_kmers, split_tags)

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's row index and the offset of its first word within that row."""
        counts = np.maximum(words.counts - self.window + 1, 0)
        return counts_to_group_ids(counts), concat_ranges(0, counts)

    def _minimisers(
        self, hashes: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimiser and the word index of its first occurrence in the window."""
        min_keys = mix64(ngram_hashes(hashes, self.minimiser)) << 32
        min_keys |= np.arange(len(min_keys), dtype=np.uint64)
        span = 1
        n_candidates = self.window - self.minimiser + 1
        while step := min(span, n_candidates - span):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span += step
        min_keys = min_keys[window_starts]
        return min_keys >> 32, min_keys.astype(np.uint32)

    def _super_kmers(
        self, words: Words, doc_ids: np.ndarray
    ) -> tuple[_Strings, np.ndarray]:
        """Return the super-k-mers of a batch of texts, and their minimisers."""
        rows, first = self._windows(words)
        hashes = words.hashes()
        window_starts = words.bounds[rows] + first
        minimisers, positions = self._minimisers(hashes, window_starts)
        starts, n_windows = find_runs(
            rows, minimisers, first // _MAX_WINDOWS_PER_STRING
        )
        edge_windows = np.column_stack([starts, starts + n_windows - 1])
        extension = (self.window - self.minimiser) // 2
        positions = positions[edge_windows].astype(np.int64)
        flank_starts = np.where(
            positions - window_starts[edge_windows] >= extension,
            positions - extension,
            positions,
        )

        heads = np.zeros(len(starts), _HEADER_DTYPE)
        heads["doc_id"], heads["first"] = doc_ids[rows[starts]], first[starts]
        heads["length"], heads["recurring"] = (
            n_windows + self.window - 1,
            positions[:, 0] != positions[:, 1],
        )
        heads["tag"], heads["flanks"] = minimisers[starts], mix64(
            ngram_hashes(hashes, self.minimiser + extension)[flank_starts]
        )
        return (
            _Strings(
                heads, _ranges_to_lines(words, window_starts[starts], heads["length"])
            ),
            minimisers[starts],
        )

    def _parcels(
        self,
        load: Sequence[_Strings],
        minimisers: Sequence[np.ndarray],
        codec: zstandard.ZstdCompressor,
    ) -> pa.RecordBatch:
        super_kmers = _Strings.joined(load)
        buckets, super_kmers.heads["split"] = self._route(
            super_kmers.heads["doc_id"], np.concatenate(minimisers)
        )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        super_kmers, (starts, counts) = super_kmers.take(order), find_runs(
            buckets[order]
        )
        lines = memoryview(super_kmers.lines.buffers()[2])
        offsets = counts_to_offsets(super_kmers.sizes())
        # Transposed into byte planes, the headers are mostly runs of zeros, which compress well in the shuffle.
        byte_planes = (
            super_kmers.heads.view(np.uint8)
            .reshape(-1, _HEADER_DTYPE.itemsize)
            .T.copy()
        )
        heads = [
            byte_planes[:, start:end].tobytes()
            for start, end in zip(starts, starts + counts)
        ]
        packed = [
            codec.compress(lines[start:end])
            for start, end in zip(offsets[starts], offsets[starts + counts])
        ]
        return pa.record_batch(
            {"bucket": buckets[order[starts]], "heads": heads, "packed": packed}
        )

    def _route(
        self, doc_ids: np.ndarray, minimisers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each super-k-mer's bucket, and whether its minimiser is split because many buffered texts share it.

        Those super-k-mers are salted per buffer to avoid skew. One stays unsalted to flag the split in the original bucket.
        """
        values, counts = np.unique(minimisers, return_counts=True)
        half_block_rows = len(doc_ids) / self.buckets / 2
        hot_indices = np.flatnonzero(
            np.isin(
                minimisers, values[counts > max(_HOT_MINIMISER_ROWS, half_block_rows)]
            )
        )
        order = hot_indices[np.argsort(minimisers[hot_indices], kind="stable")]
        starts, counts = find_runs(minimisers[order])
        doc_counts = find_runs(
            minimisers[order[find_runs(minimisers[order], doc_ids[order])[0]]]
        )[1]
        is_split = np.zeros(len(doc_ids), bool)
        is_split[order] = np.repeat(doc_counts > _HOT_MINIMISER_ROWS, counts)
        is_salted = is_split.copy()
        is_salted[order[starts]] = False
        return (mix64(minimisers + is_salted * mix64(doc_ids[:1])) % self.buckets).view(
            np.int64
        ), is_split

    def _verdicts(
        self, super_kmers: _Strings, split_tags: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield word ranges that also occur in an earlier document, and windows that need a cross-split check."""
        split_tags = np.union1d(
            split_tags, super_kmers.heads["tag"][super_kmers.heads["split"]]
        )
        super_kmers = super_kmers.where(
            _is_duplicate_candidate(super_kmers.heads, split_tags)
        )
        is_duplicate = _is_exact_duplicate(super_kmers)
        duplicates = super_kmers.heads[is_duplicate]
        yield _build_match_batch(
            duplicates["doc_id"],
            duplicates["first"],
            duplicates["length"],
            pa.nulls(len(duplicates), pa.binary()),
        )

        candidates = np.flatnonzero(~is_duplicate)
        candidates = candidates[
            _is_duplicate_candidate(super_kmers.heads.take(candidates), split_tags)
        ]
        order = candidates[
            np.argsort(super_kmers.heads["tag"][candidates], kind="stable")
        ]
        tags = super_kmers.heads["tag"][order]
        sizes = super_kmers.sizes()[order]
        # Super-k-mers with the same minimiser are sorted together, unless the group is too large.
        starts, counts = find_runs(tags)
        oversized = np.add.reduceat(sizes, starts) > self.bucket_bytes // 8
        split_tags = np.union1d(split_tags, tags[starts[oversized]])
        starts, counts = find_runs(
            tags, np.repeat(oversized, counts) * np.arange(len(tags))
        )
        for part in slices(
            np.add.reduceat(sizes, starts), max(self.bucket_bytes // 32, 1)
        ):
            yield from self._window_verdicts(
                super_kmers.take(order[concat_ranges(starts[part], counts[part])]),
                split_tags,
            )

    def _window_verdicts(
        self, super_kmers: _Strings, split_tags: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        words = Words(super_kmers.lines)
        rows, offsets = self._windows(words)
        window_starts = words.bounds[rows] + offsets
        doc_ids = super_kmers.heads["doc_id"][rows]
        first = super_kmers.heads["first"][rows] + offsets
        is_duplicate = self._repeated(
            words,
            window_starts,
            ngram_hashes(words.hashes(), self.window)[window_starts],
            doc_ids,
        )

        duplicates = np.flatnonzero(is_duplicate)
        starts, counts = find_runs(
            rows[duplicates], duplicates - np.arange(len(duplicates))
        )
        run_starts = duplicates[starts]
        yield _build_match_batch(
            doc_ids[run_starts],
            first[run_starts],
            counts + self.window - 1,
            pa.nulls(len(run_starts), pa.binary()),
        )

        candidates = np.flatnonzero(
            np.isin(super_kmers.heads["tag"], split_tags)[rows] & ~is_duplicate
        )
        widths = np.full(len(candidates), self.window)
        for part in slices(widths, _CHUNK_BYTES):
            indices = candidates[part]
            window_words = to_list_array(
                words.take(concat_ranges(window_starts[indices], widths[part])).cast(
                    pa.binary()
                ),
                widths[part],
            )
            yield _build_match_batch(
                doc_ids[indices],
                first[indices],
                self.window,
                pc.binary_join(window_words, b" "),
            )

    def _repeated(
        self,
        words: Words,
        window_starts: np.ndarray,
        hashes: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Flag windows that also occur under a smaller ``doc_id``. Hashes are only used to rule out unique windows."""
        order = np.argsort(hashes)
        counts = find_runs(hashes[order])[1]
        candidates = order[np.repeat(counts > 1, counts)]

        word_indices = np.flatnonzero(
            _coverage_mask(
                len(words.starts),
                window_starts[candidates],
                window_starts[candidates] + self.window,
            )
        )
        codes = np.zeros(len(words.starts) + self.window, np.int32)
        codes[word_indices] = (
            words.take(word_indices).dictionary_encode().indices.to_numpy()
        )
        window_keys = np.lib.stride_tricks.sliding_window_view(codes, self.window)[
            window_starts[candidates]
        ]
        window_keys = window_keys.view(f"S{codes.itemsize * self.window}").ravel()

        order = np.argsort(window_keys, kind="stable")
        starts, counts = find_runs(window_keys[order])
        sorted_ids = doc_ids[candidates[order]]
        is_duplicate = np.zeros(len(window_starts), bool)
        is_duplicate[candidates[order]] = sorted_ids > np.repeat(
            np.minimum.reduceat(sorted_ids, starts), counts
        )
        return is_duplicate


def _ranges_to_lines(
    words: Words, range_starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return each word range as a newline-terminated line."""
    normalised = words.raw.translate(_TO_SPACES)
    starts = words.starts[range_starts]
    ends = words.ends[range_starts + lengths - 1]
    lines = b"\n".join(
        [normalised[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        + [b""]
    )
    return to_binary_array(lines, counts_to_offsets(ends - starts + 1))


def _unpack(blocks: pa.RecordBatch, codec: zstandard.ZstdDecompressor) -> _Strings:
    lines = b"".join(map(codec.decompress, blocks["packed"].to_pylist()))
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n")) + 1
    )
    byte_planes = [
        np.frombuffer(heads, np.uint8).reshape(_HEADER_DTYPE.itemsize, -1)
        for heads in blocks["heads"].to_pylist()
    ]
    return _Strings(
        np.frombuffer(np.hstack(byte_planes).T.copy(), _HEADER_DTYPE),
        to_binary_array(lines, offsets),
    )


def _is_duplicate_candidate(heads: np.ndarray, split_tags: np.ndarray) -> np.ndarray:
    """Flag super-k-mers that share a flank, or that flanks cannot rule out (split or recurring minimisers)."""
    left, right = (
        heads["tag"].astype(np.uint64) << 16 | flank for flank in heads["flanks"].T
    )
    indices = np.arange(len(heads), dtype=np.uint64)
    keys = np.sort(
        np.concatenate([left << 32 | indices, (right << 32 | indices)[left != right]])
    )
    counts = find_runs(keys >> 32)[1]
    is_candidate = np.isin(
        heads["tag"], np.union1d(split_tags, heads["tag"][heads["recurring"]])
    )
    is_candidate[keys[np.repeat(counts > 1, counts)].astype(np.uint32)] = True
    return is_candidate


def _is_exact_duplicate(super_kmers: _Strings) -> np.ndarray:
    """Flag super-k-mers whose exact text also occurs under a smaller ``doc_id``."""
    codes = super_kmers.lines.dictionary_encode().indices.to_numpy()
    doc_ids = super_kmers.heads["doc_id"].copy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _most_frequent_minimisers(minimisers: np.ndarray) -> np.ndarray:
    """Return the smallest set of minimisers that covers half of the super-k-mers."""
    values, counts = np.unique(minimisers, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return values[order[counts_to_offsets(counts[order])[:-1] < len(minimisers) / 2]]


def _build_match_batch(
    doc_ids: np.ndarray,
    first: np.ndarray,
    length: np.ndarray | int,
    contested: pa.Array,
):
    first, end = first.astype(np.int32), (first + length).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.astype(np.int64),
            "first": first,
            "end": end,
            "contested": contested,
        }
    )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:size] > 0


def _remove_ranges_keeping_layout(
    words: Words, rows: np.ndarray, first: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Remove the given word ranges, and the whitespace following each, from the texts."""
    line_ends = words.text_offsets[1:] - 1
    from_byte = words.starts[first]
    to_byte = np.minimum(
        np.append(words.starts, len(words.raw))[first + lengths], line_ends[rows]
    )
    keep_mask = np.ones(len(words.raw), bool)
    keep_mask[line_ends] = keep_mask[concat_ranges(from_byte, to_byte - from_byte)] = (
        False
    )
    sizes = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(rows, to_byte - from_byte, len(line_ends)).astype(np.int64)
    )
    return to_binary_array(words.bytes[keep_mask], counts_to_offsets(sizes))


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Join each text's words selected by ``keep_mask`` with spaces. Words one byte apart are copied as one span."""
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask]
    rows = words.rows()[keep_mask]
    run_starts, counts = find_runs(
        rows, starts - counts_to_offsets(ends - starts + 1)[:-1]
    )
    offsets = np.append(
        np.column_stack([starts[run_starts], ends[run_starts + counts - 1]]),
        len(words.raw),
    )
    spans = (
        to_binary_array(words.raw.translate(_TO_SPACES), offsets)
        .take(2 * np.arange(len(run_starts)))
        .cast(pa.binary())
    )
    return pc.binary_join(
        to_list_array(
            spans, np.bincount(rows[run_starts], minlength=len(words.counts))
        ),
        b" ",
    )


def _remove_word_ranges(texts: pa.Array, cuts: pa.Array, keep_layout: bool) -> pa.Array:
    """Remove the word ranges in ``cuts`` from each text."""
    words = Words(texts)
    rows, cuts = (
        counts_to_group_ids(pc.list_value_length(cuts).fill_null(0).to_numpy()),
        cuts.flatten(),
    )
    bounds = (
        words.bounds[rows] + np.minimum(bound.to_numpy(), words.counts[rows])
        for bound in cuts.flatten()
    )
    is_removed = _coverage_mask(len(words.starts), *bounds)
    removed_indices = np.flatnonzero(is_removed)
    removed_rows = words.rows()[removed_indices]
    starts, lengths = find_runs(
        removed_rows, removed_indices - np.arange(len(removed_indices))
    )
    rows, first = removed_rows[starts], removed_indices[starts]
    remaining = (
        _remove_ranges_keeping_layout(words, rows, first, lengths)
        if keep_layout
        else _join_kept_words(words, ~is_removed)
    )

    first = (first - words.bounds[rows]).astype(np.int32)
    removed_ranges = pa.StructArray.from_arrays(
        [first, first + lengths.astype(np.int32)], ["first", "end"]
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), remaining.cast(pa.string()), None),
        "n_words": words.counts,
        "n_removed": np.bincount(removed_rows, minlength=len(texts)),
        "removed": to_list_array(
            removed_ranges, np.bincount(rows, minlength=len(texts))
        ),
    }
    return pa.record_batch(columns).to_struct_array()
